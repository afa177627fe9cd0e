"""Parse HTML into text blocks within nested elements. Accepts any string, however malformed."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Block-level tags, tags that have no content, and tags that implicitly close certain open elements.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta source tbody track wbr".split()
)
IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs byline comments complementary contentinfo footer login
    masthead nav navbar newsletter pager pagination popup promo sidebar signup sponsored subscribe toolbar""".split()
)

# These also mark boilerplate, but may name a topic when combined with non-layout words, as in `market-share`.
AMBIGUOUS_BOILERPLATE_WORDS = frozenset(
    """advertising banner comment consent cookie cookies copyright dialog header menu modal navigation notice related
    replies reply share sharing social sponsor widget""".split()
)
LAYOUT_WORDS = frozenset(
    """area article articles author bar block body bottom box btn button buttons container content entry form icon icons
    inner item items js left link links list main meta outer page panel post posts reader right section site stories
    story text thread title tools top user wrap wrapper""".split()
)
CONTENT_WORDS = frozenset("article content entry post story".split())
_SECTIONING_TAGS = frozenset("h2 h3 h4 h5 h6 section".split())
_WRAPPER_TAGS = frozenset("article div form main section table td".split())

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(iframe|noscript|script|style|svg|template|textarea|title)(?=[\s>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w:-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_FLAG_PATTERN = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S+")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d{3,}")


class Element:
    """A block-level element. `role` is a hash of its DOM path, used to compare pages from the same host."""

    def __init__(
        self,
        tag: str,
        name: str,
        parent: "Element | None",
        position: int,
        is_boilerplate: bool,
    ):
        self.tag = tag
        self.name = name
        self.parent = parent
        self.position = position
        self.furniture = is_boilerplate
        self.n_blocks = self.unmarked_chars = self.n_unnamed = 0
        self.has_landmark = False
        self.in_article = tag in ("article", "main") or bool(
            parent and parent.in_article
        )
        # Distinguish unnamed layout containers by sibling order.
        if not name and tag in ("div", "table", "tr", "td"):
            parent.n_unnamed += 1
            name = str(parent.n_unnamed)
        self.role = (
            xxhash.xxh3_64_intdigest(f"<{tag} {name}", parent.role if parent else 0)
            >> 1
        )


class TextBlock(NamedTuple):
    """The text between two block boundaries. `token` is a hash of the text and its element's role."""

    element: Element
    text: str
    link_chars: int
    position: int
    token: int


def _find_boilerplate_cues(labels: list[set[str]], may_be_content: bool) -> set[str]:
    """Return the words that indicate boilerplate, given the word set of each class, id and role value."""
    cues = set()
    for words in labels:
        topic_words = (
            may_be_content and words - AMBIGUOUS_BOILERPLATE_WORDS - LAYOUT_WORDS
        )
        cues |= words & BOILERPLATE_WORDS | (
            set() if topic_words else words & AMBIGUOUS_BOILERPLATE_WORDS
        )
    return cues


def _classify_element(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Return an element's name and whether it is boilerplate. An article's own header counts as content."""
    name = ""
    cues = BOILERPLATE_TAGS & {tag}
    words = ()
    if attributes and (tag != "a" or "class" in attributes):
        values = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        raw_labels = " ".join(values.get(key, "") for key in ("class", "id", "role"))
        labels = [
            set(map(str.lower, _LABEL_WORD_PATTERN.findall(label)))
            for label in _LAYOUT_FLAG_PATTERN.sub("", raw_labels).split()
        ]
        name = _SERIAL_NUMBER_PATTERN.sub("", " ".join(raw_labels.split()[:2]))
        words = set().union(*labels)
        cues |= _find_boilerplate_cues(
            labels, in_article or tag in _SECTIONING_TAGS or tag not in BLOCK_TAGS
        )
        if "hidden" in values or re.search(
            r"display\s*:\s*none", values.get("style", "")
        ):
            return name, True
    return name, bool(
        cues - {"header"} if in_article or CONTENT_WORDS.intersection(words) else cues
    )


class ParsedPage:
    """An HTML page parsed into `elements` and text `blocks`, both in document order."""

    def __init__(self, html: str):
        self.current = Element("body", "", None, 0, False)
        self.elements, self.blocks = [self.current], []
        self._open: list[tuple[str, bool]] = []
        self._open_tags: Counter[str] = Counter()
        self._landmarks = {"article", "h1", "main"}
        self._pieces = []
        self._link_chars = 0
        self._muted = 0
        parts = _TAG_PATTERN.split(html)
        self._add_text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            tag = tag and tag.lower()
            if tag in ("br", "hr"):
                self._end_block()
            elif is_end_tag:
                self._close(tag)
            elif (
                tag
                and tag not in VOID_TAGS
                and (tag in BLOCK_TAGS or not attributes.endswith((" /", '"/')))
            ):
                self._start(tag, attributes)
            self._add_text(text)
        while self._open:
            self._close(self._open[-1][0])
        self._end_block()
        self._unmark_wrapper()
        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture

    def _unmark_wrapper(self) -> None:
        """Clear the boilerplate flag on a form or container that wraps the page, and on its ancestors.

        A wrapper contains a landmark and has more text than the page has outside all boilerplate elements.
        """
        candidates = (
            el
            for el in self.elements
            if el.furniture and el.has_landmark and el.tag in _WRAPPER_TAGS
        )
        wrapper = max(
            [self.current, *candidates], key=lambda element: element.unmarked_chars
        )
        while wrapper:
            wrapper.furniture, wrapper = False, wrapper.parent

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(unescape(text))
            if self._open_tags["a"]:
                self._link_chars += len(self._pieces[-1].strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = xxhash.xxh3_64_intdigest(text, self.current.role) >> 1
            self.blocks.append(
                TextBlock(
                    self.current,
                    text,
                    self._link_chars,
                    len(self.elements) + len(self.blocks),
                    token,
                )
            )
            self.current.n_blocks += 1
            self.current.unmarked_chars += len(text) - self._link_chars
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        name, is_boilerplate = _classify_element(
            tag, attributes, self.current.in_article
        )
        if tag in BLOCK_TAGS:
            self._end_block()
            while self.current.tag == "p" or self.current.tag in IMPLICIT_END_TAGS.get(
                tag, ()
            ):
                self._close(self.current.tag)
            self.current = Element(
                tag,
                name,
                self.current,
                len(self.elements) + len(self.blocks),
                is_boilerplate,
            )
            self.current.has_landmark = tag in self._landmarks
            # Only the first article is a landmark; later ones may be teasers or comments.
            self._landmarks -= {tag} & {"article"}
            self.elements.append(self.current)
        # Inside code, span classes such as "comment" are syntax highlighting, not boilerplate.
        is_highlight = tag == "span" and (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        suppresses_text = is_boilerplate and tag not in BLOCK_TAGS and not is_highlight
        self._open.append((tag, suppresses_text))
        self._open_tags[tag] += 1
        self._muted += suppresses_text

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(remaining, 0):
            inner_tag, suppresses_text = self._open.pop()
            self._open_tags[inner_tag] -= 1
            self._muted -= suppresses_text
            if inner_tag in BLOCK_TAGS:
                self._end_block()
                closed, self.current = self.current, self.current.parent
                self.current.n_blocks += closed.n_blocks
                self.current.unmarked_chars += (
                    0 if closed.furniture else closed.unmarked_chars
                )
                self.current.has_landmark |= closed.has_landmark
