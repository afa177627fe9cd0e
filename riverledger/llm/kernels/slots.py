"""Tokenize pages for template induction, and extract each page's main text using its host's template."""

import math
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash

from riverledger.llm.kernels.markup import TextBlock, Element, ParsedPage
from riverledger.llm.kernels.texts import slice_batches

# A role whose fraction of link text exceeds this threshold is treated as a menu.
MAX_LINK_DENSITY = 0.6

# Weights for choosing the main slot: text inside an article or main element, and text in records such as comments.
ARTICLE_WEIGHT = 4.0
RECORD_WEIGHT = 0.25

# Minimum prose length for a sibling of the main container to count as part of the article.
MIN_SLOT_CHARS = 40

_CONTAINER_TAGS = frozenset(
    ["article", "center", "div", "form", "main", "section", "td"]
)
_PROSE_TAGS = frozenset(["blockquote", "p", "pre"])
_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
_LABEL_TAGS = _HEADING_TAGS - {"h1"} | {"caption", "dt", "th"}

# Common element names for an article's container and for its lead paragraph.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(?i)(?<![a-z])(?:article|entry|post|story)(?![a-z])"
)
_LEAD_NAME_PATTERN = re.compile(
    r"(?i)(?<![a-z])(?:abstract|intro|lead|lede|standfirst|subtitle|summary)(?![a-z])"
)

_TOKEN_COLUMNS = (
    "token",
    "parent",
    "count",
    "first",
    "last",
    "chars",
    "link_chars",
    "is_text",
    "content",
    "length",
    "role_chars",
    "page_chars",
    "layout",
)


def _count_chars_by_role(blocks: list[TextBlock]) -> tuple[Counter, Counter]:
    chars, link_chars = Counter(), Counter()
    for block in blocks:
        chars[block.element.role] += len(block.text)
        link_chars[block.element.role] += block.link_chars
    return chars, link_chars


def _build_token_rows(page: ParsedPage) -> Iterable[list[int]]:
    blocks = [block for block in page.blocks if not block.element.furniture]
    chars, link_chars = _count_chars_by_role(blocks)
    content_hash = xxhash.xxh32_intdigest("\n".join(block.text for block in blocks))
    layout_hash = (
        xxhash.xxh3_64_intdigest(array("q", sorted({el.role for el in page.elements})))
        >> 1
    )
    occurrences = [
        (el.role, el.parent.role if el.parent else 0, el.position, 0, 0)
        for el in page.elements
    ]
    occurrences += [
        (block.token, block.element.role, block.position, 1, len(block.text))
        for block in blocks
    ]
    page_chars = chars.total()
    rows: dict[int, list[int]] = {}
    for token, parent, position, is_text, length in occurrences:
        if row := rows.get(token):
            row[2], row[4] = row[2] + 1, position
        else:
            rows[token] = [
                token,
                parent,
                1,
                position,
                position,
                chars[token],
                link_chars[token],
                is_text,
                content_hash,
            ]
            rows[token] += [length, chars[parent], page_chars, layout_hash]
    return rows.values()


def page_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode `html` into one row per distinct token: an element's role, or a text block within its role.

    Each row has the token's `parent` role, `count`, and `first` and `last` positions. Role tokens report their own
    `chars` and `link_chars`; text tokens report their `length` alongside `role_chars` and `page_chars`. `content` is
    a hash of the page's text and `layout` is a hash of its set of roles.
    """
    for batch in slice_batches(batches, "html"):
        rows = [
            (i, *row)
            for i, html in enumerate(batch["html"].to_pylist())
            for row in _build_token_rows(ParsedPage(html))
        ]
        row_indices, *columns = (
            pa.array(column, pa.int64()) for column in zip(*rows, strict=True)
        )
        passthrough = batch.drop_columns("html").take(row_indices)
        yield pa.record_batch(
            [*passthrough.columns, *columns],
            names=[*passthrough.column_names, *_TOKEN_COLUMNS],
        )


def _is_container(element: Element) -> bool:
    return element.tag in _CONTAINER_TAGS and bool(
        element.name or element.n_blocks > 1 or element.tag == "article"
    )


def _get_ancestor_path(element: Element | None) -> list[Element]:
    """Return an element and its ancestors, innermost first, excluding the page body."""
    path = []
    while element and element.parent:
        path.append(element)
        element = element.parent
    return path


def _assign_slots(
    page: ParsedPage, template: dict[int, dict]
) -> dict[Element, Element]:
    """Map each element to its slot: the innermost container that repeats in neither the page nor the template."""
    counts = Counter(element.role for element in page.elements)
    slots = {}
    for element in page.elements:
        is_repeated = counts[element.role] > 1 or template.get(element.role, {}).get(
            "repeats"
        )
        slots[element] = (
            element
            if (_is_container(element) and not is_repeated) or not element.parent
            else slots[element.parent]
        )
    return slots


def _find_main_container(
    blocks: list[TextBlock], slots: dict[Element, Element], template: dict[int, dict]
) -> Element:
    """Return the container of the slot with the most weighted text, on this page and across its host."""
    chars = _count_chars_by_role(blocks)[0]
    scores = Counter()
    for role, element in {
        block.element.role: block.element for block in blocks
    }.items():
        role_stats = template.get(role, {"mean_chars": chars[role], "is_record": False})
        weight = (ARTICLE_WEIGHT if element.in_article else 1) * (
            RECORD_WEIGHT if role_stats["is_record"] else 1
        )
        scores[slots[element]] += weight * math.sqrt(
            chars[role] * role_stats["mean_chars"]
        )
    return max(scores, key=scores.get)


def _collect_content_elements(
    page: ParsedPage,
    roots: set[Element],
    container: Element,
    slots: dict[Element, Element],
    template: dict[int, dict],
) -> set[Element]:
    """Return `container`, `roots` and their descendants, skipping record containers in other slots (e.g. comments)."""
    content = set(roots)
    for element in page.elements:
        is_record = template.get(element.role, {}).get("is_record") and element.tag in (
            "article",
            "div",
        )
        if (
            element is container
            or element.parent in content
            and not (is_record and slots[element] is not container)
        ):
            content.add(element)
    return content


def _find_continuation_slots(
    blocks: list[TextBlock], container: Element, headline: Element | None
) -> set[Element]:
    """Return the siblings of `container` that continue an article with no enclosing article or main element.

    Their parent must contain the `headline` or have an article-like name. Every section then qualifies, as does any
    other sibling with enough prose in its direct children. Sections that follow a section containing the headline
    qualify regardless of the parent.
    """
    parent = container.parent
    has_headline = container in _get_ancestor_path(headline)
    parent_is_article = parent and (
        _ARTICLE_NAME_PATTERN.search(parent.name)
        or parent in _get_ancestor_path(headline)
        and not has_headline
    )
    sections = set()
    chars = Counter()
    child_by_descendant = {parent: None, None: None}
    for block in blocks:
        path, element = [], block.element
        while element not in child_by_descendant:
            path.append(element)
            element = element.parent
        child = path[-1] if path and element is parent else child_by_descendant[element]
        child_by_descendant |= dict.fromkeys(path, child)
        if child and child.position > (headline.position if headline else 0):
            if child.tag == "section" and (
                parent_is_article or container.tag == "section"
            ):
                sections.add(child)
            elif (
                parent_is_article
                and block.element.parent is child
                and block.element.tag in _PROSE_TAGS
            ):
                chars[child] += len(block.text)
    role_counts = Counter(child.role for child in chars)
    return sections | {
        child
        for child in chars
        if chars[child] >= MIN_SLOT_CHARS and role_counts[child.role] == 1
    }


def _find_surrounding_prose(
    page: ParsedPage, container: Element, headline: Element | None
) -> set[Element]:
    """Return the lead and standalone paragraphs of an article whose body is mostly in `container`.

    Searches the innermost ancestor that also contains the `headline` or, without a headline, has an article-like
    name. Other containers, lists and named elements are excluded because they may be sidebars or comments.
    """
    ancestors = _get_ancestor_path(container)
    headline_path = set(_get_ancestor_path(headline))
    roots = [
        el
        for el in ancestors
        if (el in headline_path if headline else _ARTICLE_NAME_PATTERN.search(el.name))
    ]
    traversable = headline_path.union(ancestors)
    visited = set(roots[:1])
    leads = set()
    for element in page.elements:
        is_standalone = (
            not element.name
            and not _is_container(element)
            and element.tag in {"div", *_PROSE_TAGS, *_HEADING_TAGS}
        )
        if element.parent in visited and (element in traversable or is_standalone):
            visited.add(element)
        elif (
            element.parent in leads
            or element.parent in visited
            and _LEAD_NAME_PATTERN.search(element.name)
        ):
            leads.add(element)
    intro = leads | {element for element in visited if element.tag in _HEADING_TAGS}
    prose = {element for element in intro if element.position < container.position}
    prose |= {element for element in visited if element.tag in _PROSE_TAGS}
    return {
        element
        for element in prose
        if not headline or element.position > headline.position
    }


def extract_page_text(page: ParsedPage, template: dict[int, dict]) -> str:
    """Return the text of the main slot and the surrounding article, without template text, boilerplate or menus."""
    blocks = [
        block
        for block in page.blocks
        if not block.element.furniture and block.token not in template
    ]
    chars, link_chars = _count_chars_by_role(blocks)
    link_density = {
        role: template.get(role, {}).get("link_share", link_chars[role] / chars[role])
        for role in chars
    }
    blocks = [
        block
        for block in blocks
        if link_density[block.element.role] <= MAX_LINK_DENSITY
        or block.element.tag == "h1"
    ]
    if not blocks:
        return ""
    slots = _assign_slots(page, template)
    container = _find_main_container(blocks, slots, template)
    landmark = next(
        (el for el in _get_ancestor_path(container) if el.tag in ("article", "main")),
        None,
    )
    content = _collect_content_elements(
        page, {landmark or container}, container, slots, template
    )
    headlines = [block.element for block in blocks if block.element.tag == "h1"]
    if not (headline := next((el for el in headlines if el in content), None)):
        headline = next(
            (el for el in reversed(headlines) if el.position < container.position), None
        )
        content |= {headline, *_find_surrounding_prose(page, container, headline)}
    if not landmark and container.parent:
        content |= _collect_content_elements(
            page,
            _find_continuation_slots(blocks, container, headline),
            container,
            slots,
            template,
        )
    return _render_with_headings(
        page,
        {block.position for block in blocks if block.element in content},
        content,
        template,
    )


def _render_with_headings(
    page: ParsedPage,
    positions: set[int],
    content: set[Element],
    template: dict[int, dict],
) -> str:
    """Join the blocks at `positions`, restoring template headings that directly precede them, such as "Ingredients"."""
    texts, is_included = [], False
    for block in reversed(page.blocks):
        element = block.element
        is_label = (
            block.token in template
            and element.tag in _LABEL_TAGS
            and element in content
            and not element.furniture
        )
        if is_included := block.position in positions or is_included and is_label:
            texts.append(block.text)
    return "\n".join(reversed(texts))


def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `html`, `host`, `layout` and `template` (a nullable list of entries) with the page's main `text`."""
    for batch in slice_batches(batches, "html"):
        templates, texts = {}, []
        template_keys = zip(batch["host"].to_pylist(), batch["layout"].to_pylist())
        for html, key, entries in zip(
            batch["html"].to_pylist(), template_keys, batch["template"]
        ):
            if key not in templates:
                templates[key] = {
                    entry["token"]: entry for entry in entries.as_py() or ()
                }
            texts.append(extract_page_text(ParsedPage(html), templates[key]))
        passthrough = batch.drop_columns(["html", "host", "layout", "template"])
        yield passthrough.append_column("text", pa.array(texts, pa.string()))
