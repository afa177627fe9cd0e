"""Tests for template inference and main text extraction. All pages, hosts and reader comments here are synthetic."""

import html
import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riverledger.llm import queries
from riverledger.llm.kernels.markup import ParsedPage
from riverledger.llm.kernels.slots import extract_page_text
from riverledger.llm.page_templates import infer_templates, extract_main_text
from tests import archives
from tests.llm.corpora import (
    generate_text,
    collect_sorted_rows,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = "By reading on you agree that this site remembers you, as it explains at much greater length elsewhere."

LAYOUTS = {
    "tags": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{body}
        <aside>{blurb}</aside></article><section id=comments>{comments}</section></main><footer>{notice}</footer>""",
    "names": """<div class="top-menu">{menu}</div><div class="cookieBanner">{notice}</div><div class="wrap has-sidebar">
        <div class="post post-{serial}"><h1>{title}</h1>{body}<div class=ad>{blurb}</div></div>
        <div class=sidebar><p>{blurb}</div></div><div class=comments>{comments}</div><form>{notice}<input></form>""",
    "codes": """<div class=c1>{menu}</div><div class=c2><h1>{title}</h1><div class=c3>{body}<p>{notice}</p></div>
        <div class=c4>{comments}</div></div><div class=c5><p>{blurb}</p><p>{notice}</p></div>""",
    "bare": """<div>{menu}</div><div><p>{blurb}<p>{notice}</div><div><h1>{title}</h1>{body}<div>{notice}</div></div>
        <div>{comments}</div>""",
    "nested": """<div class="sidebar-layout">{menu}<article class="tag-social"><h1>{title}</h1><div>{body}</div>
        <section>{comments}</section></article></div>""",
    "table": """<form><table><tr><td colspan=3>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{blurb}<br>{notice}
        </table></form>""",
}


def generate_page(rng, layout):
    """Return the HTML of a random page in the given layout and its expected main text."""
    title, *paragraphs = (
        " ".join(generate_text(rng, n).split())
        for n in [6, *rng.choices(range(1, 90), k=rng.randint(2, 7))]
    )
    comment_template = "<div class=r><div class=w>{}</div><p>{}</p></div>"
    body_html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>\n" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href='/{n}'>{generate_text(rng, 2)}</a>"
            for n in range(rng.randint(3, 9))
        )
        + "</ul>",
        comments="".join(
            comment_template.format(generate_text(rng, 1), generate_text(rng, 30))
            for _ in range(rng.randint(0, 6))
        ),
        blurb=generate_text(rng, 20),
        notice=COOKIE_NOTICE,
        serial=rng.randint(1000, 9999),
    )
    return f"<!doctype html><title>{title}</title><body>{body_html}", "\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def site():
    rng = random.Random(1)
    return [
        (f"https://{layout}.example/{n}", *generate_page(rng, layout))
        for layout in LAYOUTS
        for n in range(25)
    ]


@pytest.fixture
def pages(table):
    return lambda rows: add_conflicting_columns(
        table(
            PAGES_SCHEMA, [(n, url, source) for n, (url, source, *_) in enumerate(rows)]
        )
    )


def test_extracts_main_text_from_every_layout(pages, site, either_join):
    assert collect_sorted_rows(
        extract_main_text(pages(site)), "page_id", "text"
    ) == list(enumerate(text for *_, text in site))


def test_host_template_removes_unmarked_boilerplate_from_unseen_pages(pages, site):
    source, text = generate_page(random.Random(2), "codes")
    templates_df = infer_templates(pages(site))
    unseen_df = pages(
        [("http://CODES.example:80/new", source), ("http://other.example/", source)]
    )
    assert collect_sorted_rows(
        extract_main_text(unseen_df, templates_df), "page_id", "text"
    ) == [(0, text), (1, f"{text}\n{COOKIE_NOTICE}")]


def test_small_sections_of_large_host_get_separate_equivalence_classes(pages):
    rng = random.Random(5)
    generated = [
        generate_page(rng, layout)
        for layout, size in [("tags", 400), ("codes", 25), ("bare", 6)]
        for _ in range(size)
    ]
    # Near-duplicates of one article share an element that no other page has, but must not count as a site section.
    source, text = generate_page(rng, "tags")
    ending = "<blockquote>Quoted</blockquote><p>Edition {}</p><aside>"
    generated += [
        (source.replace("<aside>", ending.format(n)), f"{text}\nQuoted\nEdition {n}")
        for n in range(5)
    ]

    extracted_df = extract_main_text(
        pages([("https://large.example/", source) for source, _ in generated])
    )

    correct_rows = set(collect_sorted_rows(extracted_df, "page_id", "text")) & set(
        enumerate(text for _, text in generated)
    )
    assert len(correct_rows) == len(generated)


def test_equivalence_classes_are_nested(pages, site):
    grouped = (
        infer_templates(pages(site))
        .filter("host = 'codes.example'")
        .groupBy("class_id", "parent_class_id")
    )
    class_rows = grouped.agg({"is_record": "max", "token": "count"}).collect()
    (root,) = (row for row in class_rows if row.parent_class_id is None)
    (comment,) = (row for row in class_rows if row["max(is_record)"])
    assert (comment.parent_class_id, comment["count(token)"]) == (root.class_id, 3)


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=c1><h1>Title</h1><p>Lead</p><section class=c2>{body}</section><p>End</p></div>",
        "<div class=c1><h1>Title</h1><div class=lead>Lead</div><div class=c2>{body}<p>End</div></div>",
        "<main><div class=c1><h1>Title</h1><p>Lead</div><div class=c2>{body}<p>End</div></main>",
        "<div class=post><h2>Title</h2><p>Lead<div class=c2>{body}</div><p>End</div>",
        "<div class=c1><h1>Title</h1><div><p>Lead</div><div>{body}</div><div><p>End</div></div>",
    ],
    ids=range(5),
)
def test_extracts_full_article_when_most_text_is_in_nested_container(layout):
    body = [" ".join(generate_text(random.Random(n), 40).split()) for n in range(3)]
    article = layout.format(body="".join(f"<p>{paragraph}</p>" for paragraph in body))
    source = f"<p>Welcome<div class=c0><div class=c8><p>Elsewhere</div>{article}<p>Small print</div><p>Goodbye"
    assert extract_page_text(ParsedPage(source), {}) == "\n".join(
        ["Title", "Lead", *body, "End"]
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{}</h1><section id=a><p>{}</section><section id=related-work><p>{}</section><section><p>{}</main>",
        "<div class=c1><h1>{}</h1><section id=a><p>{}</section><section id=b><p>{}</section><section><p>{}</div>",
        "<div class=c1><section id=a><h1>{}</h1><p>{}</section><section id=b><p>{}<p>{}</section></div>",
        "<div class=c1><h1>{}</h1><div class=c2><p>{}</div><div class=c3><p>{}<p>{}</div></div>",
        "<main><div><h1>{}</h1><p>{}</div><div class=social-history><p>{}<p>{}</div><p class=share-box>Share</main>",
    ],
    ids=range(5),
)
def test_extracts_full_article_split_across_containers(layout):
    rng = random.Random(6)
    for _ in range(10):
        parts = [
            " ".join(generate_text(rng, n_words).split())
            for n_words in (5, *rng.choices(range(15, 90), k=3))
        ]
        source = f"<div class=c8><p>{generate_text(rng, 8)}</div>{layout.format(*parts)}<div class=c9><p>{generate_text(rng, 9)}"
        assert extract_page_text(ParsedPage(source), {}) == "\n".join(parts)


def test_keeps_recurring_headings_that_precede_content_slots(pages):
    rng, rows = random.Random(7), []
    recipe_template = "<article><h1>{}</h1><h2>{}</h2><ul><li>{}</ul><h2>{}</h2><p>{}</p><h3>Enjoyed it?</h3></article>"
    for _ in range(30):
        parts = [
            generate_text(rng, 4),
            "Ingredients",
            generate_text(rng, 3),
            "Method",
            generate_text(rng, 12),
        ]
        rows.append(
            ("https://food.example/", recipe_template.format(*parts), "\n".join(parts))
        )
    assert collect_sorted_rows(
        extract_main_text(pages(rows)), "page_id", "text"
    ) == list(enumerate(text for *_, text in rows))


def test_equivalence_classes_group_tokens_by_occurrence_vector(pages, site):
    host_rows = [row for row in site if "codes" in row[0]]
    parsed_pages = [ParsedPage(source) for _, source, _ in host_rows]
    token_counts = [
        Counter([*(e.role for e in page.elements), *(b.token for b in page.blocks)])
        for page in parsed_pages
    ]
    by_vector = defaultdict(set)
    by_class = defaultdict(set)
    for token in set().union(*token_counts):
        if sum(token in page_counts for page_counts in token_counts) >= 4:
            by_vector[tuple(page_counts[token] for page_counts in token_counts)].add(
                token
            )
    for class_id, token in collect_sorted_rows(
        infer_templates(pages(host_rows)), "class_id", "token"
    ):
        by_class[class_id].add(token)
    assert sorted(map(sorted, by_class.values())) == sorted(
        map(sorted, by_vector.values())
    )


def test_excludes_unrelated_containers_after_headline():
    body = " ".join(generate_text(random.Random(4), 80).split())
    comments = (
        "<h3>2 so far</h3>"
        + "<div class=r><p>Well said</div>" * 2
        + "<ol><li><p>Quite</ol>"
    )
    source = f"<div><p>Hello<h1>Title</h1><div class=c1><p>Beside</div><div class=c2>{body}</div><p class=c3>Buy</p>"
    assert extract_page_text(ParsedPage(source + comments), {}) == f"Title\n{body}"


def test_keeps_duplicate_articles_and_shared_passages(pages):
    rng = random.Random(3)
    bodies = [
        "\n".join(
            [
                generate_text(rng, 9),
                "Shared one\nShared two" if n % 2 else generate_text(rng, 5),
            ]
        )
        for n in range(12)
    ]
    rows = [
        ("http://a.example/", "<article><p>" + body.replace("\n", "<p>"), body)
        for body in bodies
    ]
    rows += [
        (
            "http://b.example/",
            f"<div class=ad>{n}</div><h1>Same</h1><p>story",
            "Same\nstory",
        )
        for n in range(6)
    ]
    assert collect_sorted_rows(
        extract_main_text(pages(rows)), "page_id", "text"
    ) == list(enumerate(text for *_, text in rows))


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp;amp; b&#x20AC; &lt;p&gt;\n\t c<b>d</b> <i>e</i></p>",
            "a &amp; b€ <p> cd e",
        ),
        (
            "<p><b>one<br><p>two</i></span><ul><li>three<li>four</ul>five",
            "one\ntwo\nthree\nfour\nfive",
        ),
        (
            "<script>a = '</p><p>x'</script><style>p{}</style><!-- <p>no --><P TITLE='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<p>see <a href=x>this</a> and more of that<button>Share</button><span hidden>no</span>",
            "see this and more of that",
        ),
        ("<nav><a>menu</a></nav><article></article><footer>small print</footer>", ""),
        (
            'It has <span class="market-share">42%</span><a class="share-link">Share</a> of all',
            "It has 42% of all",
        ),
        (
            '<pre>x <span class="hljs-comment"># one</span> <span class=comment># two</span>',
            "x # one # two",
        ),
        ("text<script>never closed", "text"),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000, "deep"),
    ],
    ids=range(9),
)
def test_parses_markup_leniently(source, text):
    assert extract_page_text(ParsedPage(source), {}) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <nav> <br> < > ' = a &amp <!-- </".split()
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_text(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text(ParsedPage("".join(fragments)), {}).split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(table):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "::", "plain"),
        (3, "::", "plain"),
        (None, None, long_text.replace("\n", "<p>")),
    ]
    extracted_df = extract_main_text(add_conflicting_columns(table(PAGES_SCHEMA, rows)))
    assert collect_sorted_rows(extracted_df, "page_id", "text") == [
        (None, long_text),
        (1, ""),
        (2, ""),
        (3, "plain"),
        (3, "plain"),
    ]
    assert extract_main_text(table(PAGES_SCHEMA, [])).isEmpty()


def test_page_texts_match_reference_on_sample_data(spark, sample_dir):
    def extract_article_text(source):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected_texts = {
        page_id: extract_article_text(source)
        for page_id, _, source in archives.read(sample_dir, "pages")["pages"]
    }
    actual = collect_sorted_rows(
        queries.page_texts(spark, sample_dir), "page_id", "text", "n_chars"
    )
    assert actual == sorted(
        (page_id, text, len(text)) for page_id, text in expected_texts.items()
    )
