"""Main text extraction from web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

A *token* is an HTML element, identified by its path (its *role*), or a text block at that path. Its
*occurrence vector* holds its count on each page of the host. Tokens generated by the same template fragment
have the same vector and form an *equivalence class*. The template consists of the classes that are frequent,
consistently ordered and properly nested. All other text fills the template's slots, and the article is the
slot with the most text plus the other slots in its enclosing element.

Occurrence vectors are represented by a sum of hashes and never materialized, so an ordinary aggregation suffices.
Pages with the same elements share a *layout* and are joined only to the classes of those elements. This keeps
the data joined to each page small, regardless of how many sections its host has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import extract_host, sanitize_text
from riverledger.llm.kernels import slots
from riverledger.operators.salting import lookup_join, salted_join

# A class is ordered if its tokens appear in the same order on at least this fraction of its pages.
MIN_AGREEMENT = 0.8

# Default thresholds for a frequent token: this fraction of its host's pages, or this number of pages.
MIN_SUPPORT = 0.1
MIN_PAGES = 4

_TOKEN_SCHEMA = (
    "host string, page long, token long, parent long, count long, first long, last long, chars long, "
    "link_chars long, is_text long, content long, length long, role_chars long, page_chars long, layout long"
)
_CLASS_KEYS = ["host", "class_id"]
_LAYOUT_KEYS = ["host", "layout"]


def _add_page_keys(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    page_key = F.xxhash64("page_id", "html").alias("page")
    return pages.select(
        *passthrough_cols,
        extract_host("url").alias("host"),
        page_key,
        sanitize_text("html"),
    )


@in_small_batches
def _tokenize_pages(pages: DataFrame) -> DataFrame:
    return materialize(
        _add_page_keys(pages).mapInArrow(slots.page_tokens, _TOKEN_SCHEMA)
    )


def _find_frequent_tokens(
    tokens: DataFrame, min_support: float, min_pages: int
) -> DataFrame:
    """Return the tokens that meet the per-host support threshold. `class_id` is a hash of the occurrence vector."""
    host_page_counts = LookupTable(
        tokens.filter("parent = 0")
        .groupBy("host")
        .agg(F.count("*").alias("host_pages"))
    )
    token_stats = (
        tokens.groupBy("host", "token", "parent", F.expr("is_text = 1 AS is_text"))
        .agg(
            F.count("*").alias("pages"),
            F.expr("sum(CAST(xxhash64(page, count) >> 8 AS decimal(18))) AS vector"),
            F.expr("max(count) > 1 AS repeats"),
            F.expr("min(content) < max(content) AS on_different_pages"),
            F.expr("coalesce(avg(nullif(chars, 0)), 0) AS mean_chars"),
            F.expr(
                "coalesce(try_divide(sum(link_chars), sum(chars)), 0) AS link_share"
            ),
            F.expr("try_divide(sum(count * length), sum(role_chars)) AS role_share"),
            F.expr("try_divide(sum(count * length), sum(page_chars)) AS page_share"),
        )
        .filter(f"NOT is_text OR pages >= {min_pages} AND on_different_pages")
    )
    return (
        lookup_join(token_stats, host_page_counts, "host", spread="token")
        .filter(
            F.col("pages")
            >= F.least(F.lit(min_pages), min_support * F.col("host_pages"))
        )
        .withColumn("class_id", F.xxhash64("pages", "vector"))
        .drop("vector", "on_different_pages", "host_pages")
    )


def _drop_republished_text(frequent_tokens: DataFrame, min_support: float) -> DataFrame:
    """Drop article text republished on several pages, which would form a template class if it had its own element.

    Such text is rare for its role, but where it appears it makes up most of the role's text or of the whole page.
    """
    role_page_counts = frequent_tokens.filter("NOT is_text").selectExpr(
        "host", "token AS parent", "pages AS role_pages"
    )
    rare_text_stats = (
        salted_join(
            frequent_tokens.filter("is_text"),
            role_page_counts,
            ["host", "parent"],
            spread="token",
        )
        .filter(F.col("pages") < min_support * F.col("role_pages"))
        .groupBy(*_CLASS_KEYS, "parent")
        .agg(
            F.expr("sum(role_share) > 0.5 AS fills_role"),
            F.sum("page_share").alias("page_share"),
        )
        .groupBy(*_CLASS_KEYS)
        .agg(
            F.expr("collect_set(if(fills_role, parent, null)) AS filled_roles"),
            F.expr("sum(page_share) > 0.5 AS fills_page"),
        )
    )
    return (
        frequent_tokens.join(rare_text_stats, _CLASS_KEYS, "left")
        .filter(
            "(is_text AND (fills_page OR array_contains(filled_roles, parent))) IS NOT TRUE"
        )
        .drop("filled_roles", "fills_page", "role_share", "page_share")
    )


def _find_ordered_classes(tokens: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return the consistently ordered classes that contain an element, with the role of their enclosing element.

    In a repeating class, every token's first occurrence must precede every token's last occurrence.
    Requiring an element excludes text that merely recurs, such as a passage shared by a few articles.
    """
    class_lookup = LookupTable(frequent_tokens.select("host", "token", "class_id"))
    return (
        lookup_join(tokens, class_lookup, ["host", "token"], spread="page")
        .groupBy(*_CLASS_KEYS, "page")
        .agg(
            F.expr(
                "xxhash64(sort_array(collect_set(struct(first, token))).token) AS sequence"
            ),
            F.expr("max(count) = 1 OR max(first) < min(last) AS in_step"),
            F.expr("min_by(parent, first) AS enclosing"),
            F.expr("size(collect_set(if(is_text = 0, token, null))) AS elements"),
        )
        .groupBy(*_CLASS_KEYS, "sequence", "enclosing", "elements")
        .agg(F.count("*").alias("pages"), F.count_if("in_step").alias("agreeing"))
        .groupBy(*_CLASS_KEYS, "elements")
        .agg(
            F.expr("max(agreeing) / sum(pages) AS agreement"),
            F.expr("max(struct(agreeing, enclosing)).enclosing AS enclosing"),
        )
        .filter(f"elements > 0 AND agreement >= {MIN_AGREEMENT}")
    )


def _build_templates(
    tokens: DataFrame, min_support: float, min_pages: int
) -> DataFrame:
    candidates = materialize(_find_frequent_tokens(tokens, min_support, min_pages))
    frequent_tokens = materialize(_drop_republished_text(candidates, min_support))
    parent_classes = frequent_tokens.selectExpr(
        "host", "token AS enclosing", "class_id AS parent_class_id"
    )
    return (
        _find_ordered_classes(tokens, frequent_tokens)
        .join(parent_classes, ["host", "enclosing"], "left")
        .filter("enclosing = 0 OR parent_class_id != class_id")
        .join(frequent_tokens, _CLASS_KEYS)
        .withColumn("is_record", F.expr("repeats AND elements > 1"))
        .select(
            *_CLASS_KEYS,
            "parent_class_id",
            "token",
            "is_text",
            "repeats",
            "is_record",
            "pages",
            "mean_chars",
            "link_share",
        )
    )


def infer_templates(
    pages: DataFrame, min_support: float = MIN_SUPPORT, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Infer each host's template, returning one row per `token` with its `class_id` and enclosing `parent_class_id`.

    An element must appear on `min_pages` pages or on a `min_support` fraction of its host's pages, so small sections
    of a large host also get classes. Text must appear on `min_pages` pages that are not all duplicates. Text that
    appears on less than `min_support` of the pages with its role, and dominates those pages or that role, is treated
    as a republished article. `is_record` marks repeating classes with several elements, such as a comment and its author.
    """
    return _build_templates(_tokenize_pages(pages), min_support, min_pages)


def _group_templates_by_layout(tokens: DataFrame, templates: DataFrame) -> DataFrame:
    """Collect, per `host` and `layout`, the `template` entries of the classes that the layout's elements belong to."""
    layout_elements = (
        tokens.filter("is_text = 0").select(*_LAYOUT_KEYS, "token").distinct()
    )
    class_lookup = LookupTable(
        templates.filter("NOT is_text").select(*_CLASS_KEYS, "token")
    )
    classes = (
        lookup_join(layout_elements, class_lookup, ["host", "token"], spread="layout")
        .select(*_LAYOUT_KEYS, "class_id")
        .distinct()
    )
    entry = F.struct("token", "repeats", "is_record", "mean_chars", "link_share").alias(
        "entry"
    )
    entries = lookup_join(
        classes,
        LookupTable(templates.select(*_CLASS_KEYS, entry)),
        _CLASS_KEYS,
        spread="layout",
    )
    return entries.groupBy(*_LAYOUT_KEYS).agg(F.collect_list("entry").alias("template"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from the full `html` of each row in `pages`.

    `templates` is the output of `infer_templates` and is inferred from `pages` by default. If a host has no template
    or a page deviates from it, extraction falls back to the page's own structure. Content marked up as navigation,
    ads, forms, comments and the like is also removed. Character references are decoded, whitespace within a block
    is collapsed to a single space, and blocks are joined with newlines.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. Pages without a URL
    are treated as one host. Each input row produces one output row. Duplicating a page never makes its text part of
    a template, and ties between slots go to the first one. Empty input produces empty output. Other columns are
    ignored, regardless of their names.
    """
    tokens = _tokenize_pages(pages)
    templates = materialize(
        _build_templates(tokens, MIN_SUPPORT, MIN_PAGES)
        if templates is None
        else templates
    )
    layout_lookup = LookupTable(
        tokens.filter("parent = 0").groupBy("page").agg(F.min("layout").alias("layout"))
    )
    template_lookup = LookupTable(
        _group_templates_by_layout(tokens, templates), packed="template"
    )
    pages_with_layout = lookup_join(
        _add_page_keys(pages, "page_id", "url"), layout_lookup, "page", "left", "url"
    )
    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return (
        lookup_join(pages_with_layout, template_lookup, _LAYOUT_KEYS, "left", "page")
        .drop("page")
        .mapInArrow(slots.extract, schema)
    )
