"""Detect benchmark items in documents, including copies with changed numbers, names or units.

Items and documents are normalized to templates, in which those words are typed placeholders (slots). Template
windows are hashed and joined. Matching windows with the same position shift form a passage, which aligns the
item's slots with the document's. A copy substitutes values consistently: names and units map one-to-one.
A window that is mostly slots is extended with context until it has four literal words, and that must match too.

A formula or a title-case copy is nearly all placeholders, so its template is not usable for matching. Each text
therefore has a second variant that keeps the original slot values, and both variants go through the same join.

A bounded-size bitmap filter discards nearly all document windows before the join, with no false negatives.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import sanitize_text
from riverledger.llm.documents import text_hash, exclude_documents
from riverledger.llm.kernels import canonical
from riverledger.operators.salting import lookup_join

# Bitmap bits per token of a benchmark window. The total is capped at 2 ** MAX_BITMAP_POWER bits (32 MB).
BITS_PER_TOKEN = 128
MAX_BITMAP_POWER = 28

_WINDOW_SCHEMA = (
    "filled boolean, n_tokens long, position long, window long, slots array<long>"
)
_DOC_KEYS = ["doc_id", "text_hash"]
_ITEM_VARIANT_COLUMNS = ["item_id", "form", "filled", "item_n_tokens", "is_generic"]


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build windows for each item's original and lowercased text, since single-case copies have no detectable names."""
    return (
        benchmark.select(F.col("item_id").cast("long"), sanitize_text())
        .mapInArrow(canonical.with_families, "item_id long, text string, family long")
        .selectExpr("item_id", "family", "explode(array(text, lower(text))) AS text")
        .distinct()
        .select("item_id", "family", F.xxhash64("text").alias("form"), "text")
        .mapInArrow(
            partial(canonical.item_windows, width=window),
            f"item_id long, family long, form long, {_WINDOW_SCHEMA}",
        )
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("n_tokens", "position", "slots")}
        )
    )


def _build_window_index(
    benchmark: DataFrame, window: int, max_sharing: int
) -> DataFrame:
    """Return each item's distinctive windows, with the number of tokens they cover as `item_n_tokens`.

    Windows shared by more than `max_sharing` templates, such as a common instruction, do not identify an item and
    are dropped. An item that has only common windows keeps them all and is flagged `is_generic`.
    """
    windows = materialize(_build_item_windows(benchmark, window))
    window_flags = windows.groupBy("window", "filled").agg(
        (F.count_distinct("family") > max_sharing).alias("is_common")
    )
    if not (common_windows := LookupTable(window_flags.filter("is_common"))).size:
        return windows.withColumn("is_generic", F.lit(False))
    over_item = "OVER (PARTITION BY item_id, form, filled)"
    covered_positions = "if(is_common, null, sequence(item_position, item_position + size(item_slots) - 1))"
    return (
        lookup_join(windows, common_windows, ["window", "filled"], "left", "form")
        .selectExpr(
            "*",
            f"size(array_distinct(flatten(collect_set({covered_positions}) {over_item}))) AS own_tokens",
            f"bool_or(is_common) {over_item} AS has_common",
        )
        .withColumn("is_generic", F.col("own_tokens") == 0)
        .filter("is_generic OR is_common IS NULL")
        .withColumn(
            "item_n_tokens",
            F.expr("if(has_common AND NOT is_generic, own_tokens, item_n_tokens)"),
        )
        .select(*windows.columns, "is_generic")
    )


@in_small_batches
def unmatchable_items(benchmark: DataFrame, window: int = 8) -> DataFrame:
    """Return the `item_id` of each item that has too few tokens to be matched."""
    item_ids = benchmark.select(F.col("item_id").cast("long"))
    return item_ids.subtract(_build_item_windows(benchmark, window).select("item_id"))


def _build_bitmap_filter(index: LookupTable) -> np.ndarray:
    """Build a bitmap indexed by hash prefix, with a bit set for the prefix of each benchmark window."""
    prefix_bits = min(
        (max(index.size, 1) * BITS_PER_TOKEN - 1).bit_length(), MAX_BITMAP_POWER
    )
    nonzero_words = (
        index.rows.select(F.shiftrightunsigned("window", 64 - prefix_bits).alias("bit"))
        .groupBy(F.expr("int(bit div 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(2**prefix_bits // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _aggregate_passage_matches(matches: DataFrame) -> DataFrame:
    """Aggregate by document, item and shift into matched `tokens`, whether a slot `changed`, and `consistency`.

    A name or unit that maps to several values on the other side counts one conflict per extra value. Numbers and
    pronouns are unconstrained, since two of them can easily be equal by chance.
    Each group contains an item window at most once, even if the document row is duplicated.
    """
    constrained_types = (canonical.NAME, canonical.UNIT)
    aligned_tokens = "transform(slots, (value, at) -> struct(item_position + at AS token, item_slots[at] AS was, value))"
    return (
        matches.groupBy(
            *_DOC_KEYS,
            *_ITEM_VARIANT_COLUMNS,
            F.expr("position - item_position AS shift"),
        )
        .agg(F.expr(f"flatten(collect_set({aligned_tokens})) AS aligned"))
        .withColumn("tokens", F.expr("array_distinct(aligned.token)"))
        .withColumn(
            "slots",
            F.expr(
                f"filter(aligned, token -> token.was & {canonical.TYPE_MASK} IN {constrained_types})"
            ),
        )
        .selectExpr(
            "*",
            "exists(aligned, token -> token.was != token.value) AS changed",
            """2 * size(array_distinct(transform(slots, slot -> xxhash64(slot.was, slot.value))))
                 - size(array_distinct(slots.was)) - size(array_distinct(slots.value)) AS conflicts""",
        )
        .withColumn(
            "consistency",
            F.expr("1 - conflicts / greatest(size(array_distinct(slots.token)), 1)"),
        )
    )


@in_small_batches
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.7,
    min_consistency: float = 0.75,
    max_sharing: int = 5,
) -> DataFrame:
    """Return one row per document and leaked `item_id`, with `matched_tokens`, `coverage` and `reparameterised`.

    An item has leaked if windows of `window` tokens match at least `min_tokens` of its tokens, or a `min_coverage`
    fraction of them. Only passages where at least `min_consistency` of the names and units are conflict-free count.
    Wording shared by more than `max_sharing` distinct templates is ignored, so a common instruction line does not
    flag a document. An item consisting entirely of such wording must reach `min_coverage`.
    Case, spacing and punctuation are ignored. An item shorter than a window must match in full.
    An item with fewer than four literal words matches only with its original slot values. Items with fewer
    than four tokens or a null text never match; `unmatchable_items` lists these.
    """
    if window < canonical.MIN_LITERALS:
        raise ValueError(f"A window needs at least {canonical.MIN_LITERALS} tokens.")
    index = LookupTable(
        _build_window_index(benchmark, window, max_sharing), packed="item_slots"
    )
    find_candidates = partial(
        canonical.suspect_windows,
        widths=index.rows.agg(F.collect_set(F.size("item_slots"))).first()[0],
        bitmap=docs.sparkSession.sparkContext.broadcast(_build_bitmap_filter(index)),
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_hash(), sanitize_text())
    candidates = materialize(
        texts.mapInArrow(
            find_candidates, f"doc_id long, text_hash long, {_WINDOW_SCHEMA}"
        )
    )
    return (
        _aggregate_passage_matches(
            lookup_join(candidates, index, ["window", "filled"], spread="doc_id")
        )
        .filter(F.col("consistency") >= min_consistency)
        .groupBy(*_DOC_KEYS, *_ITEM_VARIANT_COLUMNS)
        .agg(
            F.expr(
                "size(array_distinct(flatten(collect_set(tokens)))) AS matched_tokens"
            ),
            F.expr("NOT bool_or(changed) AS verbatim"),
        )
        .withColumn("coverage", F.expr("matched_tokens / item_n_tokens"))
        .filter(
            (F.col("matched_tokens") >= min_tokens) & ~F.col("is_generic")
            | (F.col("coverage") >= min_coverage)
        )
        .groupBy(*_DOC_KEYS, "item_id")
        .agg(F.expr("max(struct(coverage, verbatim, matched_tokens)) AS best"))
        .selectExpr(
            *_DOC_KEYS,
            "item_id",
            "best.matched_tokens",
            "best.coverage",
            "NOT best.verbatim AS reparameterised",
        )
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return a `contaminated` flag per row of `docs`, with the leaked item count and the highest-coverage item.

    `options` are passed to `find_leaks`. Texts of any length are searched in full, and null or empty texts
    are clean. Each input row produces one output row based on its own text, even if its id is null or duplicated.
    Duplicate items count once, and coverage ties go to the lowest item id. With an empty benchmark every row
    is clean. Empty input produces empty output. Other columns are ignored, regardless of their names.
    """
    row_key = F.struct(*_DOC_KEYS).alias("row")
    leak_summary = (
        find_leaks(docs, benchmark, **options)
        .groupBy(row_key)
        .agg(
            F.count("*").alias("n_items"),
            F.expr(
                "min_by(struct(item_id, coverage, reparameterised), struct(-coverage, item_id)) AS best"
            ),
        )
    )
    doc_keys = docs.select(F.col("doc_id").cast("long"), text_hash()).select(row_key)
    return doc_keys.join(leak_summary, "row", "left").selectExpr(
        "row.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "best.reparameterised IS TRUE AS reparameterised",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a leak, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, **options))
