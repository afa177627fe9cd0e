"""Resample sources to target weights using Pareto order sampling (Rosén, 1997), in pure Spark SQL.

Each source is assigned a target word count and replicated in full as many times as fits. The remainder is
filled by sampling one extra copy of some documents, with inclusion probability proportional to a priority.
Documents whose probability reaches 1 are always included. The rest are ranked by random odds divided by
inclusion odds and selected in rank order until the sample reaches its target word count.

Selection reduces to one rank cutoff per source, so the document text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.columns import (
    WORD_PATTERN,
    count_matches,
    null_safe_join_key,
    sanitize_text,
)
from riverledger.operators.running import rank_distinct, with_running_aggregate
from riverledger.operators.salting import lookup_join

# Priorities are quantised into tiers on a log2 scale, clamped to +/- PRIORITY_RANGE, to bound the sampling plan's size.
TIERS_PER_DOUBLING = 4
PRIORITY_RANGE = 30


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, with sources in code-point order and null last."""
    sources = docs.select(
        F.struct(F.isnull("source").alias("last"), "source").alias("name")
    )
    weight = F.lit([*map(float, weight_cycle)])[F.col("position") % len(weight_cycle)]
    return rank_distinct(sources, "name", "position").select(
        "name.source", weight.alias("weight")
    )


def _add_source_targets(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` word count, proportional to `weight`, redistributing any excess over `max_copies`.

    There may be one source per host, so only aggregates are collected to the driver. Each iteration caps the sources
    that exceed their limit at the current `words_per_weight`. This is Newton's method and converges in a few passes.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, prev_uncapped = 0.0, None
    while True:
        is_uncapped = words_per_weight * weight < max_copies * size
        remaining_words = volume * F.sum(size) - F.sum(
            F.when(~is_uncapped, max_copies * size).otherwise(0)
        )
        n_uncapped, next_estimate = sources.agg(
            F.count_if(is_uncapped),
            remaining_words / F.sum(F.when(is_uncapped, weight)),
        ).first()
        if n_uncapped in (0, prev_uncapped):
            return sources.withColumn(
                "target",
                F.least(
                    F.coalesce(words_per_weight * weight, F.lit(0.0)), max_copies * size
                ),
            )
        words_per_weight = max(next_estimate, words_per_weight)
        prev_uncapped = n_uncapped


def _add_inclusion_probabilities(tiers: DataFrame) -> DataFrame:
    """Add each tier's `inclusion` probability, proportional to its priority and capped at 1.

    Probabilities are scaled so that the expected number of sampled words equals the source's remainder, `rest`.
    The highest tiers reach the cap first. Each tier gives a candidate scale factor, `level`, by assuming that all
    higher tiers are capped. A wrong assumption underestimates the factor, so the maximum is the correct one.
    """
    source_window = Window.partitionBy("key")
    cumulative_window = source_window.orderBy("tier")
    words = F.col("words")
    priority = F.pow(2.0, F.col("tier") / TIERS_PER_DOUBLING)
    higher_tier_words = F.sum(words).over(source_window) - F.sum(words).over(
        cumulative_window
    )
    scale_factor = F.try_divide(
        F.col("rest") - higher_tier_words,
        F.sum(priority * words).over(cumulative_window),
    )
    inclusion = F.least(
        F.coalesce(priority * F.max("level").over(source_window), F.lit(0.0)),
        F.lit(1.0),
    )
    return tiers.withColumn("level", scale_factor).withColumn(
        "inclusion", F.when(words > 0, inclusion).otherwise(0.0)
    )


def _plan_tiers(
    doc_sizes: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Build the sampling plan per source and tier: `target`, `whole` copies, `draw_words` and `inclusion` probability."""
    tiers = doc_sizes.groupBy("key", "tier").agg(F.sum("size").alias("words"))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.groupBy(null_safe_join_key("source").alias("key")).agg(
                F.max("weight").alias("weight")
            ),
            "key",
            "left",
        )
    )
    targets = (
        _add_source_targets(sources, volume, max_copies)
        .withColumn(
            "whole", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("target - whole * source_size"))
    )
    guaranteed_words = F.sum(F.expr("if(inclusion >= 1, words, 0)")).over(
        Window.partitionBy("key")
    )
    return (
        _add_inclusion_probabilities(tiers.join(targets, "key"))
        .withColumn("draw_words", F.col("rest") - guaranteed_words)
        .select(
            "key", "tier", "source_size", "target", "whole", "inclusion", "draw_words"
        )
    )


def _add_pareto_ranks(docs: DataFrame, tier_plan: LookupTable) -> DataFrame:
    """Join the tier plan and add `rank`, the log of the Pareto ranking variable, or null if `inclusion` is 0 or 1."""
    uniform = (F.shiftrightunsigned("draw", 12) + 0.5) / 2.0**52
    inclusion = F.col("inclusion")
    rank = F.log(uniform) - F.log1p(-uniform) - F.log(inclusion) + F.log1p(-inclusion)
    return lookup_join(docs, tier_plan, ["key", "tier"], "left", "draw").withColumn(
        "rank", rank
    )


def _compute_rank_cutoffs(ranked_docs: DataFrame) -> DataFrame:
    """Compute the maximum selected rank per source. A document is selected if it brings the source closer to its target.

    The rank density is at most 1/4, so bucket size is bounded by roughly the square root of the source's word count.
    """
    bucket = F.floor(F.col("rank") * F.sqrt("source_size") / 256)
    candidates = ranked_docs.filter("rank IS NOT NULL").select(
        "key", "rank", "size", "source_size", "draw_words"
    )
    return (
        with_running_aggregate(
            candidates,
            "before",
            F.sum,
            F.col("size"),
            keys=["key"],
            bucket=bucket,
            order=["rank"],
        )
        .filter("coalesce(before, 0) + size / 2 < draw_words")
        .groupBy("key")
        .agg(F.max("rank").alias("cutoff"))
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each row of `docs` to include in the mix, with the row in the `document` struct.

    A budget of `volume` times the total word count is split across sources by their `weight` in `weights`. Each
    source is capped at `max_copies` times its own word count, and the excess is redistributed. The output also has
    the document's `size` in words, its source's `source_size` and `target`, and the `inclusion` probability of one
    extra copy. Each source ends up within half a document of its target, unless the input has duplicate rows.

    `priority` is an expression over `docs`, such as a quality score. It defaults to the square root of the size,
    which reduces sampling randomness for the documents that affect the total most.

    Null is treated as a regular source. Sources without a positive weight get no copies, nor do texts that are null
    or have no words. Null, NaN and non-positive priorities are treated as the lowest. Sampling uses a hash of `seed`,
    id and text, so it is deterministic and duplicate rows are selected or dropped together. Empty input gives empty
    output. Texts are never truncated. Other columns pass through, regardless of their names.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1."
        )
    priority_cols = (
        [] if priority is None else [priority.cast("double").alias("priority")]
    )
    log_priority = F.nanvl(
        F.log2("priority" if priority_cols else F.sqrt("size")), F.lit(None)
    )
    clamped_log_priority = F.least(
        F.greatest(log_priority, F.lit(-PRIORITY_RANGE)), F.lit(PRIORITY_RANGE)
    )
    tiered_docs = docs.select(
        F.struct("*").alias("document"),
        null_safe_join_key("source").alias("key"),
        count_matches(sanitize_text(), WORD_PATTERN).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        *priority_cols,
    ).withColumn("tier", F.round(clamped_log_priority * TIERS_PER_DOUBLING).cast("int"))

    doc_sizes = materialize(tiered_docs.select("key", "tier", "size", "draw"))
    tier_plan = LookupTable(_plan_tiers(doc_sizes, weights, volume, max_copies))
    cutoffs = LookupTable(
        _compute_rank_cutoffs(_add_pareto_ranks(doc_sizes, tier_plan))
    )
    return lookup_join(
        _add_pareto_ranks(tiered_docs, tier_plan), cutoffs, "key", "left", "draw"
    ).selectExpr(
        "document",
        "size",
        "source_size",
        "target",
        "inclusion",
        "if(size = 0, 0, whole + if(inclusion >= 1 OR rank <= cutoff, 1, 0)) AS copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_copies: int = 2,
    **options
) -> DataFrame:
    """Resample `docs`, emitting each row with all its columns once per copy assigned by `allocate_copies`."""
    allocations = allocate_copies(docs, weights, volume, max_copies, **options)
    return allocations.selectExpr("inline(array_repeat(document, int(copies)))")
