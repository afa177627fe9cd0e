"""Rule-based quality filters with cutoffs certified on labelled documents, implemented entirely in Spark SQL.

A rule rejects documents in which a ratio, such as symbols per word, exceeds a cutoff. If `k` of `n`
documents labelled good exceed it, the exact binomial (Clopper-Pearson) bound limits the false rejection
rate over all good documents. The risk is split evenly across rules, and the error probability across all
rules and strata (Bonferroni). A rule's cutoffs are nested, so selecting among its certified cutoffs needs
no further correction (Angelopoulos et al., "Learn then Test", 2021).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, materialize
from riverledger.llm.columns import (
    WORD_PATTERN,
    bind_once,
    count_matches,
    null_safe_join_key,
    sanitize_text,
)
from riverledger.llm.documents import text_hash
from riverledger.operators.salting import lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"
MIN_WORDS = 50
REPEAT_WINDOW = 3

# Maps each rule to the numerator and denominator columns of its ratio.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
}

# Ratios are rounded up to this many levels per unit, which are the candidate cutoffs. Symbols per word may exceed 1.
NUM_LEVELS = 1000


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. Sorting makes identical n-grams adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        repeated_count = bind_once(
            bind_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(F.size(F.array_distinct(ngrams)) < F.size(ngrams), repeated_count)

    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)
    ngrams = F.transform(
        starts,
        lambda start: F.xxhash64(
            *(words[start + offset] for offset in range(REPEAT_WINDOW))
        ),
    )
    return F.coalesce(
        F.when(F.size(words) > REPEAT_WINDOW, bind_once(ngrams, count_from_ngrams)),
        F.lit(0),
    )


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the counts used by the rules, and the `base_failed` flag, for each row of `docs`.

    A document fails the base rule if it has too few words or more than half of them are repeated.
    Lines are split on line feeds and counted only if they contain a word. Null text has no words.
    """

    def to_long_struct(**counts: Column) -> Column:
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_word_metrics(words: Column) -> Column:
        return to_long_struct(
            n_words=F.size(words),
            word_chars=F.length(F.concat_ws("", words)),
            n_repeat_words=_count_repeated_words(words),
        )

    def compute_line_metrics(lines: Column) -> Column:
        return to_long_struct(
            n_lines=F.size(lines),
            n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        )

    text = F.col("text")
    return (
        docs.select(
            "doc_id", text_hash(), F.col(stratum).alias("stratum"), sanitize_text()
        )
        .withColumns(
            {
                "words": bind_once(
                    F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                    compute_word_metrics,
                ),
                "lines": bind_once(
                    F.filter(
                        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                    ),
                    compute_line_metrics,
                ),
                "n_symbols": count_matches(text, SYMBOL_PATTERN),
                "n_capitals": count_matches(text, r"\p{Lu}"),
            }
        )
        .select(
            "doc_id",
            "text_hash",
            "stratum",
            "words.*",
            "lines.*",
            "n_symbols",
            "n_capitals",
        )
        .withColumn(
            "base_failed",
            F.expr(f"n_words < {MIN_WORDS} OR 2 * n_repeat_words > n_words"),
        )
    )


def _quantize_rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.expr(
        f"if({numerator} = 0, 0, ({NUM_LEVELS} * {numerator} - 1) div {denominator} + 1)"
    )


def max_allowed_rejections(n: Column, risk: float, alpha: float) -> Column:
    """Return the largest `k` with P(Binomial(`n`, `risk`) <= `k`) <= `alpha`, or -1 if there is none.

    Observing at most `k` rejections out of `n` then shows that the true rate is below `risk`. Terms are
    computed in log space because the first ones underflow for large `n`. `alpha` must be below 0.5.
    """

    def make_state(log_term: Column, total: Column, allowed: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"),
            total.alias("total"),
            allowed.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        total = acc["total"] + F.exp(acc["log_term"])
        ratio = (n - k) / (k + 1) * (risk / (1 - risk))
        return make_state(
            acc["log_term"] + F.log(ratio),
            total,
            F.when(total <= alpha, k).otherwise(acc["allowed"]),
        )

    initial_state = make_state(n * F.log1p(F.lit(-risk)), F.lit(0.0), F.lit(-1))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), F.floor(n * risk)), initial_state, add_term
    )["allowed"]


def certify_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Return a `cutoff`, in thousandths, per `stratum` and `rule`, with the holdout counts that certify it.

    With probability `confidence`, the combined rules reject at most `max_false_rejection` of the good
    documents that pass the base rule, in all strata simultaneously. This assumes the labelled documents
    are a random sample. The certified cutoff with the fewest holdout errors is selected and placed
    midway between two observed levels. Strata with too few good labels produce no rows.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Ids with no valid label or with conflicting
    labels are ignored.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1.")
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    rule_levels = F.create_map(
        *(col for rule in RULES for col in (F.lit(rule), _quantize_rule_ratio(rule)))
    )
    level_counts = materialize(
        metrics_df.filter("NOT base_failed")
        .join(mean_labels.filter("quality IN (0, 1)"), "doc_id")
        .select(
            "doc_id",
            "stratum",
            "quality",
            F.explode(rule_levels).alias("rule", "level"),
        )
        .distinct()
        .groupBy("stratum", "rule", "level")
        .agg(
            F.expr("count_if(quality = 1) AS good"),
            F.expr("count_if(quality = 0) AS bad"),
        )
    )
    hypotheses = LookupTable(
        level_counts.groupBy(null_safe_join_key("stratum").alias("key"), "rule").agg(
            F.sum("good").alias("n_good")
        )
    )
    risk = max_false_rejection / len(RULES)
    alpha = (1 - confidence) / max(hypotheses.size, len(RULES))
    bounds = hypotheses.rows.withColumn(
        "allowed", max_allowed_rejections(F.col("n_good"), risk, alpha)
    )

    level_desc_window = Window.partitionBy("key", "rule").orderBy(F.desc("level"))
    next_level = F.coalesce(
        F.lag("level").over(level_desc_window), F.greatest("level", F.lit(NUM_LEVELS))
    )
    return (
        level_counts.withColumn("key", null_safe_join_key("stratum"))
        .join(bounds, ["key", "rule"])
        .withColumns(
            {
                "good_rejected": F.sum("good").over(level_desc_window) - F.col("good"),
                "bad_rejected": F.sum("bad").over(level_desc_window) - F.col("bad"),
                "cutoff": F.floor((F.col("level") + next_level) / 2),
            }
        )
        .filter("good_rejected <= allowed")
        .groupBy("stratum", "rule", "n_good", "allowed")
        .agg(
            F.expr(
                "max(struct(bad_rejected - good_rejected AS gain, cutoff, good_rejected, bad_rejected)) AS best"
            )
        )
        .select(
            "stratum",
            "rule",
            "best.cutoff",
            "n_good",
            "allowed",
            "best.good_rejected",
            "best.bad_rejected",
        )
    )


def apply_cutoffs(metrics_df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `broken_rules`, `certified` (whether the stratum has any cutoffs) and `kept` to each document."""
    cutoffs_by_stratum = cutoffs.groupBy(
        null_safe_join_key("stratum").alias("key")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    violations = F.array(
        *(
            F.when(_quantize_rule_ratio(rule) > F.col("cutoffs")[rule], rule)
            for rule in RULES
        )
    )
    return (
        lookup_join(
            metrics_df.withColumn("key", null_safe_join_key("stratum")),
            LookupTable(cutoffs_by_stratum),
            "key",
            "left",
            "doc_id",
        )
        .withColumns(
            {
                "certified": F.col("cutoffs").isNotNull(),
                "broken_rules": F.array_compact(violations),
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(broken_rules) = 0"))
        .drop("key", "cutoffs")
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute metrics on each full `text`, certify cutoffs per value of the `stratum` column, and apply them.

    Each row of `docs` produces one output row, including duplicates and rows with a null id; duplicates count
    once in the holdout. Null and empty texts fail the base rule. Null is treated as its own stratum. A ratio equal
    to its cutoff passes. If no cutoff can be certified, for example without labels, only the base rule applies.
    Empty input produces empty output. Other columns are ignored, regardless of their names.
    """
    metrics_df = materialize(compute_text_metrics(docs, stratum))
    return apply_cutoffs(
        metrics_df, certify_cutoffs(metrics_df, labels, max_false_rejection, confidence)
    )
