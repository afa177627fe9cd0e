"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences.

A document's *strength* is a weighted sum of its text features, and one document is preferred to
another with probability sigmoid(difference of strengths). The weights minimise the logistic loss
on the pairwise feature differences. Pairs determine strengths only up to an additive constant, so
the cutoff is a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import materialize
from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import sanitize_text
from riverledger.llm.documents import text_hash
from riverledger.llm.kernels import shape

# Strengths are quantized to LEVELS_PER_UNIT bins per unit and clamped to +/-STRENGTH_RANGE to bound the histogram size.
LEVELS_PER_UNIT = 128
STRENGTH_RANGE = 100

_MAX_NEWTON_STEPS = 50


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash` and the `features` of each full text (null if the text is null or has no words)."""
    texts = docs.select(F.col("doc_id").cast("long"), text_hash(), sanitize_text())
    return texts.mapInArrow(
        shape.describe, "doc_id long, text_hash long, features array<float>"
    )


def _get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one row per id whose labels are all 1 (`good`) or all 0, ignoring nulls."""
    return (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter("quality IN (0, 1)")
        .selectExpr("doc_id", "quality = 1 AS good")
    )


def build_preference_pairs(labels: DataFrame, deals: int = 16) -> DataFrame:
    """Build pairs of a good `winner_id` and a bad `loser_id` from labels with `doc_id` and `quality`.

    In each of `deals` rounds, documents are hashed into as many buckets as the minority class has documents,
    and each bucket containing both classes yields one pair. The pair count is thus linear in the label count.
    """
    consistent_labels = _get_consistent_labels(labels)
    num_buckets = max(
        consistent_labels.selectExpr(
            "least(count_if(good), count_if(NOT good))"
        ).first()[0],
        1,
    )
    return (
        consistent_labels.selectExpr("*", f"explode(sequence(1, {deals})) AS deal")
        .withColumn("draw", F.xxhash64("deal", "doc_id"))
        .groupBy("deal", F.pmod("draw", F.lit(num_buckets)))
        .agg(
            F.expr("min_by(doc_id, draw) FILTER (WHERE good) AS winner_id"),
            F.expr("min_by(doc_id, draw) FILTER (WHERE NOT good) AS loser_id"),
        )
        .select("winner_id", "loser_id")
        .dropna()
    )


def _minimise_loss(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Minimise the mean logistic loss plus a ridge penalty with Newton's method, on RMS-normalised differences."""
    scales = np.sqrt(np.mean(differences**2, axis=0)) + 1e-3
    scaled = differences / scales
    weights = np.zeros(len(scales))
    for _ in range(_MAX_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = ridge * weights - misrank_prob @ scaled / len(scaled)
        hessian = ridge * np.eye(len(scales)) + (
            scaled.T * (misrank_prob * (1 - misrank_prob))
        ) @ scaled / len(scaled)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.linalg.norm(step), 1)
        if np.linalg.norm(step) < 1e-9:
            break
    return weights / scales


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per feature in `shape.FEATURE_NAMES`."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        features_df: DataFrame,
        pairs: DataFrame,
        max_pairs: int = 100_000,
        ridge: float = 1e-4,
    ) -> "Ranker":
        """Fit on at most `max_pairs` pairs of `winner_id` and `loser_id`, sampled by hash.

        Pairs in which a document is unknown or has no words are ignored. If no pairs remain, all weights are 0.
        """
        sample = materialize(
            pairs.orderBy(F.xxhash64("winner_id", "loser_id")).limit(max_pairs)
        )
        sampled_ids = sample.selectExpr("explode(array(winner_id, loser_id)) AS doc_id")
        matched_df = features_df.join(
            F.broadcast(sampled_ids), "doc_id", "left_semi"
        ).filter("features IS NOT NULL")
        doc_features = matched_df.groupBy("doc_id").agg(F.max("features"))
        differences = (
            sample.join(doc_features.toDF("winner_id", "winner"), "winner_id")
            .join(doc_features.toDF("loser_id", "loser"), "loser_id")
            .selectExpr(
                "winner_id",
                "loser_id",
                "zip_with(winner, loser, (a, b) -> a - b) AS difference",
            )
            .toArrow()
            .sort_by([("winner_id", "ascending"), ("loser_id", "ascending")])[
                "difference"
            ]
        )
        if not len(differences):
            return cls((0.0,) * len(shape.FEATURE_NAMES))
        matrix = (
            differences.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(differences), -1)
        )
        return cls(tuple(_minimise_loss(matrix.astype(float), ridge).tolist()))

    def strength(self) -> Column:
        """Return the weighted sum of the `features` column, or null where `features` is null."""
        return sum(
            F.col("features")[i] * weight for i, weight in enumerate(self.weights)
        )


def compute_quantile_cutoff(
    strengths_df: DataFrame, labels: DataFrame, drop_share: float | None = None
) -> float:
    """Return the `drop_share` quantile of all strengths, accurate to one bin. At most that fraction falls below it.

    If `drop_share` is None, use the quantile that misclassifies the fewest `labels`, taking the middle one
    on ties. If there are also no labels, the cutoff is below all strengths.
    """
    max_level = STRENGTH_RANGE * LEVELS_PER_UNIT
    histogram = (
        strengths_df.filter("strength IS NOT NULL")
        .selectExpr(
            "doc_id",
            f"greatest(least(floor(strength * {LEVELS_PER_UNIT}), {max_level}), -{max_level}) AS level",
        )
        .join(_get_consistent_labels(labels), "doc_id", "left")
        .groupBy("level")
        .agg(F.count("*"), F.count_if("good"), F.count_if(~F.col("good")))
        .toArrow()
        .sort_by("level")
    )
    levels, *counts = (column.to_numpy() for column in histogram.columns)
    if not len(levels):
        return 0.0
    # Candidate cutoffs lie below the lowest level, midway between adjacent levels, and above the highest.
    cutoffs = (
        np.concatenate(
            [levels[:1] - 1, (levels[:-1] + levels[1:] + 1) / 2, levels[-1:] + 2]
        )
        / LEVELS_PER_UNIT
    )
    total_below, good_below, bad_below = (
        np.concatenate([[0], np.cumsum(count)]) for count in counts
    )
    if drop_share is not None:
        return float(
            cutoffs[
                np.searchsorted(total_below, drop_share * total_below[-1], side="right")
                - 1
            ]
        )
    error_counts = good_below + bad_below[-1] - bad_below
    best_cutoffs = (
        cutoffs[error_counts == error_counts.min()] if bad_below[-1] else cutoffs[:1]
    )
    return float(
        best_cutoffs[
            np.abs(best_cutoffs - (best_cutoffs[0] + best_cutoffs[-1]) / 2).argmin()
        ]
    )


@in_small_batches
def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    preferences: DataFrame | None = None,
    drop_share: float | None = None,
    pass_mark: float = 0.5,
    max_pairs: int = 100_000,
) -> DataFrame:
    """Compute a `strength`, a `score` from 0 to 1 and a `kept` flag for each row of `docs`.

    The ranker is trained on at most `max_pairs` pairs, taken from `preferences` if given and otherwise built
    from `labels`. The score is the probability of being preferred to a document at the cutoff, with the odds
    scaled so that the cutoff itself scores `pass_mark`. Rows scoring at least `pass_mark` are kept.

    Scores depend only on the full `text`, so identical texts and duplicate rows score the same. Texts that are
    null or have no words score 0. Null and conflicting labels are ignored, and if no label is bad, every text with
    words is kept. Empty input produces empty output. Other columns are ignored, regardless of their names.
    """
    if not 0 < pass_mark < 1 or not 0 <= (drop_share or 0) <= 1:
        raise ValueError("pass_mark and drop_share must lie between 0 and 1.")
    features_df = materialize(extract_text_features(docs))
    pairs = (
        build_preference_pairs(labels)
        if preferences is None
        else preferences.select("winner_id", "loser_id")
    )
    strengths_df = features_df.select(
        "doc_id",
        "text_hash",
        Ranker.fit(features_df, pairs, max_pairs).strength().alias("strength"),
    )
    log_odds = (
        F.col("strength")
        - compute_quantile_cutoff(strengths_df, labels, drop_share)
        + math.log(pass_mark / (1 - pass_mark))
    )
    return strengths_df.withColumn(
        "score", F.coalesce(1 / (1 + F.exp(-log_odds)), F.lit(0.0))
    ).withColumn("kept", F.col("score") >= pass_mark)
