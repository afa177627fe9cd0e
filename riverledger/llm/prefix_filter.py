"""Prefix filtering to split large groups that share boilerplate by their rare shingles (Xiao, Wang, Lin and Yu, 2008).

Each document's shingles are ranked by descending document frequency. If two documents share `k` shingles, the rarest
of them has a rank of at least `k` in both. Only rare shingles are therefore needed to generate candidate pairs,
and boilerplate, which ranks first, only pairs documents that contain little else.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import materialize
from riverledger.llm.kernels import minhash
from riverledger.operators.salting import salted_join


def _rank_shingles(members: DataFrame) -> DataFrame:
    """Return each `node`'s shingles with their `rank`. Shingles unique to one node would rank last and are omitted."""
    postings = members.select("node", "n_shingles", "shingles").mapInArrow(
        minhash.postings, "node long, n_shingles long, shingle long"
    )
    shared_counts = materialize(postings.groupBy("shingle").count().filter("count > 1"))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    return salted_join(
        postings, shared_counts, "shingle", spread="node", counts=shared_counts
    ).select(
        "node",
        "n_shingles",
        "shingle",
        F.row_number().over(frequency_window).cast("long").alias("rank"),
    )


def split_by_rare_shingles(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Regroup `members` so that every pair with a Jaccard similarity of at least `similarity` shares a group.

    `members` has one row per `node`, with `n_shingles` and the packed `shingles`. Returns `group`, `node` and `passive`.
    A member is `passive` in a group if it can only be the larger document of a pair, so two passive members need not
    be compared. Members that cannot match any other are omitted.
    """

    def can_reach_threshold(size_col: str) -> Column:
        rank = F.col("rank")
        return (
            rank * similarity.denominator
            >= (F.col("n_shingles") + F.col(size_col) - rank) * similarity.numerator
        )

    # Similarity is highest when the other document contains only the shared shingles.
    prefix_postings = materialize(
        _rank_shingles(members)
        .filter(can_reach_threshold("rank"))
        .withColumn("passive", ~can_reach_threshold("n_shingles"))
    )
    # A pair shares many rare shingles, so merge all shingles with the same minimum non-passive node into one group.
    buckets = materialize(
        prefix_postings.groupBy("shingle")
        .agg(
            F.count("*").alias("count"),
            F.expr("min(node) FILTER (WHERE NOT passive)").alias("group"),
            F.expr("min(n_shingles) FILTER (WHERE NOT passive)").alias("smallest"),
        )
        .filter("count > 1 AND smallest IS NOT NULL")
    )
    return (
        salted_join(prefix_postings, buckets, "shingle", spread="node", counts=buckets)
        .filter(can_reach_threshold("smallest"))
        .groupBy("group", "node")
        .agg(F.bool_and("passive").alias("passive"))
    )
