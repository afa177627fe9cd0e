"""Helpers for filtering documents by an operator's results and deduplicating them by id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable


def text_hash() -> Column:
    """Return a hash of `text`. Together with `doc_id`, it identifies a row even if ids are null or duplicated."""
    return F.xxhash64("text").alias("text_hash")


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that match `rejected` on `doc_id` and `text_hash`, preserving all columns."""
    excluded_keys = LookupTable(
        rejected.select(F.struct("doc_id", "text_hash").alias("row")).distinct()
    ).for_join()
    return docs.join(
        excluded_keys,
        F.struct(docs["doc_id"], text_hash()) == excluded_keys["row"],
        "left_anti",
    )


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is in `ids`, preserving all columns."""
    excluded_ids = LookupTable(ids.selectExpr("doc_id AS id")).for_join()
    return docs.join(excluded_ids, docs["doc_id"] == excluded_ids["id"], "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the text that sorts last. Rows with a null id are all kept.

    Only ids are shuffled to find duplicates, and then only the duplicated rows' texts are shuffled.
    """
    id_counts = docs.groupBy(F.col("doc_id").alias("id")).count()
    duplicate_ids = LookupTable(
        id_counts.filter("count > 1 AND id IS NOT NULL").select("id")
    )
    if not duplicate_ids.size:
        return docs
    ids = duplicate_ids.for_join()
    unique_docs, duplicate_docs = (
        docs.join(ids, docs["doc_id"] == ids["id"], how)
        for how in ("left_anti", "left_semi")
    )
    deduplicated = duplicate_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
