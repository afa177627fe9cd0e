"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input directory. All but the last
return the document columns and pass any extra columns through unchanged, regardless of their names.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from riverledger.execution import materialize
from riverledger.llm import decontamination, language, mixing, near_duplicates
from riverledger.llm.queries import (
    MIX_MAX_COPIES,
    MIX_VOLUME,
    MIX_WEIGHTS,
    read_table,
    round_trip_token_store,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, tie between languages, or declare a language but match none.

    A document is not dropped just because no row declares its language, or because its id, language or source is null.
    Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group with at least 80% five-word shingle similarity, and one row per id.

    Rows with a null id or a null or empty text never match another row and are kept.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row is checked against its own text, even if its id is null or duplicated. Null and empty texts are kept.
    Ties between benchmark items need no tie-breaker, since any match drops the document.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their original id.

    A null source sorts last. Texts that are null or have no words are dropped. Only duplicate rows can tie, and they
    are sampled equally often.
    """
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_VOLUME,
        MIX_MAX_COPIES,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store every row as token ids and return its `doc_id`, `start`, `n_tokens` and `token_ids`.

    Null ids sort first, and copies are adjacent. A null or empty text is encoded as just the end-of-text token.
    """
    return round_trip_token_store(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
