"""Predefined queries. Each takes a SparkSession and a directory with one Parquet table, `<name>.parquet`, per input."""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import new_checkpoint_path, union_all
from riverledger.llm import (
    collocations,
    decontamination,
    language,
    mixing,
    near_duplicates,
    page_templates,
    quality_ranking,
    quality_rules,
    token_store,
)
from riverledger.sources import folders

# Default data mix: source weights (assigned round-robin), output-to-corpus word ratio, and maximum copies per document.
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_MAX_COPIES = 2

# Hold out 20% of the labels to evaluate the quality ranker.
_HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 5 = 0"

# DuckDB reference query for `phrase_collocations`, over a `documents` view. Written for readability, not scale.
PHRASE_COLLOCATIONS_SQL = (
    resources.files(__package__) / "sql" / "phrase_collocations.sql"
).read_text(encoding="utf-8")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def round_trip_token_store(docs: DataFrame) -> DataFrame:
    """Write `docs` to a temporary token store and read it back. The store is deleted when the application exits."""
    spark = docs.sparkSession
    store_path = new_checkpoint_path(spark, "tokens")
    token_store.write_tokens(docs, store_path)
    folders.remove_at_exit(spark, store_path)
    return token_store.read_tokens(spark, store_path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = page_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each document's token ids and return their offset, count and checksum as read back from the files."""
    tokens = round_trip_token_store(read_table(spark, data_dir, "documents"))
    return tokens.select(
        "doc_id", "start", "n_tokens", token_store.ids_crc32().alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against quality rules with a false rejection rate of at most 5% per language."""
    evaluated_df = quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "stratum",
        "certified",
        "broken_rules",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.85 on three-word shingles, marking each group's lowest id as kept."""
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), 3, 0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a ranker trained without the holdout labels. Scores >= 0.3 are predicted good."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        f"NOT {_HOLDOUT_PREDICATE}"
    )
    scored_df = quality_ranking.rank_quality(
        read_table(spark, data_dir, "documents"), train_labels, pass_mark=0.3
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "score",
        "int(kept) AS predicted",
        "strength",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default data mix."""
    docs = read_table(spark, data_dir, "documents")
    allocations = mixing.allocate_copies(
        docs,
        mixing.assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_VOLUME,
        MIX_MAX_COPIES,
    )
    return allocations.selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "document.source",
        "copies",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and web page. Each row has either a `doc_id` or a `page_id`."""
    doc_evidence = language.extract_document_evidence(
        read_table(spark, data_dir, "documents")
    )
    page_evidence = language.extract_page_evidence(read_table(spark, data_dir, "pages"))
    return language.identify_languages(
        union_all([doc_evidence, page_evidence]), ["doc_id", "page_id"]
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among two- to four-word phrases occurring at least 30 times."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))
