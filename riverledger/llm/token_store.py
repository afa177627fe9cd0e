"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

A store is a folder with two tables. `tokens` has one file per *shard* (a range of document ids), sorted by
ascending id. Small row groups and pages, together with the Parquet page index, let a filter on `doc_id`
skip the tokens of other documents. `shards` has one row per shard and is written last, so a store without
it is incomplete.
"""

import json
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverledger.execution import LookupTable
from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import sanitize_text
from riverledger.llm.kernels import encoding

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


@dataclass(frozen=True)
class TokenStoreLayout:
    """Encoding and size settings for the store's Parquet files.

    `id_encoding` is either `dictionary`, which suits subword ids, or `delta`, which suits sequences where
    adjacent ids are close in value. The other columns are always delta-encoded. `shard_text_bytes` limits
    the average amount of input text per shard.
    """

    id_encoding: str = "dictionary"
    row_group_bytes: int = 2**24
    page_bytes: int = 2**18
    page_rows: int = 256
    compression: str = "zstd"
    shard_text_bytes: int = 2**28

    def __post_init__(self):
        if self.id_encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"id_encoding must be 'dictionary' or 'delta', not {self.id_encoding!r}."
            )

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options. The v2 writer delta-encodes columns that have no dictionary."""
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.id_encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary widely, so check the page size every few rows.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def _assign_shards(docs: DataFrame, shard_text_bytes: int) -> DataFrame:
    """Range-partition and sort the documents and add a `shard` id. A large corpus gets one shard per `shard_text_bytes`."""
    min_shards = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_text_bytes + 1
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    if min_shards > int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        partitioned = texts.repartitionByRange(min_shards, "doc_id")
    else:
        partitioned = texts.repartitionByRange("doc_id")
    return partitioned.sortWithinPartitions("doc_id", "text").select(
        "doc_id", F.spark_partition_id().alias("shard"), "text"
    )


@in_small_batches
def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> None:
    """Tokenize each `text` without truncation, append `end_id` and write a new store. Never overwrites an existing one.

    `tokenizer_file` is the path to a `tokenizers` file on the machine that submits the job. It defaults to
    `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable. The tokenizer adds no special
    tokens. The shard count scales with the corpus, so task and file sizes stay within the `layout` settings.

    Null or empty text is encoded as just the end id. Every row is written: null ids sort first, and rows with
    the same id are ordered by text. Empty input produces an empty store. Other columns are ignored, regardless
    of their names.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    is_word_separable = encoding.is_word_separable_bpe(json.loads(tokenizer_json))
    tokenizer = spark.sparkContext.broadcast(
        {"definition": tokenizer_json, "by_word": is_word_separable}
    )
    (
        _assign_shards(docs, layout.shard_text_bytes)
        .mapInArrow(
            partial(encoding.encode_shard, tokenizer=tokenizer, end_id=end_id),
            _TOKENS_SCHEMA,
        )
        .write.options(**layout.options())
        .parquet(f"{folder}/tokens")
    )
    (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{folder}/tokens")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn(
            "start", F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        )
        .write.parquet(f"{folder}/shards")
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each shard's document id range, document and token counts, and global token offset (`start`)."""
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{folder}/shards")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset (`start`), `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to the page indexes, and no tokens are read unless `token_ids` is selected.
    """
    shard_offsets = LookupTable(read_shards(spark, folder).select("shard", "start"))
    return (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{folder}/tokens")
        .join(shard_offsets.for_join(), "shard")
        .selectExpr("doc_id", "start + offset AS start", "n_tokens", "token_ids")
    )


def read_token_range(
    spark: SparkSession, folder: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets [`start`, `stop`) as per-document slices with `doc_id`, `start` and `token_ids`.

    Looks up the first and last shard in the shard table and reads only the pages between the two offsets.
    """
    overlapping_shards = read_shards(spark, folder).filter(
        f"greatest(start, {start}L) < least(start + n_tokens, {stop}L)"
    )
    first, last = overlapping_shards.select(
        F.min(F.struct("shard", "start")), F.max(F.struct("shard", "start"))
    ).first()
    tokens = spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")
    if first is None:
        return tokens.limit(0).selectExpr("doc_id", "offset AS start", "token_ids")
    first_doc_offset = tokens.filter(
        f"shard = {first.shard} AND offset <= {max(start - first.start, 0)}L"
    ).agg(F.max("offset"))
    return (
        tokens.filter(
            f"shard > {first.shard} OR shard = {first.shard} AND offset >= {first_doc_offset.first()[0]}L"
        )
        .filter(
            f"shard < {last.shard} OR shard = {last.shard} AND offset < {stop - last.start}L"
        )
        .join(
            LookupTable(overlapping_shards.select("shard", "start")).for_join(), "shard"
        )
        .withColumn("start", F.expr("start + offset"))
        .selectExpr(
            "*",
            f"greatest({start}L - start, 0) AS skipped",
            f"least({stop}L - start, n_tokens) AS until",
        )
        .withColumn(
            "token_ids",
            F.expr("slice(token_ids, int(skipped + 1), int(until - skipped))"),
        )
        .selectExpr("doc_id", "start + skipped AS start", "token_ids")
    )


def ids_crc32(token_ids_col: str = "token_ids") -> Column:
    """Compute the unsigned CRC-32 of an array of token ids encoded as little-endian unsigned 32-bit integers."""
    return F.arrow_udf(encoding.checksums, "long")(token_ids_col)
