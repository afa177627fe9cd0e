"""Detect and collapse periodic runs: consecutively repeated word sequences, as in spam or degenerate model output.

Recursive frequency splitting first splits each text at words too rare to be part of a run, which prunes almost all
ordinary prose. Only the remaining segments are scanned at each lag. No shuffle is required.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverledger.llm.batches import in_small_batches
from riverledger.llm.columns import sanitize_text
from riverledger.llm.kernels import runs

_RUN_RESULT_SCHEMA = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def most_repeated_run(runs_col: Column | str) -> Column:
    """Return the run with the most repetitions of its period (the first on ties), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs_col, F.get(runs_col, 0), pick_more_repeated)


@in_small_batches
def find_periodic_runs(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    min_length: int = 24,
    min_repeats: int = 3,
) -> DataFrame:
    """Return each row's `keys`, `n_words`, `runs`, most repeated run (`strongest`) and `collapsed` text.

    A run has a `start` (zero-based word offset), a `length` and a minimal `period`. Runs are maximal and span at least
    `min_length` words and `min_repeats` periods. They may overlap or nest, and are sorted by start, then by period.
    Collapsing drops every word that lies past the first period of any run and joins the remaining words with spaces.

    Null or blank text yields no words, no runs and an empty collapsed text. Text and period lengths are unlimited.
    Each input row produces one output row, including duplicates and rows with null keys. Empty input produces empty
    output. Other columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("A run has at least three periods.")
    texts = docs.select(*keys, sanitize_text())
    schema = StructType(
        [*texts.drop("text").schema, *StructType.fromDDL(_RUN_RESULT_SCHEMA)]
    )
    runs_df = texts.mapInArrow(
        partial(runs.find, min_length=min_length, min_repeats=min_repeats), schema
    )
    return runs_df.withColumn("strongest", most_repeated_run("runs"))


@in_small_batches
def collapse_periodic_runs(
    docs: DataFrame, min_length: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Truncate each periodic run in `text` to its first period, preserving all other columns of `docs`.

    Keeps the same words as `find_periodic_runs`, but each retains its leading whitespace, so line breaks and indentation
    are preserved. Null texts, empty texts and texts without runs are unchanged byte for byte. Text length is unlimited.
    Each input row produces one output row, including duplicates, and empty input produces empty output. Other columns
    are never sent to the Python workers.
    """
    if min_repeats < 3:
        raise ValueError("A run has at least three periods.")

    @F.arrow_udf("string")
    def collapse_repeats_udf(texts: pa.Array) -> pa.Array:
        return runs.collapse_repeats(texts, min_length, min_repeats)

    return docs.withColumn(
        "text", F.coalesce(collapse_repeats_udf(sanitize_text()), "text")
    )
