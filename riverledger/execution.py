"""Helpers for persisting intermediate results and running independent Spark actions concurrently.

Everything is written under the cluster's shared checkpoint directory, so it survives executor loss.
"""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riverledger.sources import folders

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maximum number of narrow rows to broadcast, equivalent to a few tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Partition size bounds for `estimate_num_partitions`, in narrow rows. A task can sort or group the approximate
# maximum in a few hundred megabytes; below the minimum, an extra task is not worth the overhead.
ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 50_000

_checkpoint_dir_lock = threading.Lock()
_temp_tables: ContextVar[list[str]] = ContextVar("interim_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session falls back on a temporary one."""
    context = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = context.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
        if not checkpoint_dir:
            if not context.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="riverledger-")
        if not current_dir:
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    folders.note_own(path)
    return path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` so that downstream steps can reuse it without recomputation."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


class LookupTable:
    """A narrow, checkpointed table for joins with large tables. Rows are counted during the checkpoint.

    If `packed` names an array column, each array element counts as one row.
    """

    def __init__(self, frame: DataFrame, packed: str | None = None):
        self.rows, stats = run_with_metrics(
            checkpoint, frame, size=F.sum(F.size(packed)) if packed else F.count("*")
        )
        self.size: int = stats["size"] or 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size <= BROADCAST_ROWS

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it has at most `BROADCAST_ROWS` rows.

        Broadcasting avoids shuffling the large side on a skewed join key such as file or region.
        Larger lookup tables use a regular join.
        """
        return F.broadcast(self.rows) if self.is_small else self.rows


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a temporary Parquet table that lasts until the application or the `releasing` block exits.

    Prefer this to `checkpoint` in loops: the next iteration is planned from the table's actual size,
    whereas a checkpoint inherits the size estimates of all upstream joins.
    """
    spark = frame.sparkSession
    path = new_checkpoint_path(spark, "interim")
    frame.write.parquet(path)
    folders.remove_at_exit(spark, path)
    _temp_tables.get([]).append(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def releasing(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` created in the block, so streaming jobs don't accumulate them."""
    temp_paths: list[str] = []
    token = _temp_tables.set(temp_paths)
    try:
        yield
    finally:
        _temp_tables.reset(token)
        for path in temp_paths:
            folders.remove(spark, path)


def run_with_metrics(
    action: Callable[[DataFrame], T], frame: DataFrame, **metrics: Column
) -> tuple[T, dict[str, Any]]:
    """Return the result of `action` and the observed `metrics`. `action` must evaluate all of `frame` once."""
    observation = Observation()
    result = action(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle.

    Waits for all steps to finish, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the number of partitions needed for `rows` rows.

    Spark sizes partitions by compressed bytes, which is a poor estimate for array-packed or highly repetitive rows.
    """
    useful_parallelism = min(
        math.ceil(rows / _MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(rows / ROWS_PER_TASK), useful_parallelism, 1)


def repartition_by_row_count(table: DataFrame, *keys: str) -> DataFrame:
    """Repartition a stored table by `keys`, running a count first to choose the number of partitions."""
    return table.repartition(
        estimate_num_partitions(table.sparkSession, table.count()), *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples. Using Arrow embeds them in the plan, so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer detect that it is empty and prune it from plans."""
    return spark.createDataFrame([], schema).limit(0)
