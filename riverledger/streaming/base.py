"""Base class for the streaming jobs.

Rows can arrive arbitrarily late and must still be included. A watermark would drop them, and without one
Spark's state store would grow unbounded. The jobs therefore keep their state in a table: each micro-batch
is packed into strips and logged by day or month, and the outputs are then recomputed only for the affected
periods (and, where regions deliver separately, only the affected river ranges). Both writes overwrite
whole partitions, so reprocessing a batch is idempotent.
"""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riverledger.execution import releasing
from riverledger.sources import folders
from riverledger.sources.inputs import SCHEMAS, clean_measures
from riverledger.sources.workspace import Folder


class StreamJob(Folder, ABC):
    """A job that streams Parquet files from a landing folder and stores its tables and checkpoints under `root`."""

    source: ClassVar[str]
    """Name of the input table that defines the schema of the landing files."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run `process` on a micro-batch, then release the intermediate tables it created."""
        with releasing(self.spark):
            self.process(batch_df, batch_id)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        return {"main": stream_df.writeStream.foreachBatch(self.run_batch)}

    def start(
        self, landing_dir: str, batch_bytes: int | None = None, **trigger_options: Any
    ) -> list[StreamingQuery]:
        """Start streaming from `landing_dir`, passing `trigger_options` to `DataStreamWriter.trigger`.

        `batch_bytes` caps the total file size per micro-batch, although a batch always reads at least one
        whole file. By default, a batch reads all pending files.
        """
        folders.create(self.spark, landing_dir)
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "recursiveFileLookup", True
        )
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return [
            writer.trigger(**trigger_options).start(
                checkpointLocation=f"{self.root}/checkpoints/{name}"
            )
            for name, writer in self.writers(
                clean_measures(reader.parquet(landing_dir))
            ).items()
        ]

    def catch_up(self, landing_dir: str, batch_bytes: int | None = None) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        queries = self.start(landing_dir, batch_bytes, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
