"""Streaming job for routing snapshots that arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riverledger.execution import checkpoint
from riverledger.operators import states
from riverledger.sources.inputs import InputTables
from riverledger.sources.ranges import RiverRanges
from riverledger.sources.workspace import declared
from riverledger.streaming.base import StreamJob


class LatestState(StreamJob):
    """Maintains the latest valid value per river and quarantines invalid records.

    State is bounded at one value per river however long the job runs, so it is kept in Spark's state store.
    """

    source = "channel_states"
    latest = declared(
        "river_id bigint, vpu bigint, state_time timestamp_ntz, site string, q double, river_range int",
        "river_range",
    )

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs.spark, root)
        self.network = inputs["river_network"]
        self.ranges = RiverRanges.open(
            self.spark, f"{root}/ranges", lambda: self.network
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = states.validate_saved_state(stream_df, self.network)
        latest_df = states.get_latest_state(validated_df.filter("fault IS NULL"))
        invalid_df = validated_df.filter("fault IS NOT NULL")
        return {
            "main": latest_df.writeStream.outputMode("update").foreachBatch(
                self.run_batch
            ),
            "quarantine": invalid_df.writeStream.format("parquet").option(
                "path", f"{self.root}/quarantine"
            ),
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.latest.upsert(checkpoint(self.ranges.place(batch)), ["river_id"])

    def result(self) -> DataFrame:
        return self.latest.read().drop("river_range")
