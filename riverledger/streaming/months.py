"""Streaming jobs that consume the daily store to compute monthly means and classify basin status."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverledger.execution import checkpoint
from riverledger.functions.times import DAILY, days_in_month
from riverledger.operators import basins, series, status, strips
from riverledger.sources.inputs import InputTables
from riverledger.sources.workspace import declared
from riverledger.streaming.base import StreamJob
from riverledger.streaming.logs import StripLog


class _DailyFlowConsumer(StreamJob):
    """Base class for jobs that keep daily flows in a log partitioned by month."""

    source = "daily_discharge"

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs.spark, root)
        self.log = StripLog(self.spark, f"{root}/log", "river_id bigint", DAILY)

    def open_months(self) -> list[date]:
        """Return the latest logged month, unless any river has a row for its last day. All other months are closed."""
        latest_months = self.log.periods()[-1:]
        month_end_df = self.log.read(latest_months).filter(
            F.getbit("present", days_in_month("period") - 1) == 1
        )
        return latest_months if month_end_df.isEmpty() else []

    def means(self, months: set[date]) -> DataFrame:
        """Compute each river's monthly mean for `months` from all rows ingested so far."""
        return series.compute_monthly_means(
            strips.merge(self.log.read(months), ["river_id"], DAILY)
        )


class MonthlyClose(_DailyFlowConsumer):
    """Writes each river's monthly mean once the month closes, and recomputes it when late rows arrive."""

    closed_months = declared(
        "river_id bigint, month_start date, q double, valid_days int", "month_start"
    )

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs, root)
        self.stored = series.collect_distinct_values(
            series.get_stored_months(inputs["monthly_discharge"]), "month_start"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_months = self.log.record(
            series.pack_river_strips(batch_df, DAILY), batch_id
        )
        up_to_date_months = set(self.closed_months.folder_dates()).difference(
            affected_months
        )
        pending_months = set(self.log.periods()).difference(
            self.open_months(), self.stored, up_to_date_months
        )
        if pending_months:
            self.closed_months.replace_partitions(self.means(pending_months))

    def result(self) -> DataFrame:
        return self.closed_months.read()


class RunningBasinStatus(_DailyFlowConsumer):
    """Maintains each basin's monthly status class, flagging the open month as provisional."""

    basin_status = declared(
        "basin_id bigint, month_start date, q double, status_class int, provisional boolean",
        "month_start",
    )

    def __init__(self, inputs: InputTables, root: str):
        super().__init__(inputs, root)
        self.pairs = inputs["basin_rivers"]
        baseline_df = basins.compute_monthly_flows(
            series.slice_days(inputs.gradable_history()), self.pairs
        )
        self.limits = checkpoint(status.thresholds(baseline_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_months = self.log.record(
            series.pack_river_strips(batch_df, DAILY), batch_id
        )
        if not affected_months:
            return
        # A batch that opens a later month closes the previously open one, even if it has no rows for that month.
        unaffected_months = [
            month for month in self.log.periods() if month not in affected_months
        ]
        months_to_close = [
            month for month in unaffected_months[-1:] if month < affected_months[-1]
        ]
        classified_df = status.classify_flows(
            basins.sum_river_flows(
                self.means({*affected_months, *months_to_close}), self.pairs
            ),
            self.limits,
        )
        is_provisional = F.col("month_start").isin(self.open_months())
        self.basin_status.replace_partitions(
            classified_df.withColumn("provisional", is_provisional)
        )

    def result(self) -> DataFrame:
        return self.basin_status.read()
