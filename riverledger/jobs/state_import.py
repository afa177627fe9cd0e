"""Import routing snapshots that have no river IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, checkpoint, run_concurrently
from riverledger.operators import states
from riverledger.operators.salting import lookup_join
from riverledger.sources import state_files
from riverledger.sources.workspace import Workspace

SNAPSHOT_KEYS = ["vpu", "site", "state_token"]


def judge_files(
    files_df: DataFrame, values_df: DataFrame, network_df: DataFrame
) -> DataFrame:
    """Validate each file, adding its `row_count`, its region's `river_count` and a `verdict`."""
    row_counts_df = values_df.groupBy("location").agg(F.count("*").alias("row_count"))
    river_counts_df = network_df.groupBy("vpu").agg(F.count("*").alias("river_count"))
    verdict = (
        F.when(F.col("river_count") == 0, "unknown_region")
        .when(F.col("row_count") != F.col("river_count"), "wrong_length")
        .when(
            F.count_if(F.expr("row_count = river_count")).over(
                Window.partitionBy(SNAPSHOT_KEYS)
            )
            > 1,
            "ambiguous",
        )
        .otherwise("imported")
    )
    return (
        files_df.join(row_counts_df, "location", "left")
        .join(river_counts_df, "vpu", "left")
        .fillna(0, ["row_count", "river_count"])
        .withColumn("verdict", verdict)
    )


def import_snapshots(
    folder: str, network_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Match the values in the state files under `folder` to rivers by row position, and return one row per value.

    A file is `imported` in full or not at all. An extra or missing value would shift all later ones, so a file is
    rejected as `wrong_length`, as `unknown_region`, or as `ambiguous` if another valid file has the same snapshot key.
    Imported snapshots override saved ones for every job in this workspace. The source files are not modified.
    """
    spark = workspace.spark
    values_df = state_files.read_values(spark, folder)
    file_lookup = LookupTable(
        judge_files(state_files.list_snapshots(spark, folder), values_df, network_df)
    )
    rivers_df = states.assign_row_positions(network_df).withColumn(
        "verdict", F.lit("imported")
    )
    matched_df = checkpoint(
        lookup_join(values_df, file_lookup, "location", spread="row_position")
        .join(rivers_df, ["vpu", "row_position", "verdict"], "left")
        .select(*SNAPSHOT_KEYS, "row_position", "verdict", "river_id", "q")
    )
    run_concurrently(
        spark,
        lambda: workspace.imported_states.replace_partitions(
            matched_df.filter("verdict = 'imported'")
        ),
        lambda: workspace.report(
            "state_files_refused",
            file_lookup.rows.filter("verdict != 'imported'").drop("location"),
        ),
    )
    return matched_df
