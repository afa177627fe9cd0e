"""Readers for routing snapshots from other models: one Parquet file per region and time, containing only flows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverledger.execution import create_empty_df
from riverledger.functions.names import url_decode_name
from riverledger.sources import folders, inventory
from riverledger.sources.inputs import clean_measures


def parse_snapshot_key(path_col: str = "path") -> list[Column]:
    """Parse `vpu`, `site` and `state_token` from Hive-style partition directories such as `vpu=7`.

    If its directory is missing, the site defaults to `local` and the token to the part of the file name after the first
    underscore, as in `vpu=7/state_202006212300.parquet`.
    """

    def extract_partition_value(name: str) -> Column:
        return url_decode_name(
            F.get(F.regexp_extract_all(path_col, F.lit(f"(?:^|/){name}=([^/]*)/")), 0)
        )

    file_name_token = F.regexp_extract(
        F.substring_index(path_col, "/", -1), r"^[^_]*_(.*?)(\.parquet)?$", 1
    )
    return [
        extract_partition_value("vpu").try_cast("bigint").alias("vpu"),
        F.coalesce(extract_partition_value("site"), F.lit("local")).alias("site"),
        F.coalesce(extract_partition_value("state_token"), file_name_token).alias(
            "state_token"
        ),
    ]


def list_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its `path`, `location` and the columns from `parse_snapshot_key`."""
    return inventory.list_data_files(spark, folder).select(
        "path", "location", *parse_snapshot_key()
    )


def read_values(spark: SparkSession, folder: str) -> DataFrame:
    """Read each `q` with its file's `location` and its `row_position` in that file, regardless of input splits."""
    if not folders.exists(spark, folder):
        return create_empty_df(spark, "location string, row_position bigint, q double")
    raw_df = (
        spark.read.schema("Q double")
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )
    values_df = raw_df.selectExpr(
        "_metadata.file_path AS location",
        "_metadata.row_index AS row_position",
        "Q AS q",
    )
    return clean_measures(values_df)
