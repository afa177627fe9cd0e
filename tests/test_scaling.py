"""Tests for the properties that queries need to handle large or skewed data and to run on a cluster."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riverledger import execution
from riverledger.operators import network, paths, runoff, salting
from riverledger.plans.catalog import QUERIES
from tests import archives
from tests.comparing import assert_matches_sql


@pytest.fixture
def without_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("without_broadcasts")
def test_salted_join_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 50)
    rivers_df = spark.range(9000).selectExpr(
        "id AS river_id", "if(id % 3 = 0, 0, id) AS cell_id"
    )
    joined_df = salting.salted_join(
        rivers_df,
        spark.range(8000).selectExpr("id AS cell_id", "1 AS found"),
        "cell_id",
        "left",
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("found").alias("found")
    )
    total_rows, matched_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("rows"), F.sum("found"), F.max("rows")
    ).first()
    assert (total_rows, matched_rows) == (9000, 8333)
    assert max_partition_rows < 9000 / 5


def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, plan_of, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 10)
    lookups = (execution.LookupTable(spark.range(size)) for size in (10, 11))
    small_plan, large_plan = (
        plan_of(spark.range(100).join(lookup.for_join(), "id")) for lookup in lookups
    )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("staged_daily_means", 1),
        ("annual_flow_summary", 1),
        ("seven_day_low_flow", 2),
        ("forecast_monthly_flow", 2),
    ],
)
def test_time_series_queries_have_expected_shuffle_count(
    spark, untidy_dir, plan_of, name, shuffles
):
    assert (
        len(re.findall(r"\(\d+\) Exchange", plan_of(QUERIES[name](spark, untidy_dir))))
        == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "basin_dry_spells",
        "catchment_inflow",
        "staged_coverage_check",
        "staged_river_set_check",
        "replica_axis_check",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, untidy_dir, plan_of, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        plan_of(QUERIES[name](spark, untidy_dir)),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, untidy_dir, plan_of):
    assert "GreaterThanOrEqual(step_time,1990-01-01" in plan_of(
        QUERIES["threshold_repair_audit"](spark, untidy_dir)
    )
    read_schemas = re.findall(
        "ReadSchema: (.*)", plan_of(QUERIES["staged_overlap_check"](spark, untidy_dir))
    )
    assert set(read_schemas) == {
        "struct<file_name:string,step_time:timestamp_ntz>",
        "struct<step_time:timestamp_ntz>",
    }


def test_top_n_limit_is_applied_before_shuffle(spark, untidy_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["largest_flood_peaks"](spark, untidy_dir)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = execution.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def largest_partition_fraction(df):
    max_partition_rows, total_rows = (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return max_partition_rows / total_rows


@pytest.mark.usefixtures("without_broadcasts")
def test_outlets_and_shared_ancestors_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(paths, "SMALL_NODES", 0)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 50)
    outlets_df = spark.range(9000).selectExpr(
        "id AS river_id", "7L AS vpu", "-1L AS downstream_id"
    )
    assert (
        largest_partition_fraction(
            network.with_links(execution.materialize(outlets_df))
        )
        < 1 / 5
    )
    star_df = spark.range(9000).selectExpr("id AS node", "if(id = 0, null, 0L) AS next")
    assert (
        largest_partition_fraction(
            paths._TraversalPlan(star_df).look_ahead(star_df, star_df, ["next"])
        )
        < 1 / 5
    )


@pytest.mark.parametrize("name", ["staged_coverage_check", "staged_river_set_check"])
def test_checks_over_many_files_avoid_collect_list_and_single_partition(
    spark, tmp_path, plan_of, name
):
    hour = datetime(2024, 1, 1)
    tables = {
        "staged_discharge": [
            (n % 3, f"f{n}", river, hour, 1.0, hour)
            for n in range(3000)
            for river in range(n % 4 + 1)
        ],
        "hourly_discharge": [(river, hour, 1.0) for river in range(3)],
        "river_network": [
            (river, river % 2, river, None, 1.0, 0.1) for river in range(3)
        ],
    }
    result_df = QUERIES[name](spark, archives.write(tables, tmp_path))
    assert not re.search("collect_list|SinglePartition", plan_of(result_df))
    assert_matches_sql(result_df, name, tmp_path)
