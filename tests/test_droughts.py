"""Tests for drought event detection when pixels and patch-months exceed the per-task row limit."""

from datetime import date

from riverledger import execution
from riverledger.operators import droughts
from tests.comparing import assert_same_rows


def test_pixels_and_patch_months_are_partitioned_by_row_count(
    spark, table, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 2)
    may, june = date(2020, 5, 1), date(2020, 6, 1)
    pixel_rows = [
        (basin, 0, column) for basin in range(20) for column in (basin, basin + 1)
    ]
    status_rows = [(basin, may, 3 if basin == 10 else 1) for basin in range(20)] + [
        (19, june, 1)
    ]
    severe_df = droughts.select_severe_months(
        table("basin_id bigint, month_start date, status_class int", status_rows)
    )

    patches_df = droughts.build_patches(
        table("basin_id bigint, pixel_row int, pixel_col int", pixel_rows).coalesce(1)
    )
    members_df, extents_df = droughts.assign_events(severe_df, patches_df)

    assert len(patches_df.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert extents_df.rdd.getNumPartitions() == 12
    expected = [(may, 0, may, 10, 10, may, 11), (may, 11, june, 9, 10, may, 10)]
    assert_same_rows(droughts.summarise_events(members_df, extents_df), expected)
