"""Operators for routing state: the flow in every river at a given hour, from which routing resumes.

Saved snapshots identify their time by a token and their rivers by position. `select_snapshots_at`
converts them to rows keyed by river, which is the format the other functions expect.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverledger.execution import LookupTable, union_all
from riverledger.functions.grid import CRS
from riverledger.functions.times import (
    timestamp_ntz_lit,
    to_time_token,
    parse_time_token,
)
from riverledger.operators.running import with_running_aggregate
from riverledger.operators.salting import lookup_join

LOCAL = "local"
PUBLISHED = "published"

# Number of low-order bits dropped from the ordinal to bucket rivers for row numbering.
_BUCKET_BITS = 14

# The WGS 84 grid mapping, and the attributes of the forecast model's columns under the CF conventions.
_GRID_MAPPING = {
    "crs": CRS,
    "grid_mapping_name": "latitude_longitude",
    "semi_major_axis": 6378137.0,
    "inverse_flattening": 298.257223563,
}
INIT_ATTRIBUTES = {
    "rivid": {
        "long_name": "river reach identifier",
        "units": "1",
        "cf_role": "timeseries_id",
    },
    "time_s": {
        "long_name": "time",
        "standard_name": "time",
        "axis": "T",
        "calendar": "gregorian",
    },
    "qout": {
        "long_name": "discharge at the downstream end of the reach",
        "units": "m3 s-1",
        "coordinates": "lon lat",
        "cell_methods": "time: point",
        "Conventions": "CF-1.6",
        "featureType": "timeSeries",
        **_GRID_MAPPING,
    },
    "lat": {
        "long_name": "latitude",
        "standard_name": "latitude",
        "units": "degrees_north",
        "axis": "Y",
        "crs": CRS,
    },
    "lon": {
        "long_name": "longitude",
        "standard_name": "longitude",
        "units": "degrees_east",
        "axis": "X",
        "crs": CRS,
    },
}


def select_snapshots_at(
    saved_states: DataFrame, network: DataFrame, state_time: datetime | None
) -> DataFrame:
    """Select the local and published values at exactly `state_time`. `river_id` is null for unknown positions."""
    snapshots = saved_states.filter(
        (F.col("state_token") == to_time_token(timestamp_ntz_lit(state_time)))
        & F.col("site").isin(LOCAL, PUBLISHED)
    )
    return with_river_ids(snapshots, network).select("vpu", "site", "river_id", "q")


def with_river_ids(saved_states: DataFrame, network: DataFrame) -> DataFrame:
    """Look up `river_id` by region and ordinal, leaving it null if unmatched. Existing ids are preserved."""
    if "river_id" in saved_states.columns:
        rows_without_id = saved_states.filter("river_id IS NULL").drop("river_id")
        return with_river_ids(rows_without_id, network).unionByName(
            saved_states.filter("river_id IS NOT NULL")
        )
    return saved_states.join(
        network.select("vpu", "ordinal", "river_id"), ["vpu", "ordinal"], "left"
    )


def assign_row_positions(network: DataFrame) -> DataFrame:
    """Assign each river a zero-based `row_position` within its region, ordered by ordinal and then by id.

    Rivers are bucketed to avoid sorting a whole region in a single task.
    """
    bucket = F.shiftright("ordinal", _BUCKET_BITS)
    order_cols = ["ordinal", "river_id"]
    rivers = network.select("vpu", *order_cols)
    indexed_rivers = with_running_aggregate(
        rivers,
        "row_position",
        F.sum,
        F.lit(1),
        keys=["vpu"],
        bucket=bucket,
        order=order_cols,
    )
    return indexed_rivers.fillna(0, "row_position").drop("ordinal")


def _get_site_availability(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("vpu").agg(
        F.bool_or(F.col("site") == LOCAL).alias("has_local"),
        F.bool_or(F.col("site") == PUBLISHED).alias("has_published"),
    )


def _preferred_site_expr() -> Column:
    return F.when(F.col("has_published"), PUBLISHED).when(F.col("has_local"), LOCAL)


def select_preferred_sites(snapshots: DataFrame) -> DataFrame:
    """Select the `site` to initialize each region from: its published snapshot, falling back to the local one."""
    return _get_site_availability(snapshots).select(
        "vpu", _preferred_site_expr().alias("site")
    )


def select_recovery_sites(snapshots: DataFrame, network: DataFrame) -> DataFrame:
    """Select the local snapshots if every region has one; otherwise choose as in `select_preferred_sites`."""
    regions = (
        network.select("vpu")
        .distinct()
        .join(_get_site_availability(snapshots), "vpu", "left")
    )
    all_local = regions.agg(F.expr("bool_and(has_local IS TRUE)")).scalar()
    return regions.select(
        "vpu", F.when(all_local, LOCAL).otherwise(_preferred_site_expr()).alias("site")
    )


def check_snapshot_coverage(snapshots: DataFrame, network: DataFrame) -> DataFrame:
    """Count, per region, the rivers with a local value, with a published value, and with conflicting values."""
    river_values = (
        union_all([network.select("vpu", "river_id"), snapshots])
        .groupBy("vpu", "river_id")
        .agg(
            F.expr(
                f"max(q) FILTER (WHERE site = '{LOCAL}' AND river_id IS NOT NULL) AS local_q"
            ),
            F.expr(
                f"max(q) FILTER (WHERE site = '{PUBLISHED}' AND river_id IS NOT NULL) AS published_q"
            ),
            F.expr("count_if(river_id IS NULL) AS strays"),
        )
    )
    return river_values.groupBy("vpu").agg(
        F.count("river_id").alias("river_count"),
        F.count("local_q").alias("local_values"),
        F.count("published_q").alias("published_values"),
        F.expr("count_if(local_q != published_q) AS differing_values"),
        F.sum("strays").alias("stray_values"),
    )


def build_river_state(
    snapshots: DataFrame,
    sites: LookupTable,
    network: DataFrame,
    state_time: datetime | None,
) -> DataFrame:
    """Return each river's `q` from its region's selected snapshot. Missing values are not filled from the other site."""
    return (
        lookup_join(network.select("river_id", "vpu"), sites, "vpu", "left")
        .join(snapshots, ["vpu", "site", "river_id"], "left")
        .select(
            "river_id",
            "vpu",
            timestamp_ntz_lit(state_time).alias("state_time"),
            "site",
            "q",
        )
    )


def starting_state(
    saved_states: DataFrame, network: DataFrame, state_time: datetime | None
) -> DataFrame:
    """Return each river's state at `state_time` from the saved snapshots, preferring the published copy."""
    snapshots = select_snapshots_at(saved_states, network, state_time)
    return build_river_state(
        snapshots, LookupTable(select_preferred_sites(snapshots)), network, state_time
    )


def is_retained(watermark: datetime | None) -> Column:
    """Return the retention predicate: keep all non-local values, and local values at `watermark` (the last stored hour)."""
    return (F.col("site") != LOCAL) | F.col("state_token").eqNullSafe(
        to_time_token(timestamp_ntz_lit(watermark))
    )


def build_snapshot_inventory(
    saved_states: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return one row per saved snapshot with its age relative to the last stored hour, size and retention status."""
    state_time = F.col("state_time")
    watermark_ts = timestamp_ntz_lit(watermark)
    age_status = (
        F.when(state_time.isNull(), "malformed")
        .when(state_time == watermark_ts, "current")
        .when(state_time < watermark_ts, "older")
    )
    return (
        saved_states.groupBy("vpu", "site", "state_token")
        .agg(
            F.count("*").alias("value_count"),
            F.expr("count_if(q IS NULL) AS missing_count"),
        )
        .withColumn("state_time", parse_time_token("state_token"))
        .select(
            "vpu",
            "site",
            "state_token",
            "state_time",
            age_status.otherwise("newer").alias("verdict"),
            "value_count",
            "missing_count",
            is_retained(watermark).alias("kept"),
        )
    )


def count_region_inputs(
    network: DataFrame, weights: DataFrame, state: DataFrame
) -> DataFrame:
    """Count, per region, the rivers, the weight rows, and the rivers missing parameters or an initial flow."""
    combined_inputs = union_all(
        [
            network.selectExpr(
                "vpu", "true AS is_river", "k_s IS NULL OR x IS NULL AS is_bad"
            ),
            weights.selectExpr("vpu", "true AS is_weight"),
            state.select("vpu", "q"),
        ]
    )
    return combined_inputs.groupBy("vpu").agg(
        F.count("is_river").alias("river_count"),
        F.count_if("is_bad").alias("bad_params"),
        F.count("is_weight").alias("weight_rows"),
        F.expr("count(is_river) - count(q) AS unstarted_rivers"),
    )


def check_regions(
    network: DataFrame,
    weights: DataFrame,
    saved_states: DataFrame,
    watermark: datetime | None,
) -> DataFrame:
    """Return `count_region_inputs` for every region in any input table, with its snapshot site and readiness flag."""
    snapshots = select_snapshots_at(saved_states, network, watermark)
    sites = LookupTable(select_preferred_sites(snapshots))
    return (
        count_region_inputs(
            network, weights, build_river_state(snapshots, sites, network, watermark)
        )
        .join(saved_states.select("vpu").distinct(), "vpu", "full")
        .join(sites.rows, "vpu", "left")
        .fillna(0)
        .selectExpr(
            "vpu",
            "river_count",
            "bad_params",
            "weight_rows",
            "site AS state_site",
            "unstarted_rivers",
            "river_count > 0 AND weight_rows > 0 AND bad_params = 0 AND unstarted_rivers = 0 AS ok",
        )
    )


def validate_saved_state(saved_states: DataFrame, network: DataFrame) -> DataFrame:
    """Add `river_id`, `state_time` and a `fault` column with each row's first validation error, or null if valid."""
    validation_error = F.expr(
        f"""CASE WHEN site NOT IN ('{LOCAL}', '{PUBLISHED}') THEN 'unknown_site'
                 WHEN state_time IS NULL THEN 'malformed_token'
                 WHEN q IS NULL THEN 'missing_value'
                 WHEN river_id IS NULL THEN 'unknown_river' END"""
    )
    return (
        with_river_ids(saved_states, network)
        .withColumn("state_time", parse_time_token("state_token"))
        .withColumn("fault", validation_error)
    )


def get_latest_state(valid_states: DataFrame) -> DataFrame:
    """Return each river's latest value, preferring the published one on ties. Also supports streaming DataFrames."""
    latest_record = F.expr(
        f"max(struct(state_time, site = '{PUBLISHED}', site, q)) AS newest"
    )
    return (
        valid_states.groupBy("river_id", "vpu")
        .agg(latest_record)
        .select("river_id", "vpu", "newest.state_time", "newest.site", "newest.q")
    )


def format_init_label(state_time: datetime) -> str:
    """Format the forecast model's state label. It uses only the date, so 23:00 maps to hour 00 of the same day."""
    return f"{state_time:%Y%m%d}00"


def with_init_attributes(initial_flows: DataFrame, state_time: datetime) -> DataFrame:
    """Attach `INIT_ATTRIBUTES` to the initial flows for `state_time` as column metadata, which Parquet preserves."""
    attributes = INIT_ATTRIBUTES | {
        "time_s": INIT_ATTRIBUTES["time_s"] | {"units": f"seconds since {state_time}"}
    }
    return initial_flows.select(
        *(
            F.col(name).alias(name, metadata=attributes.get(name, {}))
            for name in initial_flows.columns
        )
    )


def forecast_inits(state: DataFrame, state_time: datetime) -> DataFrame:
    """Convert the state to initial flows for the forecast model, which requires non-negative flows and 32-bit ids."""
    initial_flows = state.select(
        "river_id",
        "vpu",
        F.lit(format_init_label(state_time)).alias("init_label"),
        F.col("river_id").try_cast("int").alias("rivid"),
        timestamp_ntz_lit(state_time).alias("valid_time"),
        F.lit(0).alias("time_s"),
        F.expr("if(q < 0, 0D, q) AS qout"),
        F.lit(0.0).alias("lat"),
        F.lit(0.0).alias("lon"),
    )
    return with_init_attributes(initial_flows, state_time)
