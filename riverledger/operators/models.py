"""Models trained on monthly history: flow forecasting, drought probability and seasonal regime clustering."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverledger.execution import run_concurrently, materialize, run_with_metrics
from riverledger.functions.quantiles import interpolate_quantile, collect_sorted_values
from riverledger.functions.times import BASELINE_START, MONTHLY, ONE_DAY
from riverledger.operators import series, status, strips

# Prior for the lag-1 autocorrelation: half of a river's anomaly persists into the next month. The
# prior has the same weight as one year of observations.
PRIOR_PERSISTENCE = 0.5
PRIOR_MONTHS = 12

# Clip anomalies to this many standard deviations, since more extreme outliers add no predictive value.
ANOMALY_LIMIT = 3

DRY_PERCENT = 25
RANK_BANDS = 10
REGIMES = 5

# Poor initialization can make k-means merge two regimes and split a third, so keep the best of several seeds.
REGIME_SEEDS = (1, 2, 3)


def forecast_flows(monthly: DataFrame, forecast_start: date) -> DataFrame:
    """Predict each river's flow one month ahead, for the months from `forecast_start` onward.

    Uses a Thomas-Fiering model on ln(1 + q), with a mean and standard deviation per river and calendar
    month, and a lag-1 autocorrelation of standardized anomalies per river. To avoid data leakage, these
    are fitted only on months before `forecast_start`, and each prediction uses no data after the previous month.

    The model is fitted on the yearly strips, which are sorted once. Only the forecast years are unpacked.
    """
    river_window = Window.partitionBy("river_id")
    ordered_window = river_window.orderBy("period")

    def sum_over_training_pairs(product_sql: str) -> Column:
        term_template = f"if(sampled[{{i}}] IS NULL, 0D, coalesce({product_sql}, 0D))"
        return F.sum(
            F.expr(" + ".join(term_template.format(i=i) for i in range(MONTHLY.width)))
        ).over(river_window)

    cross_product_sum = sum_over_training_pairs(
        "anomalies[{i}] * anomalies_before[{i}]"
    )
    lagged_square_sum = sum_over_training_pairs(
        "anomalies_before[{i}] * anomalies_before[{i}]"
    )
    z_score_sql = (
        "coalesce(try_divide(log1p(slots[{i}]) - log_mean[{i}], log_spread[{i}]), 0D)"
    )
    anomaly_sql = f"if(slots[{{i}}] IS NULL, null, greatest(-{ANOMALY_LIMIT}, least({z_score_sql}, {ANOMALY_LIMIT})))"
    is_consecutive_year = F.lag("period").over(ordered_window) == F.add_months(
        "period", -MONTHLY.width
    )
    prev_december_anomaly = F.when(
        is_consecutive_year, F.lag(F.element_at("anomalies", -1)).over(ordered_window)
    )
    yearly_strips = series.build_seasonal_strips(
        monthly.filter("q >= 0"),
        date.min,
        forecast_start - ONE_DAY,
        normal_q="avg({q})",
        log_mean="avg(log1p({q}))",
        log_spread="stddev_pop(log1p({q}))",
    )
    fitted_strips = (
        yearly_strips.withColumn(
            "anomalies", strips.build_slot_array(anomaly_sql, MONTHLY)
        )
        .withColumn(
            "anomalies_before",
            F.concat(
                F.array(prev_december_anomaly),
                F.slice("anomalies", 1, MONTHLY.width - 1),
            ),
        )
        .withColumn(
            "persistence",
            (cross_product_sum + PRIOR_MONTHS * PRIOR_PERSISTENCE)
            / (lagged_square_sum + PRIOR_MONTHS),
        )
        .filter(F.year("period") >= forecast_start.year)
    )
    log_prediction_sql = (
        "log_mean[slot] + log_spread[slot] * persistence * anomalies_before[slot]"
    )
    return (
        strips.unpack(fitted_strips, MONTHLY)
        .filter("anomalies_before[slot] IS NOT NULL AND normal_q[slot] IS NOT NULL")
        .selectExpr(
            "river_id",
            "add_months(period, slot) AS month_start",
            "q",
            "normal_q[slot] AS normal_q",
            f"greatest(0D, expm1({log_prediction_sql})) AS predicted_q",
        )
        .filter(F.col("month_start") >= forecast_start)
    )


def forecast_dry_probability(basin_flows: DataFrame, forecast_start: date) -> DataFrame:
    """Predict the probability that a basin's monthly flow is below its 25th percentile, from `forecast_start` onward.

    The model is a Markov chain pooled over all basins. A month's state is its flow decile in the basin's
    history, and the training months give the probability that each state is followed by a dry month.
    Calendar months that have never been dry, as in basins with no flow, are estimated separately.
    """
    is_training = F.col("month_start") < forecast_start
    historical_flows = collect_sorted_values(
        F.when(is_training & (F.col("month_start") >= BASELINE_START), F.col("q"))
    )
    # A flow that ties with a decile boundary counts as half above and half below it.
    sign_sum_sql = " + ".join(
        f"sign(q - get(record, int(size(record) * {k} / {RANK_BANDS})))"
        for k in range(1, RANK_BANDS)
    )
    labeled_months = materialize(
        basin_flows.groupBy("basin_id", F.month("month_start"))
        .agg(
            historical_flows.alias("record"),
            F.collect_list(F.struct("month_start", "q")).alias("years"),
        )
        .select(
            "basin_id",
            "record",
            interpolate_quantile("record", DRY_PERCENT).alias("dry_limit"),
            F.inline("years"),
        )
        .selectExpr(
            "basin_id",
            "month_start",
            "q < dry_limit AS is_dry",
            "get(record, 0) < dry_limit AS has_been_dry",
            f"coalesce(int(({RANK_BANDS - 1} + {sign_sum_sql}) / 2), -1) AS band",
        )
        .withColumn("band", status.previous_month_value("band", "basin_id"))
        .dropna(subset=["band", "is_dry"])
    )
    # Smooth the estimates for rare states by adding a year of pseudo-observations at the base rate.
    prior = F.when(F.col("has_been_dry"), DRY_PERCENT / 100).otherwise(0.0)
    smoothed_dry_count = (
        F.count_if(is_training & F.col("is_dry")) + PRIOR_MONTHS * prior
    )
    transition_probabilities = labeled_months.groupBy("band", "has_been_dry").agg(
        (smoothed_dry_count / (F.count_if(is_training) + PRIOR_MONTHS)).alias(
            "dry_probability"
        )
    )
    return (
        labeled_months.filter(~is_training)
        .join(F.broadcast(transition_probabilities), ["band", "has_been_dry"])
        .select("basin_id", "month_start", "is_dry", "dry_probability")
    )


def compute_seasonal_profiles(monthly: DataFrame) -> DataFrame:
    """Normalize baseline monthly means into `monthly_shares` for rivers with all twelve months and a positive total."""
    return (
        series.pack_river_strips(series.slice_days(monthly).filter("q >= 0"), MONTHLY)
        .groupBy("river_id")
        .agg(
            F.bit_or("valid").alias("valid"),
            strips.build_slot_array("avg(slots[{i}])", MONTHLY).alias("slots"),
        )
        .withColumn("total", strips.total(MONTHLY))
        .filter(f"bit_count(valid) = {MONTHLY.width} AND total > 0")
        .select(
            "river_id",
            strips.build_slot_array("slots[{i}] / total", MONTHLY).alias(
                "monthly_shares"
            ),
        )
    )


def cluster_seasonal_profiles(
    monthly: DataFrame, num_clusters: int = REGIMES
) -> DataFrame:
    """Cluster the rivers' seasonal profiles with k-means and compute each profile's distance to its centroid."""
    profiles, metrics = run_with_metrics(
        materialize,
        compute_seasonal_profiles(monthly),
        differ=F.min("monthly_shares") < F.max("monthly_shares"),
    )
    # K-means requires at least two distinct points.
    if metrics["differ"]:
        features = profiles.withColumn(
            "features", array_to_vector(F.col("monthly_shares"))
        )
        estimators = (
            KMeans(k=num_clusters, seed=seed, predictionCol="regime_id", maxIter=50)
            for seed in REGIME_SEEDS
        )
        models = run_concurrently(
            monthly.sparkSession,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )
    else:
        clustered = profiles.withColumn("regime_id", F.lit(0))
    centroids = clustered.groupBy("regime_id").agg(
        strips.build_slot_array("avg(monthly_shares[{i}])", MONTHLY).alias("centre")
    )
    squared_diffs_sql = "zip_with(monthly_shares, centre, (share, mean) -> (share - mean) * (share - mean))"
    return clustered.join(F.broadcast(centroids), "regime_id").selectExpr(
        "river_id",
        "monthly_shares",
        "regime_id",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS centre_distance",
    )
