"""Learned and graph analytics over trips: tip-ratio model, card classifier, demand
forecast, hourly clusters and zone-flow PageRank.

Feature extraction, grouping, fitting and the PageRank steps all run as Spark jobs.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.config import CARD_PAYMENT, DEFAULT_PERIOD, N_ZONES, TRIP_COLUMNS
from tripframe.functions.columns import hour_label
from tripframe.operators import hourly
from tripframe.operators.lookup import lookup_join
from tripframe.operators.cleaning import in_period, qualifying_card_trips
from tripframe.plans.common import load_clean_trips, load_trip_hours, trip_records
from tripframe.session import materialize, remove_own_folder

CASH_PAYMENT = 2


# ---------------------------------------------------------------------------
# Tip-ratio model: medians per segment, chosen on held-out data
# ---------------------------------------------------------------------------

# Candidate segmentations of qualifying trips; the empty one is the global median.
SEGMENTATIONS = (
    (),
    ("has_tolls",),
    ("pickup_hour",),
    ("zone_id",),
    ("zone_id", "has_tolls"),
    ("pickup_hour", "has_tolls"),
    ("weekday", "pickup_hour"),
)
PRIOR_TRIPS = 30  # trips that the global median counts for in a segment


def ratio_features(trips: DataFrame) -> DataFrame:
    """Features from times, pickup zone and tolls only (nothing from tip or totals)."""
    return trips.withColumns(
        {
            "pickup_hour": F.hour("pickup_ts"),
            "weekday": F.dayofweek("pickup_ts"),
            "has_tolls": (F.col("tolls") > 0).cast("int"),
        }
    )


def segment(columns: tuple[str, ...]) -> Column:
    """A trip's segment as text: the values of ``columns`` behind a word that all trips share."""
    return F.concat_ws("/", F.lit("all"), *(F.col(c).cast("string") for c in columns))


def by_segmentation(trips: DataFrame, segmentations: Sequence[tuple[str, ...]]) -> DataFrame:
    """Each trip's ratio once per segmentation: ratio, segmentation (its number) and segment."""
    options = [F.struct(F.lit(i).alias("segmentation"), segment(c).alias("segment")) for i, c in enumerate(segmentations)]
    return trips.select("ratio", F.inline(F.array(*options)))


def fit_segment_medians(
    train: DataFrame, segmentations: Sequence[tuple[str, ...]], prior_trips: int = PRIOR_TRIPS
) -> tuple[float | None, DataFrame]:
    """The overall median and each segment's, drawn to the overall one the fewer trips it has.

    All segmentations are fitted in one pass over ``train``; the first must be the empty one.
    """
    medians = by_segmentation(train, segmentations).groupBy("segmentation", "segment")
    medians = medians.agg(F.percentile_approx("ratio", 0.5, 10_000).alias("own"), F.count(F.lit(1)).alias("n"))
    medians, _ = materialize(medians, "segment-medians")
    overall = medians.where("segmentation = 0").first()
    overall = overall["own"] if overall else None
    blended = (F.col("own") * F.col("n") + F.lit(overall) * prior_trips) / (F.col("n") + prior_trips)
    return overall, medians.select("segmentation", "segment", blended.alias("segment_median"))


def choose_segmentation(fit: DataFrame, validate: DataFrame) -> tuple[str, ...]:
    """The candidate segmentation with the lowest mean absolute error on ``validate``."""
    overall, medians = fit_segment_medians(fit, SEGMENTATIONS)
    predicted = lookup_join(by_segmentation(validate, SEGMENTATIONS), medians, ["segmentation", "segment"])
    error = F.avg(F.abs(F.coalesce("segment_median", F.lit(overall)) - F.col("ratio")))
    errors = predicted.groupBy("segmentation").agg(error.alias("error"))  # a row per candidate
    best = errors.where("error IS NOT NULL").orderBy("error", "segmentation").first()
    return SEGMENTATIONS[best["segmentation"]] if best else ()


def tip_ratio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the card tip ratio of February trips from December and January.

    The segmentation is chosen by fitting on December and validating on January; the chosen
    one is refitted on both months. Predictions are never null: a trip outside any fitted
    segment gets the training median.
    """
    q = ratio_features(qualifying_card_trips(load_clean_trips(spark, data_dir)))
    chosen = choose_segmentation(q.where(F.col("month") == "2021-12"), q.where(F.col("month") == "2022-01"))
    overall, medians = fit_segment_medians(q.where(F.col("month").isin("2021-12", "2022-01")), [(), chosen])
    medians = medians.where("segmentation = 1").drop("segmentation")
    test = q.where(F.col("month") == "2022-02").withColumn("segment", segment(chosen))
    predicted = F.coalesce("segment_median", F.lit(overall)).alias("predicted_ratio")
    return lookup_join(test, medians, "segment").select(*TRIP_COLUMNS, predicted)


# ---------------------------------------------------------------------------
# Card-payment classifier: logistic regression with Spark ML
# ---------------------------------------------------------------------------


FIT_TRIPS = 1_000_000
FIT_PASSES = 200


def payment_features(trips: DataFrame) -> DataFrame:
    """Time, duration and amount features for telling card from cash payments."""
    minutes = (F.unix_timestamp("dropoff_ts") - F.unix_timestamp("pickup_ts")) / 60.0
    return trips.withColumns(
        {
            "pickup_hour": F.hour("pickup_ts").cast("double"),
            "weekday": F.dayofweek("pickup_ts").cast("double"),
            "log_minutes": F.log1p(F.greatest(minutes, F.lit(0.0))),
            "backwards": (minutes < 0).cast("double"),
            "tip_share": F.when(F.col("total") != 0, F.col("tip") / F.col("total")).otherwise(0.0),
            "has_tip": (F.col("tip") != 0).cast("double"),
            "zone_index": F.col("zone_id").cast("double"),
        }
    )


def card_classifier_pipeline() -> Pipeline:
    """One-hot zone and hour, scaled amounts, then logistic regression on ``is_card``."""
    onehot = OneHotEncoder(
        inputCols=["zone_index", "pickup_hour"], outputCols=["zone_vec", "hour_vec"], handleInvalid="keep"
    )
    numeric = VectorAssembler(
        inputCols=["tip", "total", "tolls", "log_minutes", "backwards", "tip_share", "has_tip", "weekday"], outputCol="numeric"
    )
    scaler = StandardScaler(inputCol="numeric", outputCol="numeric_scaled")
    features = VectorAssembler(inputCols=["zone_vec", "hour_vec", "numeric_scaled"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="is_card", maxIter=FIT_PASSES, regParam=0.001)
    return Pipeline(stages=[onehot, numeric, scaler, features, lr])


def card_payment_classifier(spark: SparkSession, data_dir: str, fit_trips: int = FIT_TRIPS) -> DataFrame:
    """Label every clean trip with its likely payment kind, card or cash.

    The model learns from about ``fit_trips`` clean trips paid by card or cash, taken by hash,
    and scores all clean trips.
    """
    trips = payment_features(load_clean_trips(spark, data_dir))
    labelled = trips.where(F.col("payment_type").isin(CARD_PAYMENT, CASH_PAYMENT)).withColumn(
        "is_card", (F.col("payment_type") == CARD_PAYMENT).cast("double")
    )
    share = min(1.0, fit_trips / max(labelled.count(), 1))
    chosen = F.pmod(F.xxhash64(*TRIP_COLUMNS), F.lit(1_000_000)) < share * 1_000_000
    model = card_classifier_pipeline().fit(labelled.where(chosen))
    if model.stages[-1].summary.totalIterations >= FIT_PASSES:
        warnings.warn(f"the card classifier did not converge in {FIT_PASSES} passes", stacklevel=2)
    scored = model.transform(trips)
    p_card = vector_to_array("probability")[1]
    return scored.select(
        *TRIP_COLUMNS,
        p_card.alias("card_probability"),
        F.when(p_card >= 0.5, F.lit("card")).otherwise(F.lit("cash")).alias("predicted_kind"),
    )


# ---------------------------------------------------------------------------
# Demand forecast: median of the same hour in previous weeks
# ---------------------------------------------------------------------------

FORECAST_START = "2022-02-22 00:00:00"
FORECAST_HOURS = 168
WEEKS_BACK = 4


def hourly_demand(trip_hours: DataFrame, start: str, end: str) -> DataFrame:
    """Trip-hours per clock hour in [start, end), with 0 for hours without trips."""
    counts = trip_hours.groupBy("hour_start").agg(F.count(F.lit(1)).alias("y"))
    hours = trip_hours.sparkSession.range(1).select(
        F.explode(
            F.sequence(
                F.expr(f"TIMESTAMP_NTZ '{start}'"),
                F.expr(f"TIMESTAMP_NTZ '{end}' - INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    )
    return hours.join(counts, "hour_start", "left").select("hour_start", F.coalesce("y", F.lit(0)).alias("y"))


def seasonal_median_forecast(
    demand: DataFrame, start: str, hours: int = FORECAST_HOURS, weeks: int = WEEKS_BACK
) -> DataFrame:
    """Forecast each hour of [start, start + hours) as the median of the same hour-of-week
    over the previous ``weeks`` weeks; the median ignores a single holiday week.

    Only demand before ``start`` is read.
    """
    history = demand.where(F.col("hour_start") < F.expr(f"TIMESTAMP_NTZ '{start}'"))
    targets = demand.sparkSession.range(hours).select(
        F.expr(f"TIMESTAMP_NTZ '{start}' + make_dt_interval(0, CAST(id AS INT), 0, 0)").alias("hour_start")
    )
    lags = targets.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(weeks)))).withColumn(
        "lag_hour", F.col("hour_start") - F.make_dt_interval(F.col("k") * 7)
    )
    joined = lags.join(history.withColumnRenamed("hour_start", "lag_hour"), "lag_hour", "left")
    return joined.groupBy("hour_start").agg(
        F.coalesce(F.median("y"), F.lit(0.0)).cast("double").alias("forecast_trip_hours")
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-hours forecast for each hour of the period's last week from the weeks before."""
    demand = hourly_demand(load_trip_hours(spark, data_dir), DEFAULT_PERIOD.start_sql, DEFAULT_PERIOD.end_sql)
    return seasonal_median_forecast(demand, FORECAST_START)


# ---------------------------------------------------------------------------
# Clusters of clock hours by their zone-share vectors (k-means)
# ---------------------------------------------------------------------------


def hourly_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 5) -> DataFrame:
    """Assign each clock hour to one of ``k`` k-means clusters of its zone-share vector."""
    vectors = hourly.hourly_zone_vector(load_trip_hours(spark, data_dir)).withColumn(
        "features", array_to_vector("zone_shares")
    )
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(vectors)
    return model.transform(vectors).select(
        "hour_start",
        hour_label("hour_start").alias("hour"),
        F.hour("hour_start").alias("hour_of_day"),
        F.col("cluster").cast("int").alias("cluster"),
    )


# ---------------------------------------------------------------------------
# PageRank over the zone-to-zone flow graph
# ---------------------------------------------------------------------------

DAMPING = 0.85
STEPS = 4  # power iterations between two writes of the ranks
TOLERANCE = 1e-12  # largest error of all ranks together


def zone_flow_edges(raw: DataFrame, n_zones: int = N_ZONES) -> DataFrame:
    """Edge weights: trips per (pickup zone, dropoff zone), pickup in the period."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    valid = raw.where(
        in_period("tpep_pickup_datetime", DEFAULT_PERIOD) & pu.between(1, n_zones) & do.between(1, n_zones)
    )
    return valid.groupBy(pu.alias("src"), do.alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of ``nodes`` (zone_id) over weighted edges (src, dst, w) by power iteration.

    In a step every node passes its rank along its edges and gets its base share. Ranks of
    nodes without an edge out spread evenly over all nodes; that raises every rank by one
    factor, so the steps leave it out and the ranks are scaled to a sum of 1 in the end. Every
    few steps the ranks are written to the shared folder. Steps shrink the remaining
    error by ``damping`` at least, which tells from the last change when to stop.
    """
    spark = edges.sparkSession
    part = damping * F.col("w") / F.sum("w").over(Window.partitionBy("src"))
    flows, flows_dir = materialize(edges.select(F.col("src").alias("zone_id"), "dst", part.alias("part")), "zone-flows")
    base = nodes.select("zone_id", F.lit((1 - damping) / max(nodes.count(), 1)).alias("rank"))
    ranks, ranks_dir, shrink = base, None, damping**STEPS
    while True:
        new = ranks
        for _ in range(STEPS):
            passed = new.join(flows, "zone_id").select(F.col("dst").alias("zone_id"), (F.col("rank") * F.col("part")).alias("rank"))
            new = passed.unionByName(base).groupBy("zone_id").agg(F.sum("rank").alias("rank"))
        new, new_dir = materialize(new, "zone-ranks")
        moved = F.sum(F.abs(F.col("rank") - F.col("before")))
        change, total = new.join(ranks.withColumnRenamed("rank", "before"), "zone_id").agg(moved, F.sum("rank")).first()
        if ranks_dir:
            remove_own_folder(spark, ranks_dir)
        ranks, ranks_dir = new, new_dir
        if not total or change * shrink / (1 - shrink) <= tolerance * total:
            remove_own_folder(spark, flows_dir)
            return ranks.select("zone_id", (F.col("rank") / F.lit(total)).alias("rank"))


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every zone over the trip flow between zones."""
    zones = spark.range(1, N_ZONES + 1).withColumnRenamed("id", "zone_id")
    return pagerank(zone_flow_edges(trip_records(spark, data_dir)), zones)


# DuckDB SQL reaching the same ranks by 300 rounds of power iteration from the uniform
# vector (the error shrinks by 0.85 per round), dangling zones spreading their rank evenly.
ZONE_FLOW_PAGERANK_SQL = """
WITH RECURSIVE
e AS (SELECT CAST(PULocationID AS BIGINT) AS src, CAST(DOLocationID AS BIGINT) AS dst, CAST(count(*) AS DOUBLE) AS w
      FROM trip_records
      WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
        AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265
      GROUP BY ALL),
p AS (SELECT e.src, e.dst, e.w / sum(e.w) OVER (PARTITION BY e.src) AS pr FROM e),
r(it, zone_id, rank) AS (
  SELECT 0, CAST(range AS BIGINT), 1.0 / 265 FROM range(1, 266)
  UNION ALL
  SELECT it, zone_id, rank FROM (
    SELECT n.it + 1 AS it, n.zone_id,
           0.15 / 265 + 0.85 * (coalesce(c.inflow, 0)
             + (SELECT coalesce(sum(d.rank), 0) FROM r d WHERE d.zone_id NOT IN (SELECT src FROM p)) / 265) AS rank
    FROM r n
    LEFT JOIN (SELECT p.dst, sum(s.rank * p.pr) AS inflow FROM r s JOIN p ON p.src = s.zone_id GROUP BY p.dst) c
      ON c.dst = n.zone_id
  ) WHERE it <= 300)
SELECT zone_id, rank FROM r WHERE it = 300
"""
