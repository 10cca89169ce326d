"""Totals over every grouping, stored daily summaries, level shifts, outliers and tables for fast questions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.config import DEFAULT_PERIOD, TAXI_ZONES
from tripframe.functions.columns import month_label, tip_ratio
from tripframe.functions.sql import register_trip_functions
from tripframe.operators.lookup import lookup_join, zone_attributes
from tripframe.operators.segments import demand_segments
from tripframe.plans.common import CLEAN_TRIPS_SQL, clean_rows_sql, load_clean_rows, load_clean_trips
from tripframe.session import new_work_dir
from tripframe.sources.clustered import read_clustered, write_clustered
from tripframe.sources.tables import read_table


def tip_ratio_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip ratio by month, borough and payment type, with every subtotal and the grand total.

    A column that is totalled over is null and its all_ flag true. Trips are summed per zone
    before zones become boroughs and before the groupings multiply the rows.
    """
    trips = load_clean_trips(spark, data_dir)
    ratio = F.when(F.col("total") != 0.0, tip_ratio())
    sums = trips.groupBy(month_label("dropoff_ts").alias("month"), "zone_id", "payment_type").agg(
        F.count("*").alias("trips"), F.count(ratio).alias("ratio_trips"), F.sum(ratio).alias("ratios")
    )
    zones = zone_attributes(read_table(spark, data_dir, TAXI_ZONES)).select("zone_id", "borough")
    levels = {"month": "all_months", "borough": "all_boroughs", "payment_type": "all_payment_types"}
    flags = [(F.grouping(level) == 1).alias(flag) for level, flag in levels.items()]
    ratios = (F.sum("ratios") / F.nullif(F.sum("ratio_trips"), F.lit(0))).alias("avg_tip_ratio")
    return lookup_join(sums, zones, "zone_id").cube(*levels).agg(*flags, F.sum("trips").alias("trips"), F.sum("ratio_trips").alias("ratio_trips"), ratios)


TIP_RATIO_WITH_TOTALS_SQL = f"""
WITH t AS (SELECT strftime(dropoff_ts, '%Y-%m') AS month, z.Borough AS borough, payment_type,
                  CASE WHEN total <> 0 AND total - tolls <> 0 THEN tip / (total - tolls) END AS ratio
           FROM ({CLEAN_TRIPS_SQL}) c LEFT JOIN taxi_zones z ON z.LocationID = c.zone_id)
SELECT month, borough, payment_type, grouping(month) = 1 AS all_months, grouping(borough) = 1 AS all_boroughs,
       grouping(payment_type) = 1 AS all_payment_types, count(*) AS trips, count(ratio) AS ratio_trips, avg(ratio) AS avg_tip_ratio
FROM t GROUP BY CUBE (month, borough, payment_type)
"""

HLL_BITS = 14  # a relative error of 0.8% in the number of routes
KLL_SIZE = 800  # a rank error of under 0.5%

DATE_RANGES = (
    (dt.date(2021, 12, 1), dt.date(2021, 12, 31)),
    (dt.date(2021, 12, 24), dt.date(2022, 1, 2)),
    (dt.date(2022, 1, 17), dt.date(2022, 2, 13)),
    (dt.date(2021, 12, 1), dt.date(2022, 2, 28)),
)


def store_daily_summaries(rows: DataFrame, table: str) -> None:
    """Store one summary for each pickup date of ``rows`` (raw trip rows), replacing those dates only.

    A summary holds the number of trips and two sketches: of the distinct pairs of pickup and dropoff
    zone, and of the charged totals other than NaN.
    """
    route = F.when(F.col("DOLocationID").isNotNull(), F.xxhash64(F.col("PULocationID").cast("bigint"), F.col("DOLocationID").cast("bigint")))
    total = F.col("total_amount").cast("double")
    summaries = rows.groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg(route, HLL_BITS).alias("routes"),
        F.kll_sketch_agg_double(F.when(~F.isnan(total), total), KLL_SIZE).alias("totals"),
    )
    writer = summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(table)


def summarize_ranges(spark: SparkSession, table: str, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips, distinct routes and median total of each range of dates, from the stored summaries alone."""
    asked = spark.createDataFrame(list(dict.fromkeys(ranges)), "from_date date, to_date date")
    days = asked.withColumn("day", F.explode(F.sequence("from_date", "to_date")))
    stored = spark.read.schema("trips bigint, routes binary, totals binary, day date").parquet(table)
    merged = stored.join(F.broadcast(days), "day").groupBy("from_date", "to_date").agg(
        F.sum("trips").alias("trips"), F.hll_union_agg("routes").alias("routes"), F.kll_merge_agg_double("totals", KLL_SIZE).alias("totals")
    )
    median = F.when(F.kll_sketch_get_n_double("totals") > 0, F.kll_sketch_get_quantile_double("totals", F.lit(0.5)))
    return merged.select("from_date", "to_date", "trips", F.hll_sketch_estimate("routes").alias("routes"), median.alias("median_total"))


def date_range_summaries(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] = DATE_RANGES, table: str | None = None
) -> DataFrame:
    """Summarize each day's trips once and answer questions about ranges of dates from the summaries."""
    table = table or new_work_dir(spark, "daily-summaries")
    store_daily_summaries(load_clean_rows(spark, data_dir), table)
    return summarize_ranges(spark, table, ranges)


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of at least a week in which each pickup zone's daily trips keep their level."""
    return demand_segments(load_clean_trips(spark, data_dir), DEFAULT_PERIOD)


def usual_charges(rows: DataFrame) -> DataFrame:
    """Exact median total and number of trips of each route (pickup_zone, dropoff_zone).

    Equal totals are counted first, so a busy route is ranked over its distinct amounts.
    """
    amounts = rows.groupBy("pickup_zone", "dropoff_zone", "total").agg(F.count("*").alias("n"))
    route = Window.partitionBy("pickup_zone", "dropoff_zone")
    placed = amounts.withColumns({"upto": F.sum("n").over(route.orderBy("total")), "all": F.sum("n").over(route)})
    # Half of each middle place's value: both are the same place if the number is odd.
    holds = lambda place: ((place > F.col("upto") - F.col("n")) & (place <= F.col("upto"))).cast("int")
    lower, upper = F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1
    middle = placed.withColumn("halves", holds(lower) + holds(upper)).where("halves > 0")
    return middle.groupBy("pickup_zone", "dropoff_zone").agg((F.sum(F.col("total") * F.col("halves")) / 2).alias("usual_total"), F.max("all").alias("route_trips"))


def overcharged_trips(spark: SparkSession, data_dir: str, times: float = 3.0, least_trips: int = 5) -> DataFrame:
    """Trips charged over ``times`` the median of their route, on routes with ``least_trips`` or more."""
    rows = load_clean_rows(spark, data_dir).select(
        F.col("tpep_pickup_datetime").alias("pickup_ts"),
        F.col("tpep_dropoff_datetime").alias("dropoff_ts"),
        F.col("PULocationID").cast("bigint").alias("pickup_zone"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_zone"),
        F.col("total_amount").cast("double").alias("total"),
    )
    rows = rows.where(F.col("dropoff_zone").isNotNull() & ~F.isnan("total"))
    usual = usual_charges(rows).where((F.col("route_trips") >= least_trips) & (F.col("usual_total") > 0))
    found = lookup_join(rows, usual, ["pickup_zone", "dropoff_zone"], "inner").where(F.col("total") - times * F.col("usual_total") > 0.001)
    return found.select("pickup_ts", "dropoff_ts", "pickup_zone", "dropoff_zone", "total", "usual_total", "route_trips")


OVERCHARGED_TRIPS_SQL = f"""
WITH t AS (SELECT tpep_pickup_datetime AS pickup_ts, tpep_dropoff_datetime AS dropoff_ts, PULocationID AS pickup_zone,
                  DOLocationID AS dropoff_zone, total_amount AS total
           FROM ({clean_rows_sql()}) r WHERE DOLocationID IS NOT NULL AND NOT isnan(total_amount)),
m AS (SELECT pickup_zone, dropoff_zone, median(total) AS usual_total, count(*) AS route_trips FROM t GROUP BY ALL)
SELECT pickup_ts, dropoff_ts, pickup_zone, dropoff_zone, total, usual_total, route_trips
FROM t JOIN m USING (pickup_zone, dropoff_zone)
WHERE route_trips >= 5 AND usual_total > 0 AND total - 3 * usual_total > 0.001
"""


def clustered_trip_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the clean trips so that a question about one zone or one day reads few of the files."""
    table = table or new_work_dir(spark, "clustered-trips")
    write_clustered(load_clean_trips(spark, data_dir), table)
    return read_clustered(spark, table)


HOURLY_CARD_TIP_RATIO = """
SELECT h.hour_start, count(*) AS card_trips, avg(tip_ratio(tip, total, tolls)) AS avg_tip_ratio
FROM {trips} t, LATERAL trip_hours(t.pickup_ts, t.dropoff_ts) h
WHERE payment_type = 1 AND total <> 0 AND tip_ratio(tip, total, tolls) IS NOT NULL
GROUP BY h.hour_start
"""


def sql_trip_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly card tip ratio, asked in SQL that calls ``tip_ratio`` and ``trip_hours``."""
    register_trip_functions(spark)
    return spark.sql(HOURLY_CARD_TIP_RATIO, trips=load_clean_trips(spark, data_dir))


SQL_TRIP_FUNCTIONS_SQL = f"""
SELECT h AS hour_start, count(*) AS card_trips, avg(tip / (total - tolls)) AS avg_tip_ratio
FROM ({CLEAN_TRIPS_SQL}) c, unnest(generate_series(date_trunc('hour', pickup_ts), date_trunc('hour', greatest(pickup_ts, dropoff_ts)), INTERVAL 1 HOUR)) s(h)
WHERE payment_type = 1 AND total <> 0 AND total - tolls <> 0 GROUP BY h
"""
