"""Analytical reports over clean trips and trip-hours.

Each report aggregates before it joins or ranks: lookups (zones, payment types) are joined
to per-key aggregates, rankings run inside one clock hour or zone, and rolling windows are
built from daily partial sums, so no step gathers raw trips into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.config import CARD_PAYMENT, DEFAULT_PERIOD, PAYMENT_TYPES, TAXI_ZONES
from tripframe.functions.columns import checked_zone, hour_floor, hour_label, month_label, ntz_literal
from tripframe.operators import hourly, monthly
from tripframe.operators import quality as quality_ops
from tripframe.operators.cleaning import qualifying_card_trips
from tripframe.operators.lookup import lookup_join, zone_attributes
from tripframe.plans.common import (
    CLEAN_TRIPS_SQL,
    QUALIFYING_TRIPS_SQL,
    TRIP_HOURS_SQL,
    load_clean_trips,
    load_trip_hours,
    trip_records,
)
from tripframe.session import materialize
from tripframe.sources.tables import read_table


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_attributes(read_table(spark, data_dir, TAXI_ZONES))


def monthly_tip_ratio_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly card tip ratio and trip count per pickup zone."""
    return monthly.monthly_tip_ratio(load_clean_trips(spark, data_dir), by=("zone_id",))


def monthly_tip_ratio_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly card tip ratio and trip count per borough of the pickup zone (null: unknown zone)."""
    sums = monthly.ratio_sums(load_clean_trips(spark, data_dir), ("month", "zone_id"))
    zones = _zones(spark, data_dir).select("zone_id", "borough")
    joined = lookup_join(sums, zones, "zone_id")
    return joined.groupBy("month", "borough").agg(
        (F.sum("ratio_sum") / F.sum("trip_count")).alias("avg_tip_ratio"),
        F.sum("trip_count").alias("trip_count"),
    )


def hourly_borough_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour and borough: trip-hours and the share of the hour's trip-hours."""
    counts = hourly.hourly_zone_counts(load_trip_hours(spark, data_dir))
    zones = _zones(spark, data_dir).select("zone_id", "borough")
    by_borough = (
        lookup_join(counts, zones, "zone_id")
        .groupBy("hour_start", "borough")
        .agg(F.sum("trip_hours").alias("trip_hours"))
    )
    return hourly.with_share(by_borough, "hour_start")


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-row daily profile: trip-hours, tip mean and deviation, top payment type and zone."""
    th = load_trip_hours(spark, data_dir).withColumn("hour_of_day", F.hour("hour_start"))
    prof = hourly.profile_from_cells(hourly.hour_cells(th, "hour_of_day"), "hour_of_day", check_zones=False)
    return prof.select("hour_of_day", "trip_hours", "tip_avg", "tip_stddev", "top_payment_type", "top_zone_id")


def daily_tip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: clean trips, tip mean and deviation, and the share paid by card."""
    t = load_clean_trips(spark, data_dir)
    return t.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip").alias("tip_avg"),
        F.stddev_pop("tip").alias("tip_stddev"),
        F.avg(F.when(F.col("payment_type") == CARD_PAYMENT, 1.0).otherwise(0.0)).alias("card_share"),
    )


def zone_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: its busiest clock hour (earliest on ties), that count and its total."""
    counts = hourly.hourly_zone_counts(load_trip_hours(spark, data_dir))
    return counts.groupBy("zone_id").agg(
        F.min_by("hour_start", F.struct(-F.col("trip_hours"), F.col("hour_start"))).alias("peak_hour_start"),
        F.max("trip_hours").alias("peak_trip_hours"),
        F.sum("trip_hours").alias("total_trip_hours"),
    )


def top_zones_per_hour(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per clock hour, the ``k`` zones with the most trip-hours (ties to the lower zone)."""
    shares = hourly.hourly_zone_shares(load_trip_hours(spark, data_dir))
    order = Window.partitionBy("hour_start").orderBy(F.col("trip_hours").desc(), F.col("zone_id"))
    ranked = shares.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("hour_start", "rank", "zone_id", "trip_hours", "share")


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and payment type: clean trips, the type's name and its share of the month."""
    t = load_clean_trips(spark, data_dir).withColumn("month", month_label("dropoff_ts"))
    counts = t.groupBy("month", "payment_type").agg(F.count(F.lit(1)).alias("trips"))
    names = read_table(spark, data_dir, PAYMENT_TYPES).select("payment_type", "payment_name")
    named = lookup_join(counts, names, "payment_type")
    return hourly.with_share(named, "month", "trips").select(
        "month", "payment_type", "payment_name", "trips", "share"
    )


def monthly_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: clean trips, card trips, revenue, tips and tolls (refunds subtract)."""
    t = load_clean_trips(spark, data_dir).withColumn("month", month_label("dropoff_ts"))
    return t.groupBy("month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("payment_type") == CARD_PAYMENT, 1)).alias("card_trips"),
        F.sum("total").alias("revenue"),
        F.sum("tip").alias("tips"),
        F.sum("tolls").alias("tolls"),
    )


def trips_with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with the borough, zone name and service zone of their pickup zone."""
    trips = load_clean_trips(spark, data_dir)
    joined = lookup_join(trips, _zones(spark, data_dir), "zone_id")
    return joined.select(*trips.columns, "borough", "zone_name", "service_zone")


def rolling_7day_tip_ratio(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """For each day of the period: card tip ratio and trip count over the ``days`` days ending then.

    Daily partial sums are spread to the windows they belong to and summed per window end,
    so the rolling window needs no ordered, single-partition pass.
    """
    q = qualifying_card_trips(load_clean_trips(spark, data_dir))
    daily = q.groupBy(F.to_date("dropoff_ts").alias("day")).agg(
        F.sum("ratio").alias("ratio_sum"), F.count(F.lit(1)).alias("n")
    )
    spread = daily.withColumn("window_end_date", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))))
    sums = spread.groupBy("window_end_date").agg(F.sum("ratio_sum").alias("ratio_sum"), F.sum("n").alias("n"))
    start = DEFAULT_PERIOD.start.date().isoformat()
    last = (DEFAULT_PERIOD.end.date()).isoformat()
    calendar = spark.range(1).select(
        F.explode(
            F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(last)), 1))
        ).alias("window_end_date")
    )
    joined = calendar.join(sums, "window_end_date", "left")
    return joined.select(
        "window_end_date",
        (F.col("ratio_sum") / F.col("n")).alias("avg_tip_ratio"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("trip_count"),
    )


def hourly_zone_share_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour: L1 distance of its zone-share vector from the mean vector of its hour of day.

    Computed on the sparse shares: with S the hour's zones and m the mean vector (which sums
    to 1), the distance is ``1 + sum over S of (|v - m| - m)``.
    """
    shares, _ = materialize(
        hourly.hourly_zone_shares(load_trip_hours(spark, data_dir)).withColumns(
            {"zone_id": checked_zone("zone_id"), "hour_of_day": F.hour("hour_start")}
        ),
        "zone-shares",
    )
    hours_per_hod = shares.groupBy("hour_of_day").agg(F.countDistinct("hour_start").alias("hours"))
    sums = shares.groupBy("hour_of_day", "zone_id").agg(F.sum("share").alias("share_sum"))
    # Hours of day (24) and checked zone ids (265) bound both sides below 24 x 265 rows, so
    # they are broadcast and the hourly shares are never shuffled for these joins.
    mean = sums.join(F.broadcast(hours_per_hod), "hour_of_day").select(
        "hour_of_day", "zone_id", (F.col("share_sum") / F.col("hours")).alias("mean_share")
    )
    terms = shares.join(F.broadcast(mean), ["hour_of_day", "zone_id"]).withColumn(
        "term", F.abs(F.col("share") - F.col("mean_share")) - F.col("mean_share")
    )
    return terms.groupBy("hour_start", "hour_of_day").agg(
        (F.lit(1.0) + F.sum("term")).alias("l1_deviation")
    )


MONTHLY_TIP_RATIO_BY_ZONE_SQL = f"""
SELECT month, zone_id, avg(ratio) AS avg_tip_ratio, count(*) AS trip_count
FROM ({QUALIFYING_TRIPS_SQL}) q GROUP BY ALL
"""

MONTHLY_TIP_RATIO_BY_BOROUGH_SQL = f"""
SELECT q.month, z.Borough AS borough, avg(q.ratio) AS avg_tip_ratio, count(*) AS trip_count
FROM ({QUALIFYING_TRIPS_SQL}) q LEFT JOIN taxi_zones z ON z.LocationID = q.zone_id
GROUP BY ALL
"""

HOURLY_BOROUGH_SHARES_SQL = f"""
SELECT hour_start, borough, trip_hours, trip_hours / sum(trip_hours) OVER (PARTITION BY hour_start) AS share
FROM (SELECT th.hour_start, z.Borough AS borough, count(*) AS trip_hours
      FROM ({TRIP_HOURS_SQL}) th LEFT JOIN taxi_zones z ON z.LocationID = th.zone_id GROUP BY ALL)
"""

HOUR_OF_DAY_PROFILE_SQL = f"""
WITH th AS (SELECT *, CAST(hour(hour_start) AS INTEGER) AS hour_of_day FROM ({TRIP_HOURS_SQL}))
SELECT s.hour_of_day, s.trip_hours, s.tip_avg, s.tip_stddev, p.top_payment_type, z.top_zone_id
FROM (SELECT hour_of_day, count(*) AS trip_hours, avg(tip) AS tip_avg, stddev_pop(tip) AS tip_stddev
      FROM th GROUP BY ALL) s
JOIN (SELECT hour_of_day, first(payment_type ORDER BY n DESC, payment_type) AS top_payment_type
      FROM (SELECT hour_of_day, payment_type, count(*) AS n FROM th GROUP BY ALL) GROUP BY ALL) p
  USING (hour_of_day)
JOIN (SELECT hour_of_day, first(zone_id ORDER BY n DESC, zone_id) AS top_zone_id
      FROM (SELECT hour_of_day, zone_id, count(*) AS n FROM th GROUP BY ALL) GROUP BY ALL) z
  USING (hour_of_day)
"""

DAILY_TIP_STATS_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips, avg(tip) AS tip_avg,
       stddev_pop(tip) AS tip_stddev, avg(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) AS card_share
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL
"""

_ZONE_COUNTS_SQL = f"SELECT hour_start, zone_id, count(*) AS trip_hours FROM ({TRIP_HOURS_SQL}) th GROUP BY ALL"

ZONE_PEAK_HOUR_SQL = f"""
SELECT zone_id, first(hour_start ORDER BY trip_hours DESC, hour_start) AS peak_hour_start,
       max(trip_hours) AS peak_trip_hours, sum(trip_hours) AS total_trip_hours
FROM ({_ZONE_COUNTS_SQL}) GROUP BY ALL
"""

TOP_ZONES_PER_HOUR_SQL = f"""
SELECT hour_start, rank, zone_id, trip_hours, share FROM (
  SELECT hour_start, zone_id, trip_hours,
         trip_hours / sum(trip_hours) OVER (PARTITION BY hour_start) AS share,
         CAST(row_number() OVER (PARTITION BY hour_start ORDER BY trip_hours DESC, zone_id) AS INTEGER) AS rank
  FROM ({_ZONE_COUNTS_SQL})) WHERE rank <= 5
"""

PAYMENT_MIX_BY_MONTH_SQL = f"""
SELECT m.month, m.payment_type, p.payment_name, m.trips,
       m.trips / sum(m.trips) OVER (PARTITION BY m.month) AS share
FROM (SELECT strftime(dropoff_ts, '%Y-%m') AS month, payment_type, count(*) AS trips
      FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL) m
LEFT JOIN payment_types p ON p.payment_type = m.payment_type
"""

MONTHLY_TRIP_SUMMARY_SQL = f"""
SELECT strftime(dropoff_ts, '%Y-%m') AS month, count(*) AS trips,
       count(*) FILTER (WHERE payment_type = 1) AS card_trips,
       sum(total) AS revenue, sum(tip) AS tips, sum(tolls) AS tolls
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY ALL
"""

TRIPS_WITH_ZONE_NAMES_SQL = f"""
SELECT c.pickup_ts, c.dropoff_ts, c.zone_id, c.payment_type, c.tip, c.tolls, c.total,
       z.Borough AS borough, z.Zone AS zone_name, z.service_zone
FROM ({CLEAN_TRIPS_SQL}) c LEFT JOIN taxi_zones z ON z.LocationID = c.zone_id
"""

ROLLING_7DAY_TIP_RATIO_SQL = f"""
WITH q AS (SELECT CAST(dropoff_ts AS DATE) AS day, ratio FROM ({QUALIFYING_TRIPS_SQL})),
cal AS (SELECT CAST(d AS DATE) AS window_end_date
        FROM range(DATE '2021-12-01', DATE '2022-03-01', INTERVAL 1 DAY) t(d))
SELECT cal.window_end_date, avg(q.ratio) AS avg_tip_ratio, count(q.ratio) AS trip_count
FROM cal LEFT JOIN q ON q.day BETWEEN cal.window_end_date - 6 AND cal.window_end_date
GROUP BY cal.window_end_date
"""

HOURLY_ZONE_SHARE_DEVIATION_SQL = f"""
WITH s AS (SELECT hour_start, CAST(hour(hour_start) AS INTEGER) AS hour_of_day, zone_id,
                  trip_hours / sum(trip_hours) OVER (PARTITION BY hour_start) AS share
           FROM ({_ZONE_COUNTS_SQL})),
hrs AS (SELECT DISTINCT hour_start, hour_of_day FROM s),
nh AS (SELECT hour_of_day, count(*) AS hours FROM hrs GROUP BY ALL),
grid AS (SELECT hrs.hour_start, hrs.hour_of_day, CAST(r.range AS BIGINT) AS zone_id
         FROM hrs CROSS JOIN range(1, 266) r),
dense AS (SELECT g.hour_start, g.hour_of_day, g.zone_id, coalesce(s.share, 0) AS share
          FROM grid g LEFT JOIN s USING (hour_start, zone_id)),
m AS (SELECT d.hour_of_day, d.zone_id, sum(d.share) / any_value(nh.hours) AS mean_share
      FROM dense d JOIN nh USING (hour_of_day) GROUP BY ALL)
SELECT d.hour_start, d.hour_of_day, sum(abs(d.share - m.mean_share)) AS l1_deviation
FROM dense d JOIN m USING (hour_of_day, zone_id) GROUP BY ALL
"""


def peak_under_way(trips: DataFrame) -> DataFrame:
    """Per clock hour, the most trips under way at one instant and the first such instant.

    A trip is under way from its pickup to just before its dropoff. Starts and ends are summed
    per hour and instant before the shuffle, so an hour holds at most its instants; a trip
    carried over from an earlier hour starts anew at the full hour.
    """
    last = hour_floor(F.col("dropoff_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    first = hour_floor("pickup_ts")
    under_way = trips.where("dropoff_ts > pickup_ts").select(
        "pickup_ts", "dropoff_ts", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    begin = F.struct(F.greatest("pickup_ts", "hour_start").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff_ts").alias("at"), F.lit(-1).alias("change"))
    changes = under_way.select("hour_start", F.explode(F.array(begin, end)).alias("c")).where("c.at < hour_start + INTERVAL 1 HOUR")
    sums = changes.groupBy("hour_start", "c.at").agg(F.sum("c.change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    best = F.max(F.struct("n", (ntz_literal("1970-01-01 00:00:00") - F.col("at")).alias("early"), "at"))
    return sums.withColumn("n", running).groupBy("hour_start").agg(best.alias("b")).select(
        "hour_start", F.col("b.n").alias("peak_trips"), F.col("b.at").alias("peak_ts")
    )


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vehicles were needed at once in each hour, and when."""
    return peak_under_way(load_clean_trips(spark, data_dir))


PEAK_TRIPS_UNDER_WAY_SQL = f"""
WITH t AS (SELECT pickup_ts AS a, dropoff_ts AS b FROM ({CLEAN_TRIPS_SQL}) c WHERE dropoff_ts > pickup_ts),
e AS (SELECT moment, sum(d) AS d FROM (SELECT a AS moment, 1 AS d FROM t UNION ALL SELECT b, -1 FROM t
      UNION ALL SELECT h, 0 FROM t, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) s(h)
      WHERE h > a) u GROUP BY moment),
r AS (SELECT moment, date_trunc('hour', moment) AS hour_start, sum(d) OVER (ORDER BY moment) AS n FROM e)
SELECT hour_start, max(n)::BIGINT AS peak_trips, arg_min(moment, (-n, moment)) AS peak_ts FROM r GROUP BY hour_start HAVING max(n) > 0
"""


def waits_until_pickup(dropoffs: DataFrame, pickups: DataFrame) -> DataFrame:
    """Per zone and hour of day, the mean time from a dropoff to the zone's next pickup.

    Both inputs have zone_id and ts. Equal moments of a zone are counted map-side first. The next
    pickup is looked for within the zone's day, and then among the first pickups of its later
    days, so no task holds more of a busy zone than a day's distinct moments.
    """
    events = dropoffs.select("zone_id", "ts", F.lit(1).alias("dropoff")).unionByName(pickups.select("zone_id", "ts", F.lit(0).alias("dropoff")))
    moments = events.groupBy("zone_id", "ts").agg(
        F.sum("dropoff").alias("dropoffs"), F.min("dropoff").alias("_least")
    )
    pickup = F.when(F.col("_least") == 0, F.col("ts")).alias("pickup")
    moments, _ = materialize(moments.select("zone_id", F.to_date("ts").alias("day"), "ts", "dropoffs", pickup), "zone-moments")
    # Both windows run backwards in time: Spark extends a frame that only grows, but would
    # go through one that reaches to the end anew for each row.
    later = Window.partitionBy("zone_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("zone_id", "day").agg(F.min("pickup").alias("first"))
    days = days.select("zone_id", "day", F.min("first").over(later).alias("next_day_pickup"))
    rest = Window.partitionBy("zone_id", "day").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = moments.withColumn("same_day", F.min("pickup").over(rest)).where("dropoffs > 0").join(days, ["zone_id", "day"])
    wait = F.expr("CAST(CAST(coalesce(same_day, next_day_pickup) - ts AS INTERVAL SECOND) AS DECIMAL(20, 6))").cast("double")
    found = found.select("zone_id", F.hour("ts").alias("hour_of_day"), "dropoffs", wait.alias("wait"))
    followed = F.sum(F.when(F.col("wait").isNotNull(), F.col("dropoffs")).otherwise(0))
    return found.groupBy("zone_id", "hour_of_day").agg(
        F.sum("dropoffs").alias("dropoffs"),
        followed.alias("followed"),
        (F.sum(F.col("wait") * F.col("dropoffs")) / F.nullif(followed, F.lit(0))).alias("avg_wait_seconds"),
    )


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after a dropoff the next clean trip starts in that zone, by hour of day."""
    trips = trip_records(spark, data_dir).where(quality_ops.drop_reason(DEFAULT_PERIOD).isNull())
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    ended = trips.where(F.col("DOLocationID").isNotNull() & (dropoff > pickup))
    return waits_until_pickup(
        ended.select(F.col("DOLocationID").cast("bigint").alias("zone_id"), dropoff.alias("ts")),
        trips.select(F.col("PULocationID").cast("bigint").alias("zone_id"), pickup.alias("ts")),
    )


NEXT_PICKUP_WAIT_SQL = """
WITH c AS (
  SELECT * FROM trip_records
  WHERE tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
    AND tpep_dropoff_datetime >= TIMESTAMP '2021-12-01' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01'
    AND PULocationID IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL),
d AS (SELECT CAST(DOLocationID AS BIGINT) AS zone_id, tpep_dropoff_datetime AS ts FROM c
      WHERE DOLocationID IS NOT NULL AND tpep_dropoff_datetime > tpep_pickup_datetime),
p AS (SELECT DISTINCT CAST(PULocationID AS BIGINT) AS zone_id, tpep_pickup_datetime AS ts FROM c)
SELECT d.zone_id, CAST(hour(d.ts) AS INT) AS hour_of_day, count(*) AS dropoffs, count(p.ts) AS followed,
       avg(date_diff('microsecond', d.ts, p.ts) / 1e6) AS avg_wait_seconds
FROM d ASOF LEFT JOIN p ON d.zone_id = p.zone_id AND d.ts <= p.ts
GROUP BY ALL
"""


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per dropoff month and (pickup zone, dropoff zone) pair, with the pair's share of
    the pickup zone's trips that month: the flows the zone PageRank is built on.

    Rows follow the cleaning rules (no null in the used columns, both times in the period)
    and need a dropoff zone.
    """
    raw = trip_records(spark, data_dir)
    kept = raw.where(quality_ops.drop_reason(DEFAULT_PERIOD).isNull() & F.col("DOLocationID").isNotNull())
    flows = kept.groupBy(
        month_label("tpep_dropoff_datetime").alias("month"),
        F.col("PULocationID").cast("bigint").alias("pickup_zone"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_zone"),
    ).agg(F.count(F.lit(1)).alias("trips"))
    return flows.withColumn(
        "share_of_pickup_zone", F.col("trips") / F.sum("trips").over(Window.partitionBy("month", "pickup_zone"))
    )


ZONE_FLOW_MATRIX_SQL = """
SELECT month, pickup_zone, dropoff_zone, trips,
       trips / sum(trips) OVER (PARTITION BY month, pickup_zone) AS share_of_pickup_zone
FROM (
  SELECT strftime(tpep_dropoff_datetime, '%Y-%m') AS month, CAST(PULocationID AS BIGINT) AS pickup_zone,
         CAST(DOLocationID AS BIGINT) AS dropoff_zone, count(*) AS trips
  FROM trip_records
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND payment_type IS NOT NULL AND tip_amount IS NOT NULL
    AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL AND DOLocationID IS NOT NULL
    AND tpep_pickup_datetime >= TIMESTAMP '2021-12-01' AND tpep_pickup_datetime < TIMESTAMP '2022-03-01'
    AND tpep_dropoff_datetime >= TIMESTAMP '2021-12-01' AND tpep_dropoff_datetime < TIMESTAMP '2022-03-01'
  GROUP BY ALL)
"""


def hourly_profile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly profile with boroughs in place of zones, for reports that list no zone.

    Per clock hour: trip_hours; boroughs, the boroughs of the hour's pickup zones in
    ascending order (a zone missing from the lookup counts as a null borough, listed first);
    borough_shares, each one's share of the hour's trip-hours in the same order; tip mean and
    population deviation; the commonest payment type; and top_borough, the borough with the
    most trip-hours (ties in the same order as the list).

    The zone cells of the hourly profile are built once: the tip statistics come from them
    and the borough counts from re-adding them per borough, so the trips are read once.
    """
    cells, _ = materialize(hourly.hour_cells(load_trip_hours(spark, data_dir)), "hour-cells")
    prof = hourly.profile_from_cells(cells, "hour_start", check_zones=False)
    zone_counts = cells.groupBy("hour_start", "zone_id").agg(F.sum("n").alias("n"))
    zones = _zones(spark, data_dir).select("zone_id", "borough")
    by_borough = (
        lookup_join(zone_counts, zones, "zone_id").groupBy("hour_start", "borough").agg(F.sum("n").alias("n"))
    )
    per_hour = by_borough.groupBy("hour_start").agg(
        F.sort_array(F.collect_list(F.struct("borough", "n"))).alias("counts"),
        F.min_by("borough", F.struct(-F.col("n"), F.col("borough"))).alias("top_borough"),
    )
    joined = prof.join(per_hour, "hour_start")
    return joined.select(
        hour_label("hour_start").alias("hour"),
        "trip_hours",
        F.transform("counts", lambda e: e["borough"]).alias("boroughs"),
        F.transform("counts", lambda e: e["n"] / F.col("trip_hours")).alias("borough_shares"),
        "tip_avg",
        "tip_stddev",
        "top_payment_type",
        "top_borough",
    )


HOURLY_PROFILE_BY_BOROUGH_SQL = f"""
WITH th AS ({TRIP_HOURS_SQL}),
t AS (SELECT hour_start, count(*) AS trip_hours, avg(tip) AS tip_avg, stddev_pop(tip) AS tip_stddev
      FROM th GROUP BY ALL),
p AS (SELECT hour_start, first(payment_type ORDER BY n DESC, payment_type) AS top_payment_type
      FROM (SELECT hour_start, payment_type, count(*) AS n FROM th GROUP BY ALL) GROUP BY ALL),
b AS (SELECT th.hour_start, z.Borough AS borough, count(*) AS n
      FROM th LEFT JOIN taxi_zones z ON z.LocationID = th.zone_id GROUP BY ALL)
SELECT strftime(t.hour_start, '%Y-%m-%d-%H') AS hour, t.trip_hours,
       list(b.borough ORDER BY b.borough NULLS FIRST) AS boroughs,
       list(b.n / t.trip_hours ORDER BY b.borough NULLS FIRST) AS borough_shares,
       t.tip_avg, t.tip_stddev, p.top_payment_type,
       first(b.borough ORDER BY b.n DESC, b.borough NULLS FIRST) AS top_borough
FROM t JOIN p USING (hour_start) JOIN b USING (hour_start)
GROUP BY t.hour_start, t.trip_hours, t.tip_avg, t.tip_stddev, p.top_payment_type
"""
