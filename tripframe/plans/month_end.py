"""Closing a month: account for every delivered row, report what stands, and publish it safely."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import DEFAULT_PERIOD, MONTHLY_FILES, TAXI_ZONES, USED_COLUMNS, Period
from tripframe.functions.columns import col
from tripframe.operators.cleaning import clean_frame, in_period, no_null
from tripframe.operators.duplicates import dedup, replicate, with_likely_match, with_likely_repeat
from tripframe.operators.lookup import lookup_join, zone_attributes
from tripframe.plans.common import clean_rows_sql, load_clean_rows
from tripframe.plans.jobs import require_free, write_reports
from tripframe.plans.quality import REVERSED_MONEY
from tripframe.session import materialize, new_work_dir
from tripframe.sources.tables import read_table, table_path
from tripframe.sources.trip_files import check_same_columns, read_trip_file


def split_repeats(rows: DataFrame, files: int) -> tuple[DataFrame, DataFrame]:
    """Split rows with their ``_file`` (from 0) into one copy of each, in its first file, and the others.

    The others have one row for each file that holds further copies, and their number as _copies.
    """
    columns = [c for c in rows.columns if c != "_file"]
    flagged = with_likely_repeat(rows, "_repeat", columns)
    in_files = F.array(*[F.count_if(F.col("_file") == i) for i in range(files)])
    groups = flagged.where("_repeat").groupBy(*columns).agg(F.min("_file").alias("_first"), in_files.alias("_in_files"))
    groups, _ = materialize(groups, "repeated-rows")
    firsts = flagged.where("NOT _repeat").select(*columns, "_file").unionByName(groups.select(*columns, F.col("_first").alias("_file")))
    others = groups.select(*columns, "_first", F.posexplode("_in_files").alias("_file", "_copies"))
    others = others.withColumn("_copies", F.col("_copies") - (F.col("_file") == F.col("_first")).cast("int"))
    return firsts, others.where("_copies > 0").drop("_first")


def mark_reversed(rows: DataFrame) -> DataFrame:
    """Add the flag ``_reversed`` to distinct rows: a charge and the row that takes it back in full.

    Only reversals and the charges that likely have one are shuffled. In the result 0.0 and
    -0.0 may stand for each other.
    """
    columns = [c for c in rows.columns if c != "_file"]
    sign = F.coalesce(F.when(~F.isnan("total_amount"), F.signum("total_amount")), F.lit(0.0))
    signed = rows.withColumn("_sign", sign)
    signed = signed.withColumns({c: F.when(F.col("_sign") < 0, -F.col(c)).otherwise(F.col(c)) + 0.0 for c in REVERSED_MONEY})
    marked = with_likely_match(signed, signed.where("_sign < 0").select(*columns), "_likely", columns)
    likely = (F.col("_sign") != 0) & F.col("_likely")
    sides = {"_charge": F.max(F.when(F.col("_sign") > 0, F.col("_file"))), "_reversal": F.max(F.when(F.col("_sign") < 0, F.col("_file")))}
    pairs = marked.where(likely).groupBy(*columns).agg(*[side.alias(name) for name, side in sides.items()])
    both = F.col("_charge").isNotNull() & F.col("_reversal").isNotNull()
    options = F.array(*[F.struct(F.lit(s).alias("_sign"), F.col(name).alias("_file")) for s, name in ((1.0, "_charge"), (-1.0, "_reversal"))])
    found = pairs.select(*columns, both.alias("_reversed"), F.inline(options)).where("_file IS NOT NULL")
    rest = marked.where(~likely).select(*columns, F.lit(False).alias("_reversed"), "_sign", "_file")
    return found.unionByName(rest).withColumns({c: F.when(F.col("_sign") < 0, -F.col(c)).otherwise(F.col(c)) + 0.0 for c in REVERSED_MONEY}).drop("_sign")


def with_outcomes(rows: DataFrame, files: int, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """What becomes of each row: outcome and _copies, beside the row's columns and _file.

    In this order: ``repeat`` of an earlier row, ``reversed``, ``incomplete``, ``outside_period``, or
    ``reported``.
    """
    firsts, others = split_repeats(rows, files)
    firsts, _ = materialize(firsts, "distinct-rows")
    inside = in_period("tpep_pickup_datetime", period) & in_period("tpep_dropoff_datetime", period)
    outcome = F.when(F.col("_reversed"), "reversed").when(~no_null(USED_COLUMNS), "incomplete").when(~inside, "outside_period").otherwise("reported")
    judged = mark_reversed(firsts).withColumns({"outcome": outcome, "_copies": F.lit(1).cast("bigint")}).drop("_reversed")
    return judged.unionByName(others.withColumn("outcome", F.lit("repeat")))


def month_end_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final reports of the monthly files, and an account of every delivered row.

    Fails, naming the file, if column names differ. Writes the monthly tip-ratio report and the
    hourly profile over the reported rows (``monthly``, ``hourly``) and all other rows with their file and
    outcome (``set_aside``). Returns file, outcome and row_count.
    """
    out = out_dir or new_work_dir(spark, "month-end")
    require_free(spark, out, ["monthly", "hourly", "set_aside"])
    frames = [read_trip_file(spark, table_path(data_dir, t)) for t in MONTHLY_FILES]
    check_same_columns(frames, MONTHLY_FILES)
    widened = {c: F.col(c).cast("double") for c in ("passenger_count", "RatecodeID", *REVERSED_MONEY)}
    rows = reduce(DataFrame.union, [f.withColumns(widened).withColumn("_file", F.lit(i)) for i, f in enumerate(frames)])
    judged, _ = materialize(with_outcomes(rows, len(frames)), "judged-rows")
    file = F.element_at(F.array(*map(F.lit, MONTHLY_FILES)), F.col("_file") + 1)
    write_reports(clean_frame(judged.where("outcome = 'reported'")), out)
    aside = judged.where("outcome <> 'reported'").withColumn("file", file).drop("_file")
    replicate(aside, "_copies").write.parquet(f"{out}/set_aside")
    return judged.groupBy(file.alias("file"), "outcome").agg(F.sum("_copies").alias("row_count"))


_MONEY = ", ".join(f"CASE WHEN total_amount < 0 THEN -{c} ELSE {c} END + 0.0" for c in REVERSED_MONEY)

MONTH_END_JOB_SQL = f"""
WITH r AS (
  SELECT * REPLACE (CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(RatecodeID AS DOUBLE) AS RatecodeID) FROM (
    SELECT *, 'trips_2021_12' AS file FROM trips_2021_12 UNION ALL SELECT *, 'trips_2022_01' FROM trips_2022_01
    UNION ALL SELECT *, 'trips_2022_02' FROM trips_2022_02) u),
d AS (SELECT * EXCLUDE (file), min(file) AS file FROM r GROUP BY ALL),
s AS (SELECT *, CASE WHEN isnan(total_amount) THEN 0 ELSE sign(total_amount) END AS s FROM d),
p AS (SELECT *, count(*) FILTER (WHERE s = 1) OVER w > 0 AND count(*) FILTER (WHERE s = -1) OVER w > 0 AND s <> 0 AS reversed
      FROM s WINDOW w AS (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
                          store_and_fwd_flag, PULocationID, DOLocationID, payment_type, {_MONEY})),
o AS (SELECT file, CASE WHEN reversed THEN 'reversed'
        WHEN tpep_dropoff_datetime IS NULL OR PULocationID IS NULL OR payment_type IS NULL OR tip_amount IS NULL
             OR tolls_amount IS NULL OR total_amount IS NULL THEN 'incomplete'
        WHEN tpep_pickup_datetime < TIMESTAMP '2021-12-01' OR tpep_pickup_datetime >= TIMESTAMP '2022-03-01'
             OR tpep_dropoff_datetime < TIMESTAMP '2021-12-01' OR tpep_dropoff_datetime >= TIMESTAMP '2022-03-01' THEN 'outside_period'
        ELSE 'reported' END AS outcome FROM p),
n AS (SELECT file, outcome, count(*) AS row_count FROM o GROUP BY ALL),
t AS (SELECT file, count(*) AS row_count FROM r GROUP BY ALL)
SELECT * FROM n UNION ALL
SELECT file, 'repeat', t.row_count - coalesce((SELECT sum(row_count) FROM n WHERE n.file = t.file), 0)::BIGINT AS k FROM t WHERE k > 0
"""

LEAST_TRIPS = 3  # at a zone within a quarter hour, for the zone to be shown
ENDS = ("pickup", "dropoff")


def quarter_hour(ts) -> Column:
    """The start of the quarter hour that holds ``ts``."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.floor(F.minute(t) / 15).cast("int") * 15, F.lit(0))


def zone_quarters(trips: DataFrame) -> DataFrame:
    """Trips per end (pickup or dropoff), zone and quarter hour, without unknown zones; reads ``trips`` once."""
    ends = [F.struct(F.lit(end).alias("end"), F.col(f"{end}_zone").alias("zone"), F.col(f"{end}_quarter").alias("quarter")) for end in ENDS]
    return trips.select(F.inline(F.array(*ends))).where("zone IS NOT NULL").groupBy("end", "zone", "quarter").count()


def hide_lone_zones(trips: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """Null ``<end>_zone`` where fewer than ``least`` trips share it and their ``<end>_quarter``.

    ``trips`` is read twice, to count and to hide, so it should be stored.
    """
    common, _ = materialize(zone_quarters(trips).where(F.col("count") >= least), "common-zones")
    columns = trips.columns
    for end in ENDS:
        zone, quarter = f"{end}_zone", f"{end}_quarter"
        shown = common.where(F.col("end") == end).select(F.col("zone").alias(zone), F.col("quarter").alias(quarter), F.lit(True).alias("_shown"))
        trips = lookup_join(trips, shown, [zone, quarter]).withColumn(zone, F.when(F.col("_shown"), F.col(zone))).select(*columns)
    return trips


def check_release(released: DataFrame, least: int = LEAST_TRIPS) -> None:
    """Fail if a zone is shown for fewer than ``least`` trips of a quarter hour."""
    lone = zone_quarters(released).where(F.col("count") < least)
    if found := lone.orderBy(F.desc("end")).limit(3).collect():
        raise ValueError(f"released trips show the {found[0]['end']} zone of fewer than {least} trips: {found}")


def public_trip_release(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Publish the distinct clean trips without showing in which zone a lone trip began or ended.

    Times are cut to the quarter hour and boroughs stay. The written table is checked before it
    is returned.
    """
    table = table or new_work_dir(spark, "public-trips")
    trips = dedup(load_clean_rows(spark, data_dir)).select(
        quarter_hour("tpep_pickup_datetime").alias("pickup_quarter"),
        quarter_hour("tpep_dropoff_datetime").alias("dropoff_quarter"),
        F.col("PULocationID").cast("bigint").alias("pickup_zone"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_zone"),
        "payment_type",
        "tip_amount",
        "total_amount",
    )
    zones = zone_attributes(read_table(spark, data_dir, TAXI_ZONES))
    for end in ENDS:
        trips = lookup_join(trips, zones.select(F.col("zone_id").alias(f"{end}_zone"), F.col("borough").alias(f"{end}_borough")), f"{end}_zone")
    trips, _ = materialize(trips, "distinct-trips")
    columns = [f"{end}_{part}" for part in ("quarter", "zone", "borough") for end in ENDS]
    hide_lone_zones(trips).select(*columns, "payment_type", "tip_amount", "total_amount").write.parquet(table)
    released = spark.read.parquet(table)
    check_release(released)
    return released


PUBLIC_TRIP_RELEASE_SQL = f"""
WITH t AS (SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) AS pickup_quarter,
                  time_bucket(INTERVAL 15 MINUTE, tpep_dropoff_datetime) AS dropoff_quarter, *
           FROM (SELECT DISTINCT * FROM ({clean_rows_sql()}) c)),
n AS (SELECT *, count(*) OVER (PARTITION BY PULocationID, pickup_quarter) AS p, count(*) OVER (PARTITION BY DOLocationID, dropoff_quarter) AS d FROM t)
SELECT pickup_quarter, dropoff_quarter, CASE WHEN p >= 3 THEN PULocationID END AS pickup_zone, CASE WHEN d >= 3 THEN DOLocationID END AS dropoff_zone,
       a.Borough AS pickup_borough, b.Borough AS dropoff_borough, payment_type, tip_amount, total_amount
FROM n LEFT JOIN taxi_zones a ON a.LocationID = PULocationID LEFT JOIN taxi_zones b ON b.LocationID = DOLocationID
"""
