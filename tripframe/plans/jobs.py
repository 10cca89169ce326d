"""End-to-end jobs: the direct job, the staged job and its restart, and sink round trips.

Both jobs clean the monthly trip files once and write the monthly tip-ratio report and the
hourly profile report as headerless CSV folders. The direct job reports straight from the
clean trips; the staged job writes them as staged CSV text, reads that back with a fixed
schema (failing on any malformed line) and reports from the reloaded trips. Either way one
pass over the trips builds the small aggregated cells both reports need; the cells are
written to the shared checkpoint folder, so the two report writes read only them and a lost
executor never forces a second pass over the trips.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import DEFAULT_PERIOD, GREEN_SOURCES, GREEN_TRIPS, MONTHLY_FILES, STAGED_TRIP_LINES, TRIP_RECORDS, Period
from tripframe.operators import combined, hourly, monthly
from tripframe.operators.cleaning import clean_frame, clean_trips
from tripframe.operators.expand import trip_hours
from tripframe.plans.common import CLEAN_TRIPS_SQL, load_clean_trips, trip_records
from tripframe.session import is_complete, materialize, new_work_dir, path_exists, remove_own_folder
from tripframe.sources import sinks, staged
from tripframe.sources.tables import read_table, table_path
from tripframe.sources.trip_files import read_trip_file, scan_trip_files


def _clean_from_paths(
    spark: SparkSession, paths: Sequence[str], period: Period, sources: Mapping[str, str] | None = None
) -> DataFrame:
    frames = scan_trip_files(spark, paths)
    return clean_trips(frames, list(paths), period, sources)


def require_free(spark: SparkSession, out_dir: str, folders: Sequence[str]) -> None:
    """Fail before any work if a job would write to a folder that exists."""
    if taken := [f for f in folders if path_exists(spark, f"{out_dir}/{f}")]:
        raise FileExistsError(f"{out_dir} already holds {taken}; overwrite them or choose another folder")


def write_reports(
    trips: DataFrame, out_dir: str, overwrite: bool = False, skip_complete: bool = False
) -> None:
    """Write both reports of ``trips`` under ``out_dir`` (``monthly/`` and ``hourly/``).

    With ``skip_complete``, a report folder that an earlier run committed is left as it is.
    """
    spark = trips.sparkSession
    targets = {"monthly": f"{out_dir}/monthly", "hourly": f"{out_dir}/hourly"}
    todo = {k: p for k, p in targets.items() if not (skip_complete and is_complete(spark, p))}
    if not todo:
        return
    cells, cells_dir = materialize(combined.report_cells(trips), "report-cells")
    try:
        if "monthly" in todo:
            sinks.write_monthly_csv(combined.monthly_from_cells(cells), todo["monthly"], overwrite)
        if "hourly" in todo:
            sinks.write_hourly_csv(combined.profile_from_report_cells(cells), todo["hourly"], overwrite)
    finally:
        remove_own_folder(spark, cells_dir)


def run_direct_job(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str,
    overwrite: bool = False,
    period: Period = DEFAULT_PERIOD,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean the trip files once, write both reports, return the monthly report as written.

    ``sources`` binds trip-record columns to the files' own names, as in ``clean_frame``.
    """
    if not overwrite:
        require_free(spark, out_dir, ["monthly", "hourly"])
    write_reports(_clean_from_paths(spark, paths, period, sources), out_dir, overwrite)
    return sinks.read_monthly_csv(spark, f"{out_dir}/monthly")


def run_staged_job(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str,
    overwrite: bool = False,
    resume: bool = False,
    period: Period = DEFAULT_PERIOD,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Clean, stage as CSV, reload strictly, write both reports; return the monthly report.

    With ``resume``, a folder that a previous run completed (its commit marker exists) is
    reused and a partial one is rewritten, so a restart after a stop anywhere ends with the
    outputs of an uninterrupted run and never reads a partly written folder.
    """
    if not (overwrite or resume):
        require_free(spark, out_dir, ["staged", "monthly", "hourly"])
    staged_dir = f"{out_dir}/staged"
    if not (resume and is_complete(spark, staged_dir)):
        trips = _clean_from_paths(spark, paths, period, sources)
        staged.write_staged(trips, staged_dir, "overwrite" if (overwrite or resume) else "errorifexists")
    write_reports(staged.read_staged(spark, staged_dir), out_dir, overwrite or resume, skip_complete=resume)
    return sinks.read_monthly_csv(spark, f"{out_dir}/monthly")


def direct_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Direct job over the monthly trip files of ``data_dir``; reports go to ``out_dir``."""
    out = out_dir or new_work_dir(spark, "direct-job")
    return run_direct_job(spark, [table_path(data_dir, TRIP_RECORDS)], out, overwrite)


def monthly_files_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Direct job over the three monthly trip files of ``data_dir``; returns the hourly report."""
    out = out_dir or new_work_dir(spark, "monthly-files-job")
    run_direct_job(spark, [table_path(data_dir, t) for t in MONTHLY_FILES], out, overwrite)
    return sinks.read_hourly_csv(spark, f"{out}/hourly")


def service_tip_ratios(services: Mapping[str, tuple[DataFrame, Mapping[str, str]]], period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Monthly card tip ratio of several taxi services: service, month, avg_tip_ratio, trip_count.

    ``services`` gives each service's raw trips and its column binding (see ``clean_frame``).
    """
    reports = [
        monthly.monthly_tip_ratio(clean_frame(frame, period, sources, name)).select(F.lit(name).alias("service"), "*")
        for name, (frame, sources) in services.items()
    ]
    return reduce(DataFrame.union, reports)


def two_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly card tip ratio of the yellow and the green taxi files side by side."""
    green = read_trip_file(spark, table_path(data_dir, GREEN_TRIPS))
    return service_tip_ratios({"yellow": (trip_records(spark, data_dir), {}), "green": (green, GREEN_SOURCES)})


def staged_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Staged job over the monthly trip files of ``data_dir``."""
    out = out_dir or new_work_dir(spark, "staged-job")
    return run_staged_job(spark, [table_path(data_dir, TRIP_RECORDS)], out, overwrite)


def resume_staged_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run or restart the staged job in ``out_dir``, reusing what a previous run completed."""
    out = out_dir or new_work_dir(spark, "staged-job")
    return run_staged_job(spark, [table_path(data_dir, TRIP_RECORDS)], out, resume=True)


def stage_clean_trips(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write clean trips as staged CSV and read them back as typed trips."""
    path = out_dir or new_work_dir(spark, "staged")
    staged.write_staged(load_clean_trips(spark, data_dir), path)
    return staged.read_staged(spark, path)


def load_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged trip lines strictly; any malformed line fails the job."""
    lines = read_table(spark, data_dir, STAGED_TRIP_LINES)
    return staged.strict_staged_trips(lines)


def monthly_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the monthly report as headerless CSV and return it as read back."""
    path = out_dir or new_work_dir(spark, "monthly-report")
    sinks.write_monthly_csv(monthly.monthly_tip_ratio(load_clean_trips(spark, data_dir)), path, overwrite)
    return sinks.read_monthly_csv(spark, path)


def hourly_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the hourly profile as headerless CSV with one field per zone; return it read back."""
    path = out_dir or new_work_dir(spark, "hourly-report")
    profile = hourly.hourly_profile(trip_hours(load_clean_trips(spark, data_dir)))
    sinks.write_hourly_csv(profile, path, overwrite)
    return sinks.read_hourly_csv(spark, path)


def single_file_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the monthly report as one CSV file ordered by month; return its lines parsed."""
    path = out_dir or new_work_dir(spark, "monthly-export")
    report = monthly.monthly_tip_ratio(load_clean_trips(spark, data_dir))
    data_file = sinks.export_single_csv(report, path, "month")
    return sinks.read_monthly_csv(spark, data_file)


def text_sink_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the staged trip lines as a text folder and read them back."""
    path = out_dir or new_work_dir(spark, "text")
    staged.write_lines(read_table(spark, data_dir, STAGED_TRIP_LINES), path, overwrite)
    return staged.read_lines(spark, path)


def staged_lines_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse staged lines once; write well-formed trips and malformed lines to separate folders.

    The folder ``status=ok`` holds the trips. Returns every input line with its status and parsed
    fields, read back from there.
    """
    base = out_dir or new_work_dir(spark, "staged-quarantine")
    parsed = staged.parse_staged_lines(read_table(spark, data_dir, STAGED_TRIP_LINES))
    parsed.write.partitionBy("status").parquet(base)
    return spark.read.schema(parsed.schema).parquet(base).select(*parsed.columns)


STAGE_CLEAN_TRIPS_SQL = f"""
SELECT tip, total, tolls, payment_type, date_trunc('minute', dropoff_ts) AS dropoff_ts,
       date_trunc('minute', pickup_ts) AS pickup_ts, zone_id
FROM ({CLEAN_TRIPS_SQL}) c
"""

# The text folder keeps every line; only a carriage return ending a line is lost.
TEXT_SINK_ROUNDTRIP_SQL = r"""
SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
FROM staged_trip_lines
"""

STAGED_LINES_QUARANTINE_SQL = r"""
WITH p AS (SELECT file_name, line, string_split(line, ',') AS f FROM staged_trip_lines),
q AS (
  SELECT *, coalesce(
    len(f) = 7
    AND regexp_full_match(f[1], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
    AND regexp_full_match(f[2], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
    AND regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
    AND regexp_full_match(f[4], '-?[0-9]+') AND try_cast(f[4] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[5], '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
    AND try_strptime(f[5], '%Y/%m/%d %H:%M') IS NOT NULL
    AND regexp_full_match(f[6], '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}')
    AND try_strptime(f[6], '%Y/%m/%d %H:%M') IS NOT NULL
    AND regexp_full_match(f[7], '-?[0-9]+') AND try_cast(f[7] AS BIGINT) IS NOT NULL, false) AS ok
  FROM p)
SELECT file_name, line,
       CASE WHEN line = '' THEN 'blank' WHEN ok THEN 'ok' ELSE 'malformed' END AS status,
       CASE WHEN ok THEN CAST(f[1] AS DOUBLE) END AS tip,
       CASE WHEN ok THEN CAST(f[2] AS DOUBLE) END AS total,
       CASE WHEN ok THEN CAST(f[3] AS DOUBLE) END AS tolls,
       CASE WHEN ok THEN CAST(f[4] AS BIGINT) END AS payment_type,
       CASE WHEN ok THEN strptime(f[5], '%Y/%m/%d %H:%M') END AS dropoff_ts,
       CASE WHEN ok THEN strptime(f[6], '%Y/%m/%d %H:%M') END AS pickup_ts,
       CASE WHEN ok THEN CAST(f[7] AS BIGINT) END AS zone_id
FROM q
"""
