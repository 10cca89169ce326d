"""Command line: run a trip-report job.

    python -m tripframe direct DATA_DIR OUT_DIR [--overwrite]
    python -m tripframe staged DATA_DIR OUT_DIR [--overwrite]
    python -m tripframe resume DATA_DIR OUT_DIR

``--files`` names trip files to run over instead of the folder's trip_records (paths, or names
in DATA_DIR), and ``--column`` binds a trip-record column to a file's own name:

    python -m tripframe direct DATA_DIR OUT_DIR --files trips_2021_12.parquet trips_2022_01.parquet
        --column pickup_ts=lpep_pickup_datetime

``direct`` cleans the monthly trip files and writes the monthly and hourly reports under
OUT_DIR; ``staged`` also writes the clean trips as staged CSV text and reports from the
reloaded text; ``resume`` restarts a staged run in OUT_DIR, reusing what it completed.
The monthly report is printed when the job ends.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripframe.plans import jobs


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the chosen job and print its monthly report."""
    parser = argparse.ArgumentParser(prog="tripframe", description="Run a trip-report job.")
    parser.add_argument("job", choices=["direct", "staged", "resume"])
    parser.add_argument("data_dir", help="folder holding trip_records.parquet")
    parser.add_argument("out_dir", help="folder for the reports (and the staged text)")
    parser.add_argument("--overwrite", action="store_true", help="replace existing output folders")
    parser.add_argument("--files", nargs="+", default=["trip_records.parquet"], help="trip files")
    parser.add_argument("--column", action="append", default=[], metavar="RECORD=SOURCE", help="bind a column by name")
    args = parser.parse_args(argv)
    paths = [f if "/" in f else f"{args.data_dir.rstrip('/')}/{f}" for f in args.files]
    sources = dict(pair.split("=", 1) for pair in args.column)

    spark = SparkSession.builder.appName(f"tripframe-{args.job}").getOrCreate()
    if args.job == "direct":
        report = jobs.run_direct_job(spark, paths, args.out_dir, args.overwrite, sources=sources)
    elif args.job == "staged":
        report = jobs.run_staged_job(spark, paths, args.out_dir, args.overwrite, sources=sources)
    else:
        report = jobs.run_staged_job(spark, paths, args.out_dir, resume=True, sources=sources)
    report.orderBy("month").show(truncate=False)


if __name__ == "__main__":
    main()
