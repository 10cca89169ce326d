"""Jobs end to end: direct versus staged, restarts, reruns and table merges."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripframe.config import TRIP_RECORDS
from tripframe.operators.cleaning import clean_frame
from tripframe.plans import consistency, jobs, late, quality
from tripframe.plans.common import late_trip_records, load_clean_trips, trip_records
from tripframe.sources import sinks
from tripframe.sources.tables import table_path


def _rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def _close_reports(a, b):
    a = {r.month: r for r in a.collect()}
    b = {r.month: r for r in b.collect()}
    assert set(a) == set(b)
    for m in a:
        assert a[m].trip_count == b[m].trip_count
        assert abs(a[m].avg_tip_ratio - b[m].avg_tip_ratio) <= 1e-12 * abs(a[m].avg_tip_ratio)


def test_direct_and_staged_jobs_agree(spark, small_dir, scratch_dir):
    paths = [table_path(small_dir, TRIP_RECORDS)]
    direct = jobs.run_direct_job(spark, paths, f"{scratch_dir}/direct")
    staged = jobs.run_staged_job(spark, paths, f"{scratch_dir}/staged")
    _close_reports(direct, staged)
    dh = sinks.read_hourly_csv(spark, f"{scratch_dir}/direct/hourly")
    sh = sinks.read_hourly_csv(spark, f"{scratch_dir}/staged/hourly")
    assert dh.count() == sh.count() > 0
    with pytest.raises(Exception):
        jobs.run_direct_job(spark, paths, f"{scratch_dir}/direct")
    jobs.run_direct_job(spark, paths, f"{scratch_dir}/direct", overwrite=True)


def test_report_consistency_check_is_empty(spark, small_dir):
    assert consistency.report_consistency_check(spark, small_dir).count() == 0


def test_consistency_check_lists_a_changed_field(spark, small_dir):
    trips = load_clean_trips(spark, small_dir)
    changed = trips.withColumn("tip", F.when(F.col("zone_id") == 161, F.col("tip") + 1).otherwise(F.col("tip")))
    diffs = consistency.report_differences(trips, changed).collect()
    assert any(d.report == "monthly" and d.field == "avg_tip_ratio" for d in diffs)
    assert any(d.report == "hourly" and d.field == "tip_avg" for d in diffs)
    assert not any(d.field.startswith("share_") for d in diffs)


def test_resume_redoes_partial_folders_and_reuses_complete_ones(spark, small_dir, scratch_dir):
    paths = [table_path(small_dir, TRIP_RECORDS)]
    out = f"{scratch_dir}/job"
    # A stop during staging leaves part files but no commit marker.
    os.makedirs(f"{out}/staged")
    with open(f"{out}/staged/part-00000.csv", "w") as f:
        f.write("1.0,2.0,0.0,1,2022/01/01 10:00,2022/01/01 09:00,5\n")
    resumed = jobs.run_staged_job(spark, paths, out, resume=True)
    _close_reports(resumed, jobs.run_direct_job(spark, paths, f"{scratch_dir}/reference"))
    # A stop between the report writes: the hourly folder is partial.
    hourly_files = sorted(os.listdir(f"{out}/hourly"))
    os.remove(f"{out}/hourly/_SUCCESS")
    monthly_before = sorted(os.listdir(f"{out}/monthly"))
    staged_before = sorted(os.listdir(f"{out}/staged"))
    again = jobs.run_staged_job(spark, paths, out, resume=True)
    _close_reports(again, resumed)
    assert sorted(os.listdir(f"{out}/monthly")) == monthly_before
    assert sorted(os.listdir(f"{out}/staged")) == staged_before
    assert "_SUCCESS" in os.listdir(f"{out}/hourly") and sorted(os.listdir(f"{out}/hourly")) != hourly_files
    # A rerun after success changes nothing.
    before = {d: sorted(os.listdir(f"{out}/{d}")) for d in ("staged", "monthly", "hourly")}
    jobs.run_staged_job(spark, paths, out, resume=True)
    assert before == {d: sorted(os.listdir(f"{out}/{d}")) for d in ("staged", "monthly", "hourly")}


def test_month_table_rerun_and_untouched_months(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/clean"
    other = spark.createDataFrame(
        [(None, None, 1, 1, 0.0, 0.0, 0.0, "2020-01")], late.CLEAN_TABLE_SCHEMA
    )
    sinks.write_by_month(other, table)
    first = _rows(late.write_clean_trips_by_month(spark, small_dir, table))
    second = _rows(late.write_clean_trips_by_month(spark, small_dir, table))
    assert first == second
    expected = _rows(load_clean_trips(spark, small_dir).withColumn("month", F.substring(F.col("dropoff_ts").cast("string"), 1, 7)))
    expected[(None, None, 1, 1, 0.0, 0.0, 0.0, "2020-01")] += 1
    assert first == expected


def test_merging_the_late_file_twice_changes_nothing(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/clean"
    once = _rows(late.append_late_trips(spark, small_dir, table))
    incoming = late.with_month(clean_frame(late_trip_records(spark, small_dir)))
    late.merge_into_month_table(spark, incoming, table)
    twice = _rows(sinks.read_table_folder(spark, table, late.CLEAN_TABLE_SCHEMA))
    assert once == twice
    base = _rows(late.with_month(load_clean_trips(spark, small_dir)))
    arriving = _rows(incoming)
    assert once == Counter({k: max(base[k], arriving[k]) for k in set(base) | set(arriving)})


def test_restatement_flags_changed_months_and_rerun_is_stable(spark, small_dir, scratch_dir):
    table = f"{scratch_dir}/report"
    result = {r.month: r for r in late.restate_monthly_report(spark, small_dir, table).collect()}
    merged = {r.month: r for r in late.monthly_tip_ratio_with_late_trips(spark, small_dir).collect()}
    base = {r.month: r for r in jobs.monthly_report_csv(spark, small_dir).collect()}
    assert set(result) == set(merged)
    for m, r in result.items():
        assert r.trip_count == merged[m].trip_count
        assert r.restated == (m not in base or base[m].trip_count != r.trip_count
                              or abs(base[m].avg_tip_ratio - r.avg_tip_ratio) > 1e-12 * abs(r.avg_tip_ratio))
    files = sorted(os.listdir(table))
    late.restate_months(spark, late.monthly_tip_ratio_with_late_trips(spark, small_dir), table)
    assert sorted(os.listdir(table)) == files
    assert {r.month: tuple(r) for r in sinks.read_table_folder(spark, table, late.REPORT_TABLE_SCHEMA).collect()} == {
        m: tuple(r) for m, r in result.items()
    }


def test_quarantine_and_clean_account_for_every_row(spark, small_dir):
    dropped = quality.quarantine_invalid_trips(spark, small_dir).count()
    assert dropped + load_clean_trips(spark, small_dir).count() == trip_records(spark, small_dir).count()


def test_hourly_restatement_matches_merged_profile_and_rerun_is_stable(spark, small_dir, scratch_dir):
    from tripframe.plans import reports

    table = f"{scratch_dir}/profile"
    result = {r.hour: r for r in late.restate_hourly_profile(spark, small_dir, table).collect()}
    merged = {r.hour: r for r in late.hourly_profile_with_late_trips(spark, small_dir).collect()}
    base = {r.hour: r for r in reports.hourly_profile(spark, small_dir).collect()}
    assert set(result) == set(merged)
    for hour, r in result.items():
        m = merged[hour]
        assert all(abs(a - b) <= 1e-12 for a, b in zip(r.zone_shares, m.zone_shares))
        assert r.top_payment_type == m.top_payment_type
        if hour not in base or base[hour].top_payment_type != m.top_payment_type:
            assert r.restated
    files = sorted(os.listdir(table))
    late.restate_hours(spark, late.hourly_profile_with_late_trips(spark, small_dir), table)
    assert sorted(os.listdir(table)) == files
