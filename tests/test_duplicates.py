"""Repeats and resends against brute-force counting in Python."""

from collections import Counter

from pyspark.sql import functions as F

from tripframe.operators import duplicates, reversals

SCHEMA = "a bigint, b double, c string"
# Invented rows with nulls, NaN and repeats.
BASE = [(1, 1.0, "x"), (1, 1.0, "x"), (None, None, "y"), (2, float("nan"), None), (3, 0.5, "z")]
LATE = [(1, 1.0, "x"), (1, 1.0, "x"), (1, 1.0, "x"), (None, None, "y"), (2, float("nan"), None), (4, 2.0, "w")]


def _key(row):
    return tuple("nan" if isinstance(v, float) and v != v else v for v in row)


def _count(rows):
    return Counter(_key(r) for r in rows)


def test_merge_resends_keeps_max_copies(spark):
    merged = duplicates.merge_resends(spark.createDataFrame(BASE, SCHEMA), spark.createDataFrame(LATE, SCHEMA))
    a, b = _count(BASE), _count(LATE)
    assert _count(merged.collect()) == Counter({k: max(a[k], b[k]) for k in set(a) | set(b)})


def test_resent_rows_carry_base_copies(spark):
    got = duplicates.resent_rows(spark.createDataFrame(LATE, SCHEMA), spark.createDataFrame(BASE, SCHEMA)).collect()
    a = _count(BASE)
    expected = Counter(_key(r) + (a[_key(r)],) for r in LATE if a[_key(r)] > 0)
    assert Counter(_key(r) for r in got) == expected


def test_replicate_splits_large_copy_counts(spark):
    frame = spark.createDataFrame([("p", 10), ("q", 1), ("r", 0), ("s", 7)], "k string, n bigint")
    got = Counter(r.k for r in duplicates.replicate(frame, "n", chunk=3).collect())
    assert got == Counter({"p": 10, "q": 1, "s": 7})


def test_dedup_and_duplicate_groups(spark):
    frame = spark.createDataFrame(BASE + BASE[:1], SCHEMA)
    assert _count(duplicates.dedup(frame).collect()) == Counter({k: 1 for k in _count(BASE)})
    groups = {_key(tuple(r)[:3]): r.copies for r in duplicates.duplicate_groups(frame).collect()}
    assert groups == {(1, 1.0, "x"): 3}


def test_only_likely_repeats_are_grouped_as_whole_rows(spark):
    rows = spark.range(1000).selectExpr("id AS a", "CAST(id AS DOUBLE) AS b", "CAST(id AS STRING) AS c")
    distinct = duplicates.dedup(rows.union(rows.where("a < 10")))
    assert sorted(r.a for r in distinct.collect()) == list(range(1000))
    _, below = distinct._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [a#")
    assert "shiftright(_bits" in below.split("Join")[0]


def test_counts_in_agree_with_and_without_broadcast(spark):
    base, late = spark.createDataFrame(BASE, SCHEMA), spark.createDataFrame(LATE, SCHEMA)
    small = duplicates.counts_in(base, late, "n").collect()
    large = duplicates.counts_in(base, late, "n", max_broadcast_rows=0).collect()
    a, b = _count(BASE), _count(LATE)
    expected = Counter({k + (a[k],): 1 for k in a if b[k] > 0})
    assert Counter(_key(r) for r in small) == expected == Counter(_key(r) for r in large)


def test_large_probes_filter_the_base_before_any_shuffle(spark):
    base = spark.range(1000).selectExpr("id AS a", "CAST(id AS DOUBLE) AS b", "CAST(id AS STRING) AS c")
    late = base.where("a % 100 = 0")
    likely = duplicates.with_likely_match(base, late, "likely").where("likely")
    assert {r.a for r in likely.collect()} == set(range(0, 1000, 100))
    plan = likely._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reversals_cancel_as_many_equal_charges(spark):
    # Invented rows (place, fare, total): three equal charges with two reversals, a lone reversal,
    # a lone charge, and totals that are neither.
    nan = float("nan")
    rows = [("p", 5.0, 6.0)] * 3 + [("p", -5.0, -6.0)] * 2 + [("q", -1.0, -1.0), ("r", 0.0, 2.0), ("r", -0.0, -2.0)]
    rows += [("s", 3.0, 3.0), ("t", 1.0, None), ("t", 1.0, nan), ("t", 1.0, 0.0), (None, None, 4.0), (None, None, -4.0)]
    frame, money = spark.createDataFrame(rows, "place string, fare double, total double"), ["fare", "total"]

    def left(frame):
        untouched, counts = reversals.reversal_classes(frame, money, "total")
        pairs = F.least("_charges", "_reversals")
        return untouched.unionByName(reversals.expand_classes(counts, money, F.col("_charges") - pairs, F.col("_reversals") - pairs))

    expected = _count([("p", 5.0, 6.0), ("q", -1.0, -1.0), ("s", 3.0, 3.0), ("t", 1.0, None), ("t", 1.0, nan), ("t", 1.0, 0.0)])
    assert _count(left(frame).collect()) == expected == _count(left(left(frame)).collect())
