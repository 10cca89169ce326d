"""Checking that staging through CSV changes neither report.

Both reports are computed from the clean trips directly and from the same trips staged as
CSV text and read back. The results are joined on their labels and unpivoted into one row
per differing field, so an empty result means the staged path is faithful.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.config import N_ZONES
from tripframe.functions.columns import close
from tripframe.operators import combined
from tripframe.plans.common import load_clean_trips
from tripframe.session import materialize, new_work_dir
from tripframe.sources import staged

REL_TOL = 1e-9


def _field(name, d: Column, s: Column, is_double: bool, rel_tol: float) -> Column:
    same = close(d, s, rel_tol) if is_double else F.coalesce(d == s, F.lit(False))
    return F.struct(
        (name if isinstance(name, Column) else F.lit(name)).alias("field"),
        d.cast("string").alias("direct_value"),
        s.cast("string").alias("staged_value"),
        same.alias("same"),
    )


def field_differences(
    report: str,
    direct: DataFrame,
    staged_: DataFrame,
    key: str,
    fields: list[tuple[str, bool]],
    array_field: str | None = None,
    rel_tol: float = REL_TOL,
) -> DataFrame:
    """One row per field that differs between two results keyed by ``key``.

    ``fields`` lists (column, is_double); an ``array_field`` is compared element by element
    as ``share_001`` and up. A row missing on one side differs in every field.
    """
    d, s = direct.alias("d"), staged_.alias("s")
    joined = d.join(s, F.col(f"d.{key}") == F.col(f"s.{key}"), "full_outer")
    parts = []
    if array_field:
        da, sa = F.col(f"d.{array_field}"), F.col(f"s.{array_field}")
        parts.append(
            F.transform(
                F.sequence(F.lit(1), F.lit(N_ZONES)),
                lambda i: _field(F.format_string("share_%03d", i), da[i - 1], sa[i - 1], True, rel_tol),
            )
        )
    parts.append(
        F.array(*[_field(c, F.col(f"d.{c}"), F.col(f"s.{c}"), dbl, rel_tol) for c, dbl in fields])
    )
    cells = joined.select(
        F.coalesce(F.col(f"d.{key}"), F.col(f"s.{key}")).alias("label"),
        F.explode(F.concat(*parts)).alias("c"),
    )
    return cells.where(~F.col("c.same")).select(
        F.lit(report).alias("report"), "label", "c.field", "c.direct_value", "c.staged_value"
    )


def report_differences(trips: DataFrame, reloaded: DataFrame) -> DataFrame:
    """Every field of either report that differs between two sets of trips.

    Each set of trips is read once: both of its reports come from one set of cells.
    """
    (direct, _), (staged_, _) = (materialize(combined.report_cells(t), "compared-cells") for t in (trips, reloaded))
    m = field_differences(
        "monthly",
        combined.monthly_from_cells(direct),
        combined.monthly_from_cells(staged_),
        "month",
        [("avg_tip_ratio", True), ("trip_count", False)],
    )
    h = field_differences(
        "hourly",
        combined.profile_from_report_cells(direct),
        combined.profile_from_report_cells(staged_),
        "hour",
        [("tip_avg", True), ("tip_stddev", True), ("top_payment_type", False)],
        array_field="zone_shares",
    )
    return m.unionByName(h)


def report_consistency_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Differences between the reports of the direct and the staged path (empty when faithful)."""
    path = out_dir or new_work_dir(spark, "consistency-staged")
    trips = load_clean_trips(spark, data_dir)
    staged.write_staged(trips, path)
    return report_differences(trips, staged.read_staged(spark, path))
