"""Charges and their reversals: rows that take a charge back by repeating it with negated money.

A charge is a row with a positive total. Its reversal has every money column negated and all
other columns equal (nulls and NaN equal themselves, 0.0 equals -0.0). Of ``a`` equal charges
and ``b`` equal reversals, the smaller number of each is cancelled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.operators.duplicates import replicate, with_likely_match
from tripframe.session import materialize


def _as_charges(rows: DataFrame, money: Sequence[str]) -> DataFrame:
    """``rows`` with the money of reversals negated."""
    return rows.select(*[(F.col(c) * F.col("_sign") + 0.0).alias(c) if c in money else c for c in rows.columns if c != "_sign"])


def reversal_classes(rows: DataFrame, money: Sequence[str], total: str) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that nothing can cancel and the counts of the others.

    The counts have one row per distinct charge, with _charges and _reversals. Reversals are few,
    so charges are first held against the bits of their hashes: only charges that
    likely have a reversal are shuffled. ``rows`` is read twice, for the bits and to mark
    them; the marked rows are stored and split.
    """
    sign = F.coalesce(F.when(~F.isnan(total), F.signum(total)), F.lit(0.0))
    signed = rows.withColumn("_sign", sign)
    # Zero is added so that -0.0 and 0.0 have one hash.
    as_charge = {c: F.when(F.col("_sign") == 0, F.col(c)).otherwise(F.col(c) * F.col("_sign") + 0.0) for c in money}
    signed = signed.withColumns(as_charge)
    marked = with_likely_match(signed, signed.where("_sign < 0").select(*rows.columns), "_likely", rows.columns)
    marked, _ = materialize(marked.withColumn("_likely", F.col("_likely") & (F.col("_sign") != 0)), "marked-charges")
    counts = marked.where("_likely").groupBy(*rows.columns).agg(F.count_if(F.col("_sign") > 0).alias("_charges"), F.count_if(F.col("_sign") < 0).alias("_reversals"))
    return marked.where("NOT _likely").select(*rows.columns), counts


def expand_classes(counts: DataFrame, money: Sequence[str], charges, reversals) -> DataFrame:
    """Rows for ``charges`` copies of each class's charge and ``reversals`` of its reversal."""
    options = F.array(
        F.struct(F.lit(1.0).alias("_sign"), charges.cast("bigint").alias("_copies")),
        F.struct(F.lit(-1.0).alias("_sign"), reversals.cast("bigint").alias("_copies")),
    )
    columns = [c for c in counts.columns if c not in ("_charges", "_reversals")]
    rows = replicate(counts.select(*columns, F.inline(options)), "_copies")
    return _as_charges(rows, money)
