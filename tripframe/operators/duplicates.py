"""Exact repeats: dropping them, counting them and merging a resent file without doubling.

Two rows are equal when every column is equal, a null equalling a null. Grouping by all
columns gives exactly that equality and is combined map-side, so a group of copies that holds
a large share of all rows is reduced before the shuffle. Rows that must be repeated many times
are first split into chunks spread over the cluster, so no single task emits a hot group.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.operators.lookup import BROADCAST_BYTE_LIMIT, BROADCAST_ROW_LIMIT, lookup_size

# Largest number of copies one generated row expands to inside a single task.
COPIES_PER_CHUNK = 10_000

# Bits that mark the hashes of a table's rows: about 32 MB when broadcast.
HASH_BITS = 26


def dedup(frame: DataFrame) -> DataFrame:
    """One row per distinct row; every input row has its equal in the output.

    Tasks hold and shuffle the hashes of all rows, but whole rows just where a hash repeats.
    """
    marked = with_likely_repeat(frame, "_repeat")
    single, several = marked.where("NOT _repeat").drop("_repeat"), marked.where("_repeat").drop("_repeat")
    return single.union(several.dropDuplicates())


def copy_counts(frame: DataFrame, name: str = "copies") -> DataFrame:
    """Every distinct row with the number of times it occurs."""
    return frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias(name))


def with_likely_repeat(frame: DataFrame, name: str, on: Sequence[str] = ()) -> DataFrame:
    """Add the flag ``name``: false only for rows of ``frame`` that occur once.

    Rows are compared in the columns ``on``, by default in all.
    Only hashes of the rows are shuffled and counted; whole rows have to be compared just where a
    hash repeats.
    """
    # Zero is added so that -0.0 and 0.0, which are equal, have one hash.
    values = [F.col(f.name) + 0.0 if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name) for f in frame.schema if not on or f.name in on]
    hashed = frame.withColumn("_hash", F.xxhash64(*values))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    return with_likely_match(hashed, repeated, name, ["_hash"]).drop("_hash")


def duplicate_groups(frame: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once, with their number of copies."""
    likely = with_likely_repeat(frame, "_repeat").where("_repeat").drop("_repeat")
    return copy_counts(likely).where(F.col("copies") > 1)


def replicate(frame: DataFrame, copies: str, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times (rows with fewer than one copy vanish).

    A row is first cut into chunks of at most ``chunk`` copies, the chunks are shuffled
    across tasks, and only then expanded, so a row with millions of copies does not
    land on one task.
    """
    n = F.col(copies)
    chunks = frame.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / chunk).cast("bigint")))
    )
    chunks = chunks.withColumn(
        "_chunk_copies", F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    )
    spread = chunks.repartition(F.col("_chunk"), *[F.col(c) for c in frame.columns if c != copies])
    out = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_chunk_copies"))))
    return out.drop("_chunk", "_chunk_copies", "_copy", copies)


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition: every column equal, a null equalling a null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def with_likely_match(frame: DataFrame, keys: DataFrame, name: str, on: Sequence[str] = ()) -> DataFrame:
    """Add the flag ``name``: false only for rows of ``frame`` that equal no row of ``keys``.

    Rows are compared in the columns ``on``, by default in all.

    Each row of ``keys`` sets one of 2^HASH_BITS bits by its hash. The bits, at most 2^HASH_BITS
    / 64 words however many rows there are, are broadcast, so ``frame`` is not shuffled.
    Both inputs have the compared columns, of the same types.
    """
    bit = F.pmod(F.xxhash64(*(on or frame.columns)), F.lit(1 << HASH_BITS))
    place = "CAST(_bit & 63 AS INT)"
    words = keys.select(bit.alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word"))
    words = words.agg(F.expr(f"bit_or(shiftleft(1L, {place}))").alias("_bits"))
    marked = frame.withColumn("_bit", bit).withColumn("_word", F.shiftright("_bit", 6)).join(F.broadcast(words), "_word", "left")
    return marked.select(*frame.columns, F.expr(f"coalesce((shiftright(_bits, {place}) & 1) = 1, false)").alias(name))


def counts_in(
    frame: DataFrame,
    probe: DataFrame,
    name: str,
    max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
    max_broadcast_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Copy counts of ``frame``'s rows, only for rows that also occur in ``probe``.

    When ``probe``'s distinct rows are measured small enough to broadcast, ``frame`` is
    filtered against them map-side first, so only matching rows are shuffled. Otherwise it is
    filtered map-side by row hashes, and the copies of what is left are counted before the join,
    so a row with a huge number of copies is one join key, not a hot one.
    """
    cols = frame.columns
    keys = probe.select(*cols).dropDuplicates()
    rows, size = lookup_size(keys)
    if rows <= max_broadcast_rows and size <= max_broadcast_bytes:
        bkeys = F.broadcast(keys)
        present = frame.join(bkeys, null_safe_match(frame, keys, cols), "left_semi")
        return copy_counts(present, name)
    likely = with_likely_match(frame, keys, "_likely").where("_likely").drop("_likely")
    counts = copy_counts(likely, name)
    return counts.join(keys, null_safe_match(counts, keys, cols), "left_semi")


def merge_resends(base: DataFrame, late: DataFrame) -> DataFrame:
    """Rows of ``base`` plus those of ``late`` that are not resends.

    A distinct row found ``a`` times in ``base`` and ``b`` times in ``late`` appears
    ``max(a, b)`` times: all of base's copies plus ``b - a`` more when ``b`` exceeds ``a``.
    Both inputs must have the same columns and types.
    """
    cols = base.columns
    late_counts = copy_counts(late, "_late_copies")
    base_counts = counts_in(base, late_counts.drop("_late_copies"), "_base_copies")
    joined = late_counts.join(base_counts, null_safe_match(late_counts, base_counts, cols), "left")
    extra = joined.select(
        *[late_counts[c] for c in cols],
        (late_counts["_late_copies"] - F.coalesce(base_counts["_base_copies"], F.lit(0))).alias("_extra"),
    )
    return base.unionByName(replicate(extra, "_extra"))


def resent_rows(late: DataFrame, base: DataFrame) -> DataFrame:
    """Rows of ``late`` equal to at least one ``base`` row, with ``base_copies``."""
    cols = late.columns
    late_counts = copy_counts(late, "_late_copies")
    base_counts = counts_in(base, late_counts.drop("_late_copies"), "base_copies")
    joined = late_counts.join(base_counts, null_safe_match(late_counts, base_counts, cols), "inner")
    return replicate(joined.select(*[late_counts[c] for c in cols], "base_copies", "_late_copies"), "_late_copies")
