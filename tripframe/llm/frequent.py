"""The most frequent words of a table of counts, in a bounded number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Rows of ``counts`` (n, ...) with the highest n, at most ``limit`` of them.

    The bound comes from a histogram of n in steps of 2%, so that no task or driver sorts
    or receives more than what is returned. A step that would pass the limit is left out whole.
    """
    step = F.floor(F.log2(F.col("n")) * 32)
    rows = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    lowest, total = float("inf"), 0
    for row in rows:
        total += row["count"]
        if total > limit:
            break
        lowest = row["step"]
    return counts.filter(step >= lowest)
