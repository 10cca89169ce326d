"""Streaming sources and sinks."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripframe.session import is_complete, materialize, path_exists, remove_own_folder


def file_stream(
    spark: SparkSession, data_dir: str, table: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``data_dir`` as they arrive.

    A table stored as one file is streamed from its folder with a file-name filter; a
    table stored as a folder of part files is streamed from that folder.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def run_to_end(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has caught up."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_files(stream: DataFrame, table: str, checkpoint: str, partition_by: tuple = ()) -> None:
    """Append a stream to a Parquet table; the file sink commits each batch exactly once."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    run_to_end(w.option("path", table))


def replace_table_each_batch(
    aggregate: DataFrame, table: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Keep ``table`` equal to the full result of a streaming aggregate (complete mode).

    Every micro-batch rewrites the table from the aggregate's whole state, optionally passed
    through ``finish``; replaying a batch after a restart rewrites the same content.
    """

    def write(batch: DataFrame, _epoch: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(table)

    run_to_end(
        aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    )


def replace_days(rows: DataFrame, table: str, day: str = "day") -> None:
    """Replace the days of ``rows`` in a day-partitioned table, each by one file; keep the others."""
    (
        rows.repartition(day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(table)
    )


def upsert_by_day(updates: DataFrame, table: str, keys: list[str], batch: int, day: str = "day") -> DataFrame:
    """Replace the rows of ``updates``' keys in a day-partitioned table; keep other rows.

    The first key is a time and gives the day. Only the days that receive updates are read and
    rewritten. They are first written whole, with the number of the batch, to a folder beside the
    table: a batch that is replayed because a stop cut its rewrite short takes them from there, not
    from a table that may lack some. Returns all rows of these days.
    """
    spark = updates.sparkSession
    updates = updates.withColumn(day, F.to_date(keys[0]))
    changed = f"{table}-changed-days"
    stored = StructType([*updates.schema, StructField("batch", LongType())])

    def rows_of_batch() -> DataFrame:
        return spark.read.schema(stored).parquet(changed).where(F.col("batch") == batch).drop("batch")

    if not is_complete(spark, changed) or rows_of_batch().isEmpty():
        merged, folder = updates, None
        if path_exists(spark, table):
            updates, folder = materialize(updates, "updates")
            days = [r[0] for r in updates.select(day).distinct().collect()]  # of the batch: names the partitions to read
            existing = spark.read.schema(updates.schema).parquet(table).where(F.col(day).isin(days))
            merged = existing.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        merged.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(changed)
        if folder:
            remove_own_folder(spark, folder)
    replace_days(rows_of_batch(), table, day)
    return rows_of_batch()


def upsert_each_batch(
    aggregate: DataFrame,
    table: str,
    checkpoint: str,
    keys: list[str],
    report: str | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Stream an aggregate in update mode, upserting each batch's changed keys into ``table``.

    ``finish`` may turn the rows of the changed days into those of a further day-partitioned
    table, ``report``.
    """

    def write(updates: DataFrame, batch: int) -> None:
        rows = upsert_by_day(updates, table, keys, batch)
        if finish:
            replace_days(finish(rows), report)

    run_to_end(aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write))
