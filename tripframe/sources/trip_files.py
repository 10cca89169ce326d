"""Reading monthly trip files and reconciling their schemas.

Trip files arrive one per month and their schemas drift: a later file may spell a column in
another case or deliver a code as double. These functions read each file with its own
schema, check names before a positional union, or match names ignoring case and let Spark
widen the types.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.config import CODE_COLUMNS, MONEY_COLUMNS
from tripframe.session import find_data_files

SCHEMA_READERS = 16  # files whose schemas are read at the same time


def read_trip_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one trip file, or a folder of them, losing no row to a schema that differs.

    Spark reads a folder with one file's schema and fills what other files name differently
    with nulls. Here the column names of all files, those in partition folders included, must
    agree in spelling, case and order, or the read fails naming the file; files that differ
    in types alone are read with their own and widened. Partition columns stay.
    """
    files = find_data_files(spark, path)
    if len(files) < 2:
        return spark.read.parquet(path)
    with ThreadPoolExecutor(SCHEMA_READERS) as pool:
        schemas = list(pool.map(lambda f: spark.read.parquet(f).schema, files))
    alike: dict[str, list[str]] = {}
    for file, schema in zip(files, schemas):
        if not columns_match(schemas[0].names, schema.names):
            diff = mismatched_columns(schemas[0].names, schema.names)
            raise ValueError(f"trip file {file} has columns that differ from {files[0]}: {diff or 'missing columns'}")
        alike.setdefault(schema.simpleString(), []).append(file)
    return reduce(DataFrame.union, [spark.read.option("basePath", path).parquet(*same) for same in alike.values()])


def scan_trip_files(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Read each trip file with its own schema; no path is an error."""
    paths = list(paths)
    if not paths:
        raise ValueError("no trip file paths given")
    return [read_trip_file(spark, p) for p in paths]


def mismatched_columns(first: Sequence[str], other: Sequence[str]) -> list[str]:
    """Names in ``other`` that differ from ``first`` at the same position (extra ones too)."""
    out = []
    for i, name in enumerate(other):
        if i >= len(first) or first[i] != name:
            out.append(name)
    return out


def columns_match(first: Sequence[str], other: Sequence[str]) -> bool:
    """True when the names are equal in number, spelling, case and order."""
    return list(first) == list(other)


def check_same_columns(frames: Sequence[DataFrame], names: Sequence[str]) -> None:
    """Fail unless every frame has the first frame's column names, spelling, case and order.

    Types are not compared. The error names the first offending input.
    """
    if not frames:
        raise ValueError("no trip inputs given")
    first = frames[0].columns
    for frame, name in zip(frames[1:], names[1:]):
        if not columns_match(first, frame.columns):
            diff = mismatched_columns(first, frame.columns)
            raise ValueError(
                f"input {name} has columns that differ from {names[0]}: {diff or 'missing columns'}"
            )


def schema_guard_report(
    spark: SparkSession, frames: Sequence[DataFrame], names: Sequence[str]
) -> DataFrame:
    """One row per input: does it carry the first input's column names in the same order?"""
    first = frames[0].columns
    rows = [
        (name, i + 1, columns_match(first, f.columns), mismatched_columns(first, f.columns))
        for i, (f, name) in enumerate(zip(frames, names))
    ]
    schema = T.StructType(
        [
            T.StructField("input_name", T.StringType()),
            T.StructField("position", T.LongType()),
            T.StructField("columns_match", T.BooleanType()),
            T.StructField("mismatched_columns", T.ArrayType(T.StringType())),
        ]
    )
    return spark.createDataFrame(rows, schema)


def union_checked(frames: Sequence[DataFrame], names: Sequence[str]) -> DataFrame:
    """Positional union of all rows, repeats kept, allowed only after the name check.

    The union takes the first input's names; each column gets the type both inputs widen to.
    """
    check_same_columns(frames, names)
    return reduce(DataFrame.union, frames)


def align_names_ignoring_case(frame: DataFrame, reference: Sequence[str], name: str) -> DataFrame:
    """Rename ``frame``'s columns to the spelling of ``reference``, matching case-insensitively."""
    by_lower = {c.lower(): c for c in frame.columns}
    ref_lower = {c.lower() for c in reference}
    if set(by_lower) != ref_lower or len(by_lower) != len(frame.columns):
        missing = sorted(ref_lower - set(by_lower))
        extra = sorted(set(by_lower) - ref_lower)
        raise ValueError(f"input {name} columns differ beyond case: missing {missing}, extra {extra}")
    return frame.select([F.col(by_lower[c.lower()]).alias(c) for c in reference])


def harmonize(frames: Sequence[DataFrame], names: Sequence[str], tag: str | None = None) -> DataFrame:
    """Union trip files matching names ignoring case; Spark widens differing types.

    With ``tag`` set, each row carries the name of its input in that column.
    """
    if not frames:
        raise ValueError("no trip inputs given")
    reference = frames[0].columns
    aligned = []
    for frame, name in zip(frames, names):
        f = align_names_ignoring_case(frame, reference, name)
        if tag:
            f = f.withColumn(tag, F.lit(name))
        aligned.append(f)
    return reduce(lambda a, b: a.unionByName(b), aligned)


def drift_rows(first: T.StructType, other: T.StructType) -> list[tuple]:
    """Per column name (ignoring case) present in either schema: spellings, types and status."""
    a = {f.name.lower(): f for f in first.fields}
    b = {f.name.lower(): f for f in other.fields}
    order = [f.name.lower() for f in first.fields] + [
        f.name.lower() for f in other.fields if f.name.lower() not in a
    ]
    rows = []
    for key in order:
        fa, fb = a.get(key), b.get(key)
        if fa is None or fb is None:
            status = "missing"
        elif fa.dataType != fb.dataType:
            status = "type"
        elif fa.name != fb.name:
            status = "case"
        else:
            status = "same"
        rows.append(
            (
                key,
                fa.name if fa else None,
                fa.dataType.simpleString() if fa else None,
                fb.name if fb else None,
                fb.dataType.simpleString() if fb else None,
                status,
            )
        )
    return rows


def schema_drift(spark: SparkSession, first: DataFrame, other: DataFrame) -> DataFrame:
    """Compare two files' column names and types: missing, type, case or same per column."""
    return spark.createDataFrame(
        drift_rows(first.schema, other.schema),
        "column_name string, first_name string, first_type string, "
        "other_name string, other_type string, status string",
    )


def cast_code_and_money(frame: DataFrame) -> DataFrame:
    """Codes to bigint and money to double, whatever a file delivers; other columns untouched."""
    casts = {c: F.col(c).cast("bigint") for c in CODE_COLUMNS if c in frame.columns}
    casts.update({c: F.col(c).cast("double") for c in MONEY_COLUMNS if c in frame.columns})
    return frame.withColumns(casts)
