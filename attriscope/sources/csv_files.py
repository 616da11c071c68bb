"""Reading CSV deliveries whose files differ in the order and choice of their columns.

Spark's CSV reader takes columns by position, with one order for all files. So the header
of each file is read first and the files are grouped by it: each group is one scan, whose
columns are then taken by name.
"""

from __future__ import annotations

import csv
import functools
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields may be quoted; a quote inside them is doubled, and they may hold commas and line breaks.
FORMAT = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"
HEADERS_AT_ONCE = 16


def csv_files(spark: SparkSession, path: str) -> list[str]:
    """All CSV files at or below `path`, compressed ones included. Their contents aren't read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path) \
        .where(F.col("path").rlike(r"(?i)\.csv(\.[a-z0-9]+)?$") & (F.col("length") > 0))
    return sorted(r["path"] for r in found.select("path").collect())


def header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in the first line of a file."""
    lines = spark.read.text(file).limit(1).collect()
    names = next(csv.reader([lines[0][0]]), []) if lines else []
    return tuple(name.strip("﻿ \t") for name in names)


def as_type(text: Column, kind: T.DataType) -> Column:
    """Text as a value of a type, or null where it is none; empty text is null, too.

    Whole numbers may be written with decimals, as in 52000.0, but must be whole. NaN and
    infinity are no numbers.
    """
    if isinstance(kind, T.StringType):
        return F.nullif(text, F.lit(""))
    if not isinstance(kind, T.NumericType):
        return text.try_cast(kind)
    number = F.when(text.rlike(NUMBER), text)
    if isinstance(kind, T.IntegralType):
        exact = number.try_cast("decimal(38, 10)")
        return F.when(exact == F.floor(exact), exact).try_cast(kind)
    value = number.try_cast(kind)
    return F.when(F.abs(value) < float("inf"), value)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, required: list[str]) -> DataFrame:
    """The rows of all CSV files at or below `path`, with the columns of `schema`.

    Columns are found by the names in each file's header; those that a file lacks are null, and
    others are left out. A cell that doesn't convert becomes null and never drops its row. Fails
    if a file lacks a required column, or if there is no file at all. Each file is read by one
    task, as only its start tells which line breaks stand inside quotes.
    """
    files = csv_files(spark, path)
    if not files:
        raise ValueError(f"no CSV file in {path}")
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(inheritable_thread_target(spark)(lambda file: header(spark, file)), files))
    alike = defaultdict(list)
    for file, names in zip(files, headers, strict=True):
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"{file} lacks required columns: {missing}")
        alike[names].append(file)

    def scan(names: tuple[str, ...]) -> DataFrame:
        # Columns are named by position, so that a repeated or empty name in a header does no harm.
        text = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(names))])
        rows = spark.read.options(**FORMAT).schema(text).csv(alike[names])
        return rows.select(*[
            (as_type(F.col(f"_{names.index(f.name)}"), f.dataType) if f.name in names
             else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])

    return functools.reduce(DataFrame.unionByName, map(scan, alike))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header in `path`, which `read_csv` reads back to the same values, empty text aside."""
    df.select(*[F.col(c).cast("string") for c in df.columns]).write.options(**FORMAT).csv(path)
