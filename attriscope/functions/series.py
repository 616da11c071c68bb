"""Trailing-window reductions of the monthly series.

Business and financial series are ordered by (month, seq): a restated month is a
later seq of the same month and counts as its own row. For each value column we
take its last n non-null values and reduce them to first, last, mean and count.
Each column is reduced independently, because columns have different gaps.

Series rows grow with the number of companies, not with company size, so the
per-company windows here hold a few dozen rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .exprs import nan_to_null, strip_ws


def long_values(df: DataFrame, cols: list[str], by: str = "company_id") -> DataFrame:
    """Unpivot value columns to (by, month, seq, column, value), non-null only."""
    stacked = df.select(
        by, strip_ws("month").alias("month"), "seq",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value"))
            for c in cols
        ])).alias("kv"),
    )
    return stacked.select(by, "month", "seq", "kv.column", "kv.value").where(F.col("value").isNotNull())


def trailing(df: DataFrame, cols: list[str], n: int, by: str = "company_id") -> DataFrame:
    """Per (by, column): first, last, mean and count over the last n values."""
    long = long_values(df, cols, by)
    w = Window.partitionBy(by, "column").orderBy(F.col("month").desc(), F.col("seq").desc())
    recent = long.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= n)
    return recent.groupBy(by, "column").agg(
        F.max_by("value", "_back").alias("first"),
        F.min_by("value", "_back").alias("last"),
        F.avg("value").alias("mean"),
        F.count("value").alias("n"),
    )


def trailing_wide(df: DataFrame, cols: list[str], n: int, by: str = "company_id",
                  stats=("first", "last", "mean")) -> DataFrame:
    """trailing() pivoted to one row per `by`: columns <column>_<stat>."""
    t = trailing(df, cols, n, by)
    aggs = []
    for c in cols:
        for s in stats:
            aggs.append(F.max(F.when(F.col("column") == c, F.col(s))).alias(f"{c}_{s}"))
    return t.groupBy(by).agg(*aggs)
