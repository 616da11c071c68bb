"""Exact percentiles of groups of any size.

A sketch brackets each percentile between two values. Exact counts of what lies below the
bracket, and of each distinct value inside it, then give the value itself. So a task holds a
small share of a group's values, where Spark's own exact aggregate holds all distinct ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import join_dimension

# The sketch is wrong by at most this share of a group's rows.
ACCURACY = 10_000


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, fractions: list[float],
                      accuracy: int = ACCURACY) -> DataFrame:
    """keys, n and `percentiles`, an array in the order of `fractions`, for each group of `rows`.

    Between two values, percentiles are interpolated linearly. Keys and values must not be null.
    """
    reach = 2 / accuracy
    asked = [min(max(f + side, 0.0), 1.0) for f in fractions for side in (-reach, reach)]
    brackets = rows.groupBy(*keys).agg(F.percentile_approx(value, asked, accuracy).alias("_ends"))
    near, v = join_dimension(rows.select(*keys, value), brackets, keys), F.col(value)
    low, high = (lambda i: F.col("_ends")[2 * i]), (lambda i: F.col("_ends")[2 * i + 1])
    # The sketch may miss the position by one row: the neighbours of the bracket are kept, too.
    sides = near.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.count_if(v < low(i)).alias("below"), F.max(F.when(v < low(i), v)).alias("before"),
                 F.min(F.when(v > high(i), v)).alias("after")) for i in range(len(fractions))]).alias("_sides"))
    inside = near.select(*keys, v.alias("_v"), F.explode(F.array(*[
        F.when(v.between(low(i), high(i)), i) for i in range(len(fractions))])).alias("_i")).where("_i is not null") \
        .groupBy(*keys, "_i", "_v").agg(F.count(F.lit(1)).alias("_count"))
    upto = F.sum("_count").over(Window.partitionBy(*keys, "_i").orderBy("_v"))
    placed = inside.withColumn("_upto", upto)

    position = F.get(F.array(*map(F.lit, fractions)), F.col("_i")) * (F.col("n") - 1)
    wanted = sides.select(*keys, "n", F.posexplode("_sides").alias("_i", "_side")) \
        .select(*keys, "n", "_i", "_side.*", position.alias("_at"))

    def at(rank):
        here = (rank >= F.col("below") + F.col("_upto") - F.col("_count")) & (rank < F.col("below") + F.col("_upto"))
        return F.coalesce(F.max(F.when(here, F.col("_v"))),
                          F.max(F.when(rank < F.col("below"), F.col("before")).otherwise(F.col("after"))))

    found = wanted.join(placed, [*keys, "_i"]).groupBy(*keys, "n", "_i").agg(
        F.max("_at").alias("_at"), at(F.floor("_at")).alias("_low"), at(F.ceil("_at")).alias("_high"))
    between = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise(
        (F.ceil("_at") - F.col("_at")) * F.col("_low") + (F.col("_at") - F.floor("_at")) * F.col("_high"))
    return found.groupBy(*keys, "n").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("_i", between.alias("q")))), lambda x: x["q"]).alias("percentiles"))
