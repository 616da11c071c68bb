"""Shards of equal row counts that all carry the corpus's mixture of sources.

Rows of each source are put in a seeded random order and get the fraction of
their source that lies before them. Sorted by that fraction, the sources are
interleaved in proportion, so any stretch of the order holds the overall mixture;
the order is cut into stretches of equal length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.folders import keep

_ROW_BITS = (1 << 33) - 1


def with_position(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add each row's 0-based position in the order of the named columns.

    Rows are sorted in ranges and written once with their place in the range; only
    one count per range is combined, so no task sees more than its own range.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order) \
        .withColumns({"_range": F.spark_partition_id(),
                      "_row": F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))})
    placed = keep(ranged, "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").count() \
        .select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_range") \
        .withColumn(name, F.col("_start") + F.col("_row")).drop("_range", "_row", "_start")


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard).

    Needs the columns doc_id and source; all others pass through, but for shard and
    slot, which are replaced. A null source is a source of its own. Row counts of shards
    differ by one at most; with fewer rows than shards some shards stay empty. Repeated
    rows take a slot each. An empty table gives an empty table. Only ids and sources are
    sorted; whole rows are written once and meet their slots at the end.
    """
    rows = keep(docs.select(F.monotonically_increasing_id().alias("id"), F.xxhash64(F.lit(seed), "doc_id").alias("key"),
                            "doc_id", "source", F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row")), "rows")
    shuffled = with_position(rows.drop("row"), ["source", "key", "doc_id", "id"], "_position")
    sources = shuffled.groupBy(F.col("source").alias("_source")) \
        .agg(F.min("_position").alias("_first"), F.count(F.lit(1)).alias("_size"))
    fraction = (F.col("_position") - F.col("_first") + 0.5) / F.col("_size")
    mixed = shuffled.join(sources, F.col("source").eqNullSafe(F.col("_source"))) \
        .select("id", "key", "doc_id", fraction.alias("_fraction"))
    placed = with_position(mixed, ["_fraction", "key", "doc_id", "id"], "_position")
    total = placed.count()
    shard = F.expr(f"_position * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    slots = keep(placed.withColumn("shard", shard.cast("int")).select("id", "shard", (F.col("_position") - first).alias("slot")),
                 "slots")
    return rows.join(slots, "id").select("row.*", "shard", "slot")
