"""Current employee records: one latest version per employee.

Employee records arrive in versions and re-deliveries. An employee is keyed by
(company_id, employee_id with surrounding white space removed); the current
version is the greatest (extract_ts, received_at, record_id). Re-delivered
records share a record_id, so counting distinct record_id values counts versions.

The reduction is an aggregate keyed by employee, which Spark pre-aggregates on
the map side; a company that holds a large share of all rows still spreads its
employees over every reducer, because the key is the employee, not the company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import strip_ws

KEY = ["company_id", "employee_id"]
VERSION_ORDER = ["extract_ts", "received_at", "record_id"]


def keyed_records(records: DataFrame) -> DataFrame:
    """Normalise the employee key and drop records that have none."""
    trimmed = records.withColumn("employee_id", strip_ws("employee_id"))
    return trimmed.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != ""))


def _payload_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in KEY]


def latest_records(records: DataFrame) -> DataFrame:
    """One row per employee: the newest record with all its columns, plus version_count.

    Both window functions share one partitioning by employee, so this is a single
    shuffle; the rows of one employee are few, whatever the size of the company.
    """
    keyed = keyed_records(records)
    by_employee = Window.partitionBy(*KEY)
    newest_first = by_employee.orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    ranked = keyed.withColumns({
        # A rank would make Spark sort whole records before the shuffle as well, to drop the few old versions.
        "_newer": F.lag(F.lit(True)).over(newest_first),
        "version_count": F.size(F.collect_set("record_id").over(by_employee)).cast("long"),
    })
    return ranked.where(F.col("_newer").isNull()).drop("_newer")


def batch_state(records: DataFrame) -> DataFrame:
    """Reduce a batch of records to (key, newest record, set of record ids).

    The id set per employee holds one entry per delivered version of that
    employee, which keeps merges idempotent: applying a record twice adds no id.
    """
    keyed = keyed_records(records)
    payload = _payload_cols(keyed)
    return keyed.groupBy(*KEY).agg(
        F.max_by(F.struct(*payload), F.struct(*VERSION_ORDER)).alias("rec"),
        F.array_sort(F.collect_set("record_id")).alias("record_ids"),
    )


def merge_state(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a reduced batch into the previous state (key, rec, record_ids).

    A record replaces the current one only when it is newer by
    (extract_ts, received_at, record_id), so the result depends neither on
    arrival order nor on batch boundaries, and re-applying a batch changes nothing.
    """
    if previous is None:
        return batch
    p, b = previous.alias("p"), batch.alias("b")
    joined = p.join(b, on=KEY, how="full_outer")

    def order(side):
        return F.struct(*[F.col(f"{side}.rec.{c}") for c in VERSION_ORDER])

    newer = F.col("b.rec").isNotNull() & (F.col("p.rec").isNull() | (order("b") > order("p")))
    return joined.select(
        *KEY,
        F.when(newer, F.col("b.rec")).otherwise(F.col("p.rec")).alias("rec"),
        F.array_sort(F.array_union(F.coalesce(F.col("p.record_ids"), F.array().cast("array<bigint>")),
                                   F.coalesce(F.col("b.record_ids"), F.array().cast("array<bigint>"))))
        .alias("record_ids"),
    )


def state_to_current(state: DataFrame) -> DataFrame:
    """Flatten merge state into the current-employee table."""
    return state.select(*KEY, "rec.*", F.size("record_ids").cast("long").alias("version_count"))


CURRENT_SUMMARY_COLUMNS = ["company_id", "employee_id", "record_id", "extract_ts", "received_at",
                           "version_count"]
