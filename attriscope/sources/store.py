"""A persistent current-employee table maintained by idempotent merges.

Layout under the store folder:

    state/<version>-<token>/    merge state: employee key, newest record, record ids
    resignations/<version>-<token>/   leavers per company and resignation month
    scores/<version>-<token>/   rule score of each employee whose current record is Active
    _commits/<version>-<token>/ one JSON row naming the batch and the folders above

A merge writes fresh folders for the next version and then its commit row;
readers only follow committed versions. A merge that stops half way leaves an
uncommitted folder that is never read, so a restart simply redoes the batch.
A batch already committed under the same batch id is skipped, and re-applying
records already merged changes nothing, so reruns leave the same table.
Each version is read back from storage, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import nan_to_null, parse_day, strip_ws
from ..operators import current as cur
from ..operators.risk import with_rule_score

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("batch_id", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("resignations", T.StringType()),
    T.StructField("scores", T.StringType()), T.StructField("committed_at", T.StringType()),
])


def _current_status(rec: str = "rec"):
    return F.lower(strip_ws(F.col(f"{rec}.status")))


def resignation_rows(state: DataFrame) -> DataFrame:
    """(company_id, resignation_month) of employees whose current record is Resigned."""
    month = F.trunc(parse_day(F.col("rec.resignation_date")), "month")
    return state.where(_current_status() == "resigned").select("company_id", month.alias("resignation_month")) \
        .where(F.col("resignation_month").isNotNull())


def score_rows(state: DataFrame) -> DataFrame:
    """Rule score of employees whose current record is Active."""
    flat = cur.state_to_current(state.where(_current_status() == "active"))
    doubles = [f.name for f in flat.schema.fields if isinstance(f.dataType, T.DoubleType)]
    flat = flat.withColumns({c: nan_to_null(c) for c in doubles})
    scored = with_rule_score(flat)
    return scored.select("company_id", "employee_id", F.col("record_id").alias("scored_record_id"),
                         "risk_score", "rules_fired")


class CurrentEmployeeStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    # -- commits ---------------------------------------------------------------
    def commits(self) -> list:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*").collect()
        except Exception as exc:  # no commit yet: the folder does not exist
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return []
            raise
        return sorted(rows, key=lambda r: r["version"])

    def latest(self):
        commits = self.commits()
        return commits[-1] if commits else None

    def _read(self, folder: str | None, kind: str) -> DataFrame | None:
        return self.spark.read.parquet(f"{self.root}/{kind}/{folder}") if folder else None

    # -- reads -------------------------------------------------------------------
    def state(self) -> DataFrame | None:
        c = self.latest()
        return self._read(c["state"], "state") if c else None

    def current(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise ValueError(f"no committed version in {self.root}")
        return cur.state_to_current(state)

    def resignations(self) -> DataFrame:
        c = self.latest()
        return self._read(c["resignations"], "resignations")

    def scores(self) -> DataFrame:
        c = self.latest()
        return self._read(c["scores"], "scores")

    def merge_new(self, records: DataFrame) -> None:
        """Merge the records that no earlier merge has seen; without any, the table stays as it is."""
        state = self.state()
        if state is not None:
            seen = state.select(*cur.KEY, F.explode("record_ids").alias("record_id"))
            records = cur.keyed_records(records).join(seen, [*cur.KEY, "record_id"], "left_anti")
            if records.isEmpty():
                return
        self.merge(records, uuid.uuid4().hex)

    # -- merge ---------------------------------------------------------------------
    def merge(self, records: DataFrame, batch_id: str) -> int:
        """Merge a batch of employee records; returns the committed version."""
        commits = self.commits()
        done = {c["batch_id"]: c["version"] for c in commits}
        if batch_id in done:
            return done[batch_id]
        last = commits[-1] if commits else None
        version = (last["version"] + 1) if last else 1
        token = f"{version:010d}-{uuid.uuid4().hex[:12]}"

        prev_state = self._read(last["state"], "state") if last else None
        batch = cur.batch_state(records)
        new_state = cur.merge_state(prev_state, batch)
        new_state.write.parquet(f"{self.root}/state/{token}")
        new_state = self._read(token, "state")

        keys = batch.select(*cur.KEY).distinct()
        touched_new = new_state.join(keys, cur.KEY, "left_semi")
        if prev_state is None:
            resignations = resignation_rows(new_state).groupBy("company_id", "resignation_month") \
                .agg(F.count(F.lit(1)).alias("leavers"))
            scores = score_rows(new_state)
        else:
            touched_old = prev_state.join(keys, cur.KEY, "left_semi")
            delta = (resignation_rows(touched_new).withColumn("_d", F.lit(1))
                     .unionByName(resignation_rows(touched_old).withColumn("_d", F.lit(-1))))
            prev_counts = self._read(last["resignations"], "resignations").withColumnRenamed("leavers", "_d")
            resignations = prev_counts.unionByName(delta).groupBy("company_id", "resignation_month") \
                .agg(F.sum("_d").cast("long").alias("leavers"))
            prev_scores = self._read(last["scores"], "scores")
            kept = prev_scores.join(keys, cur.KEY, "left_anti")
            scores = kept.unionByName(score_rows(touched_new))
        resignations.where(F.col("leavers") > 0).write.parquet(f"{self.root}/resignations/{token}")
        scores.write.parquet(f"{self.root}/scores/{token}")

        commit = [(version, batch_id, token, token, token, _dt.datetime.now(_dt.timezone.utc).isoformat())]
        self.spark.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.json(f"{self.root}/_commits/{token}")
        return version
