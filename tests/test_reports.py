"""Report runs, the newest-run reader, extract validation and streaming restarts."""

import os

import pytest
from pyspark.sql import functions as F

from attriscope.operators.documents import summary_document
from attriscope.streaming.current_stream import run_current_stream

from .helpers import record, records_df


def test_summary_lists_a_large_company_without_one_task_for_it(spark):
    people = [(c, f"E{i:04}", "n", "HR", i % 7 / 10, None, 30, 10, "High" if i % 3 else "Low")
              for c, count in ((1, 5), (2, 900), (None, 40)) for i in range(count)]
    est = spark.createDataFrame(people, "company_id long, employee_id string, name string, department string, "
                                "attrition_probability double, departure_date date, predicted_notice_days int, "
                                "lead_time_days int, risk_category string")
    doc = summary_document(est, "run", part_size=100)
    assert "row_number" not in doc._jdf.queryExecution().optimizedPlan().toString()
    parts = {(r.company_id, r.part): [x.employee_id for x in r.high_risk] for r in doc.collect() if r.high_risk}
    for company in (1, 2, None):
        listed = [x for part in sorted(p for c, p in parts if c == company) for x in parts[company, part]]
        high = sorted((-p[4], p[1]) for p in people if p[0] == company and p[8] == "High")
        assert listed == [e for _, e in high]
    assert [len(parts[2, part]) for part in range(6)] == [100] * 6


def test_stream_restart_gives_the_batch_result(spark, scratch):
    rows = [record(i, 1 + i % 3, f"E{i % 11}", days=(i * 7) % 13, status="Active" if i % 4 else "Resigned",
                   resignation_date="2025-03-03") for i in range(60)]
    src = scratch + "/src"
    for k in range(4):
        records_df(spark, rows[k * 15:(k + 1) * 15]).coalesce(1).write.parquet(f"{src}/part{k}")
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(src) for f in fs if f.endswith(".parquet"))
    flat = scratch + "/flat"
    os.makedirs(flat)
    for k, f in enumerate(files):
        os.link(f, f"{flat}/employee_records_{k}.parquet")
    store, _ = run_current_stream(spark, flat, scratch + "/store", scratch + "/cp", max_files_per_trigger=1)
    versions = store.latest()["version"]
    # A restart from the same checkpoint finds nothing new and changes nothing.
    store, _ = run_current_stream(spark, flat, scratch + "/store", scratch + "/cp", max_files_per_trigger=1)
    assert store.latest()["version"] == versions == 4
    from attriscope.operators.current import latest_records
    expect = {(r["company_id"], r["employee_id"]): (r["record_id"], r["version_count"])
              for r in latest_records(records_df(spark, rows)).collect()}
    got = {(r["company_id"], r["employee_id"]): (r["record_id"], r["version_count"])
           for r in store.current().collect()}
    assert got == expect
    assert store.resignations().agg(F.sum("leavers")).first()[0] == \
        sum(1 for r in latest_records(records_df(spark, rows)).collect() if r["status"] == "Resigned")
