"""Latest-record selection, merge laws and the persistent current-employee store."""

import random

from pyspark.sql import functions as F

from attriscope.operators import current as cur
from attriscope.sources.store import CurrentEmployeeStore

from .helpers import record, records_df


def odd_rows():
    return [
        record(1, 10, "EMP_1", days=0, status="Active"),
        record(2, 10, "EMP_1", days=5, status="Active"),
        record(2, 10, "EMP_1", days=5, status="Active"),           # identical re-delivery
        record(3, 10, " EMP_1\t", days=5, received_days=40, status="Resigned"),  # late, same extract day
        record(4, 10, "EMP_2", days=9, status="Active"),
        record(5, 10, "emp_2", days=1, status="Active"),           # keys are case-sensitive
        record(6, 11, "EMP_1", days=2, status="Active"),           # same id, other company
        record(7, 11, None, days=3, status="Active"),              # no key: skipped
        record(8, 11, "  ", days=3, status="Active"),              # empty key: skipped
        record(9, 11, "EMP_3", days=4, status="Active"),
        record(10, 11, "EMP_3", days=4, received_days=4, status="Resigned"),  # tie on time: higher id wins
    ]


def brute_force(rows):
    best, ids = {}, {}
    for r in rows:
        if r["employee_id"] is None or r["employee_id"].strip() == "":
            continue
        key = (r["company_id"], r["employee_id"].strip())
        order = (r["extract_ts"], r["received_at"], r["record_id"])
        ids.setdefault(key, set()).add(r["record_id"])
        if key not in best or order > best[key][0]:
            best[key] = (order, r["record_id"])
    return {k: (v[1], len(ids[k])) for k, v in best.items()}


def as_map(df):
    return {(r["company_id"], r["employee_id"]): (r["record_id"], r["version_count"]) for r in df.collect()}


def test_latest_records_matches_brute_force(spark):
    rows = odd_rows()
    got = as_map(cur.latest_records(records_df(spark, rows)))
    assert got == brute_force(rows)
    assert got[(10, "EMP_1")] == (3, 3)
    assert got[(11, "EMP_3")] == (10, 2)


def test_merge_does_not_depend_on_order_or_batches(spark):
    rows = odd_rows()
    expected = brute_force(rows)
    rng = random.Random(7)
    for _ in range(3):
        shuffled = rows[:]
        rng.shuffle(shuffled)
        cut1, cut2 = sorted(rng.sample(range(1, len(rows)), 2))
        state = None
        for part in (shuffled[:cut1], shuffled[cut1:cut2], shuffled[cut2:], shuffled[:cut1]):
            state = cur.merge_state(state, cur.batch_state(records_df(spark, part)))
        assert as_map(cur.state_to_current(state)) == expected


def test_store_merge_is_idempotent_and_skips_committed_batches(spark, scratch):
    rows = odd_rows()
    store = CurrentEmployeeStore(spark, scratch + "/store")
    v1 = store.merge(records_df(spark, rows[:5]), "b1")
    v2 = store.merge(records_df(spark, rows[5:]), "b2")
    again = store.merge(records_df(spark, rows[5:]), "b2")
    assert (v1, v2, again) == (1, 2, 2)
    v3 = store.merge(records_df(spark, rows), "b3")   # records already merged change nothing
    assert v3 == 3
    assert as_map(store.current()) == brute_force(rows)
    scores = {(r["company_id"], r["employee_id"]) for r in store.scores().collect()}
    assert (10, "EMP_1") not in scores            # current record resigned
    assert (10, "EMP_2") in scores and (11, "EMP_1") in scores


def test_uncommitted_version_is_ignored(spark, scratch):
    rows = odd_rows()
    store = CurrentEmployeeStore(spark, scratch + "/store")
    store.merge(records_df(spark, rows[:4]), "b1")
    # A merge that stopped before its commit row leaves a folder nobody reads.
    records_df(spark, rows).write.parquet(scratch + "/store/state/0000000002-unfinished")
    assert store.latest()["version"] == 1
    assert as_map(store.current()) == brute_force(rows[:4])


def test_resignation_counts_follow_current_status(spark, scratch):
    rows = [
        record(1, 1, "A", days=0, status="Active"),
        record(2, 1, "B", days=0, status="Resigned", resignation_date="2025-02-10"),
        record(3, 1, "A", days=3, status=" resigned ", resignation_date="14/02/2025"),
        record(4, 1, "B", days=5, status="Active"),           # B comes back
        record(5, 1, "C", days=1, status="Resigned", resignation_date="TBD"),
    ]
    store = CurrentEmployeeStore(spark, scratch + "/store")
    store.merge(records_df(spark, rows[:2]), "b1")
    first = {(r["resignation_month"].isoformat(), r["leavers"]) for r in store.resignations().collect()}
    assert first == {("2025-02-01", 1)}
    store.merge(records_df(spark, rows[2:]), "b2")
    final = {(r["resignation_month"].isoformat(), r["leavers"]) for r in store.resignations().collect()}
    assert final == {("2025-02-01", 1)}
    assert store.resignations().where(F.col("company_id") == 1).count() == 1
