"""Headcounts over time, the backtest of the risk score, and exact percentiles."""

import datetime as dt

import numpy as np
import pytest

from attriscope.functions.percentiles import exact_percentiles
from attriscope.operators.drift import feature_drift
from attriscope.operators.history import (backtest_rule_score, employee_history, monthly_turnover,
                                          retention_by_service_year, risk_changes)

from .helpers import BASE_TS, record, records_df


def test_headcounts_carry_on_from_month_to_month(spark):
    day = dt.date.fromisoformat
    people = [(1, "Active", "2024-05-01", "2025-01-01", None),  # an exit date of active staff doesn't count
              (1, "Active", "2025-02-01", None, None), (1, "Resigned", "2025-02-28", None, "2025-02-28"),
              (1, "Resigned", "2020-01-01", "2025-02-01", "2025-01-15"), (1, "Resigned", "2020-01-01", "2024-12-31", None),
              (1, "Resigned", "2025-03-01", "2025-02-01", None), (1, "Resigned", "2020-01-01", None, None),
              (1, "Active", None, None, None), (1, "Active", "2026-01-01", None, None), (2, "Active", None, None, None)]
    rows = [(c, s, *[d and day(d) for d in dates]) for c, s, *dates in people]
    frame = spark.createDataFrame(rows, "company_id long, status string, joining_date date, last_working_day date, "
                                  "resignation_date date")
    got = {(r.company_id, r.month.month): tuple(r)[2:] for r in monthly_turnover(frame, dt.date(2025, 1, 1), 3).collect()}
    assert got == {(1, 1): (2, 0, 0, 2, 0.0), (1, 2): (2, 2, 2, 2, 100.0), (1, 3): (2, 0, 0, 2, 0.0),
                   (2, 1): (0, 0, 0, 0, None), (2, 2): (0, 0, 0, 0, None), (2, 3): (0, 0, 0, 0, None)}


def test_a_record_that_arrives_late_stays_out_of_the_score(spark):
    happy, unhappy = {"job_satisfaction_score": 9.0}, {"job_satisfaction_score": 1.0, "intent_to_stay_12months": 1.0, "manager_rating": 1.0}
    rows = [record(1, 1, "A", 0, status="Active", **happy),
            record(2, 1, "A", 5, 50, status="Active", **unhappy),  # dated before the cutoff, received after it
            record(3, 1, "A", 20, status=" RESIGNED", **unhappy),
            record(4, 1, "B ", 0, status="active", **unhappy), record(5, 1, "B", 30, status="Active", **happy),
            record(5, 1, "B", 30, status="Active", **happy),
            record(6, 1, "C", 0, status="Active", **unhappy),  # nothing is known of what became of C
            record(7, 1, "D", 0, status="Resigned", **unhappy), record(8, 1, "D", 30, status="Resigned", **unhappy),
            record(9, 1, "E", 30, status="Resigned", **unhappy), record(10, 1, " ", 0, status="Active", **unhappy)]
    cutoff = (BASE_TS + dt.timedelta(days=10)).isoformat(" ") + "+00:00"
    got = {r.risk_category: tuple(r)[1:] for r in backtest_rule_score(records_df(spark, rows), cutoff).collect()}
    assert got == {"High": (1, 0, 0.0), "Medium": (0, 0, None), "Low": (1, 1, 100.0)}


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_percentiles_equal_numpy(spark, accuracy):
    random = np.random.default_rng(4)
    groups = {f"n{n}": random.normal(size=n).tolist() for n in (1, 2, 3, 4, 5, 7, 10, 99, 2000)}
    groups |= {"ties": [1.0] * 500 + [2.0] * 500, "outlier": [*range(300), 1e12], "few": random.integers(0, 4, 999).tolist()}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    fractions = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {r.g: (r.n, r.percentiles) for r in exact_percentiles(rows, ["g"], "v", fractions, accuracy).collect()}
    assert set(got) == set(groups)
    for group, values in groups.items():
        assert got[group][0] == len(values)
        assert np.allclose(got[group][1], np.quantile(values, fractions), rtol=1e-12), group


def test_a_value_that_returns_starts_a_new_period(spark):
    rows = [record(1, 1, "A", 0, department="HR", monthly_salary=10), record(2, 1, " A", 1, department=" hr ", monthly_salary=10),
            record(3, 1, "A", 2, department="Sales", monthly_salary=10), record(4, 1, "A", 3, department="HR", monthly_salary=10),
            record(4, 1, "A", 3, department="HR", monthly_salary=10), record(5, 1, "A", 2, 9, department="IT", monthly_salary=10),
            record(6, 1, "B", 0, manager_id=" "), record(7, 1, "B", 5, manager_id=None), record(8, 1, "\t", 0)]
    day = lambda n: BASE_TS + dt.timedelta(days=n)
    got = {(r.employee_id, r.valid_from, r.valid_to, r.department, r.versions)
           for r in employee_history(records_df(spark, rows).repartition(5)).collect()}
    assert got == {("A", day(0), day(2), "HR", 2), ("A", day(2), day(3), "IT", 1), ("A", day(3), None, "HR", 1),
                   ("B", day(0), None, None, 2)}


def test_current_staff_count_for_as_long_as_they_were_seen(spark):
    day = dt.date.fromisoformat
    people = [("Active", "2025-01-01", None), ("Resigned", "2025-01-01", "2025-01-11"), ("Resigned", "2024-01-02", "2025-01-02"),
              ("Active", "2024-01-02", None), ("Active", "2024-01-01", None), ("Resigned", "2020-01-01", "2024-12-31")]
    frame = spark.createDataFrame([(1, s, day(a), b and day(b), None) for s, a, b in people],
                                  "company_id long, status string, joining_date date, last_working_day date, resignation_date date")
    got = [tuple(r)[1:] for r in retention_by_service_year(frame, day("2025-01-01"), day("2025-12-31")).orderBy("service_year").collect()]
    # One of two leaves on service day 10; of three seen on service day 366, one leaves.
    assert [r[:3] for r in got] == [(1, 2, 1), (2, 3, 1), (3, 1, 0)]
    assert np.allclose([r[3] for r in got], [50.0, 100 / 3, 100 / 3])


def test_late_records_change_no_past_state(spark):
    bad = {"job_satisfaction_score": 1.0, "intent_to_stay_12months": 1.0, "manager_rating": 1.0}
    rows = [record(1, 1, "rises", 0, status="Active"), record(2, 1, "rises", 20, status="active ", **bad),
            record(3, 1, "same", 0, status="Active"), record(4, 1, "same", 5, 90, status="Resigned"),
            record(5, 1, "leaves", 0, status="Active"), record(6, 1, "leaves", 20, status="Resigned"),
            record(7, 1, "new", 20, status="Active"), record(8, 1, "back", 0, status="Resigned"), record(9, 1, "back", 20, status="Active"),
            record(10, 1, "odd", 0, status="Active", **bad), record(11, 1, "odd", 20, status="?"),
            record(12, 1, "falls", 0, status="Active", **bad), record(13, 1, "falls", 20, status="Active")]
    at = lambda n: (BASE_TS + dt.timedelta(days=n)).isoformat(" ") + "+00:00"
    got = {tuple(r)[1:] for r in risk_changes(records_df(spark, rows), at(10), at(30)).collect()}
    assert got == {("rises", "Low", "High", 0.0, 0.78, "raised"), ("leaves", "Low", "Left", 0.0, None, "left"),
                   ("new", None, "Low", None, 0.0, "new"), ("back", "Left", "Low", None, 0.0, "returned"),
                   ("odd", "High", None, 0.78, None, "unknown"), ("falls", "High", "Low", 0.78, 0.0, "lowered")}


def test_drift_is_exact_over_many_parts(spark):
    random = np.random.default_rng(3)
    ages = random.integers(0, 500, 600).tolist()
    rows = [record(i, 1, f"E{i}", i % 2 * 10, age=a + i % 2 * 40, team_size=None if i % 2 else 3) for i, a in enumerate(ages)]
    since = (BASE_TS + dt.timedelta(days=5)).isoformat(" ") + "+00:00"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.feature: tuple(r)[1:] for r in feature_drift(records_df(spark, rows + rows[:9]), since).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    old, new = (np.array([r["age"] for r in rows if (r["record_id"] % 2) == side]) for side in (0, 1))
    distance = max(abs((old <= x).mean() - (new <= x).mean()) for x in np.concatenate([old, new]))
    assert got["age"][:4] == (300, 300, 0.0, 0.0) and got["age"][4] == pytest.approx(distance, abs=1e-12)
    assert got["team_size"] == (300, 0, 0.0, 100.0, None) and len(got) == 20
