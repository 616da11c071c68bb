"""Profiling and model-preparation operators against brute-force versions."""

import math
import random

import numpy as np

from attriscope.operators import profiling


def _frame(spark, n=300, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        status = "Resigned" if rng.random() < 0.3 else "Active"
        dept = rng.choice(["Sales", "HR", None, "Legal"])
        rows.append((i % 5, f"E{i}", status, dept, rng.choice([None, float(rng.randint(20, 60))]),
                     rng.uniform(1, 10), float("nan") if i % 17 == 0 else rng.uniform(0.7, 1.3),
                     rng.choice([None, 7, 14, 30, 60, 90]) if status == "Resigned" else None,
                     rng.choice([None, "Standard", "Senior"]), 5.0))
    return spark.createDataFrame(rows, "company_id long, employee_id string, status string, department string, "
                                       "age double, job_satisfaction_score double, market_salary_ratio double, "
                                       "lead_time int, notice_period_type string, constant double"), rows


def test_iqr_counts_match_numpy(spark):
    df, rows = _frame(spark)
    out = {r["column_name"]: r for r in profiling.iqr_outlier_counts(df, ["age", "market_salary_ratio"]).collect()}
    for k, c in [(4, "age"), (6, "market_salary_ratio")]:
        vals = np.array([r[k] for r in rows if r[k] is not None and not math.isnan(r[k])])
        q1, q3 = np.percentile(vals, [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert out[c]["values"] == len(vals)
        assert abs(out[c]["q1"] - q1) < 1e-9 and abs(out[c]["q3"] - q3) < 1e-9
        assert out[c]["outliers"] == int(((vals < lo) | (vals > hi)).sum())


def test_correlations_match_numpy_and_are_symmetric(spark):
    df, rows = _frame(spark)
    measures = ["age", "job_satisfaction_score", "market_salary_ratio", "constant"]
    out = {(r["measure_a"], r["measure_b"]): r for r in profiling.feature_correlations(df, measures).collect()}
    assert len(out) == 16
    pairs = [(r[4], r[5]) for r in rows if r[4] is not None]
    x, y = np.array(pairs).T
    assert abs(out[("age", "job_satisfaction_score")]["correlation"] - np.corrcoef(x, y)[0, 1]) < 1e-9
    assert out[("age", "job_satisfaction_score")]["n"] == len(pairs)
    assert out[("job_satisfaction_score", "age")]["correlation"] == out[("age", "job_satisfaction_score")][
        "correlation"]
    assert out[("age", "age")]["correlation"] == 1.0
    assert out[("constant", "age")]["correlation"] is None and out[("constant", "constant")]["correlation"] is None


def test_histogram_bins_cover_every_value(spark):
    df, rows = _frame(spark)
    out = profiling.notice_days_histogram(df).orderBy("bin").collect()
    vals = [r[7] for r in rows if r[2] == "Resigned" and r[7] is not None]
    assert [r["bin"] for r in out] == list(range(1, 21))
    assert sum(r["count"] for r in out) == len(vals)
    lo, hi = min(vals), max(vals)
    w = (hi - lo) / 20
    expect = [0] * 20
    for v in vals:
        b = 20 if v == hi else int((v - lo) // w) + 1
        expect[b - 1] += 1
    assert [r["count"] for r in out] == expect


def test_notice_statistics_and_rates(spark):
    df, rows = _frame(spark)
    stats = {r["notice_type"]: r for r in profiling.notice_statistics(df).collect()}
    vals = [r[7] for r in rows if r[2] == "Resigned" and r[7] is not None]
    assert stats["ALL"]["count"] == len(vals) and stats["ALL"]["max"] == max(vals)
    assert abs(stats["ALL"]["median"] - round(float(np.median(vals)), 1)) < 1e-9
    assert None in stats
    rates = profiling.attrition_rate_by_department(df).collect()
    overall = [r for r in rates if r["level"] == "all"][0]
    resigned = sum(1 for r in rows if r[2] == "Resigned")
    assert overall["resigned"] == resigned and abs(overall["attrition_rate"] - resigned / len(rows) * 100) < 1e-9
    assert any(r["level"] == "department" and r["department"] is None for r in rates)


def test_null_profile_counts_nan(spark):
    df, rows = _frame(spark)
    out = {r["column_name"]: r for r in profiling.null_profile(df).collect()}
    assert out["market_salary_ratio"]["null_count"] == sum(1 for i in range(len(rows)) if i % 17 == 0)
    assert out["constant"]["has_nulls"] is False and out["employee_id"]["row_count"] == len(rows)
