"""Cleaning, rule-based risk, notice policy and departure estimates."""

import datetime as dt
import hashlib
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from attriscope.functions.exprs import draw, hash_draw_base, parse_day, rnd
from attriscope.operators import cleaning, risk
from attriscope.sources.tables import read_table

from .helpers import record, records_df

AS_OF = dt.date(2026, 1, 1)


def test_hash_draw_is_the_md5_prefix(spark):
    row = spark.range(1).select(hash_draw_base(42, "resign", F.lit("EMP_0001")).alias("h"),
                                draw(42, "resign", 30, 90, F.lit(7), F.lit("E")).alias("d")).first()
    assert row["h"] == 2175058638
    h = int(hashlib.md5(b"42|resign|7|E").hexdigest()[:8], 16)
    assert row["d"] == 30 + h % 60


def test_rounding_is_half_even_on_binary_values(spark):
    row = spark.range(1).select(rnd(F.lit(2.5), 0).alias("a"), rnd(F.lit(0.125), 2).alias("b"),
                                rnd(F.lit(1.005), 2).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == (2.0, 0.12, round(1.005, 2))


def test_date_text_parsing(spark):
    df = spark.createDataFrame([("2025-01-05",), (" 14/12/2023\t",), ("TBD",), ("Active",), ("",), (None,),
                                ("2025-02-30",), ("2025-2-1",)], "s string")
    got = [r[0] for r in df.select(parse_day("s")).collect()]
    assert got == [dt.date(2025, 1, 5), dt.date(2023, 12, 14), None, None, None, None, None, None]


def test_prepare_normalises_status_and_department(spark, small_root):
    policy = read_table(spark, small_root, "department_policy")
    rows = [record(1, 1, "A", status=" ACTIVE ", department="engineering\t"),
            record(2, 1, "B", status="resigned", department=" Legal "),
            record(3, 1, "C", status="Retired", department="HR"),
            record(4, 1, "D", status=None, department="HR"),
            record(5, 1, "E", status="Active", department="   ", avg_work_hours=float("nan"))]
    out = {r["employee_id"]: r for r in cleaning.prepare_employees(records_df(spark, rows), policy).collect()}
    assert set(out) == {"A", "B", "E"}
    assert (out["A"]["status"], out["A"]["department"]) == ("Active", "Engineering")
    assert (out["B"]["status"], out["B"]["department"]) == ("Resigned", "Legal")
    assert out["E"]["department"] == "" and out["E"]["avg_work_hours"] is None


def test_clipping_and_median_fill_per_company(spark):
    hours = [35.0, 40.0, 41.0, 42.5, 44.0, 47.0, 52.0, 64.0, None]
    rows = [record(i, 1, f"E{i}", status="Active", avg_work_hours=h, commute_distance_km=float(i + 1),
                   days_since_last_promotion=100 + i, total_experience=None if i == 0 else i,
                   job_satisfaction_score=float(i % 7 + 1), market_salary_ratio=1.0,
                   joining_date=dt.date(2020, 1, 1)) for i, h in enumerate(hours)]
    rows.append(record(99, 2, "X", status="Active", avg_work_hours=50.0, joining_date=None))
    df = records_df(spark, rows).withColumn("status", F.lit("Active"))
    out = {r["employee_id"]: r for r in cleaning.clean_employees(df, AS_OF).collect()}
    vals = np.array([h for h in hours if h is not None])
    lo, hi = np.percentile(vals, [5, 95])
    clipped = np.clip(vals, lo, hi)
    assert abs(out["E0"]["avg_work_hours"] - lo) < 1e-9
    assert abs(out["E7"]["avg_work_hours"] - hi) < 1e-9
    assert abs(out["E8"]["avg_work_hours"] - np.median(clipped)) < 1e-9
    assert out["E0"]["total_experience"] == np.median(np.arange(1, 9))
    assert out["E1"]["tenure_years"] == 6.0
    assert out["E1"]["experience_tenure_ratio"] == round(1 / 6.1, 2)
    assert out["X"]["tenure_years"] is None and out["X"]["experience_tenure_ratio"] is None
    assert out["X"]["work_life_balance"] == "Average"


def test_rule_score_thresholds(spark):
    df = spark.createDataFrame(
        [(3.99, 0.84, 4.9, 3.0, 3.0, 4.0, 901, 37, 2, 2.4, 56.0, 26.0, 0.4),
         (4.0, 0.85, 5.0, 4.0, 4.0, 5.0, 900, 36, 1, 2.5, 55.0, 25.0, 0.5),
         (6.0, 0.95, 7.0, 6.0, 6.0, 7.0, None, None, None, None, None, None, None),
         (None,) * 13],
        "job_satisfaction_score double, market_salary_ratio double, manager_rating double, "
        "intent_to_stay_12months double, engagement_survey_score double, meeting_participation_score double, "
        "days_since_last_promotion int, time_since_last_promotion_months int, internal_job_applications int, "
        "performance_rating double, avg_work_hours double, commute_distance_km double, "
        "training_completion_rate double")
    got = [(r["risk_score"], r["rules_fired"]) for r in risk.with_rule_score(df).collect()]
    assert got[0] == (0.9, 13)
    assert got[1] == (0.78, 6)     # 0.15 + 0.10 + 0.08 + 0.20 + 0.15 + 0.10
    assert got[2] == (0.0, 0)
    assert got[3] == (0.0, 0)


def test_explanations_and_notice_policy(spark):
    df = spark.createDataFrame(
        [("Engineering Manager", "Sales", 3.0, 4.0, 0.7, 4.0, 1081, 4.0, 4),
         ("Senior Lead", "Engineering", 8.0, 6.0, 1.0, 8.0, 721, 8.0, 0),
         ("Analyst", "Finance", 8.0, 8.0, 1.0, 8.0, 720, 8.0, 0),
         (None, "HR", None, None, None, None, None, None, None)],
        "designation string, department string, intent_to_stay_12months double, job_satisfaction_score double, "
        "market_salary_ratio double, manager_rating double, days_since_last_promotion int, "
        "engagement_survey_score double, internal_job_applications int")
    out = risk.with_risk_explanations(risk.with_notice_policy(df)).collect()
    assert [(r["notice_type"], r["notice_days"]) for r in out] == [
        ("Executive", 90), ("Senior", 60), ("Professional", 30), ("Standard", 14)]
    assert (out[0]["risk_factors"], out[0]["factor_count"]) == ("Low retention intent, Low job satisfaction", 7)
    assert (out[1]["risk_factors"], out[1]["factor_count"]) == ("Moderate job satisfaction, Limited career growth", 2)
    assert out[2]["risk_factors"] == "Multiple combined factors"
    assert out[3]["factor_count"] == 0


def test_departure_estimate_tiers_and_dates(spark):
    df = spark.createDataFrame([(1, "A", 0.7, 90), (1, "B", 0.699, 14), (2, "C", 0.4, 30), (2, "D", 0.0, 60)],
                               "company_id long, employee_id string, risk_score double, notice_days int")
    out = {r["employee_id"]: r for r in risk.with_departure_estimate(df, AS_OF, 42).collect()}
    assert [out[k]["risk_category"] for k in "ABCD"] == ["High", "Medium", "Medium", "Low"]
    for k, (lo, hi) in zip("ABCD", [(30, 90), (90, 180), (90, 180), (180, 365)]):
        h = int(hashlib.md5(f"42|resign|{1 if k in 'AB' else 2}|{k}".encode()).hexdigest()[:8], 16)
        resign = AS_OF + dt.timedelta(days=lo + h % (hi - lo))
        assert out[k]["est_resignation_date"] == resign
        assert out[k]["departure_date"] == resign + dt.timedelta(days=out[k]["predicted_notice_days"])
        assert out[k]["lead_time_days"] == (out[k]["departure_date"] - AS_OF).days


def test_retention_actions_order_and_monitor(spark):
    df = spark.createDataFrame(
        [(4.0, 0.85, 6.0, 3.0, 3.0, 60, 20), (8.0, 1.0, 8.0, 8.0, 8.0, 200, 45), (None,) * 7],
        "job_satisfaction_score double, market_salary_ratio double, manager_rating double, "
        "intent_to_stay_12months double, engagement_survey_score double, lead_time_days int, "
        "predicted_notice_days int")
    out = [[a["action_code"] for a in r["retention_actions"]] for r in risk.with_retention_actions(df).collect()]
    assert out[0] == ["retention_meeting", "pay_review", "relationship_review", "emergency_action",
                      "engagement_initiative", "immediate_meeting", "expedite_backfill"]
    assert out[1] == ["monitor"] and out[2] == ["monitor"]


def test_rule_plans_stay_in_the_jvm(spark, small_root):
    from attriscope.plans import attrition
    plan = attrition.retention_actions(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_medians_and_clipping_ends_come_from_one_pass_over_employees(spark):
    values = {1: [40.0], 2: [40.0, 51.0], 3: [40.0, 51.0, 44.0], 4: [40.0, None, 70.0, 44.0, 47.0], 5: [None]}
    df = spark.createDataFrame([(company, v, v, v, v, v, v) for company, vs in values.items() for v in vs],
                               "company_id long, " + ", ".join(f"{c} double" for c in cleaning.MEDIAN_FILLED))
    found = {r["company_id"]: r for r in cleaning.company_figures(df).collect()}
    for company, vs in values.items():
        known = sorted(v for v in vs if v is not None)
        assert found[company]["_med_avg_work_hours"] == (statistics.median(known) if known else None)
        assert found[company]["_med_total_experience"] == (statistics.median(known) if known else None)
        if len(known) == 2:
            assert (found[company]["_low_avg_work_hours"], found[company]["_high_avg_work_hours"]) == pytest.approx((40.55, 50.45))
