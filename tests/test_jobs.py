"""Whole jobs on the small and the odd tables: laws every result must obey."""

import os

import pytest
from pyspark.sql import functions as F

from attriscope.operators.cleaning import clean_department
from attriscope.operators.current import keyed_records
from attriscope.plans import attrition, finance, models, planning, profiling, reports
from attriscope.plans.context import workspace

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_tiers_sum_to_headcount(spark, root):
    for r in attrition.risk_overview(spark, root).collect():
        assert r["high"] + r["medium"] + r["low"] == r["employees"]
        assert abs(r["high_pct"] + r["medium_pct"] + r["low_pct"] - 100) < 1e-9
    counts = attrition.department_risk_counts(spark, root).agg(F.sum("total")).first()[0]
    assert counts == attrition.departure_estimate(spark, root).count()


def test_horizon_grid_is_complete(spark, root):
    df = attrition.departure_horizon_counts(spark, root)
    per = df.groupBy("company_id").count().collect()
    assert all(r["count"] == 10 for r in per)


def test_plan_keys_unique_and_shares_sum(spark, root):
    plan = planning.hiring_plan_run(spark, root)
    assert plan.count() == plan.select("company_id", "position_id").distinct().count()
    for r in planning.strategy_share(spark, root).groupBy("company_id").agg(F.sum("share_pct").alias("s")) \
            .collect():
        assert abs(r["s"] - 100) < 1e-9
    assert planning.hiring_milestones(spark, root).count() == 3 * planning.zero_gap_schedule_run(spark, root).count()
    timeline = planning.timeline_order(spark, root).orderBy("order_no").collect()
    assert [r["order_no"] for r in timeline] == list(range(1, len(timeline) + 1))
    keys = [(r["days_from_today"], r["priority"], r["company_id"], r["position_id"]) for r in timeline]
    assert keys == sorted(keys)


def test_rankings(spark, root):
    ranked = attrition.risk_ranked_list(spark, root).orderBy("list_rank").collect()
    assert [r["list_rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    probs = [r["attrition_probability"] for r in ranked]
    assert probs == sorted(probs, reverse=True)
    top = finance.top_departments(spark, root).collect()
    assert all(1 <= r["rank"] <= 3 for r in top)
    health = finance.company_health_ranking(spark, root).orderBy("position").collect()
    assert [r["position"] for r in health] == list(range(1, len(health) + 1))
    scores = [r["health_score"] for r in health]
    assert scores == sorted(scores, reverse=True)
    assert len({r["health_rank"] for r in health}) == len(set(scores))


def test_sketches_within_bounds(spark, root):
    ws = workspace(spark, root)
    exact = keyed_records(ws.records).groupBy("company_id", F.trunc(F.to_date("extract_ts"), "month")
                                             .alias("extract_month")) \
        .agg(F.count_distinct("employee_id").alias("exact"))
    approx = profiling.approx_distinct_employees(spark, root).join(exact, ["company_id", "extract_month"])
    for r in approx.collect():
        assert abs(r["distinct_employees"] - r["exact"]) <= 0.05 * r["exact"]
    cur = clean_department(ws.current, ws.policy).where(F.col("monthly_salary") > 0)
    salaries = {}
    for r in cur.select("company_id", "department", "monthly_salary").collect():
        salaries.setdefault((r[0], r[1]), []).append(r[2])
    for r in profiling.approx_salary_quantiles(spark, root).collect():
        vals = sorted(salaries[(r["company_id"], r["department"])])
        n = len(vals)
        assert r["n"] == n
        qs = [r["p05"], r["p25"], r["p50"], r["p75"], r["p95"]]
        assert qs == sorted(qs)
        for q, v in zip([0.05, 0.25, 0.5, 0.75, 0.95], qs):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_search_and_categories(spark, root):
    hit = attrition.employee_search(spark, root, "emp_00000004").collect()
    assert len(hit) <= 1
    ws = workspace(spark, root)
    some = ws.current.select("employee_id").orderBy("company_id", "employee_id").first()[0]
    exact = attrition.employee_search(spark, root, some).collect()
    assert exact[0]["exact_match"] and exact[0]["employee_id"] == some
    assert attrition.employee_search(spark, root, "").count() == 0
    for name, rows in _by_column(models.category_encoding(spark, root).collect()).items():
        assert sorted(r["code"] for r in rows) == list(range(len(rows)))


def _by_column(rows):
    out = {}
    for r in rows:
        out.setdefault(r["column_name"], []).append(r)
    return out


def test_growth_plan_rows_hire(spark, root):
    for r in finance.growth_budget_run(spark, root).collect():
        assert r["growth_hires"] > 0 and r["monthly_cost"] > 0
    for r in finance.budget_feasibility(spark, root).collect():
        assert r["feasibility"] in ("FEASIBLE", "OVER BUDGET")


def _persisted_columns(df):
    """Names of all columns of the persisted tables that `df` reads."""
    leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
    tables = [leaves.apply(i) for i in range(leaves.size())]
    return {column.split("#")[0] for table in tables if table.nodeName().startswith("InMemoryRelation")
            for column in table.output().mkString(" ").split()}


def test_persisted_employees_hold_no_rule_outputs(spark, small_root):
    columns = _persisted_columns(workspace(spark, small_root).employees.select("company_id", "departure_date"))
    assert "raw_market_salary_ratio" in columns and not columns & {"retention_actions", "risk_factors", "hr_comment"}


def test_outliers_are_counted_without_persisting_whole_records(spark, small_root):
    columns = _persisted_columns(profiling.iqr_outlier_counts(spark, small_root))
    assert "market_salary_ratio" in columns and not columns & {"designation", "manager_id", "hr_comment"}


def test_the_summary_document_persists_predictions_without_what_they_rest_on(spark, small_root):
    columns = _persisted_columns(reports.attrition_summary_document(spark, small_root))
    assert "departure_date" in columns and not columns & {"education", "designation", "manager_rating", "raw_market_salary_ratio"}
