"""Hiring plan, zero-gap schedule, backfill strategy and finance rules on small
hand-built inputs, including the worked examples of the planning rules."""

import datetime as dt

from pyspark.sql import functions as F

from attriscope.operators import growth, hiring, schedule, strategy
from attriscope.sources.tables import read_table

AS_OF = dt.date(2026, 1, 1)


def policy(spark, root):
    return read_table(spark, root, "department_policy")


def test_growth_positions_count_ids_and_spread(spark, small_root):
    rates = spark.createDataFrame(
        [(1, "Sales", 40, 0.2), (1, "HR", 10, -0.5), (1, "Legal", 3, 0.34), (2, "Engineering", 7, None),
         (2, "Finance", 2500, 1.0)],
        "company_id long, department string, active_headcount long, growth_rate double")
    out = hiring.growth_positions(rates.withColumn("growth_factor", F.lit(0.5)).withColumn("policy_listed",
                                                                                          F.lit(True)),
                                  policy(spark, small_root), AS_OF)
    rows = out.collect()
    by = {}
    for r in rows:
        by.setdefault((r["company_id"], r["department"]), []).append(r)
    assert sorted(by) == [(1, "Legal"), (1, "Sales"), (2, "Finance")]
    assert len(by[(1, "Sales")]) == 8 and len(by[(1, "Legal")]) == 1 and len(by[(2, "Finance")]) == 2500
    ids = {r["position_id"]: r for r in by[(1, "Sales")]}
    assert ids["GROWTH_Sales_7"]["days_from_today"] == 30 and ids["GROWTH_Sales_6"]["days_from_today"] == 180
    assert ids["GROWTH_Sales_1"]["lead_time_days"] == 30 and by[(1, "Legal")][0]["lead_time_days"] == 45
    assert len({r["position_id"] for r in by[(2, "Finance")]}) == 2500


def test_replacement_priorities_and_lead_times(spark, small_root):
    est = spark.createDataFrame(
        [(1, "A", "Sales", "High", 0.8, dt.date(2026, 3, 1), 30),
         (1, "B", "Sales", "Medium", 0.5, dt.date(2026, 1, 20), 30),
         (1, "C", "Legal", "High", 0.9, dt.date(2026, 4, 1), 60),
         (2, "D", "Sales", "High", 0.7, dt.date(2026, 2, 1), 14),
         (2, "E", None, "Low", 0.1, dt.date(2026, 5, 1), 14)],
        "company_id long, employee_id string, department string, risk_category string, "
        "attrition_probability double, departure_date date, predicted_notice_days int")
    rates = spark.createDataFrame([(1, "Sales", True), (1, "Legal", True), (2, "Sales", False)],
                                  "company_id long, department string, high_growth boolean")
    out = {r["position_id"]: r for r in hiring.replacement_positions(est, rates, policy(spark, small_root),
                                                                     AS_OF).collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert (out["A"]["priority"], out["A"]["lead_time_days"]) == ("CRITICAL", 24)
    assert out["A"]["start_hiring_date"] == dt.date(2026, 2, 5) and out["A"]["days_from_today"] == 35
    assert (out["B"]["priority"], out["B"]["lead_time_days"], out["B"]["action_status"]) == \
        ("NORMAL", 30, "START IMMEDIATELY")
    assert (out["C"]["priority"], out["C"]["lead_time_days"]) == ("HIGH", 45)   # unlisted: never high growth
    assert out["D"]["priority"] == "HIGH" and out["D"]["action_status"] == "Start in 1 days"


def test_zero_gap_and_strategy_worked_example(spark, small_root):
    # One Engineering departure on 2025-12-31 with probability 0.8, team size 6 and 5 years of experience.
    departures = spark.createDataFrame([(1, "E1", "Engineering", dt.date(2025, 12, 31))],
                                       "company_id long, employee_id string, department string, departure_date date")
    sched = schedule.zero_gap_schedule(departures, policy(spark, small_root), AS_OF).first()
    assert sched["optimal_hiring_start"] == dt.date(2025, 9, 20)
    assert sched["new_employee_ready"] == dt.date(2025, 11, 19)
    assert (sched["resource_gap_days"], sched["total_lead_time"]) == (0, 81)
    assert sched["action_status"] == "URGENT: 103 days overdue!"

    positions = spark.createDataFrame([(1, "E1", "Engineering", 0.8, dt.date(2025, 12, 31))],
                                      "company_id long, position_id string, department string, "
                                      "attrition_probability double, departure_date date")
    employees = spark.createDataFrame([(1, "E1", None, None, 6, 5.0, None, None)],
                                      "company_id long, employee_id string, performance_rating double, "
                                      "manager_rating double, team_size int, raw_total_experience double, "
                                      "monthly_salary int, designation string")
    prio = strategy.replacement_priority(positions, employees).first()
    assert (prio["performance_used"], prio["manager_rating_used"]) == (3.4, 5.6)
    assert (prio["priority_score"], prio["priority_level"]) == (0.857, "CRITICAL")
    cash = spark.createDataFrame([(1, "HEALTHY")], "company_id long, cash_status string")
    chosen = strategy.choose_strategy(strategy.replacement_priority(positions, employees),
                                      policy(spark, small_root), cash)
    plan = strategy.backfill_plan(chosen, AS_OF).first()
    assert plan["daily_rate"] == 5454.55 and plan["selected_strategy"] == "Overlap Hiring"
    assert plan["strategy_cost"] == 114545.55
    assert plan["optimized_hiring_start"] == dt.date(2025, 10, 11)
    assert plan["new_employee_ready"] == dt.date(2025, 12, 10)
    assert (plan["resource_gap_days"], plan["gap_eliminated"]) == (21, -21)


def test_strategy_branches_and_tight_cash(spark, small_root):
    rows = [(1, "A", "Sales", 0.9, 0.85, 6600), (1, "B", "Sales", 0.9, 0.65, 7701),
            (1, "C", "Sales", 0.9, 0.65, 7700), (1, "D", "Sales", 0.1, 0.5, 6600),
            (1, "E", "Sales", 0.1, 0.5, 6601), (2, "F", "Sales", 0.9, 0.9, 100000)]
    df = spark.createDataFrame(rows, "company_id long, employee_id string, department string, "
                                     "attrition_probability double, priority_score double, monthly_salary int")
    cash = spark.createDataFrame([(1, "MODERATE"), (2, "TIGHT")], "company_id long, cash_status string")
    out = {r["employee_id"]: r["selected_strategy"]
           for r in strategy.choose_strategy(df, policy(spark, small_root), cash).collect()}
    assert out == {"A": "Overlap Hiring", "B": "Contractor Bridge", "C": "Overlap Hiring",
                   "D": "Contractor Bridge", "E": "Standard Hiring", "F": "Standard Hiring"}


def _series(spark, rows, cols):
    return spark.createDataFrame(rows, "company_id long, month string, seq int, " + ", ".join(
        f"{c} double" for c in cols))


def test_finance_worked_example(spark):
    months = [f"2025-{m:02d}" for m in range(1, 13)]
    fin_cols = ["cash_flow", "working_capital", "debt_to_equity_ratio", "roe", "rd_investment"]
    cash = [1639806.10] + [1700000.0] * 5 + [1460109.57, 2000000.0, 2000000.0, 2000000.0, 2239309.23, 1932951.25]
    wc = [5000000.0] * 6 + [5999678.53, 5000000.0, 5500000.0, 5400000.0, 6095256.07, 7159432.89]
    rd = [1589205.02] + [1.0e6] * 10 + [1026071.47]
    fin = _series(spark, [(1, m, 1, cash[i], wc[i], 0.376, 0.134167, rd[i]) for i, m in enumerate(months)],
                  fin_cols)
    bus = _series(spark, [(1, m, 1, 15327602.63 if i == 0 else (17819802.25 if i == 11 else 1.6e7),
                           0.148 if i == 0 else 0.123 if i == 11 else 0.13,
                           0.188 if i == 0 else 0.176 if i == 11 else 0.17) for i, m in enumerate(months)],
                  ["revenue", "market_share", "profit_margin"])
    health = growth.financial_health(fin).first()
    assert (health["debt_factor"], health["profit_factor"]) == (0.7, 0.8)
    assert abs(health["health_score"] - 85) < 1e-9 and health["financial_risk"] == "Low"
    fc = growth.growth_forecast(bus, fin, growth.financial_health(fin)).first()
    assert abs(fc["simple_growth"] - 0.162596) < 1e-6
    assert abs(fc["cash_growth"] - 0.178768) < 1e-6
    assert abs(fc["rd_growth"] + 0.354349) < 1e-6
    assert abs(fc["adjusted_growth"] - 0.009913) < 1e-6
    budget = growth.hiring_budget(fin).first()
    assert abs(budget["mean_cash_flow"] - 1938728.3417) < 1e-3
    assert abs(budget["budget"] - 348971.10) < 0.01 and budget["budget_status"] == "STRONG"


def test_series_gaps_counts_repeats_and_missing(spark):
    df = _series(spark, [(1, "2024-01", 1, 1.0), (1, "2024-01", 2, 2.0), (1, "2024-03", 3, 1.0),
                         (1, " 2024-05 ", 4, 1.0), (2, "2024-13", 1, 1.0), (2, "2024-02", 2, 1.0)], ["revenue"])
    out = {r["company_id"]: r for r in growth.series_gaps(df, "business").collect()}
    r = out[1]
    assert (r["rows"], r["first_month"], r["last_month"], r["distinct_months"]) == (4, "2024-01", "2024-05", 3)
    assert (r["repeated_months"], r["missing_months"], r["bad_months"]) == (1, 2, 0)
    assert out[2]["bad_months"] == 1


def test_backfill_costs_add_up_by_department(spark):
    from attriscope.operators.strategy import cost_by_department
    plan = spark.createDataFrame([(1, "HR", 10.25, 3), (1, "HR", 5.5, 0), (1, None, 1.0, 7), (2, "HR", 2.0, 1)],
                                 "company_id long, department string, strategy_cost double, resource_gap_days int")
    assert {tuple(r) for r in cost_by_department(plan).collect()} == {
        (1, "HR", 2, 15.75, 3), (1, None, 1, 1.0, 7), (2, "HR", 1, 2.0, 1)}


def test_financial_health_needs_only_the_financial_series(spark, small_root, scratch):
    from attriscope.plans import finance
    series = spark.read.parquet(f"{small_root}/financial_monthly.parquet")
    series.write.parquet(f"{scratch}/financial_monthly.parquet")
    assert finance.financial_health(spark, scratch).count() == series.select("company_id").distinct().count()
