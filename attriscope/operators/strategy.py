"""Costed backfill strategy per departing employee.

For each replacement we score how critical the person is, cost three backfill
options (overlap hiring, a contractor bridge, standard hiring) and pick one by
priority, daily rate and the company's cash health. Everything is column
arithmetic over the plan; cash health is one row per company, broadcast after a
size check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import clip, exact_mean_rounded, hash_draw_base, rnd, start_label, strip_ws
from ..functions.joins import join_dimension, join_policy

HEALTHY_CASH, MODERATE_CASH = 1_000_000, 500_000
# Assumed when a company has no cash-flow figures.
DEFAULT_CASH = ("MODERATE", 1_500_000.0)
WORK_DAYS_PER_MONTH = 22
BRIDGE_MAX_DAYS = 14
BRIDGE_RATE_FACTOR = 1.6
BRIDGE_DAYS_EARLIER = 5
STANDARD_COST_SHARE = 0.5


def cash_health(financial: DataFrame, companies: DataFrame) -> DataFrame:
    valid = financial.where(F.col("cash_flow").isNotNull() & ~F.isnan("cash_flow"))
    latest = valid.groupBy("company_id").agg(
        F.max_by("cash_flow", F.struct(strip_ws("month"), F.col("seq"))).alias("_cash"))
    df = companies.select("company_id").join(latest, "company_id", "left")
    cash = F.col("_cash")
    status = (F.when(cash.isNull(), F.lit(DEFAULT_CASH[0])).when(cash > HEALTHY_CASH, "HEALTHY")
              .when(cash > MODERATE_CASH, "MODERATE").otherwise("TIGHT"))
    return df.select("company_id", F.coalesce(cash, F.lit(DEFAULT_CASH[1])).alias("latest_cash_flow"),
                     status.alias("cash_status"), (status != "TIGHT").alias("can_afford_premium"))


def replacement_priority(positions: DataFrame, employees: DataFrame, seed: int = 42) -> DataFrame:
    """positions: replacement rows; employees: current values keyed by employee."""
    values = employees.select(
        "company_id", "employee_id", "performance_rating", "manager_rating", "team_size",
        F.col("raw_total_experience").alias("total_experience"), "monthly_salary", "designation")
    df = positions.withColumnRenamed("position_id", "employee_id") \
        .join(values, ["company_id", "employee_id"], "left")
    p = F.col("attrition_probability")
    keys = ("company_id", "employee_id")
    team = F.col("team_size")
    df = df.withColumns({
        "performance_used": F.coalesce(F.col("performance_rating"), clip(F.lit(5.0) - 2 * p, 2.0, 5.0)),
        "manager_rating_used": F.coalesce(F.col("manager_rating"), clip(F.lit(8.0) - 3 * p, 5.0, 10.0)),
        "team_size_used": F.when(team.isNull() | (team <= 0),
                                 F.lit(4) + F.pmod(hash_draw_base(seed, "team", *keys), F.lit(6)))
        .otherwise(team).cast("int"),
        "experience_used": F.coalesce(F.col("total_experience").cast("int"),
                                      F.lit(2) + F.pmod(hash_draw_base(seed, "exp", *keys), F.lit(10))).cast("int"),
    })
    score = (F.lit(0.30) * F.col("performance_used") / 5
             + F.lit(0.30) * F.col("manager_rating_used") / 10
             + F.lit(0.25) * F.least(F.lit(1.0), F.lit(8.0) / F.col("team_size_used"))
             + F.lit(0.15) * F.least(F.lit(1.0), F.col("experience_used") / F.lit(10.0))
             + F.lit(0.2) * p)
    df = df.withColumn("priority_score", F.least(F.lit(1.0), rnd(score, 3)))
    s = F.col("priority_score")
    return df.withColumn("priority_level", F.when(s >= 0.8, "CRITICAL").when(s >= 0.6, "HIGH").otherwise("MEDIUM"))


STRATEGIES = ["Overlap Hiring", "Contractor Bridge", "Standard Hiring"]
# Selection reasons for the six branches of the strategy choice.
REASONS = {
    "tight": "Cash is tight: cheapest option chosen",
    "critical": "Critical role: overlap so knowledge transfers before the departure",
    "high_costly": "High priority with a costly daily rate: contractor bridge limits spend",
    "high": "High priority at a moderate rate: overlap hiring affordable",
    "medium_costly": "Medium priority with a costly daily rate: standard hiring",
    "medium": "Medium priority at a low rate: short contractor bridge",
}


def choose_strategy(prioritized: DataFrame, policy: DataFrame, cash: DataFrame) -> DataFrame:
    df = join_policy(prioritized, policy)
    df = join_dimension(df, cash.select("company_id", "cash_status"), "company_id")
    salary = F.when(F.col("monthly_salary").isNotNull() & (F.col("monthly_salary") > 0),
                    F.col("monthly_salary").cast("double")).otherwise(F.col("imputed_monthly_salary"))
    df = df.withColumn("daily_rate", rnd(salary / F.lit(float(WORK_DAYS_PER_MONTH)), 2))
    r, o = F.col("daily_rate"), F.col("onboarding_days")
    c = F.least(F.lit(BRIDGE_MAX_DAYS), o)
    options = F.array(
        F.struct(F.lit(0).alias("idx"), F.lit(STRATEGIES[0]).alias("name"), (r * o).alias("cost"),
                 F.lit(0).alias("gap"), o.alias("earlier")),
        F.struct(F.lit(1).alias("idx"), F.lit(STRATEGIES[1]).alias("name"),
                 (r * F.lit(BRIDGE_RATE_FACTOR) * c).alias("cost"), (o - c).alias("gap"),
                 F.lit(BRIDGE_DAYS_EARLIER).alias("earlier")),
        F.struct(F.lit(2).alias("idx"), F.lit(STRATEGIES[2]).alias("name"),
                 (r * o * F.lit(STANDARD_COST_SHARE)).alias("cost"), o.alias("gap"), F.lit(0).alias("earlier")))
    df = df.withColumn("_options", options)
    cheapest = F.array_sort(F.transform("_options", lambda x: F.struct(x["cost"], x["idx"])))[0]["idx"]
    s = F.col("priority_score")
    tight = F.coalesce(F.col("cash_status") == "TIGHT", F.lit(False))
    branch = (F.when(tight, "tight").when(s >= 0.8, "critical")
              .when(s >= 0.6, F.when(r > 350, "high_costly").otherwise("high"))
              .otherwise(F.when(r > 300, "medium_costly").otherwise("medium")))
    df = df.withColumn("_branch", branch)
    idx = (F.when(F.col("_branch") == "tight", cheapest)
           .when(F.col("_branch").isin("critical", "high"), F.lit(0))
           .when(F.col("_branch").isin("high_costly", "medium"), F.lit(1)).otherwise(F.lit(2)))
    chosen = F.get(F.col("_options"), idx)
    reason = F.create_map(*[x for k, v in REASONS.items() for x in (F.lit(k), F.lit(v))])[F.col("_branch")]
    return df.withColumns({
        "selected_strategy": chosen["name"], "strategy_cost": rnd(chosen["cost"], 2),
        "strategy_gap_days": chosen["gap"].cast("int"), "days_earlier": chosen["earlier"].cast("int"),
        "selection_reason": reason,
    }).drop("_options", "_branch")


def backfill_plan(chosen: DataFrame, as_of: _dt.date) -> DataFrame:
    start = F.date_sub("departure_date", F.col("hiring_days") + F.col("days_earlier"))
    df = chosen.withColumn("optimized_hiring_start", start)
    df = df.withColumn("new_employee_ready", F.date_add("optimized_hiring_start", F.col("hiring_days")))
    df = df.withColumn("resource_gap_days",
                       F.greatest(F.lit(0), F.datediff("departure_date", "new_employee_ready")).cast("int"))
    df = df.withColumn("gap_eliminated", (F.col("strategy_gap_days") - F.col("resource_gap_days")).cast("int"))
    df = df.withColumn("days_until_action", F.datediff("optimized_hiring_start", F.lit(as_of)))
    return df.withColumn("action_status", start_label("days_until_action", "START NOW"))


def strategy_overview(plan: DataFrame, cash: DataFrame) -> DataFrame:
    agg = plan.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("positions"), F.sum("strategy_cost").alias("_cost"),
        F.sum("gap_eliminated").cast("long").alias("gap_days_removed"),
        F.count_if(F.col("resource_gap_days") == 0).cast("long").alias("zero_gap_count"),
        F.count_if(F.col("days_until_action") <= 0).cast("long").alias("immediate_count"),
        exact_mean_rounded("priority_score", 3, 3).alias("mean_priority_score"))
    agg = join_dimension(agg, cash.select("company_id", "cash_status"), "company_id")
    return agg.select("company_id", "positions", rnd("_cost", 2).alias("total_cost"), "gap_days_removed",
                      "zero_gap_count", "immediate_count", "mean_priority_score",
                      "cash_status")


def cost_by_department(plan: DataFrame) -> DataFrame:
    """Cost and remaining gap days per company department; a null department is a row of its own."""
    return plan.groupBy("company_id", "department").agg(
        F.count(F.lit(1)).alias("positions"), rnd(F.sum("strategy_cost"), 2).alias("total_cost"),
        F.sum("resource_gap_days").cast("long").alias("remaining_gap_days"))


def strategy_share(plan: DataFrame) -> DataFrame:
    counts = plan.groupBy("company_id", "selected_strategy").agg(F.count(F.lit(1)).alias("positions"))
    # The window runs over at most three aggregated rows per company.
    total = F.sum("positions").over(Window.partitionBy("company_id"))
    return counts.withColumn("share_pct", F.col("positions") / total * F.lit(100.0))
