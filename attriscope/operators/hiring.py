"""Hiring plan: department growth rates, replacement and growth positions,
plan triage and plan summaries.

Replacement rows come from at-risk employees; growth rows are generated from
(company, department) headcounts. Per-company revenue growth is a tiny
aggregate of the monthly series joined through a size-checked broadcast; the
department policy is a fixed handful of rows and always broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import exact_mean_rounded, pct, rnd, start_label, strip_ws
from ..functions.joins import join_dimension, join_policy
from ..functions.ranking import global_row_number

HIGH_GROWTH_CUT = 0.10
CRITICAL_LEAD_FACTOR = 0.8
GROWTH_SPREAD_MONTHS = 6
GROWTH_STEP_DAYS = 30
# Growth positions are generated in blocks so that one department's positions
# are spread over many tasks when the count is very large.
GROWTH_BLOCK = 1000

PLAN_COLUMNS = ["company_id", "position_id", "department", "hiring_type", "priority",
                "attrition_probability", "departure_date", "lead_time_days", "start_hiring_date",
                "days_from_today", "action_status"]


def revenue_growth(business: DataFrame, rows: int = 12) -> DataFrame:
    """Per company: last/first - 1 over the last `rows` non-null revenue rows by
    (month, seq), or all rows when fewer; null when the first is not positive."""
    valid = business.where(F.col("revenue").isNotNull() & ~F.isnan("revenue")).select(
        "company_id", strip_ws("month").alias("month"), "seq", "revenue")
    w = Window.partitionBy("company_id").orderBy(F.col("month").desc(), F.col("seq").desc())
    recent = valid.withColumn("_back", F.row_number().over(w)).where(F.col("_back") <= rows)
    ends = recent.groupBy("company_id").agg(
        F.max_by("revenue", "_back").alias("_first"), F.min_by("revenue", "_back").alias("_last"))
    return ends.select("company_id", F.when(F.col("_first") > 0, F.col("_last") / F.col("_first") - 1)
                       .alias("revenue_growth"))


def department_growth_rates(active: DataFrame, business: DataFrame, policy: DataFrame) -> DataFrame:
    heads = (active.where(F.col("department").isNotNull())
             .groupBy("company_id", "department").agg(F.count(F.lit(1)).alias("active_headcount")))
    rates = join_dimension(heads, revenue_growth(business), "company_id")
    rates = join_policy(rates, policy)
    rates = rates.withColumn("growth_rate", F.col("revenue_growth") * F.col("growth_factor"))
    return rates.select(
        "company_id", "department", "active_headcount", "revenue_growth", "growth_factor", "growth_rate",
        F.coalesce(F.col("growth_rate") > HIGH_GROWTH_CUT, F.lit(False)).alias("high_growth"),
        "policy_listed")


def replacement_positions(est: DataFrame, rates: DataFrame, policy: DataFrame,
                          as_of: _dt.date) -> DataFrame:
    """One replacement per High or Medium employee (see hiring plan rules)."""
    at_risk = est.where(F.col("risk_category").isin("High", "Medium"))
    growth = rates.select("company_id", "department", "high_growth")
    df = join_dimension(at_risk, growth, ["company_id", "department"])
    df = join_policy(df, policy)
    high_growth = F.coalesce(F.col("high_growth"), F.lit(False)) & F.col("policy_listed")
    priority = (F.when((F.col("risk_category") == "High") & high_growth, "CRITICAL")
                .when(F.col("risk_category") == "High", "HIGH").otherwise("NORMAL"))
    df = df.withColumn("priority", priority)
    lead = F.when(F.col("priority") == "CRITICAL",
                  (F.lit(CRITICAL_LEAD_FACTOR) * F.col("hiring_days")).cast("int")) \
        .otherwise(F.col("hiring_days")).cast("int")
    df = df.withColumn("lead_time_days", lead)
    df = df.withColumn("start_hiring_date", F.date_sub("departure_date", F.col("lead_time_days")))
    df = df.withColumn("days_from_today", F.datediff("start_hiring_date", F.lit(as_of)))
    return df.select(
        "company_id", F.col("employee_id").alias("position_id"), "department",
        F.lit("Replacement").alias("hiring_type"), "priority", "attrition_probability", "departure_date",
        "lead_time_days", "start_hiring_date", "days_from_today",
        start_label("days_from_today", "START IMMEDIATELY").alias("action_status"),
        "predicted_notice_days", "risk_category")


def growth_positions(rates: DataFrame, policy: DataFrame, as_of: _dt.date) -> DataFrame:
    """n = trunc(headcount * growth_rate) positions per department, spread monthly."""
    n = (F.col("active_headcount") * F.col("growth_rate")).cast("long")
    hiring = join_policy(rates.drop("growth_factor", "policy_listed"), policy)
    counts = hiring.withColumn("_n", n).where(F.col("_n").isNotNull() & (F.col("_n") > 0))
    # Two-level expansion: blocks first (few rows), then positions within each block.
    blocks = counts.select("company_id", "department", "hiring_days", "_n", F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / GROWTH_BLOCK).cast("long"))).alias("_block"))
    blocks = blocks.repartition("company_id", "department", "_block")
    rows = blocks.select("company_id", "department", "hiring_days", F.explode(F.sequence(
        F.col("_block") * GROWTH_BLOCK,
        F.least(F.col("_n") - 1, F.col("_block") * GROWTH_BLOCK + GROWTH_BLOCK - 1))).alias("_i"))
    days = (F.pmod(F.col("_i"), F.lit(GROWTH_SPREAD_MONTHS)) + 1) * GROWTH_STEP_DAYS
    rows = rows.withColumn("days_from_today", days.cast("int"))
    return rows.select(
        "company_id",
        F.format_string("GROWTH_%s_%d", F.col("department"), F.col("_i") + 1).alias("position_id"),
        "department", F.lit("Growth").alias("hiring_type"), F.lit("LOW").alias("priority"),
        F.lit(0.0).alias("attrition_probability"), F.lit(None).cast("date").alias("departure_date"),
        F.col("hiring_days").cast("int").alias("lead_time_days"),
        F.date_add(F.lit(as_of), F.col("days_from_today")).alias("start_hiring_date"),
        "days_from_today", F.format_string("Start in %d days", F.col("days_from_today")).alias("action_status"),
        F.lit(None).cast("int").alias("predicted_notice_days"), F.lit(None).cast("string").alias("risk_category"))


def hiring_plan(replacements: DataFrame, growth: DataFrame, rates: DataFrame) -> DataFrame:
    """UNION ALL of both position kinds with the department growth rate attached."""
    plan = replacements.unionByName(growth)
    dept_rates = rates.select("company_id", "department", F.col("growth_rate").alias("dept_growth_rate"))
    return join_dimension(plan, dept_rates, ["company_id", "department"])


def triage(plan: DataFrame) -> DataFrame:
    d = F.col("days_from_today")
    return plan.withColumn("triage", F.when(d <= 0, "Immediate").when(d <= 7, "Urgent")
                           .when(F.col("hiring_type") == "Growth", "Growth position").otherwise("Planned"))


# Right-closed hiring-start horizons on days_from_today.
HIRING_HORIZONS = [("Overdue or today", 0), ("Within 7 days", 7), ("Within 30 days", 30),
                   ("Within 90 days", 90), ("Later", None)]


def hiring_horizon(c) -> F.Column:
    d = F.col(c)
    e = None
    for label, upper in HIRING_HORIZONS:
        if upper is None:
            e = e.otherwise(label)
        else:
            e = F.when(d <= upper, label) if e is None else e.when(d <= upper, label)
    return e


def hiring_volume_by_horizon(plan: DataFrame) -> DataFrame:
    return plan.groupBy("company_id", hiring_horizon("days_from_today").alias("horizon"), "hiring_type") \
        .agg(F.count(F.lit(1)).alias("positions"))


def hiring_volume(plan: DataFrame) -> DataFrame:
    return plan.groupBy("company_id", F.trunc("start_hiring_date", "month").alias("start_month"),
                        "hiring_type").agg(F.count(F.lit(1)).alias("positions"))


def executive_summary(plan: DataFrame, active: DataFrame, rates: DataFrame) -> DataFrame:
    t = F.col("hiring_type")
    agg = plan.groupBy("company_id", "department").agg(
        F.count_if(t == "Replacement").cast("long").alias("replacements"),
        F.count_if(t == "Growth").cast("long").alias("growth_hires"),
        F.count_if(F.col("priority") == "CRITICAL").cast("long").alias("critical"))
    heads = active.groupBy(F.col("company_id").alias("_h_company"), F.col("department").alias("_h_dept")) \
        .agg(F.count(F.lit(1)).alias("headcount"))
    agg = agg.join(heads, (F.col("company_id") == F.col("_h_company"))
                   & F.col("department").eqNullSafe(F.col("_h_dept")), "left")
    r = rates.select(F.col("company_id").alias("_r_company"), F.col("department").alias("_r_dept"),
                     F.col("growth_rate").alias("_rate"))
    agg = agg.join(r, (F.col("company_id") == F.col("_r_company"))
                   & F.col("department").eqNullSafe(F.col("_r_dept")), "left")
    return agg.select(
        "company_id", "department", F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"),
        "replacements", "growth_hires", (F.col("replacements") + F.col("growth_hires")).alias("total_positions"),
        "critical", F.coalesce(F.col("_rate"), F.lit(0.05)).alias("growth_rate"),
        F.when(F.col("critical") > 0, "URGENT").otherwise("NORMAL").alias("status"))


def plan_department_stats(plan: DataFrame) -> DataFrame:
    rep = F.col("hiring_type") == "Replacement"
    notice = F.when(rep, F.col("predicted_notice_days"))
    agg = plan.groupBy("company_id", "department").agg(
        F.count_if(rep).cast("long").alias("replacements"),
        F.avg(notice).alias("_mean_notice"), F.min(notice).alias("min_notice"), F.max(notice).alias("max_notice"),
        exact_mean_rounded(F.when(rep, F.col("attrition_probability")), 3, 1).alias("mean_probability"),
        F.avg("lead_time_days").alias("_mean_lead"),
        F.min("lead_time_days").alias("min_lead_time"), F.max("lead_time_days").alias("max_lead_time"))
    return agg.select(
        "company_id", "department", "replacements", rnd("_mean_notice", 1).alias("mean_notice"),
        F.col("min_notice").cast("int"), F.col("max_notice").cast("int"), "mean_probability",
        rnd("_mean_lead", 0).alias("mean_lead_time"), F.col("min_lead_time").cast("int"),
        F.col("max_lead_time").cast("int"))


def plan_overview(plan: DataFrame) -> DataFrame:
    t, p = F.col("hiring_type"), F.col("priority")
    rep = t == "Replacement"
    notice = F.when(rep, F.col("predicted_notice_days"))

    def n(cond):
        return F.count_if(cond).cast("long")

    agg = plan.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("positions"), n(rep).alias("replacements"), n(t == "Growth").alias("growth"),
        n(p == "CRITICAL").alias("critical"), n(p == "HIGH").alias("high"), n(p == "NORMAL").alias("normal"),
        n(p == "LOW").alias("low"), n(F.col("days_from_today") <= 0).alias("immediate"),
        F.avg(notice).alias("_mean_notice"), F.min(notice).cast("int").alias("min_notice"),
        F.max(notice).cast("int").alias("max_notice"),
        n(rep & (F.col("predicted_notice_days") <= 21)).alias("short_notice"),
        n(rep & (F.col("predicted_notice_days") > 60)).alias("long_notice"))
    return agg.select("company_id", "positions", "replacements", "growth", "critical", "high", "normal", "low",
                      "immediate", rnd("_mean_notice", 1).alias("mean_notice"), "min_notice", "max_notice",
                      "short_notice", "long_notice")


def plan_impact(plan: DataFrame, cost_per_hire: int = 5000) -> DataFrame:
    p = F.col("priority")
    agg = plan.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("positions"), F.avg("lead_time_days").alias("_fill"),
        F.count_if(~p.isin("CRITICAL", "HIGH") | p.isNull()).alias("_mitigated"),
        F.count_if(F.col("departure_date").isNotNull()).alias("_dated"))
    return agg.select("company_id", "positions", (F.col("positions") * cost_per_hire).cast("long").alias("recruiting_cost"),
                      rnd("_fill", 1).alias("mean_time_to_fill"),
                      rnd(pct("_mitigated", "positions"), 1).alias("mitigation_score"),
                      rnd(pct("_dated", "positions"), 1).alias("dated_pct"))


# Start horizons of the recruiter's view on days_from_today: (low, high) inclusive;
# None is unbounded.
PLAN_HORIZONS = {"immediate": (None, 0), "week": (1, 7), "month": (None, 30), "quarter": (None, 90)}


def filter_plan(plan: DataFrame, department: str | None = None, hiring_type: str | None = None,
                priority: str | None = None, horizon: str | None = None) -> DataFrame:
    out = plan
    if department is not None:
        out = out.where(F.col("department") == department)
    if hiring_type is not None:
        out = out.where(F.col("hiring_type") == hiring_type)
    if priority is not None:
        out = out.where(F.col("priority") == priority)
    if horizon is not None:
        lo, hi = PLAN_HORIZONS[horizon]
        d = F.col("days_from_today")
        if lo is not None:
            out = out.where(d >= lo)
        out = out.where(d <= hi)
    return out


def urgent_actions(plan: DataFrame, within_days: int = 7) -> DataFrame:
    rows = plan.where(F.col("days_from_today") <= within_days)
    ranked = global_row_number(rows, [F.col("days_from_today").asc(), F.col("priority").asc(),
                                      F.col("company_id").asc(), F.col("position_id").asc()], "action_rank")
    return ranked.select(F.col("action_rank").cast("int"), "company_id", "position_id", "department", "priority",
                         "days_from_today", "action_status")


def timeline_order(plan: DataFrame) -> DataFrame:
    ranked = global_row_number(plan, [F.col("days_from_today").asc(), F.col("priority").asc(),
                                      F.col("company_id").asc(), F.col("position_id").asc()], "order_no")
    return ranked.select(F.col("order_no").cast("long"), "company_id", "position_id", "priority",
                         "days_from_today", "start_hiring_date")


def at_risk_plan_pairing(est: DataFrame, plan: DataFrame) -> DataFrame:
    at_risk = est.where(F.col("risk_category").isin("High", "Medium")).select(
        "company_id", "employee_id", "risk_category", "departure_date")
    positions = plan.select("company_id", F.col("position_id").alias("employee_id"),
                            F.col("priority"), "start_hiring_date", "days_from_today")
    return at_risk.join(positions, ["company_id", "employee_id"], "left")
