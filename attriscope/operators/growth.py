"""Growth plan and hiring budget from the monthly business and financial series.

The two series are reduced per company separately (trailing windows of each
value column) and only meet on company_id, never on month, because their gaps
and restatements differ. Department figures come from one aggregate over the
cleaned employees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import strip_ws
from ..functions.joins import join_dimension, join_policy
from ..functions.ranking import dense_rank_by, global_row_number
from ..functions.series import trailing_wide

RECENT_ROWS, YEAR_ROWS = 6, 12


def _ratio_growth(last, first):
    return F.when(F.col(first) != 0, F.col(last) / F.col(first) - 1)


def financial_health(financial: DataFrame) -> DataFrame:
    t = trailing_wide(financial, ["cash_flow", "working_capital", "debt_to_equity_ratio", "roe"], RECENT_ROWS)
    t = financial.select("company_id").distinct().join(t, "company_id", "left")
    cash_rose = F.coalesce(F.col("cash_flow_last") > F.col("cash_flow_first"), F.lit(False))
    wc_rose = F.coalesce(F.col("working_capital_last") > F.col("working_capital_first"), F.lit(False))
    debt = F.col("debt_to_equity_ratio_mean")
    roe = F.col("roe_mean")
    debt_factor = (F.when(debt < 0.3, 1.0).when(debt < 0.6, 0.7).when(debt < 1.0, 0.4).otherwise(0.0))
    profit_factor = (F.when(roe > 0.15, 1.0).when(roe > 0.10, 0.8).when(roe > 0.05, 0.5).otherwise(0.0))
    df = t.select("company_id", cash_rose.alias("cash_rose"),
                  F.coalesce(debt_factor, F.lit(0.0)).alias("debt_factor"),
                  F.coalesce(profit_factor, F.lit(0.0)).alias("profit_factor"), wc_rose.alias("wc_rose"))
    score = (F.lit(0.3) * F.col("cash_rose").cast("double") + F.lit(0.3) * F.col("debt_factor")
             + F.lit(0.3) * F.col("profit_factor") + F.lit(0.1) * F.col("wc_rose").cast("double")) * F.lit(100.0)
    df = df.withColumn("health_score", score)
    s = F.col("health_score")
    return df.withColumn("financial_risk", F.when(s >= 75, "Low").when(s >= 50, "Medium").otherwise("High"))


def growth_forecast(business: DataFrame, financial: DataFrame, health: DataFrame) -> DataFrame:
    b = trailing_wide(business, ["revenue", "market_share", "profit_margin"], YEAR_ROWS, stats=("first", "last"))
    f = trailing_wide(financial, ["cash_flow", "rd_investment"], YEAR_ROWS, stats=("first", "last"))
    both = business.select("company_id").distinct().join(financial.select("company_id").distinct(), "company_id")
    df = (both.join(b, "company_id", "left").join(f, "company_id", "left")
          .join(health.select("company_id", "financial_risk"), "company_id", "left"))
    cash_growth = F.when(F.col("cash_flow_first") == 0, F.lit(0.0)).otherwise(
        (F.col("cash_flow_last") - F.col("cash_flow_first")) / F.abs(F.col("cash_flow_first")))
    df = df.select(
        "company_id", "financial_risk",
        _ratio_growth("revenue_last", "revenue_first").alias("simple_growth"),
        cash_growth.alias("cash_growth"),
        _ratio_growth("rd_investment_last", "rd_investment_first").alias("rd_growth"),
        (F.col("market_share_last") - F.col("market_share_first")).alias("share_change"),
        (F.col("profit_margin_last") - F.col("profit_margin_first")).alias("margin_change"))
    weighted = (F.lit(0.35) * F.col("simple_growth") + F.lit(0.25) * F.col("cash_growth")
                + F.lit(0.25) * F.col("rd_growth") + F.lit(0.10) * F.col("share_change")
                + F.lit(0.05) * F.col("margin_change"))
    df = df.withColumn("weighted_growth", weighted)
    adj = F.when(F.col("financial_risk") == "Low", 1.0).when(F.col("financial_risk") == "Medium", 0.85) \
        .when(F.col("financial_risk") == "High", 0.7)
    return df.withColumn("adjusted_growth", F.col("weighted_growth") * adj).drop("financial_risk")


PROMOTED_WITHIN_DAYS = 365
PROMOTION_RATE_CAP = 0.3


def department_performance(active: DataFrame) -> DataFrame:
    agg = active.where(F.col("department").isNotNull()).groupBy("company_id", "department").agg(
        F.count(F.lit(1)).alias("headcount"), F.avg("performance_rating").alias("mean_rating"),
        F.avg("job_satisfaction_score").alias("mean_satisfaction"),
        (F.count_if(F.col("days_since_last_promotion") < PROMOTED_WITHIN_DAYS) / F.count(F.lit(1)))
        .alias("promotion_rate"))
    score = (F.lit(0.5) * F.col("mean_rating") / 5 + F.lit(0.3) * F.col("mean_satisfaction") / 10
             + F.lit(0.2) * F.least(F.col("promotion_rate"), F.lit(PROMOTION_RATE_CAP)))
    agg = agg.withColumn("performance_score", score)
    s = F.col("performance_score")
    return agg.withColumn("performance_band",
                          F.when(s > 0.8, "EXCELLENT").when(s < 0.6, "NEEDS HELP").otherwise("GOOD"))


def business_signals(business: DataFrame, financial: DataFrame, health: DataFrame) -> DataFrame:
    """Per company: the trends the department multipliers react to."""
    b6 = trailing_wide(business, ["market_share", "customer_acquisition", "profit_margin"], RECENT_ROWS,
                       stats=("first", "last"))
    b12 = trailing_wide(business, ["revenue"], YEAR_ROWS, stats=("first", "last"))
    f6 = trailing_wide(financial, ["rd_investment"], RECENT_ROWS, stats=("first", "last"))
    companies = (business.select("company_id").union(financial.select("company_id"))
                 .union(health.select("company_id")).distinct())
    df = (companies.join(b6, "company_id", "left").join(b12, "company_id", "left")
          .join(f6, "company_id", "left").join(health.select("company_id", "financial_risk"), "company_id", "left"))
    return df.select(
        "company_id", "financial_risk",
        _ratio_growth("rd_investment_last", "rd_investment_first").alias("rd_growth_6"),
        _ratio_growth("revenue_last", "revenue_first").alias("revenue_growth_12"),
        (F.col("market_share_last") < F.col("market_share_first")).alias("share_fell"),
        (F.col("customer_acquisition_last") < F.col("customer_acquisition_first")).alias("acquisition_fell"),
        (F.col("profit_margin_first") - F.col("profit_margin_last")).alias("margin_drop"))


def department_multipliers(performance: DataFrame, signals: DataFrame) -> DataFrame:
    df = join_dimension(performance, signals, "company_id")
    s = F.col("performance_score")
    a = F.when(s < 0.6, 1.3).when(s > 0.8, 0.9).otherwise(1.0)
    high_risk = F.coalesce(F.col("financial_risk") == "High", F.lit(False))
    dept = F.col("department")
    true = F.lit(True)
    b = (F.when(dept == "Engineering",
                F.when(F.col("rd_growth_6") > 0.15, 1.4).when(F.col("rd_growth_6") > 0.05, 1.2).otherwise(1.0))
         .when(dept == "Sales",
               F.when(F.coalesce(F.col("revenue_growth_12") < 0.03, F.lit(False))
                      | F.coalesce(F.col("share_fell"), F.lit(False)), 1.5).otherwise(1.0))
         .when(dept == "Marketing",
               F.when(high_risk, 0.7).when(F.coalesce(F.col("acquisition_fell"), F.lit(False)) == true, 1.2)
               .otherwise(1.0))
         .when(dept == "Operations", F.when(F.col("margin_drop") > 0.02, 1.3).otherwise(1.0))
         .otherwise(F.when(high_risk, 0.8).otherwise(1.0)))
    df = df.withColumns({"factor_a": a, "factor_b": b})
    df = df.withColumn("multiplier", F.least(F.lit(2.0), F.col("factor_a") * F.col("factor_b")))
    m = F.col("multiplier")
    return df.withColumn("band", F.when(m > 1.4, "CRITICAL").when(m > 1.1, "HIGH").when(m < 0.9, "LOW")
                         .otherwise("NORMAL"))


def hiring_budget(financial: DataFrame) -> DataFrame:
    t = trailing_wide(financial, ["cash_flow", "working_capital"], RECENT_ROWS, stats=("mean",))
    companies = financial.select("company_id").distinct()
    df = companies.join(t, "company_id", "left").select(
        "company_id", F.col("cash_flow_mean").alias("mean_cash_flow"),
        F.col("working_capital_mean").alias("mean_working_capital"))
    cash, cap = F.col("mean_cash_flow"), F.col("mean_working_capital")
    both = F.coalesce((cash > 0) & (cap > 0), F.lit(False))
    base = F.lit(0.12) * cash
    budget = F.when(both, base + F.least(F.lit(0.02) * cap, F.lit(0.5) * base)) \
        .otherwise(F.greatest(F.lit(0.0), F.coalesce(F.lit(0.05) * cash, F.lit(0.0))))
    df = df.withColumn("budget", budget)
    status = F.when(both, F.when(F.col("budget") > F.lit(1.3) * base, "STRONG").otherwise("GOOD")) \
        .otherwise(F.when(F.col("budget") > 0, "LIMITED").otherwise("TIGHT"))
    return df.withColumn("budget_status", status)


# Justification per multiplier band.
JUSTIFICATIONS = {
    "CRITICAL": "Critical need: strong business signal and performance gap",
    "HIGH": "High need: business signals support extra hiring",
    "NORMAL": "Normal growth in line with the company forecast",
    "LOW": "Low priority: hold hiring below the forecast",
}


def growth_plan(multipliers: DataFrame, forecast: DataFrame, policy: DataFrame) -> DataFrame:
    df = join_dimension(multipliers, forecast.select("company_id", "adjusted_growth", "simple_growth"),
                        "company_id", how="inner")
    df = join_policy(df, policy)
    df = df.withColumns({
        "current_size": F.col("headcount").cast("long"),
        "growth_rate_used": F.col("adjusted_growth") * F.col("multiplier"),
    })
    df = df.withColumns({
        "growth_hires": F.greatest(F.lit(0), (F.col("current_size") * F.col("growth_rate_used")).cast("long")),
        "simple_growth_hires": (F.col("current_size") * F.col("simple_growth")).cast("long"),
    })
    df = df.withColumn("monthly_cost", F.col("growth_hires") * F.col("annual_cost_per_hire") / F.lit(12.0))
    reason = F.create_map(*[x for k, v in JUSTIFICATIONS.items() for x in (F.lit(k), F.lit(v))])[F.col("band")]
    return df.where(F.col("growth_hires") > 0).select(
        "company_id", "department", "current_size", "performance_score", "growth_rate_used", "multiplier",
        "simple_growth_hires", "growth_hires", "monthly_cost", reason.alias("justification"), "band")


def budget_feasibility(plan: DataFrame, budget: DataFrame, health: DataFrame, forecast: DataFrame) -> DataFrame:
    # Added up in order of size, so that the last digit is the same in every run. A company has few departments.
    costs = F.sort_array(F.collect_list("monthly_cost"))
    cost = plan.groupBy("company_id").agg(F.aggregate(costs, F.lit(0.0), lambda total, one: total + one).alias("_cost"))
    df = (budget.join(cost, "company_id", "left")
          .join(health.select("company_id", "health_score", "financial_risk"), "company_id", "left")
          .join(forecast.select("company_id", "adjusted_growth"), "company_id", "left"))
    total = F.coalesce(F.col("_cost"), F.lit(0.0))
    return df.select(
        "company_id", "health_score", "financial_risk", "adjusted_growth", "budget", "budget_status",
        total.alias("total_monthly_cost"),
        F.when(total <= F.col("budget"), "FEASIBLE").otherwise("OVER BUDGET").alias("feasibility"),
        F.when(F.col("budget") == 0, F.lit(0.0)).otherwise(total / F.col("budget") * 100).alias("utilisation_pct"))


def top_departments(multipliers: DataFrame, k: int = 3, threshold: float = 1.1) -> DataFrame:
    # Per-company window over department aggregates: a handful of rows each.
    w = Window.partitionBy("company_id").orderBy(F.col("multiplier").desc(), F.col("department").asc())
    ranked = multipliers.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("company_id", "rank", "department", "multiplier",
                         (F.col("multiplier") > threshold).alias("above_threshold"))


def company_health_ranking(health: DataFrame, forecast: DataFrame, companies: DataFrame) -> DataFrame:
    df = (health.select("company_id", "health_score", "financial_risk")
          .join(forecast.select("company_id", "adjusted_growth"), "company_id", "left")
          .join(companies.select("company_id", "company_name", "industry"), "company_id", "left"))
    df = dense_rank_by(df, ["health_score"], [F.col("health_score").desc()], "health_rank")
    df = global_row_number(df, [F.col("health_score").desc(), F.col("adjusted_growth").desc_nulls_last(),
                                F.col("company_id").asc()], "position")
    return df.select("company_id", "company_name", "industry", "health_score", "financial_risk", "adjusted_growth",
                     F.col("health_rank").cast("int"), F.col("position").cast("int"))


def series_gaps(series: DataFrame, name: str) -> DataFrame:
    """Row, distinct, repeated, missing and malformed month counts per company."""
    m = strip_ws("month")
    valid = m.rlike(r"^\d{4}-\d{2}$") & F.try_to_date(F.concat(m, F.lit("-01")), "yyyy-MM-dd").isNotNull()
    rows = series.select("company_id", m.alias("month"), valid.alias("valid"))
    per_month = rows.groupBy("company_id", "month", "valid").agg(F.count(F.lit(1)).alias("n"))
    agg = per_month.groupBy("company_id").agg(
        F.sum("n").cast("long").alias("rows"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"), F.count(F.lit(1)).alias("distinct_months"),
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_months"),
        F.sum(F.when(~F.col("valid"), F.col("n")).otherwise(0)).cast("long").alias("bad_months"),
        F.count_if(F.col("valid")).alias("_valid_distinct"))
    first = F.try_to_date(F.concat("first_month", F.lit("-01")), "yyyy-MM-dd")
    last = F.try_to_date(F.concat("last_month", F.lit("-01")), "yyyy-MM-dd")
    span = F.months_between(last, first).cast("long") + 1
    # Distinct valid months inside [first, last] are all distinct valid months.
    missing = F.greatest(F.lit(0), span - F.col("_valid_distinct"))
    return agg.select(F.lit(name).alias("series"), "company_id", "rows", "first_month", "last_month",
                      "distinct_months", "repeated_months", F.coalesce(missing, F.lit(0)).cast("long")
                      .alias("missing_months"), "bad_months")


def company_series(business: DataFrame, financial: DataFrame) -> DataFrame:
    """One row for each company and month from its first to its last, with the values of both series.

    A later delivery replaces earlier ones of the same month whole. Months without data are there,
    too; rows whose month can't be read are left out. Both series meet in one aggregation.
    """
    def delivered(series: DataFrame, name: str) -> DataFrame:
        month = strip_ws("month")
        valid = F.when(month.rlike(r"^(?!0000)[0-9]{4}-(0[1-9]|1[0-2])$"), F.concat(month, F.lit("-01")))
        values = [c for c in series.columns if c not in ("company_id", "month", "seq")]
        return series.select("company_id", F.try_to_date(valid, "yyyy-MM-dd").alias("month"),
                             F.col("seq").alias(f"_{name}_seq"), F.struct(*values).alias(f"_{name}")).where("month is not null")

    newest = lambda name: F.max_by(f"_{name}", f"_{name}_seq").alias(f"_{name}")
    months = delivered(business, "business").unionByName(delivered(financial, "financial"), allowMissingColumns=True) \
        .groupBy("company_id", "month").agg(newest("business"), newest("financial"), F.count(F.lit(1)).alias("_rows"))
    # Each month is followed by the empty ones before the next. A company has few months, whatever its size.
    following = F.lead("month").over(Window.partitionBy("company_id").orderBy("month"))
    upto = F.coalesce(F.add_months(following, -1), "month")
    filled = months.withColumns({"_own": F.col("month"), "_upto": upto}) \
        .withColumn("month", F.explode(F.sequence("month", "_upto", F.expr("interval 1 month"))))
    own = F.col("month") == F.col("_own")
    kept = filled.withColumns({name: F.when(own, F.col(name)) for name in ("_business", "_financial")})
    found = {"has_business": F.col("_business").isNotNull(), "has_financial": F.col("_financial").isNotNull()}
    replaced = F.when(own, F.col("_rows") - sum(f.cast("int") for f in found.values())).otherwise(0)
    return kept.withColumns(found | {"replaced_rows": replaced}) \
        .select("company_id", "month", "_business.*", "_financial.*", *found, "replaced_rows")
