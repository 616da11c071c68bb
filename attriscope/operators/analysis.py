"""The results of all planning modules side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def planning_record(companies: DataFrame, active: DataFrame, plan: DataFrame, schedule: DataFrame, backfill: DataFrame,
                    growth_plan: DataFrame, feasibility: DataFrame, within_days: int = 7) -> DataFrame:
    """One row for each company in `companies` with the key figures of every module.

    Each module's rows are reduced to one for each company before they meet. Counts and sums are
    0 where a module has nothing for a company; feasibility is null there.
    """
    count = lambda condition, name: F.count_if(condition).alias(name)
    tier, kind = F.col("risk_category"), F.col("hiring_type")
    figures = [
        active.groupBy("company_id").agg(F.count(F.lit(1)).alias("active_employees"), count(tier == "High", "high_risk"),
                                         count(tier == "Medium", "medium_risk")),
        plan.groupBy("company_id").agg(count(kind == "Replacement", "replacement_hires"),
                                       count(kind == "Growth", "growth_positions")),
        schedule.groupBy("company_id").agg(count(F.col("days_until_action") <= within_days, "actions_within_week")),
        backfill.groupBy("company_id").agg(F.sum("strategy_cost").alias("backfill_cost")),
        growth_plan.groupBy("company_id").agg(F.sum("growth_hires").cast("long").alias("budgeted_hires"),
                                              F.sum("monthly_cost").alias("monthly_cost")),
    ]
    record, names = companies.select("company_id"), []
    for part in figures:
        record = record.join(part, "company_id", "left")
        names += part.columns[1:]
    return record.fillna(0, names).join(feasibility.select("company_id", "feasibility"), "company_id", "left") \
        .select("company_id", *names, "feasibility")
