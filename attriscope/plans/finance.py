"""Growth plan, hiring budget and company health jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import growth
from ..sources.reports import stored_run
from .context import planning, workspace


def financial_health(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).health


def growth_forecast(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).forecast


def department_performance(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).performance


def department_multipliers(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).multipliers.select(
        "company_id", "department", "factor_a", "factor_b", "multiplier", "band")


def hiring_budget(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).budget


def growth_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The growth plan, a financial summary and a department analysis of the companies that hire."""
    plan = planning(spark, root).growth_plan.drop("band")
    hiring = plan.select("company_id").distinct()
    return {"plan": plan, "financial_summary": budget_feasibility(spark, root).join(hiring, "company_id", "left_semi"),
            "department_analysis": department_multipliers(spark, root).join(hiring, "company_id", "left_semi")}


def growth_budget_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the growth plan and its reports as a run; return the plan."""
    return stored_run(spark, root, "growth", growth_tables(spark, root), "plan")


def budget_feasibility(spark: SparkSession, root: str) -> DataFrame:
    p = planning(spark, root)
    return growth.budget_feasibility(p.growth_plan, p.budget, p.health, p.forecast)


def top_departments(spark: SparkSession, root: str) -> DataFrame:
    return growth.top_departments(planning(spark, root).multipliers)


def company_health_ranking(spark: SparkSession, root: str) -> DataFrame:
    p = planning(spark, root)
    return growth.company_health_ranking(p.health, p.forecast, workspace(spark, root).companies)


def monthly_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return growth.series_gaps(ws.business, "business").unionByName(growth.series_gaps(ws.financial, "financial"))


def company_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Store the clean monthly series of every company with all its values; return the main ones."""
    ws = workspace(spark, root)
    series = stored_run(spark, root, "series", {"months": growth.company_series(ws.business, ws.financial)}, "months")
    return series.select("company_id", "month", "revenue", "employee_count", "cash_flow", "working_capital",
                         "has_business", "has_financial", "replaced_rows")
