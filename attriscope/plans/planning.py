"""Hiring plan, zero-gap schedule and costed backfill jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hiring, schedule, strategy
from ..sources.reports import stored_run
from .context import planning, workspace


def department_growth_rates(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).rates.select(
        "company_id", "department", "active_headcount", "revenue_growth", "growth_factor", "growth_rate",
        "high_growth")


def replacement_positions(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).replacements.select(*hiring.PLAN_COLUMNS)


def growth_positions(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).growth_positions.select(*hiring.PLAN_COLUMNS)


def hiring_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The plan, its executive summary and the notice statistics of departments."""
    return {"plan": planning(spark, root).plan.select(*hiring.PLAN_COLUMNS, "dept_growth_rate"),
            "executive_summary": executive_summary(spark, root),
            "department_statistics": plan_department_stats(spark, root)}


def hiring_plan_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the hiring plan and its reports as a run; return the plan."""
    return stored_run(spark, root, "hiring_plan", hiring_tables(spark, root), "plan")


def plan_triage(spark: SparkSession, root: str) -> DataFrame:
    return hiring.triage(planning(spark, root).plan).select("company_id", "position_id", "triage")


def at_risk_plan_pairing(spark: SparkSession, root: str) -> DataFrame:
    return hiring.at_risk_plan_pairing(workspace(spark, root).predictions, planning(spark, root).plan)


def hiring_volume_by_horizon(spark: SparkSession, root: str) -> DataFrame:
    return hiring.hiring_volume_by_horizon(planning(spark, root).plan)


def hiring_volume(spark: SparkSession, root: str) -> DataFrame:
    return hiring.hiring_volume(planning(spark, root).plan)


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    p = planning(spark, root)
    return hiring.executive_summary(p.plan, workspace(spark, root).predictions, p.rates)


def plan_department_stats(spark: SparkSession, root: str) -> DataFrame:
    return hiring.plan_department_stats(planning(spark, root).plan)


def plan_overview(spark: SparkSession, root: str) -> DataFrame:
    return hiring.plan_overview(planning(spark, root).plan)


def plan_impact(spark: SparkSession, root: str, cost_per_hire: int = 5000) -> DataFrame:
    return hiring.plan_impact(planning(spark, root).plan, cost_per_hire)


def plan_filter(spark: SparkSession, root: str, department: str | None = "Engineering",
                hiring_type: str | None = None, priority: str | None = None,
                horizon: str | None = "quarter") -> DataFrame:
    rows = hiring.filter_plan(planning(spark, root).plan, department, hiring_type, priority, horizon)
    return rows.select("company_id", "position_id", "department", "hiring_type", "priority", "days_from_today")


def urgent_actions(spark: SparkSession, root: str, within_days: int = 7) -> DataFrame:
    return hiring.urgent_actions(planning(spark, root).plan, within_days)


def timeline_order(spark: SparkSession, root: str) -> DataFrame:
    return hiring.timeline_order(planning(spark, root).plan)


def schedule_tables(spark: SparkSession, root: str, within_days: int = 7) -> dict[str, DataFrame]:
    """The timeline of replacements, the actions due soon and a summary."""
    timeline = planning(spark, root).schedule
    return {"timeline": timeline, "actions": timeline.where(F.col("days_until_action") <= within_days),
            "summary": schedule.schedule_overview(timeline)}


def zero_gap_schedule_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the schedule and its reports as a run; return the timeline.

    Fails when there is no departure to plan for.
    """
    tables = schedule_tables(spark, root)
    if tables["timeline"].isEmpty():
        raise ValueError("no planned departures to schedule replacements for")
    return stored_run(spark, root, "schedule", tables, "timeline")


def schedule_overview(spark: SparkSession, root: str) -> DataFrame:
    return schedule.schedule_overview(planning(spark, root).schedule)


def schedule_by_department(spark: SparkSession, root: str) -> DataFrame:
    return schedule.schedule_by_department(planning(spark, root).schedule)


def hiring_milestones(spark: SparkSession, root: str) -> DataFrame:
    return schedule.milestones(planning(spark, root).schedule)


def schedule_filter(spark: SparkSession, root: str, department: str | None = "Engineering",
                    urgency: str | None = "This Month") -> DataFrame:
    rows = schedule.filter_schedule(planning(spark, root).schedule, department, urgency)
    return rows.select("company_id", "employee_id", "department", "days_until_action", "urgency")


def cash_health(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).cash


def replacement_priority(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).priority.select(
        "company_id", "employee_id", "performance_used", "manager_rating_used", "team_size_used",
        "experience_used", "priority_score", "priority_level")


def strategy_choice(spark: SparkSession, root: str) -> DataFrame:
    return planning(spark, root).choice.select(
        "company_id", "employee_id", "daily_rate", "selected_strategy", "strategy_cost", "strategy_gap_days",
        "days_earlier", "selection_reason")


def backfill_tables(spark: SparkSession, root: str, within_days: int = 14) -> dict[str, DataFrame]:
    """The costed backfill plan, the actions due soon and a summary."""
    plan = planning(spark, root).backfill.select(
        "company_id", "employee_id", "priority_level", "selected_strategy", "strategy_cost", "departure_date",
        "optimized_hiring_start", "new_employee_ready", "resource_gap_days", "gap_eliminated",
        "days_until_action", "action_status")
    return {"plan": plan, "actions": plan.where(F.col("days_until_action") <= within_days),
            "summary": strategy_overview(spark, root)}


def backfill_strategy_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the backfill plan and its reports as a run; return the plan."""
    return stored_run(spark, root, "backfill", backfill_tables(spark, root), "plan")


def strategy_overview(spark: SparkSession, root: str) -> DataFrame:
    p = planning(spark, root)
    return strategy.strategy_overview(p.backfill, p.cash)


def strategy_share(spark: SparkSession, root: str) -> DataFrame:
    return strategy.strategy_share(planning(spark, root).backfill)


def backfill_cost_by_department(spark: SparkSession, root: str) -> DataFrame:
    """What backfilling costs each company department, and the gap days that remain."""
    return strategy.cost_by_department(planning(spark, root).backfill)


def due_backfill_actions(spark: SparkSession, root: str) -> DataFrame:
    """Replacements whose hiring starts within 7 days by the schedule or within 14 by the backfill plan."""
    p = planning(spark, root)
    return schedule.due_actions({"schedule": (p.schedule, "optimal_hiring_start", 7),
                                 "strategy": (p.backfill, "optimized_hiring_start", 14)}, workspace(spark, root).predictions)
