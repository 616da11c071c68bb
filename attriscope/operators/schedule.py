"""Zero-gap replacement schedule.

Each replacement is scheduled so the new hire is ready before the leaver goes:
hiring starts hiring + 2 x onboarding days before the departure (onboarding is
counted twice, a deliberate safety margin kept from the original planning rule).
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import rnd
from ..functions.joins import join_dimension, join_policy
from ..functions.ranking import global_row_number
from ..sources.folders import keep

# Disjoint urgency windows on days_until_action: (label, low, high) inclusive.
URGENCY_WINDOWS = [("Immediate", None, 0), ("This Week", 1, 7), ("This Month", 8, 30), ("Future", 31, None)]


def zero_gap_schedule(departures: DataFrame, policy: DataFrame, as_of: _dt.date) -> DataFrame:
    """departures: (company_id, employee_id, department, departure_date)."""
    df = join_policy(departures, policy)
    start = F.date_sub("departure_date", F.col("hiring_days") + 2 * F.col("onboarding_days"))
    df = df.withColumn("optimal_hiring_start", start)
    df = df.withColumn("days_until_action", F.datediff("optimal_hiring_start", F.lit(as_of)))
    d = F.col("days_until_action")
    status = (F.when(d < -30, F.format_string("URGENT: %d days overdue!", F.abs(d)))
              .when(d <= 0, F.lit("START NOW!")).otherwise(F.format_string("Start in %d days", d)))
    return df.select(
        "company_id", "employee_id", "department", "departure_date", "optimal_hiring_start",
        F.date_add("optimal_hiring_start", F.col("hiring_days")).alias("new_employee_ready"),
        F.lit(0).alias("resource_gap_days"), F.col("hiring_days").cast("int").alias("hiring_timeline_days"),
        F.col("onboarding_days").cast("int"),
        (F.col("hiring_days") + F.col("onboarding_days")).cast("int").alias("total_lead_time"),
        "days_until_action", status.alias("action_status"))


def urgency(c) -> F.Column:
    d = F.col(c)
    return F.when(d <= 0, "Immediate").when(d <= 7, "This Week").when(d <= 30, "This Month").otherwise("Future")


def filter_schedule(schedule: DataFrame, department: str | None = None, window: str | None = None) -> DataFrame:
    out = schedule.withColumn("urgency", urgency("days_until_action"))
    if department is not None:
        out = out.where(F.col("department") == department)
    if window is not None:
        out = out.where(F.col("urgency") == window)
    return out


def schedule_overview(schedule: DataFrame) -> DataFrame:
    d = F.col("days_until_action")
    agg = schedule.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(d <= 0).cast("long").alias("due_now"),
        F.count_if((d >= 1) & (d <= 7)).cast("long").alias("due_week"),
        F.count_if(d <= 30).cast("long").alias("due_month"),
        F.count_if(d > 30).cast("long").alias("due_later"),
        F.count_if(F.col("resource_gap_days") == 0).cast("long").alias("zero_gap_count"),
        F.sum("onboarding_days").cast("long").alias("gap_days_removed"),
        F.avg("total_lead_time").alias("_lead"),
        F.count_distinct("department").alias("departments"))
    return agg.select("company_id", "positions", "due_now", "due_week", "due_month", "due_later",
                      "zero_gap_count", "gap_days_removed", rnd("_lead", 1).alias("mean_lead_time"),
                      "departments")


def schedule_by_department(schedule: DataFrame) -> DataFrame:
    agg = schedule.groupBy("company_id", "department").agg(
        F.count(F.lit(1)).alias("positions"), F.avg("days_until_action").alias("_days"),
        F.max("total_lead_time").alias("timeline_required"),
        F.sum("resource_gap_days").cast("long").alias("total_gap_days"))
    return agg.select("company_id", "department", "positions", rnd("_days", 1).alias("mean_days_until_action"),
                      F.col("timeline_required").cast("int"), "total_gap_days")


def milestones(schedule: DataFrame) -> DataFrame:
    events = F.array(
        F.struct(F.lit("Start Hiring").alias("milestone"), F.col("optimal_hiring_start").alias("milestone_date")),
        F.struct(F.lit("Employee Leaves").alias("milestone"), F.col("departure_date").alias("milestone_date")),
        F.struct(F.lit("New Hire Ready").alias("milestone"), F.col("new_employee_ready").alias("milestone_date")))
    return schedule.select("company_id", "employee_id", "department", F.inline(events))


def due_actions(plans: dict[str, tuple[DataFrame, str, int]], employees: DataFrame) -> DataFrame:
    """What several plans ask to start soon, ranked by urgency within each plan and company.

    A plan comes with the name of its column of hiring starts and with the number of days within
    which an action counts as due; overdue ones always do. Ranks are numbered over all companies
    and shifted by each company's first, so that one very large company isn't a single task.
    """
    # Each plan rests on many tables, so what is due is written before the plans meet.
    due = functools.reduce(DataFrame.unionByName, [
        keep(plan.where(F.col("days_until_action") <= days).select(
            F.lit(name).alias("plan"), "company_id", "employee_id", "departure_date", F.col(start).alias("hiring_start"),
            "days_until_action", "action_status"), f"due-{name}") for name, (plan, start, days) in plans.items()])
    named = keep(due.join(employees.select("company_id", "employee_id", "name", "department"), ["company_id", "employee_id"],
                          "left"), "due")
    numbered = global_row_number(named, ["plan", "company_id", "days_until_action", "employee_id"], "_number")
    first = numbered.groupBy("plan", "company_id").agg(F.min("_number").alias("_first"))
    return join_dimension(numbered, first, ["plan", "company_id"]).select(
        "plan", "company_id", "employee_id", "name", "department", "departure_date", "hiring_start", "days_until_action",
        "action_status", (F.col("_number") - F.col("_first") + 1).cast("int").alias("action_rank"))
