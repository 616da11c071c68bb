"""Attrition jobs: current records, cleaning, rule-based risk and its reports.

Predictions here use the rule-based score as the leave probability and the
notice policy as the notice length, so every report can run on tenants that
have no trained model yet; attrition_scoring replaces them with model output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attrition_reports as reports
from ..operators.cleaning import CLEANED_COLUMNS, MEDIAN_FILLED
from ..operators.current import CURRENT_SUMMARY_COLUMNS
from ..sources.folders import result_folder
from ..sources.reports import stored_run
from ..sources.store import CurrentEmployeeStore
from ..sources.tables import read_table
from .context import workspace


def current_employees(spark: SparkSession, root: str) -> DataFrame:
    """Merge the delivered records into the persistent current-employee table and list it."""
    store = CurrentEmployeeStore(spark, result_folder(spark, root, "current_employees"))
    store.merge_new(read_table(spark, root, "employee_records"))
    return store.current().select(*CURRENT_SUMMARY_COLUMNS)


def employee_cleaning(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned employee table: fixed labels, clipped and filled measures, derived features."""
    cleaned = workspace(spark, root).employees.select(*CLEANED_COLUMNS)
    return stored_run(spark, root, "cleaning", {"employees": cleaned}, "employees")


def _raw(df: DataFrame) -> DataFrame:
    """Swap the raw current values back in for the median-filled measures."""
    return df.withColumns({c: F.col(f"raw_{c}") for c in MEDIAN_FILLED})


def notice_policy(spark: SparkSession, root: str) -> DataFrame:
    """Notice type and standard notice days per cleaned employee."""
    return workspace(spark, root).employees.select(
        "company_id", "employee_id", "notice_type", "notice_days")


def rule_risk_score(spark: SparkSession, root: str) -> DataFrame:
    """Weighted rule score per active employee."""
    return workspace(spark, root).active.select("company_id", "employee_id", "risk_score", "rules_fired")


def departure_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in predictions: tier, notice, estimated resignation and departure dates."""
    return workspace(spark, root).predictions.select(
        "company_id", "employee_id", "attrition_probability", "risk_category", "predicted_notice_days",
        F.col("est_resignation_date").alias("resignation_date"), "departure_date", "lead_time_days")


def risk_explanations(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).active.select("company_id", "employee_id", "risk_factors", "factor_count")


def indicator_bands(spark: SparkSession, root: str) -> DataFrame:
    return workspace(spark, root).active.select(
        "company_id", "employee_id", "satisfaction_band", "manager_band", "salary_band",
        "intent_band", "engagement_band", "red_count")


def retention_actions(spark: SparkSession, root: str) -> DataFrame:
    """Numbered retention actions for each High or Medium risk employee."""
    at_risk = workspace(spark, root).active.where(F.col("risk_category").isin("High", "Medium"))
    return at_risk.select("company_id", "employee_id", F.posexplode("retention_actions").alias("pos", "a")) \
        .select("company_id", "employee_id", (F.col("pos") + 1).cast("int").alias("action_no"),
                "a.action_code", "a.severity")


def risk_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_overview(workspace(spark, root).active)


def department_risk_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_risk_counts(workspace(spark, root).active)


def department_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_scorecard(workspace(spark, root).active)


def departure_horizon_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.departure_horizon_counts(workspace(spark, root).active)


def monthly_departures(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_departures(workspace(spark, root).active)


def risk_ranked_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_ranked_list(workspace(spark, root).active)


def prediction_filter(spark: SparkSession, root: str, department: str | None = "Sales",
                      risk_category: str | None = "Medium", within_days: int | None = 120) -> DataFrame:
    rows = reports.filter_predictions(workspace(spark, root).active, department, risk_category, within_days)
    return rows.select("company_id", "employee_id", "department", "risk_category", "lead_time_days")


def employee_search(spark: SparkSession, root: str, search_text: str = "emp_00000004") -> DataFrame:
    return reports.find_employee(workspace(spark, root).current, search_text)


def distinct_departments(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_departments(workspace(spark, root).active)


def risk_satisfaction_gap(spark: SparkSession, root: str) -> DataFrame:
    return reports.risk_satisfaction_gap(workspace(spark, root).active)
