"""Profiling jobs over the raw extract, current records and cleaned employees."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from ..operators import drift, history, profiling, reporting
from ..operators.cleaning import clean_department
from ..operators.current import KEY, VERSION_ORDER, latest_records
from ..sources.reports import stored_run
from .context import workspace


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_profile(workspace(spark, root).records)


def iqr_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    records = workspace(spark, root).records
    measures = [c for c in profiling.OUTLIER_COLUMNS if c in records.columns]
    # Only the measures are shuffled and persisted, not whole records.
    latest = latest_records(records.select(*KEY, *VERSION_ORDER, *measures)).select(*measures)
    return profiling.iqr_outlier_counts(latest.persist(StorageLevel.MEMORY_AND_DISK))


def category_frequency(spark: SparkSession, root: str) -> DataFrame:
    return profiling.category_frequency(workspace(spark, root).employees)


def attrition_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    return profiling.attrition_rate_by_department(workspace(spark, root).employees)


def box_stats_by_group(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_stats_by_group(workspace(spark, root).employees)


def notice_days_histogram(spark: SparkSession, root: str) -> DataFrame:
    return profiling.notice_days_histogram(workspace(spark, root).employees)


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.feature_correlations(workspace(spark, root).employees)


def notice_correlations(spark: SparkSession, root: str) -> DataFrame:
    return profiling.notice_correlations(workspace(spark, root).employees)


def cohort_feature_means(spark: SparkSession, root: str) -> DataFrame:
    return profiling.cohort_feature_means(workspace(spark, root).employees)


def notice_statistics(spark: SparkSession, root: str) -> DataFrame:
    return profiling.notice_statistics(workspace(spark, root).employees)


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return profiling.approx_salary_quantiles(clean_department(ws.current, ws.policy))


def approx_distinct_employees(spark: SparkSession, root: str) -> DataFrame:
    return profiling.approx_distinct_employees(workspace(spark, root).records)


def attrition_by_industry(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    return profiling.attrition_by_industry(ws.employees, ws.companies)


def risk_tier_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.risk_tier_box_stats(workspace(spark, root).active)


def monthly_turnover(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return history.monthly_turnover(workspace(spark, root).employees, first)


def attrition_backtest(spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00+00:00") -> DataFrame:
    """The risk score tested on those who were active at the cutoff."""
    return history.backtest_rule_score(workspace(spark, root).records, cutoff)


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the periods of unchanged department, title, manager, salary and status of every employee."""
    return stored_run(spark, root, "history", {"periods": history.employee_history(workspace(spark, root).records)}, "periods")


def retention_by_service_year(spark: SparkSession, root: str, first: dt.date = dt.date(2025, 1, 1),
                              last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    return history.retention_by_service_year(workspace(spark, root).employees, first, last)


def risk_changes_since_last_quarter(spark: SparkSession, root: str, before: str = "2025-10-01 00:00:00+00:00",
                                    now: str = "2026-01-01 00:00:00+00:00") -> DataFrame:
    return history.risk_changes(workspace(spark, root).records, before, now)


def feature_drift(spark: SparkSession, root: str, since: str = "2025-07-01 00:00:00+00:00") -> DataFrame:
    return drift.feature_drift(workspace(spark, root).records, since)


def reporting_line_risk(spark: SparkSession, root: str) -> DataFrame:
    return reporting.reporting_line_risk(workspace(spark, root).employees)
