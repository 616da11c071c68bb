"""DuckDB reference SQL for jobs whose result SQL can state exactly.

Each file computes one job's result over the input tables registered as views
under their names; tests compare the Spark job with it. Files that use the shared
employee views get them prepended as common table expressions.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))
_USES_EMPLOYEE_VIEWS = {"current_employees", "departure_estimate", "rule_risk_score", "notice_policy",
                        "prediction_filter", "departure_horizon_counts",
                        "risk_ranked_list", "distinct_departments", "attrition_rate_by_department",
                        "category_frequency", "notice_statistics", "attrition_by_industry", "indicator_bands",
                        "risk_explanations", "employee_search", "stratified_holdout_split",
                        "rule_score_evaluation", "retention_actions", "notice_days_histogram",
                        "iqr_outlier_counts",
                        "risk_overview", "department_risk_counts", "monthly_departures"}
_USES_PLAN_VIEWS = {"department_growth_rates", "replacement_positions", "hiring_plan_run", "zero_gap_schedule_run",
                    "growth_positions", "plan_triage", "hiring_volume", "hiring_volume_by_horizon", "plan_impact",
                    "plan_overview", "plan_department_stats", "executive_summary", "urgent_actions",
                    "timeline_order", "plan_filter", "at_risk_plan_pairing", "schedule_overview",
                    "schedule_by_department", "hiring_milestones", "schedule_filter"}
_USES_STRATEGY_VIEWS = {"replacement_priority", "backfill_strategy_run", "strategy_choice", "strategy_share",
                        "strategy_overview", "due_backfill_actions"}
_STANDALONE_WITH = {"cash_health", "financial_health", "hiring_budget", "monthly_series_gaps"}
_PLAIN = {"employee_extract_validation", "company_monthly_series", "employee_history", "feature_drift"}
_STANDALONE_WITH_EXTRA = {"null_profile"}
_RECURSIVE = {"reporting_line_risk"}
_USES_HEALTH = {"growth_forecast"}
# Jobs that see the employee records only as they were known on a date.
_KNOWN_BEFORE = {"attrition_backtest": "2025-07-01 00:00:00+00"}
# Jobs that compare what was known on two dates.
_COMPARED = {"risk_changes": {"previous": "2025-10-01 00:00:00+00", "present": "2026-01-01 00:00:00+00"}}
_USES_CLEAN_VIEWS = {"employee_cleaning", "department_scorecard", "risk_satisfaction_gap", "category_encoding",
                     "cohort_feature_means", "box_stats_by_group", "risk_tier_box_stats", "monthly_turnover",
                     "retention_by_service_year"}
_USES_GROWTH_VIEWS = {"department_performance", "department_multipliers", "growth_budget_run", "top_departments",
                      "budget_feasibility", "company_health_ranking"}


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql")) as f:
        return "\n".join(line for line in f.read().splitlines() if not line.startswith("--")).strip()


def _known_before(day: str) -> str:
    """The employee views over the records that were taken and received before `day`."""
    return (f"WITH employee_records AS (SELECT * FROM main.employee_records WHERE extract_ts < TIMESTAMPTZ '{day}' "
            f"AND received_at < TIMESTAMPTZ '{day}'),\n{_read('employee_views')}")


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job `name`."""
    if name in _KNOWN_BEFORE:
        return f"{_known_before(_KNOWN_BEFORE[name])},\n{_read(name)}"
    if name in _COMPARED:
        states = [f"{side} AS (\n{_known_before(day)}\n{_read('risk_states')}\n)" for side, day in _COMPARED[name].items()]
        return "WITH " + ",\n".join([*states, _read(name)])
    if name in _RECURSIVE:
        return f"WITH RECURSIVE {_read('employee_views')},\n{_read(name)}"
    if name in _USES_STRATEGY_VIEWS:
        views = f"WITH {_read('employee_views')},\n{_read('plan_views')},\n{_read('strategy_views')}"
        if name == "due_backfill_actions":
            return f"{views},\nbackfill AS (\n{_read('backfill_strategy_run')}\n),\n{_read(name)}"
        return f"{views}\n{_read(name)}"
    if name in _USES_PLAN_VIEWS:
        return f"WITH {_read('employee_views')},\n{_read('plan_views')}\n{_read(name)}"
    if name in _USES_EMPLOYEE_VIEWS:
        body = _read(name)
        joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
        return f"WITH {_read('employee_views')}{joiner}{body}"
    if name in _USES_CLEAN_VIEWS | _USES_GROWTH_VIEWS:
        parts = [_read("employee_views"), _read("clean_views")]
        if name in _USES_GROWTH_VIEWS:
            parts += [f"health AS (\n{reference_sql('financial_health')}\n)",
                      f"forecast AS (\n{reference_sql('growth_forecast')}\n)",
                      f"budget AS (\n{reference_sql('hiring_budget')}\n)", _read("growth_views")]
        body = _read(name)
        joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
        return "WITH " + ",\n".join(parts) + joiner + body
    if name in _USES_HEALTH:
        return f"WITH health AS (\n{reference_sql('financial_health')}\n),\n{_read(name)}"
    if name in _STANDALONE_WITH or name in _STANDALONE_WITH_EXTRA:
        return f"WITH {_read(name)}"
    return _read(name)


REFERENCE_JOBS = sorted(_USES_EMPLOYEE_VIEWS | _USES_PLAN_VIEWS | _USES_STRATEGY_VIEWS | _STANDALONE_WITH
                        | _USES_HEALTH | _USES_CLEAN_VIEWS | _USES_GROWTH_VIEWS | _PLAIN
                        | _STANDALONE_WITH_EXTRA | _RECURSIVE | set(_KNOWN_BEFORE) | set(_COMPARED))
