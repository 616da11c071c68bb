"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _I, _D, _TS, _DT = (T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(),
                            T.TimestampType(), T.DateType())

EMPLOYEE_RECORDS = T.StructType([
    T.StructField("record_id", _L), T.StructField("company_id", _L),
    T.StructField("employee_id", _S), T.StructField("extract_ts", _TS),
    T.StructField("received_at", _TS), T.StructField("name", _S),
    T.StructField("gender", _S), T.StructField("age", _I),
    T.StructField("location", _S), T.StructField("education", _S),
    T.StructField("total_experience", _I), T.StructField("department", _S),
    T.StructField("designation", _S), T.StructField("manager_id", _S),
    T.StructField("joining_date", _DT), T.StructField("performance_rating", _D),
    T.StructField("avg_work_hours", _D), T.StructField("project_workload", _S),
    T.StructField("remote_work_days_monthly", _I), T.StructField("monthly_salary", _I),
    T.StructField("market_salary_ratio", _D), T.StructField("salary_change_pct", _D),
    T.StructField("bonus_last_year", _I), T.StructField("job_satisfaction_score", _D),
    T.StructField("manager_rating", _D), T.StructField("internal_job_applications", _I),
    T.StructField("days_since_last_promotion", _I), T.StructField("leaves_taken_last_year", _I),
    T.StructField("team_size", _I), T.StructField("commute_distance_km", _D),
    T.StructField("intent_to_stay_12months", _D), T.StructField("engagement_survey_score", _D),
    T.StructField("meeting_participation_score", _D),
    T.StructField("time_since_last_promotion_months", _I),
    T.StructField("training_completion_rate", _D), T.StructField("status", _S),
    T.StructField("resignation_date", _S), T.StructField("last_working_day", _S),
    T.StructField("lead_time", _I), T.StructField("notice_period_type", _S),
    T.StructField("hr_comment", _S),
])

BUSINESS_MONTHLY = T.StructType([
    T.StructField("company_id", _L), T.StructField("month", _S), T.StructField("seq", _I),
    T.StructField("revenue", _D), T.StructField("profit_margin", _D),
    T.StructField("customer_acquisition", _I), T.StructField("customer_retention_rate", _D),
    T.StructField("market_share", _D), T.StructField("active_projects", _I),
    T.StructField("new_contracts", _I), T.StructField("employee_count", _I),
])

FINANCIAL_MONTHLY = T.StructType([
    T.StructField("company_id", _L), T.StructField("month", _S), T.StructField("seq", _I),
] + [T.StructField(c, _D) for c in (
    "cash_flow", "debt_to_equity_ratio", "roa", "roe", "working_capital", "rd_investment",
    "capex", "stock_price", "market_cap", "dividend_yield")])

COMPANIES = T.StructType([
    T.StructField("company_id", _L), T.StructField("company_name", _S),
    T.StructField("industry", _S), T.StructField("country_code", _S),
    T.StructField("fiscal_year_start_month", _I), T.StructField("onboarded_at", _TS),
])

DEPARTMENT_POLICY = T.StructType([
    T.StructField("department", _S), T.StructField("hiring_days", _I),
    T.StructField("onboarding_days", _I), T.StructField("growth_factor", _D),
    T.StructField("imputed_monthly_salary", _D), T.StructField("annual_cost_per_hire", _D),
])

SCHEMAS = {
    "employee_records": EMPLOYEE_RECORDS,
    "business_monthly": BUSINESS_MONTHLY,
    "financial_monthly": FINANCIAL_MONTHLY,
    "companies": COMPANIES,
    "department_policy": DEPARTMENT_POLICY,
}

# Columns without which an employee extract cannot be validated at all.
EMPLOYEE_REQUIRED = ["record_id", "company_id", "employee_id", "status", "department",
                     "resignation_date"]
