"""Normalising and cleaning current employee rows.

prepare_employees() fixes labels and types row by row: status and department
spelling, date text, NaN. clean_employees() then applies per-company statistics:
it clips three skewed measures to their 5th and 95th percentiles, fills gaps with
medians, and derives tenure, experience ratio, salary satisfaction and work-life
balance. Statistics are per company aggregates (pre-aggregated per partition) that
are joined back through a size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import nan_to_null, parse_day, rnd, strip_ws
from ..functions.joins import join_dimension

CLIPPED = ["avg_work_hours", "commute_distance_km", "days_since_last_promotion"]
MEDIAN_FILLED = CLIPPED + ["total_experience", "job_satisfaction_score", "market_salary_ratio"]
DATE_TEXT = ["resignation_date", "last_working_day"]


def normalise_status(c) -> F.Column:
    s = F.lower(strip_ws(c))
    return F.when(s == "active", F.lit("Active")).when(s == "resigned", F.lit("Resigned"))


def clean_department(df: DataFrame, policy: DataFrame) -> DataFrame:
    """department trimmed, and spelled as in the policy table when it matches a
    listed department ignoring case."""
    names = policy.select(F.lower("department").alias("_dept_key"),
                          F.col("department").alias("_dept_name"))
    df = df.withColumn("_dept_key", F.lower(strip_ws("department")))
    df = df.join(F.broadcast(names), "_dept_key", "left")
    return df.withColumn("department", F.coalesce(F.col("_dept_name"), strip_ws("department"))) \
        .drop("_dept_key", "_dept_name")


def prepare_employees(current: DataFrame, policy: DataFrame) -> DataFrame:
    """Row-local fixes of current records; keeps only Active and Resigned staff.

    department: trimmed, and spelled as in the policy table when it matches a
    listed department ignoring case. Exit dates: parsed from yyyy-MM-dd or
    dd/MM/yyyy text, anything else null. Doubles: NaN becomes null.
    """
    df = current.withColumn("status", normalise_status("status")).where(F.col("status").isNotNull())
    df = clean_department(df, policy)
    fixes = {}
    for c in DATE_TEXT:
        fixes[c] = parse_day(c)
    for f in current.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            fixes[f.name] = nan_to_null(f.name)
    return df.withColumns(fixes)


def company_figures(prepared: DataFrame) -> DataFrame:
    """The median of each filled measure in each company, and the ends to which skewed measures are clipped.

    One pass finds both: clipping moves the median of no more than two values, which becomes the middle of the ends.
    """
    value = lambda c: F.col(c).cast("double")
    found = prepared.groupBy("company_id").agg(
        *[F.percentile(value(c), F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95))).alias(f"_cut_{c}") for c in CLIPPED],
        *[F.count(c).alias(f"_n_{c}") for c in CLIPPED],
        *[F.median(value(c)).alias(f"_med_{c}") for c in MEDIAN_FILLED if c not in CLIPPED])
    low, middle, high = ((lambda c, i=i: F.col(f"_cut_{c}")[i]) for i in range(3))
    clipped = {f"_med_{c}": F.when(F.col(f"_n_{c}") == 2, F.lit(0.5) * low(c) + F.lit(0.5) * high(c)).otherwise(middle(c))
               for c in CLIPPED}
    ends = {f"_{end}_{c}": at(c) for c in CLIPPED for end, at in (("low", low), ("high", high))}
    return found.withColumns(clipped | ends).drop(*[f"_{part}_{c}" for part in ("cut", "n") for c in CLIPPED])


def clean_employees(prepared: DataFrame, as_of: _dt.date) -> DataFrame:
    """Clip, fill and derive features per company (see module docstring)."""
    df = prepared.withColumns({c: F.col(c).cast("double") for c in MEDIAN_FILLED})
    figures = company_figures(prepared)
    df = join_dimension(df, figures, "company_id")
    df = df.withColumns({c: F.when(F.col(c).isNotNull(), F.least(F.greatest(F.col(c), F.col(f"_low_{c}")), F.col(f"_high_{c}")))
                         for c in CLIPPED})
    df = df.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in MEDIAN_FILLED})
    return derive_features(df.drop(*[c for c in figures.columns if c != "company_id"]), as_of)


def derive_features(df: DataFrame, as_of: _dt.date) -> DataFrame:
    tenure = rnd(F.datediff(F.lit(as_of), F.col("joining_date")) / F.lit(365.0), 1)
    df = df.withColumn("tenure_years", tenure)
    return df.withColumns({
        "experience_tenure_ratio": rnd(F.try_divide(F.col("total_experience"),
                                                    F.col("tenure_years") + F.lit(0.1)), 2),
        "salary_satisfaction": rnd(F.col("market_salary_ratio") * F.col("job_satisfaction_score"), 2),
        "work_life_balance": F.when(F.col("avg_work_hours") > 50, "Poor")
        .when(F.col("avg_work_hours") > 45, "Average").otherwise("Good"),
    })


CLEANED_COLUMNS = ["company_id", "employee_id", "department", "status", "joining_date",
                   "resignation_date", "last_working_day", "avg_work_hours", "commute_distance_km",
                   "days_since_last_promotion", "total_experience", "job_satisfaction_score",
                   "market_salary_ratio", "tenure_years", "experience_tenure_ratio",
                   "salary_satisfaction", "work_life_balance"]
