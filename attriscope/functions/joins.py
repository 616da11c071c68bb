"""Joins to per-entity dimension tables.

Per-company figures (percentile cut-offs, growth, cash health) are aggregates with
one row per company. They are joined back to employee rows, where one company
may hold a large share of all rows. A shuffle join on company_id would send that
company's rows to one task, so the dimension is broadcast when its size has been
checked; above the bound we fall back to a shuffle join and let adaptive
execution split the hot key.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows we are willing to ship to every executor (narrow rows of a few
# numbers and labels, so this stays in the tens of megabytes).
MAX_BROADCAST_ROWS = 2_000_000


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join `fact` to a small keyed `dim`, broadcasting only after a size check."""
    dim = dim.persist(StorageLevel.MEMORY_AND_DISK)
    rows = dim.count()
    if rows <= max_rows:
        return fact.join(F.broadcast(dim), on, how)
    return fact.join(dim, on, how)


def join_policy(df: DataFrame, policy: DataFrame, dept_col: str = "department") -> DataFrame:
    """Left-join the department policy table (a fixed handful of rows).

    Departments not listed take the default policy values.
    """
    p = policy.select(
        F.col("department").alias("_policy_department"),
        "hiring_days", "onboarding_days", "growth_factor",
        "imputed_monthly_salary", "annual_cost_per_hire",
    )
    joined = df.join(F.broadcast(p), F.col(dept_col) == F.col("_policy_department"), "left")
    return joined.withColumns({
        "policy_listed": F.col("_policy_department").isNotNull(),
        "hiring_days": F.coalesce(F.col("hiring_days"), F.lit(DEFAULT_POLICY["hiring_days"])),
        "onboarding_days": F.coalesce(F.col("onboarding_days"), F.lit(DEFAULT_POLICY["onboarding_days"])),
        "growth_factor": F.coalesce(F.col("growth_factor"), F.lit(DEFAULT_POLICY["growth_factor"])),
        "imputed_monthly_salary": F.coalesce(F.col("imputed_monthly_salary"),
                                             F.lit(DEFAULT_POLICY["imputed_monthly_salary"])),
        "annual_cost_per_hire": F.coalesce(F.col("annual_cost_per_hire"),
                                           F.lit(DEFAULT_POLICY["annual_cost_per_hire"])),
    }).drop("_policy_department")


# Policy values for a department that the policy table does not list.
DEFAULT_POLICY = {
    "hiring_days": 45,
    "onboarding_days": 21,
    "growth_factor": 0.5,
    "imputed_monthly_salary": 80000.0,
    "annual_cost_per_hire": 55000.0,
}
