"""Shared inputs and intermediate tables of one planning run.

A Workspace reads the input tables of one folder and builds, once per session,
the intermediate tables most jobs start from: the cleaned employee table, the
active employees, their predictions, and the planning tables.
These are persisted (memory, spilling to disk) because many reports read them; if
an executor is lost, Spark recomputes the lost blocks from their lineage. Current
records are not: whoever reads them takes only some columns, and persisting all
costs more than finding the newest records again.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, current, growth, hiring, risk, schedule, strategy
from ..sources.tables import read_table

# Planning date and seed of the standard run.
AS_OF = _dt.date(2026, 1, 1)
SEED = 42

# What jobs read of a prediction.
PREDICTED = ["company_id", "employee_id", "name", "department", "attrition_probability", "risk_category", "predicted_notice_days",
             "est_resignation_date", "departure_date", "lead_time_days"]
# What predictions and plans are made of, besides the raw_<column> values.
PLANNED = ["company_id", "employee_id", "name", "department", "designation", "status", "performance_rating", "manager_rating",
           "team_size", "monthly_salary", "internal_job_applications", "intent_to_stay_12months", "engagement_survey_score",
           "meeting_participation_score", "time_since_last_promotion_months", "training_completion_rate",
           *cleaning.MEDIAN_FILLED]

_WORKSPACES: dict = {}


class Workspace:
    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date = AS_OF, seed: int = SEED):
        self.spark, self.root, self.as_of, self.seed = spark, root, as_of, seed

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def records(self) -> DataFrame:
        return self.table("employee_records")

    @cached_property
    def policy(self) -> DataFrame:
        return self.table("department_policy")

    @cached_property
    def business(self) -> DataFrame:
        return self.table("business_monthly")

    @cached_property
    def financial(self) -> DataFrame:
        return self.table("financial_monthly")

    @cached_property
    def companies(self) -> DataFrame:
        return self.table("companies")

    @cached_property
    def current(self) -> DataFrame:
        """One latest record per employee, without free text and the number of versions."""
        return current.latest_records(self.records).drop("hr_comment", "version_count")

    @cached_property
    def cleaned(self) -> DataFrame:
        """Cleaned employees with raw values, not persisted: a job reads and shuffles only the columns that it uses."""
        prepared = cleaning.prepare_employees(self.current, self.policy)
        raw = prepared.withColumns({f"raw_{c}": F.col(c) for c in cleaning.MEDIAN_FILLED})
        return cleaning.clean_employees(raw, self.as_of)

    def annotate(self, cleaned: DataFrame) -> DataFrame:
        """Add row-local rule outputs, which rest on the values before cleaning (raw_<column>)."""
        df = cleaned.withColumns({f"_clean_{c}": F.col(c) for c in cleaning.MEDIAN_FILLED}
                                 | {c: F.col(f"raw_{c}") for c in cleaning.MEDIAN_FILLED})
        df = risk.with_notice_policy(df)
        df = risk.with_rule_score(df)
        df = risk.with_departure_estimate(df, self.as_of, self.seed)
        df = risk.with_risk_explanations(df)
        df = risk.with_indicator_bands(df)
        df = risk.with_retention_actions(df)
        return df.withColumns({c: F.col(f"_clean_{c}") for c in cleaning.MEDIAN_FILLED}) \
            .drop(*[f"_clean_{c}" for c in cleaning.MEDIAN_FILLED])

    @cached_property
    def employees(self) -> DataFrame:
        """Cleaned employees of both statuses, with rule outputs and raw values.

        Only cleaned rows are persisted. A job computes just the rule outputs that it reads.
        """
        return self.annotate(self.cleaned.persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def staff(self) -> DataFrame:
        """Active cleaned employees with the columns in PLANNED, read from where `active` persists them, if it does."""
        return self.cleaned.where(F.col("status") == "Active").select(*PLANNED, *[f"raw_{c}" for c in cleaning.MEDIAN_FILLED])

    @cached_property
    def active(self) -> DataFrame:
        """Active employees with rule outputs: the population that is scored and planned for."""
        return self.annotate(self.staff.persist(StorageLevel.MEMORY_AND_DISK))

    @cached_property
    def predictions(self) -> DataFrame:
        """Who is expected to leave and when, for each active employee. Several reports of a run share them."""
        return _shared(self.annotate(self.staff).select(*PREDICTED))

    @cached_property
    def planning(self) -> Planning:
        return Planning(self)


def workspace(spark: SparkSession, root: str) -> Workspace:
    key = (spark.sparkContext.applicationId, root)
    ws = _WORKSPACES.get(key)
    if ws is None:
        ws = _WORKSPACES[key] = Workspace(spark, root)
    return ws


class Planning:
    """Planning tables of a workspace. Each is built, with what it rests on, when it is first asked for."""

    def __init__(self, ws: Workspace):
        self.ws = ws

    @cached_property
    def rates(self) -> DataFrame:
        return _shared(hiring.department_growth_rates(self.ws.predictions, self.ws.business, self.ws.policy))

    @cached_property
    def replacements(self) -> DataFrame:
        return _shared(hiring.replacement_positions(self.ws.predictions, self.rates, self.ws.policy, self.ws.as_of))

    @cached_property
    def growth_positions(self) -> DataFrame:
        return hiring.growth_positions(self.rates, self.ws.policy, self.ws.as_of)

    @cached_property
    def plan(self) -> DataFrame:
        return _shared(hiring.hiring_plan(self.replacements, self.growth_positions, self.rates))

    @cached_property
    def schedule(self) -> DataFrame:
        departures = self.replacements.select(
            "company_id", F.col("position_id").alias("employee_id"), "department", "departure_date")
        return _shared(schedule.zero_gap_schedule(departures, self.ws.policy, self.ws.as_of))

    @cached_property
    def cash(self) -> DataFrame:
        return _shared(strategy.cash_health(self.ws.financial, self.ws.companies))

    @cached_property
    def priority(self) -> DataFrame:
        return strategy.replacement_priority(self.replacements, self.ws.staff, self.ws.seed)

    @cached_property
    def choice(self) -> DataFrame:
        return _shared(strategy.choose_strategy(self.priority, self.ws.policy, self.cash))

    @cached_property
    def backfill(self) -> DataFrame:
        return strategy.backfill_plan(self.choice, self.ws.as_of)

    @cached_property
    def health(self) -> DataFrame:
        return _shared(growth.financial_health(self.ws.financial))

    @cached_property
    def forecast(self) -> DataFrame:
        return _shared(growth.growth_forecast(self.ws.business, self.ws.financial, self.health))

    @cached_property
    def performance(self) -> DataFrame:
        return _shared(growth.department_performance(self.ws.staff))

    @cached_property
    def multipliers(self) -> DataFrame:
        signals = growth.business_signals(self.ws.business, self.ws.financial, self.health)
        return _shared(growth.department_multipliers(self.performance, signals))

    @cached_property
    def budget(self) -> DataFrame:
        return _shared(growth.hiring_budget(self.ws.financial))

    @cached_property
    def growth_plan(self) -> DataFrame:
        return _shared(growth.growth_plan(self.multipliers, self.forecast, self.ws.policy))


def _shared(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def planning(spark: SparkSession, root: str) -> Planning:
    return workspace(spark, root).planning
