"""The workforce over time: periods of each employee, headcounts, retention, and the risk score on past dates."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import nan_to_null, pct, strip_ws
from .cleaning import normalise_status
from .current import KEY, VERSION_ORDER, keyed_records
from .risk import RISK_RULES, risk_tier, with_rule_score


# What an employee's history keeps apart.
TRACKED = ["department", "designation", "manager_id", "monthly_salary", "status"]


def employee_history(records: DataFrame, tracked: list[str] = TRACKED) -> DataFrame:
    """One row for each period in which an employee's `tracked` columns stay alike.

    Text is compared without surrounding white space and case; empty text is null. Of records
    taken at the same time only the one that arrived last counts. The last period has no
    valid_to. Everything is keyed by employee, so records are shuffled once.
    """
    keyed, types = keyed_records(records), dict(records.dtypes)
    plain = lambda c: F.nullif(F.lower(strip_ws(c)), F.lit("")) if types[c] == "string" else F.col(c)
    by_employee = Window.partitionBy(*KEY)
    in_order = by_employee.orderBy(*VERSION_ORDER)
    versions = keyed.select(*KEY, *VERSION_ORDER, *tracked, F.struct(*[plain(c).alias(c) for c in tracked]).alias("_alike")) \
        .withColumn("_next", F.lead("extract_ts").over(in_order)) \
        .where(F.col("_next").isNull() | (F.col("_next") != F.col("extract_ts")))
    by_time = by_employee.orderBy("extract_ts")
    changed = ~F.col("_alike").eqNullSafe(F.lag("_alike").over(by_time))
    periods = versions.withColumn("_changed", changed.cast("int")) \
        .withColumn("_period", F.sum("_changed").over(by_time)).groupBy(*KEY, "_period").agg(
            F.min("extract_ts").alias("valid_from"), F.min_by(F.struct(*tracked), "extract_ts").alias("_first"),
            F.count(F.lit(1)).alias("versions"))
    return periods.select(*KEY, "valid_from", F.lead("valid_from").over(by_employee.orderBy("_period")).alias("valid_to"),
                          "_first.*", "versions")


def employments(employees: DataFrame) -> DataFrame:
    """company_id, started and ended (null for active staff) of the employees whose employment is known.

    Employment runs from joining_date to the last working day, or to the resignation date where
    that is unknown. Employees without a start, leavers without an end and ends before the start
    are left out.
    """
    end = F.when(F.col("status") == "Resigned", F.coalesce("last_working_day", "resignation_date"))
    return employees.select("company_id", "status", F.col("joining_date").alias("started"), end.alias("ended")) \
        .where(F.col("started").isNotNull() & ((F.col("status") == "Active") | (F.col("ended") >= F.col("started")))) \
        .drop("status")


def retention_by_service_year(employees: DataFrame, first: _dt.date, last: _dt.date, year_days: int = 365) -> DataFrame:
    """The share of each company's people who stay for one, two or more years of service.

    A Kaplan-Meier estimate from the days `first` to `last`: somebody counts on the service days
    that fall between them, so current staff count for as long as they have been seen. Employees
    become a few events on service days; a company's events, at most a few for each day of a
    working life, are then added up in order.
    """
    seen = employments(employees).withColumns({
        "low": F.greatest(F.lit(0), F.datediff(F.lit(first), "started")),
        "high": F.datediff(F.least(F.lit(last), "ended"), "started")}).where("low <= high")
    year = lambda day: F.floor(day / year_days).cast("int")
    event = lambda day, present, left, observed: F.struct(
        day.cast("int").alias("day"), F.lit(present).alias("present"), left.alias("left"), observed.alias("observed"))
    low, high, zero, one = F.col("low"), F.col("high"), F.lit(0), F.lit(1)
    # Somebody seen for several service years counts once in each.
    by_year = F.transform(F.sequence(year(low), year(high)), lambda y: event(F.greatest(y * year_days, low), 0, zero, one))
    leaves = F.when(F.col("ended") <= F.lit(last), 1).otherwise(0)
    events = seen.select("company_id", F.inline(F.concat(by_year, F.array(
        event(low, 1, zero, zero), event(high, 0, leaves, zero), event(high + 1, -1, zero, zero))))) \
        .groupBy("company_id", "day").agg(*[F.sum(c).alias(c) for c in ("present", "left", "observed")])
    there = F.sum("present").over(Window.partitionBy("company_id").orderBy("day"))
    years = events.withColumn("_stay", F.when(F.col("left") > 0, 1 - F.col("left") / there).otherwise(1.0)) \
        .groupBy("company_id", (year(F.col("day")) + 1).alias("service_year")) \
        .agg(F.sum("observed").alias("observed"), F.sum("left").alias("leavers"), F.product("_stay").alias("_stay")) \
        .where("observed > 0")
    so_far = Window.partitionBy("company_id").orderBy("service_year")
    return years.select("company_id", "service_year", "observed", "leavers",
                        (F.product("_stay").over(so_far) * 100).alias("retained_pct"))


def monthly_turnover(employees: DataFrame, first: _dt.date, months: int = 12) -> DataFrame:
    """Headcount, joiners, leavers and turnover of each company for `months` months from `first` on.

    Each employee whose employment is known adds at most two events, and only their sums by month
    are carried on from one month to the next.
    """
    known = employments(employees)
    # What happened before the first month counts towards its opening headcount: month 0.
    month = lambda day: F.greatest(F.lit(0), (F.year(day) - first.year) * 12 + F.month(day) - first.month + 1)
    events = known.select("company_id", F.inline(F.array(
        F.struct(month("started").alias("number"), F.lit(1).alias("joined"), F.lit(0).alias("gone")),
        F.struct(month("ended").alias("number"), F.lit(0).alias("joined"), F.when(F.col("ended").isNotNull(), 1).alias("gone"))))) \
        .where(F.col("gone").isNotNull() & (F.col("number") <= months)) \
        .groupBy("company_id", "number").agg(F.sum("joined").alias("joiners"), F.sum("gone").alias("leavers"))
    spine = employees.select("company_id").distinct() \
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(months))))
    # A company has one row for each month here, however many employees it has.
    before = Window.partitionBy("company_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    counted = spine.join(events, ["company_id", "number"], "left").fillna(0, ["joiners", "leavers"]) \
        .withColumn("opening_headcount", F.coalesce(F.sum(F.col("joiners") - F.col("leavers")).over(before), F.lit(0))) \
        .withColumn("closing_headcount", F.col("opening_headcount") + F.col("joiners") - F.col("leavers"))
    return counted.where("number > 0").select(
        "company_id", F.add_months(F.lit(first), F.col("number") - 1).alias("month"), "opening_headcount", "joiners", "leavers",
        "closing_headcount", pct("leavers", (F.col("opening_headcount") + F.col("closing_headcount")) / 2).alias("turnover_pct"))


def backtest_rule_score(records: DataFrame, cutoff: str) -> DataFrame:
    """How many employees of each risk tier had left by their latest record, scored as of `cutoff`.

    `cutoff` is a timestamp with its offset. An employee is scored on the latest record that was
    both taken and received before it, so late arrivals and later versions don't enter the score.
    Tested are those active then who have a record from the cutoff on. Both records come from one
    aggregation by employee.
    """
    keyed, types = keyed_records(records), dict(records.dtypes)
    at, order = F.lit(cutoff).cast("timestamp"), F.struct(*VERSION_ORDER)
    inputs = [c for c, _, _ in RISK_RULES if c in types]
    status = F.lower(strip_ws("status"))
    known = F.struct(status.alias("known_status"), *[
        (nan_to_null(c) if types[c] == "double" else F.col(c)).alias(c) for c in inputs])
    both = keyed.groupBy(*KEY).agg(
        F.max_by(known, F.when((F.col("extract_ts") < at) & (F.col("received_at") < at), order)).alias("known"),
        F.max_by(F.struct(status.alias("status"), "extract_ts"), order).alias("outcome"))
    tested = both.where((F.col("known.known_status") == "active") & (F.col("outcome.extract_ts") >= at)
                        & F.col("outcome.status").isin("active", "resigned")).select("known.*", "outcome.status")
    counts = with_rule_score(tested).groupBy(risk_tier("risk_score").alias("risk_category")).agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(F.col("status") == "resigned").alias("leavers"))
    tiers = records.sparkSession.createDataFrame([("High",), ("Medium",), ("Low",)], "risk_category string")
    return tiers.join(counts, "risk_category", "left").fillna(0, ["employees", "leavers"]) \
        .withColumn("leave_rate_pct", pct("leavers", "employees"))


def risk_changes(records: DataFrame, before: str, now: str) -> DataFrame:
    """Employees whose state at `now` differs from that at `before`, and what changed.

    Both are timestamps with their offset. A state is the risk tier of active staff, Left after a
    resignation, and null if nothing or no usable status was known: only records both taken and
    received before the date count. Records are scored first, so that only a status and a score
    for each date meet in the aggregation by employee.
    """
    keyed, types = keyed_records(records), dict(records.dtypes)
    inputs = [c for c, _, _ in RISK_RULES if c in types]
    scored = with_rule_score(keyed.select(*KEY, *VERSION_ORDER, normalise_status("status").alias("status"), *[
        (nan_to_null(c) if types[c] == "double" else F.col(c)).alias(c) for c in inputs]))
    active = F.col("status") == "Active"
    state = F.struct(F.when(active, risk_tier("risk_score")).when(F.col("status") == "Resigned", "Left").alias("state"),
                     F.when(active, F.col("risk_score")).alias("score"))

    def known(at: str):
        at = F.lit(at).cast("timestamp")
        return F.max_by(state, F.when((F.col("extract_ts") < at) & (F.col("received_at") < at), F.struct(*VERSION_ORDER)))

    both = scored.groupBy(*KEY).agg(known(before).alias("old"), known(now).alias("new")).select(
        *KEY, F.col("old.state").alias("previous_state"), F.col("new.state").alias("current_state"),
        F.col("old.score").alias("previous_score"), F.col("new.score").alias("current_score"))
    previous, current = F.col("previous_state"), F.col("current_state")
    height = lambda tier: F.array_position(F.array(*map(F.lit, ("Low", "Medium", "High"))), tier)
    change = F.when(current == "Left", "left").when(current.isNull(), "unknown").when(previous.isNull(), "new") \
        .when(previous == "Left", "returned").when(height(current) > height(previous), "raised").otherwise("lowered")
    return both.where(~previous.eqNullSafe(current)).withColumn("change", change)
