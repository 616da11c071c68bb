"""Reporting lines: what stands below each manager, over any number of steps."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import strip_ws
from ..sources.folders import keep
from .current import KEY

SUMS = ["people", "high_risk", "medium_risk", "probability"]


def _with_boss(figures: DataFrame, links: DataFrame) -> DataFrame:
    """Figures of `boss` become rows of that person, with their own boss; unknown bosses drop out."""
    return figures.withColumnRenamed("boss", "employee_id").join(links, KEY)


def _grouped(rows: DataFrame, *more) -> DataFrame:
    return rows.where("boss is not null").groupBy("company_id", "boss").agg(*[F.sum(c).alias(c) for c in SUMS], *more)


def reporting_line_risk(people: DataFrame) -> DataFrame:
    """How many people work under each active manager, and how many of them are likely to leave.

    `people` has company_id, employee_id, manager_id, status, risk_category and
    attrition_probability. Lines run through resigned people, but only active ones count, and
    nobody counts as their own report, even where managers form a circle.

    Figures move up one step a round, added up by manager before they meet the next one, so
    neither pairs of people nor a manager's reports are ever gathered. There are as many rounds
    as the longest line has steps.
    """
    active = F.col("status") == "Active"
    count = lambda condition: F.when(active & condition, 1).otherwise(0)
    manager = strip_ws("manager_id")
    boss = F.when(manager != F.col("employee_id"), manager)
    own = keep(people.select(*KEY, boss.alias("boss"), count(F.lit(True)).alias("people"),
                             count(F.col("risk_category") == "High").alias("high_risk"),
                             count(F.col("risk_category") == "Medium").alias("medium_risk"),
                             F.when(active, F.col("attrition_probability")).otherwise(0.0).alias("probability")), "people")
    links = own.select(*KEY, "boss")
    steps, rows, before, level = [], own, None, None
    while True:
        level = keep(_with_boss(_grouped(rows), links), "reports")
        size = level.count()
        # Managers this many steps up get fewer each round until only circles are left.
        if size == 0 or size == before:
            break
        steps.append(level.withColumn("levels", F.lit(len(steps) + 1)))
        rows, before = level, size
    below = _added(steps) if steps else _added([level.withColumn("levels", F.lit(1))])
    if size:
        circle = level.select(*KEY, "boss")
        below = below.join(circle, KEY, "left_anti").unionByName(_around(circle, own, below))
    direct = (steps[0] if steps else level).select(*KEY, F.col("people").alias("direct_reports"))
    return below.join(own.where("people = 1").select(*KEY), KEY, "left_semi").join(direct, KEY).where("people > 0").select(
        *KEY, "direct_reports", F.col("people").alias("all_reports"), "high_risk", "medium_risk",
        (F.col("probability") / F.col("people")).alias("mean_probability"), "levels")


def _added(parts: list[DataFrame]) -> DataFrame:
    """Figures of several steps added up for each person; levels is the furthest step with anybody active."""
    rows = functools.reduce(DataFrame.unionByName, [p.select(*KEY, *SUMS, "levels") for p in parts])
    return rows.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in SUMS], F.max(F.when(F.col("people") > 0, F.col("levels"))).alias("levels"))


def _around(circle: DataFrame, own: DataFrame, below: DataFrame) -> DataFrame:
    """Figures below each member of a circle of managers.

    What hangs below each member outside the circle is added up first and then handed around
    until it is back where it came from.
    """
    outside = own.join(circle, KEY, "left_anti").withColumn("levels", F.when(F.col("people") > 0, 1))
    deeper = below.join(outside.select(*KEY, "boss"), KEY).withColumn("levels", F.col("levels") + 1)
    hanging = _grouped(outside.unionByName(deeper.select(outside.columns)), F.max("levels").alias("levels")) \
        .withColumnRenamed("boss", "employee_id")
    members = circle.join(hanging, KEY, "left").fillna(0, SUMS)
    itself = own.join(circle, KEY, "left_semi").withColumn("levels", F.when(F.col("people") > 0, 0)).select(*KEY, *SUMS, "levels")
    whole = _added([members, itself])
    moving = keep(whole.join(circle, KEY).withColumn("origin", F.col("employee_id")), "circle")
    parts, links = [members], circle
    while True:
        moving = keep(moving.drop("employee_id").withColumnRenamed("boss", "employee_id").join(links, KEY)
                      .where("employee_id != origin").withColumn("levels", F.col("levels") + 1), "circle")
        if moving.isEmpty():
            return _added(parts)
        parts.append(moving)
