"""Whether recent records still look like earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import nan_to_null, pct
from ..sources.folders import keep

FEATURES = ["age", "total_experience", "performance_rating", "avg_work_hours", "monthly_salary", "market_salary_ratio",
            "salary_change_pct", "bonus_last_year", "job_satisfaction_score", "manager_rating", "internal_job_applications",
            "days_since_last_promotion", "leaves_taken_last_year", "commute_distance_km", "team_size",
            "intent_to_stay_12months", "engagement_survey_score", "meeting_participation_score",
            "time_since_last_promotion_months", "training_completion_rate"]


def feature_drift(records: DataFrame, since: str, features: list[str] = FEATURES) -> DataFrame:
    """Null shares of each feature before and from `since` on, and the distance of both distributions.

    `since` is a timestamp with its offset. The distance is the greatest difference of the two
    cumulative shares (Kolmogorov-Smirnov), exact over all values. Distinct values are counted,
    dealt to tasks in order, and added up there; sums of whole tasks carry over to the next.
    """
    late = F.col("extract_ts") >= F.lit(since).cast("timestamp")
    once = records.select("record_id", late.alias("late"), *features).dropDuplicates(["record_id"])
    counts = once.select("late", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in features]))) \
        .groupBy("feature", "value").agg(F.count_if(~F.col("late")).alias("earlier"), F.count_if("late").alias("recent"))
    # Written, so that every later step sees the same parts.
    dealt = keep(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "values")

    sides, known = ("earlier", "recent"), F.col("value").isNotNull()
    totals = dealt.groupBy("feature").agg(*[F.coalesce(F.sum(F.when(known, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in sides],
                                          *[F.sum(s).alias(f"{s}_records") for s in sides])
    earlier_parts = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    values = dealt.where(known)
    # One row for each task and feature in it.
    carried = values.groupBy("feature", "part").agg(*[F.sum(s).alias(s) for s in sides]).select(
        "feature", "part", *[F.coalesce(F.sum(s).over(earlier_parts), F.lit(0)).alias(f"{s}_before") for s in sides])
    within = Window.partitionBy("feature", "part").orderBy("value")
    upto = values.select("feature", "part", *[F.sum(s).over(within).alias(s) for s in sides]) \
        .join(F.broadcast(carried), ["feature", "part"]).join(F.broadcast(totals), "feature")
    share = lambda s: F.try_divide(F.col(s) + F.col(f"{s}_before"), f"{s}_values")
    distances = upto.groupBy("feature").agg(F.max(F.abs(share("earlier") - share("recent"))).alias("distance"))

    names = records.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    nulls = [pct(F.col(f"{s}_records") - F.col(f"{s}_values"), f"{s}_records").alias(f"{s}_null_pct") for s in sides]
    counted = [f"{s}_values" for s in sides]
    return names.join(totals, "feature", "left").join(distances, "feature", "left").fillna(0, counted) \
        .select("feature", *counted, *nulls, "distance")
