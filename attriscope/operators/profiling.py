"""Data profiling of employee records: missing values, outliers, frequencies,
rates, distributions and correlations.

Per-column statistics are computed in long form, (column_name, value), so one
grouped aggregate covers every column and its result has a fixed, small number
of rows (one per column or per column and group) that can be joined back with a
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import nan_to_null, pct, rnd, strip_ws
from ..functions.joins import join_dimension
from ..functions.percentiles import exact_percentiles


def _stack(pairs):
    """explode(array(struct(name, value), ...)) helper for long form."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias("name"), v.alias("value")) for n, v in pairs]))


def null_profile(records: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in records.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(f.name)
        aggs.append(F.count_if(missing).cast("long").alias(f"n_{f.name}"))
    wide = records.agg(*aggs)
    long = wide.select("_rows", _stack([(f.name, F.col(f"n_{f.name}")) for f in records.schema.fields]).alias("kv"))
    return long.select(F.col("kv.name").alias("column_name"), F.col("_rows").alias("row_count"),
                       F.col("kv.value").alias("null_count"),
                       pct("kv.value", "_rows").alias("null_pct"), (F.col("kv.value") > 0).alias("has_nulls"))


OUTLIER_COLUMNS = ["age", "total_experience", "performance_rating", "avg_work_hours", "monthly_salary",
                   "market_salary_ratio", "job_satisfaction_score", "manager_rating", "days_since_last_promotion",
                   "commute_distance_km", "intent_to_stay_12months", "engagement_survey_score",
                   "meeting_participation_score", "training_completion_rate"]


def long_measures(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """(keep..., column_name, value) for non-null, non-NaN values of `cols`."""
    long = df.select(*keep, _stack([(c, nan_to_null(F.col(c).cast("double"))) for c in cols if c in df.columns])
                     .alias("kv"))
    return long.select(*keep, F.col("kv.name").alias("column_name"), F.col("kv.value").alias("value")) \
        .where(F.col("value").isNotNull())


def iqr_outlier_counts(current: DataFrame, cols: list[str] = OUTLIER_COLUMNS) -> DataFrame:
    long = long_measures(current, cols)
    quart = exact_percentiles(long, ["column_name"], "value", [0.25, 0.75])
    quart = quart.select("column_name", F.col("percentiles")[0].alias("q1"), F.col("percentiles")[1].alias("q3"))
    quart = quart.withColumns({"lower_bound": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                               "upper_bound": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # One row per profiled column: a fixed, tiny broadcast.
    joined = long.join(F.broadcast(quart), "column_name")
    v = F.col("value")
    return joined.groupBy("column_name", "q1", "q3", "lower_bound", "upper_bound").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if((v < F.col("lower_bound")) | (v > F.col("upper_bound"))).cast("long").alias("outliers")) \
        .select("column_name", "values", "q1", "q3", "lower_bound", "upper_bound", "outliers")


def category_frequency(employees: DataFrame, cols=("status", "notice_period_type", "department")) -> DataFrame:
    long = employees.select(_stack([(c, F.col(c).cast("string")) for c in cols]).alias("kv")) \
        .select(F.col("kv.name").alias("column_name"), F.col("kv.value").alias("value"))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column_name"))
    order = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return counts.select("column_name", "value", "count", (F.col("count") / total * F.lit(100.0)).alias("share_pct"),
                         F.row_number().over(order).cast("int").alias("rank"))


def _rate(resigned, active):
    return F.when(F.col(resigned) == 0, F.lit(0.0)).otherwise(
        F.col(resigned) / (F.col(active) + F.col(resigned)) * F.lit(100.0))


def attrition_rate_by_department(employees: DataFrame) -> DataFrame:
    s = F.col("status")
    agg = employees.rollup("company_id", "department").agg(
        F.count_if(s == "Active").cast("long").alias("active"),
        F.count_if(s == "Resigned").cast("long").alias("resigned"),
        F.grouping_id().alias("_level"))
    level = F.when(F.col("_level") == 0, "department").when(F.col("_level") == 1, "company").otherwise("all")
    return agg.select(level.alias("level"), "company_id", "department", "active", "resigned",
                      _rate("resigned", "active").alias("attrition_rate"))


BOX_BY_STATUS = ["age", "job_satisfaction_score", "intent_to_stay_12months", "market_salary_ratio"]


def box_stats(long: DataFrame, group: str) -> DataFrame:
    """Box-plot statistics of (column_name, `group`, value) rows; a null group is a group of its own.

    Whiskers end at the outermost values within 1.5 times the distance of the quartiles.
    """
    # Percentiles need keys without nulls.
    keyed = long.select(F.col("column_name").alias("measure"), F.struct(F.col(group).isNull().alias("none"),
                        F.coalesce(group, F.lit("")).alias("name")).alias("_group"), "value")
    keys = ["measure", "_group"]
    q = exact_percentiles(keyed, keys, "value", [0.25, 0.5, 0.75]).select(
        *keys, *[F.col("percentiles")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])])
    reach, v = 1.5 * (F.col("q3") - F.col("q1")), F.col("value")
    inner, outer = v >= F.col("q1") - reach, v <= F.col("q3") + reach
    out = join_dimension(keyed, q, keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(inner, v)).alias("lower_whisker"),
        F.max(F.when(outer, v)).alias("upper_whisker"), F.count_if(~inner | ~outer).cast("long").alias("outliers"))
    return out.select("measure", F.when(~F.col("_group.none"), F.col("_group.name")).alias(group), "n", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def box_stats_by_group(employees: DataFrame) -> DataFrame:
    """Spread of four measures by status, and of leavers' notice by department."""
    by_status = long_measures(employees.withColumn("group_value", F.col("status")), BOX_BY_STATUS, ["group_value"])
    notice = long_measures(employees.where(F.col("status") == "Resigned")
                           .withColumn("group_value", F.col("department")), ["lead_time"], ["group_value"])
    return box_stats(by_status.unionByName(notice), "group_value")


BOX_BY_TIER = ["job_satisfaction_score", "market_salary_ratio", "predicted_notice_days"]


def risk_tier_box_stats(active: DataFrame) -> DataFrame:
    """Spread of satisfaction, salary ratio and predicted notice within each risk tier."""
    return box_stats(long_measures(active, BOX_BY_TIER, ["risk_category"]), "risk_category")


def notice_days_histogram(employees: DataFrame, bins: int = 20) -> DataFrame:
    vals = employees.where((F.col("status") == "Resigned") & F.col("lead_time").isNotNull()) \
        .select(F.col("lead_time").cast("double").alias("v"))
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")) \
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # The range is one row: broadcasting it is always safe.
    tagged = vals.join(F.broadcast(rng), how="inner", on=F.lit(True))
    lo, w, v = F.col("lo"), F.col("w"), F.col("v")
    guess = F.floor((v - lo) / w).cast("int") + 1
    exact = (F.when(w == 0, F.lit(1))
             .when(v < lo + (guess - 1) * w, guess - 1)
             .when(v >= lo + guess * w, guess + 1).otherwise(guess))
    counts = tagged.select(F.least(F.greatest(exact, F.lit(1)), F.lit(bins)).alias("bin")) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = rng.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), (lo + (F.col("bin") - 1) * w).alias("bin_start"),
        (lo + F.col("bin") * w).alias("bin_end"), F.coalesce("count", F.lit(0)).cast("long").alias("count"))


CORRELATION_MEASURES = ["age", "total_experience", "performance_rating", "avg_work_hours", "monthly_salary",
                        "market_salary_ratio", "job_satisfaction_score", "manager_rating", "tenure_years"]


def _pair_rows(pairs):
    """explode(array(struct(a, b, x, y))): one row per input row and measure pair."""
    return F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), x.alias("x"), y.alias("y")) for a, b, x, y in pairs]))


def _pair_correlations(rows: DataFrame, keys: list[str]) -> DataFrame:
    """n, and Pearson correlation over rows where both x and y are present.

    Null when fewer than 2 such rows or when either side is constant over them.
    """
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    xb, yb = F.when(both, F.col("x")), F.when(both, F.col("y"))
    agg = rows.groupBy(*keys).agg(F.count_if(both).cast("long").alias("n"), F.covar_samp(xb, yb).alias("_cov"),
                                  F.stddev_samp(xb).alias("_sx"), F.stddev_samp(yb).alias("_sy"))
    defined = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.withColumn("correlation", F.when(defined, F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))))


def feature_correlations(employees: DataFrame, measures: list[str] = CORRELATION_MEASURES) -> DataFrame:
    vals = employees.select(*[nan_to_null(F.col(m).cast("double")).alias(m) for m in measures])
    pairs = [(measures[i], measures[j], F.col(measures[i]), F.col(measures[j]))
             for i in range(len(measures)) for j in range(i, len(measures))]
    corr = _pair_correlations(vals.select(_pair_rows(pairs).alias("p")).select("p.*"), ["a", "b"])
    # A measure correlates perfectly with itself wherever the correlation is defined.
    corr = corr.withColumn("correlation", F.when((F.col("a") == F.col("b")) & F.col("correlation").isNotNull(),
                                                 F.lit(1.0)).otherwise(F.col("correlation")))
    upper = corr.select(F.col("a").alias("measure_a"), F.col("b").alias("measure_b"), "n", "correlation")
    lower = corr.where(F.col("a") != F.col("b")).select(
        F.col("b").alias("measure_a"), F.col("a").alias("measure_b"), "n", "correlation")
    return upper.unionByName(lower)


MIN_NOTICE_ROWS = 10


def notice_correlations(employees: DataFrame, measures: list[str] = CORRELATION_MEASURES) -> DataFrame:
    leavers = employees.where((F.col("status") == "Resigned") & (F.col("lead_time") > 0))
    vals = leavers.select(F.col("lead_time").cast("double").alias("_y"),
                          *[nan_to_null(F.col(m).cast("double")).alias(m) for m in measures])
    pairs = [(m, "lead_time", F.col(m), F.col("_y")) for m in measures]
    corr = _pair_correlations(vals.select(_pair_rows(pairs).alias("p")).select("p.*"), ["a"])
    rows = leavers.agg(F.count(F.lit(1)).alias("_rows"))
    # The leaver count is one row, so the guard is a broadcast of a single value.
    guarded = corr.join(F.broadcast(rows), how="inner", on=F.lit(True)).where(F.col("_rows") > MIN_NOTICE_ROWS)
    return guarded.select(F.col("a").alias("measure"), "n", "correlation")


COHORT_FEATURES = ["job_satisfaction_score", "manager_rating", "market_salary_ratio", "intent_to_stay_12months",
                   "engagement_survey_score", "performance_rating", "avg_work_hours", "days_since_last_promotion",
                   "tenure_years"]


def cohort_feature_means(employees: DataFrame, features: list[str] = COHORT_FEATURES) -> DataFrame:
    s = F.col("status")
    aggs = []
    for k, f in enumerate(features):
        v = nan_to_null(F.col(f).cast("double"))
        aggs += [F.avg(F.when(s == "Active", v)).alias(f"a{k}"), F.avg(F.when(s == "Resigned", v)).alias(f"r{k}")]
    wide = employees.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"a{k}").alias("active_mean"),
                 F.col(f"r{k}").alias("resigned_mean")) for k, f in enumerate(features)])).alias("r"))
    return long.select("r.*").withColumn("difference", F.col("resigned_mean") - F.col("active_mean"))


def notice_statistics(employees: DataFrame) -> DataFrame:
    vals = employees.where((F.col("status") == "Resigned") & F.col("lead_time").isNotNull())
    agg = vals.rollup("notice_period_type").agg(
        F.count(F.lit(1)).alias("count"), F.avg("lead_time").alias("_mean"),
        F.median("lead_time").alias("_median"), F.stddev_samp("lead_time").alias("_sd"),
        F.min("lead_time").cast("int").alias("min"), F.max("lead_time").cast("int").alias("max"),
        F.grouping_id().alias("_all"))
    return agg.select(F.when(F.col("_all") == 1, F.lit("ALL")).otherwise(F.col("notice_period_type")).alias("notice_type"),
                      "count", rnd("_mean", 1).alias("mean"), rnd("_median", 1).alias("median"),
                      rnd("_sd", 1).alias("stddev"), "min", "max")


SALARY_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
# Sketch accuracy: rank error at most n / accuracy, well inside 1% of n.
QUANTILE_ACCURACY = 10000


def approx_salary_quantiles(current_with_dept: DataFrame) -> DataFrame:
    rows = current_with_dept.where(F.col("monthly_salary").isNotNull() & (F.col("monthly_salary") > 0))
    agg = rows.groupBy("company_id", "department").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("monthly_salary", SALARY_QUANTILES, QUANTILE_ACCURACY).alias("_q"))
    names = ["p05", "p25", "p50", "p75", "p95"]
    return agg.select("company_id", "department", "n",
                      *[F.col("_q")[k].cast("int").alias(n) for k, n in enumerate(names)])


# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01


def approx_distinct_employees(records: DataFrame) -> DataFrame:
    # Days since the epoch from microseconds: the month is taken in UTC whatever
    # the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("extract_ts") / F.lit(86_400_000_000)).cast("int"))
    month = F.trunc(utc_day, "month")
    return records.groupBy("company_id", month.alias("extract_month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(strip_ws("employee_id"), DISTINCT_RSD).alias("distinct_employees"))


def attrition_by_industry(employees: DataFrame, companies: DataFrame) -> DataFrame:
    # Reduce employees to one row per company before meeting the company list.
    s = F.col("status")
    per_company = employees.groupBy("company_id").agg(
        F.count_if(s == "Active").cast("long").alias("active"),
        F.count_if(s == "Resigned").cast("long").alias("resigned"))
    joined = per_company.join(companies.select("company_id", "industry", "country_code"), "company_id")
    agg = joined.groupBy("industry", "country_code").agg(
        F.count_distinct("company_id").alias("companies"), F.sum("active").cast("long").alias("active"),
        F.sum("resigned").cast("long").alias("resigned"))
    return agg.withColumn("attrition_rate", _rate("resigned", "active"))
