"""Rule-based risk: notice policy, weighted risk score, departure estimate,
risk explanations, indicator bands and retention actions.

Every function adds columns with native expressions only; none triggers a job,
so they apply equally to batch frames and to streaming micro-batches.
Inputs are the employee's current record values with NaN read as null; a null
input fires no rule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import draw, rnd

# --- notice policy -------------------------------------------------------------

# Designation words that mark executive and senior titles (case-sensitive).
EXECUTIVE_WORDS = ["Manager", "Director", "VP", "CFO"]
SENIOR_WORDS = ["Senior", "Lead"]
PROFESSIONAL_DEPARTMENTS = ["Engineering", "Finance"]
# Standard notice days per notice type.
NOTICE_DAYS = {"Executive": 90, "Senior": 60, "Professional": 30, "Standard": 14}


def _contains_any(c, words):
    cond = None
    for w in words:
        part = F.col(c).contains(w)
        cond = part if cond is None else (cond | part)
    return F.coalesce(cond, F.lit(False))


def with_notice_policy(df: DataFrame) -> DataFrame:
    """notice_type and notice_days from job title first, then department."""
    notice_type = (F.when(_contains_any("designation", EXECUTIVE_WORDS), "Executive")
                   .when(_contains_any("designation", SENIOR_WORDS), "Senior")
                   .when(F.col("department").isin(PROFESSIONAL_DEPARTMENTS), "Professional")
                   .otherwise("Standard"))
    days = F.create_map(*[x for k, v in NOTICE_DAYS.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn("notice_type", notice_type) \
        .withColumn("notice_days", days[F.col("notice_type")].cast("int"))


# --- weighted rule score -------------------------------------------------------

# (column, comparison, [(threshold, weight), ...]); for a pair the first threshold
# that holds wins. Weights of the rule-based leaving-risk score.
RISK_RULES = [
    ("job_satisfaction_score", "<", [(4, 0.25), (6, 0.15)]),
    ("market_salary_ratio", "<", [(0.85, 0.20), (0.95, 0.10)]),
    ("manager_rating", "<", [(5, 0.18), (7, 0.08)]),
    ("intent_to_stay_12months", "<", [(4, 0.35), (6, 0.20)]),
    ("engagement_survey_score", "<", [(4, 0.30), (6, 0.15)]),
    ("meeting_participation_score", "<", [(5, 0.20), (7, 0.10)]),
    ("days_since_last_promotion", ">", [(900, 0.12)]),
    ("time_since_last_promotion_months", ">", [(36, 0.15)]),
    ("internal_job_applications", ">", [(1, 0.15)]),
    ("performance_rating", "<", [(2.5, 0.10)]),
    ("avg_work_hours", ">", [(55, 0.08)]),
    ("commute_distance_km", ">", [(25, 0.05)]),
    ("training_completion_rate", "<", [(0.5, 0.12)]),
]
RISK_SCORE_CAP = 0.9


def _test(c, op, threshold):
    return F.col(c) < F.lit(threshold) if op == "<" else F.col(c) > F.lit(threshold)


def rule_weight_exprs(df: DataFrame):
    """One expression per rule line: the weight that fires, or null."""
    exprs = []
    for c, op, steps in RISK_RULES:
        if c not in df.columns:
            exprs.append(F.lit(None).cast("double"))
            continue
        e = None
        for threshold, weight in steps:
            cond = _test(c, op, threshold)
            e = F.when(cond, F.lit(weight)) if e is None else e.when(cond, F.lit(weight))
        exprs.append(e)
    return exprs


def with_rule_score(df: DataFrame) -> DataFrame:
    """risk_score = min(sum of fired weights, 0.9) rounded to 3 places; rules_fired."""
    weights = rule_weight_exprs(df)
    total = None
    fired = None
    for w in weights:
        total = F.coalesce(w, F.lit(0.0)) if total is None else total + F.coalesce(w, F.lit(0.0))
        one = F.when(w.isNotNull(), 1).otherwise(0)
        fired = one if fired is None else fired + one
    return df.withColumn("risk_score", rnd(F.least(total, F.lit(RISK_SCORE_CAP)), 3)) \
        .withColumn("rules_fired", fired.cast("int"))


# --- risk tier and departure estimate --------------------------------------------

HIGH_CUT, MEDIUM_CUT = 0.7, 0.4
# Days from the planning date to resignation are drawn from [lo, hi) per tier.
RESIGN_RANGES = {"High": (30, 90), "Medium": (90, 180), "Low": (180, 365)}


def risk_tier(p) -> F.Column:
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p >= HIGH_CUT, "High").when(p >= MEDIUM_CUT, "Medium").otherwise("Low")


def with_departure_estimate(df: DataFrame, as_of: _dt.date, seed: int = 42,
                            probability: str = "risk_score", notice: str = "notice_days",
                            tier_source: str | None = None) -> DataFrame:
    """Estimated resignation and departure dates with repeatable draws.

    attrition_probability is `probability`; risk_category its tier. The draw
    range follows the tier of `tier_source` (default: the same probability).
    """
    keys = ("company_id", "employee_id")
    tier_of_draw = risk_tier(tier_source or probability)
    days = (F.when(tier_of_draw == "High", draw(seed, "resign", *RESIGN_RANGES["High"], *keys))
            .when(tier_of_draw == "Medium", draw(seed, "resign", *RESIGN_RANGES["Medium"], *keys))
            .otherwise(draw(seed, "resign", *RESIGN_RANGES["Low"], *keys)))
    out = df.withColumns({
        "attrition_probability": F.col(probability).cast("double"),
        "risk_category": risk_tier(probability),
        "predicted_notice_days": F.col(notice).cast("int"),
        "est_resignation_date": F.date_add(F.lit(as_of), days),
    })
    out = out.withColumn("departure_date", F.date_add("est_resignation_date", F.col("predicted_notice_days")))
    return out.withColumn("lead_time_days", F.datediff("departure_date", F.lit(as_of)))


# --- risk explanations -----------------------------------------------------------

# Factor lines in priority order: (column, comparison, scale divisor, default when the
# column is absent, [(threshold, text), ...]) with the severe text first.
RISK_FACTORS = [
    ("intent_to_stay_12months", "<", 1, 7, [(4, "Low retention intent")]),
    ("job_satisfaction_score", "<", 1, 7, [(5, "Low job satisfaction"), (6.5, "Moderate job satisfaction")]),
    ("market_salary_ratio", "<", 1, 1.0, [(0.8, "Below market salary"), (0.9, "Slightly underpaid")]),
    ("manager_rating", "<", 1, 7, [(5, "Poor manager relationship"), (6.5, "Manager relationship issues")]),
    ("days_since_last_promotion", ">", 30, 365, [(36, "Career stagnation"), (24, "Limited career growth")]),
    ("engagement_survey_score", "<", 1, 7, [(5, "Low engagement"), (6.5, "Moderate engagement")]),
    ("internal_job_applications", ">", 1, 0, [(3, "High internal job search"),
                                             (1, "Internal job search activity")]),
]


def with_risk_explanations(df: DataFrame) -> DataFrame:
    """risk_factors: the first two factors that fire; factor_count: all that fire."""
    lines = []
    for c, op, scale, default, steps in RISK_FACTORS:
        v = F.col(c) if c in df.columns else F.lit(default)
        if scale != 1:
            v = v / F.lit(float(scale))
        e = None
        for threshold, text in steps:
            cond = v < F.lit(threshold) if op == "<" else v > F.lit(threshold)
            e = F.when(cond, F.lit(text)) if e is None else e.when(cond, F.lit(text))
        lines.append(e)
    fired = F.array_compact(F.array(*lines))
    return df.withColumn("_fired", fired).withColumns({
        "risk_factors": F.when(F.size("_fired") >= 2,
                               F.concat_ws(", ", F.col("_fired")[0], F.col("_fired")[1]))
        .when(F.size("_fired") == 1, F.concat(F.col("_fired")[0], F.lit(", Multiple factors")))
        .otherwise(F.lit("Multiple combined factors")),
        "factor_count": F.size("_fired").cast("int"),
    }).drop("_fired")


# --- indicator bands ---------------------------------------------------------------

# (output column, input column, red below, amber below).
INDICATOR_CUTS = [
    ("satisfaction_band", "job_satisfaction_score", 5, 7),
    ("manager_band", "manager_rating", 5, 7),
    ("salary_band", "market_salary_ratio", 0.8, 0.9),
    ("intent_band", "intent_to_stay_12months", 4, 7),
    ("engagement_band", "engagement_survey_score", 4, 7),
]


def with_indicator_bands(df: DataFrame) -> DataFrame:
    """Red, amber or green per key indicator; a null value has no band."""
    bands = {}
    for out, c, red, amber in INDICATOR_CUTS:
        v = F.col(c)
        bands[out] = (F.when(v.isNull(), F.lit(None).cast("string"))
                      .when(v < red, "red").when(v < amber, "amber").otherwise("green"))
    df = df.withColumns(bands)
    red_count = None
    for out, *_ in INDICATOR_CUTS:
        one = F.when(F.col(out) == "red", 1).otherwise(0)
        red_count = one if red_count is None else red_count + one
    return df.withColumn("red_count", red_count.cast("int"))


# --- retention actions ---------------------------------------------------------------

# Action lines in output order: (column, comparison, [(threshold, code, severity, message)]).
RETENTION_RULES = [
    ("job_satisfaction_score", "<", [
        (5, "retention_meeting", "critical", "Hold a retention meeting with the employee now"),
        (7, "one_on_one", "info", "Schedule a one-on-one conversation within a week")]),
    ("market_salary_ratio", "<", [
        (0.8, "pay_escalation", "critical", "Escalate a pay adjustment: salary well below market"),
        (0.9, "pay_review", "info", "Review pay against the market at the next cycle")]),
    ("manager_rating", "<", [
        (5, "manager_change", "critical", "Consider a team transfer or manager coaching"),
        (7, "relationship_review", "info", "Review the working relationship with the manager")]),
    ("intent_to_stay_12months", "<", [
        (4, "emergency_action", "critical", "Low intent to stay: act on retention immediately")]),
    ("engagement_survey_score", "<", [
        (4, "engagement_initiative", "info", "Involve the employee in engagement initiatives")]),
    ("lead_time_days", "<=", [
        (60, "immediate_meeting", "critical", "Departure expected within 60 days: meet now"),
        (120, "retention_plan", "warning", "Agree a retention plan within two weeks")]),
    ("predicted_notice_days", "<", [
        (30, "expedite_backfill", "info", "Short notice: start the backfill early")]),
]
MONITOR_ACTION = ("monitor", "info", "No rule fired: keep monitoring")
LONG_NOTICE_ACTION = (60, "thorough_handover", "info", "Long notice: plan a thorough handover")


def _action(code, severity, message):
    return F.struct(F.lit(code).alias("action_code"), F.lit(severity).alias("severity"),
                    F.lit(message).alias("message"))


def with_retention_actions(df: DataFrame) -> DataFrame:
    """retention_actions: array of (action_code, severity, message) in output order."""
    lines = []
    for c, op, steps in RETENTION_RULES:
        v = F.col(c)
        e = None
        for threshold, code, severity, message in steps:
            cond = v < threshold if op == "<" else (v <= threshold if op == "<=" else v > threshold)
            e = F.when(cond, _action(code, severity, message)) if e is None \
                else e.when(cond, _action(code, severity, message))
        if c == "predicted_notice_days":
            threshold, code, severity, message = LONG_NOTICE_ACTION
            e = e.when(v > threshold, _action(code, severity, message))
        lines.append(e)
    fired = F.array_compact(F.array(*lines))
    return df.withColumn("retention_actions",
                         F.when(F.size(fired) > 0, fired).otherwise(F.array(_action(*MONITOR_ACTION))))
