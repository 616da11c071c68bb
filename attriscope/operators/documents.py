"""The nested attrition summary: records per company and run holding the risk
overview, the employees at high risk, department risk counts and the monthly
departure timeline. Departments and months are few per company. The high-risk
list may be long, so it is spread over several records, numbered by part; the
first part also holds everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import join_dimension
from ..functions.ranking import global_row_number
from . import attrition_reports as reports

PART_SIZE = 1000


def summary_document(est: DataFrame, run_id: str, part_size: int = PART_SIZE) -> DataFrame:
    """One record per company and part; every employee at high risk is in exactly one part."""
    overview = reports.risk_overview(est)
    overview = overview.select("company_id", F.lit(0).cast("long").alias("part"),
                               F.struct(*[c for c in overview.columns if c != "company_id"]).alias("overview"))
    # Numbered over all companies, so that a company's list may lie in many tasks.
    high = global_row_number(
        est.where(F.col("risk_category") == "High").select(
            "company_id", "employee_id", "name", "department", "attrition_probability", "departure_date",
            "predicted_notice_days"),
        [F.col("company_id").asc(), F.col("attrition_probability").desc(), F.col("employee_id").asc()], "_row")
    starts = high.groupBy(F.col("company_id").alias("_company")).agg(F.min("_row").alias("_first"))
    high = join_dimension(high, starts, F.col("company_id").eqNullSafe(F.col("_company"))) \
        .withColumn("_rank", F.col("_row") - F.col("_first"))
    listed = high.groupBy("company_id", F.expr(f"_rank div {part_size}").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct(
            "_rank", "employee_id", "name", "department", "attrition_probability", "departure_date",
            "predicted_notice_days"))).alias("_listed"))
    listed = listed.select("company_id", "part", F.transform("_listed", lambda x: x.dropFields("_rank")).alias("high_risk"))
    departments = reports.department_risk_counts(est).groupBy("company_id").agg(
        F.sort_array(F.collect_list(F.struct("department", "high", "medium", "low", "total"))).alias("department_risk"))
    months = reports.monthly_departures(est).groupBy("company_id").agg(
        F.sort_array(F.collect_list(F.struct("departure_month", "departures"))).alias("departure_timeline"))
    first = overview.join(departments, "company_id", "left").join(months, "company_id", "left")
    doc = first.join(listed, ["company_id", "part"], "full") \
        .withColumn("high_risk", F.coalesce("high_risk", F.array().cast(listed.schema["high_risk"].dataType)))
    parts = ["overview", "high_risk", "department_risk", "departure_timeline"]
    return doc.select(F.lit(run_id).alias("run_id"), "company_id", "part", *parts,
                      F.to_json(F.struct(*parts)).alias("document"))
