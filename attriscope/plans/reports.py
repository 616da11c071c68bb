"""Report jobs: versioned attrition runs, the newest-run reader, the nested
summary document, CSV export and validation of the employee extract."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attrition_reports as reports
from ..operators.analysis import planning_record
from ..operators.documents import summary_document
from ..sources import reports as runs
from ..sources.csv_files import FORMAT
from ..sources.folders import exists, new_folder, result_folder
from . import finance, planning
from .attrition import departure_estimate, employee_cleaning
from .context import workspace


def _attrition_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    est = workspace(spark, root).predictions
    return {
        "high_risk": reports.risk_ranked_list(est),
        "predictions": departure_estimate(spark, root),
        "summary": reports.risk_overview(est),
    }


def attrition_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Write one attrition run and list what the manifest records, with row counts."""
    out, tables = result_folder(spark, root, "runs"), _attrition_tables(spark, root)
    run_id = runs.write_run(spark, tables, out, "attrition")
    counts = [spark.read.schema(df.schema).parquet(f"{out}/attrition/{t}/run_id={run_id}")
              .agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t, df in sorted(tables.items())]
    return functools.reduce(DataFrame.unionByName, counts).withColumn("run_id", F.lit(run_id))


def latest_run_reader(spark: SparkSession, root: str, table: str = "high_risk") -> DataFrame:
    """Read `table` from the newest complete attrition run; the first call writes one if there is none."""
    out = result_folder(spark, root, "runs")
    if not exists(spark, f"{out}/attrition/_manifest"):
        runs.write_run(spark, _attrition_tables(spark, root), out, "attrition")
    return runs.read_latest(spark, out, "attrition", table)


def attrition_summary_document(spark: SparkSession, root: str) -> DataFrame:
    return summary_document(workspace(spark, root).predictions, runs.new_run_id())


def csv_result_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the cleaned employee table as CSV and read it back."""
    out = new_folder(spark, "export") + "/employees_clean"
    runs.export_csv(employee_cleaning(spark, root), out)
    return spark.read.options(**FORMAT).csv(out)


def employee_extract_validation(spark: SparkSession, root: str) -> DataFrame:
    validated = runs.validate_extract(runs.read_extract(spark, root))
    out = new_folder(spark, "validated")
    runs.write_validated(validated, f"{out}/accepted", f"{out}/quarantine")
    return validated.select("record_id", "company_id", "employee_id", "accepted", "reject_reason")


def full_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Run all modules on the same predictions and write their reports as one run; return one record per company.

    The run counts only once every report of every module is written.
    """
    modules = {"attrition": _attrition_tables(spark, root), "hiring": planning.hiring_tables(spark, root),
               "schedule": planning.schedule_tables(spark, root), "backfill": planning.backfill_tables(spark, root),
               "growth": finance.growth_tables(spark, root)}
    record = planning_record(
        workspace(spark, root).companies, workspace(spark, root).predictions, modules["hiring"]["plan"],
        modules["schedule"]["timeline"], modules["backfill"]["plan"], modules["growth"]["plan"],
        finance.budget_feasibility(spark, root))
    tables = {f"{module}_{name}": df for module, parts in modules.items() for name, df in parts.items()}
    return runs.stored_run(spark, root, "full_analysis", tables | {"planning_record": record}, "planning_record")
