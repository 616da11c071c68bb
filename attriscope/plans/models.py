"""Model preparation jobs: category codes, hold-out split, scaler parameters and
the evaluation of the rule-based score as a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import modelprep
from .context import workspace


def category_encoding(spark: SparkSession, root: str) -> DataFrame:
    return modelprep.category_codes(workspace(spark, root).employees)


def stratified_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return modelprep.stratified_split(workspace(spark, root).employees, workspace(spark, root).seed)


def scaler_parameters(spark: SparkSession, root: str) -> DataFrame:
    ws = workspace(spark, root)
    train = modelprep.stratified_split(ws.employees, ws.seed).where(F.col("split") == "train") \
        .select("company_id", "employee_id")
    return modelprep.scaler_parameters(ws.employees, train)


def rule_score_evaluation(spark: SparkSession, root: str) -> DataFrame:
    scored = workspace(spark, root).employees.select(
        F.when(F.col("status") == "Resigned", 1).otherwise(0).alias("label"), F.col("risk_score").alias("score"))
    return modelprep.classifier_metrics(scored)
