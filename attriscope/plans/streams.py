"""Streaming jobs over the employee extract folder.

Each run streams the records of `root` into a fresh store under the session's
checkpoint folder and returns the maintained table once all available records
have been merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.current import CURRENT_SUMMARY_COLUMNS
from ..sources.folders import is_folder, new_folder
from ..sources.tables import table_path
from ..streaming.current_stream import run_current_stream


def _stream(spark: SparkSession, root: str, name: str):
    work = new_folder(spark, name)
    path = table_path(spark, root, "employee_records")
    # A file source watches a folder: the table's own, or for a single file the one around it.
    source, glob = (path, None) if is_folder(spark, path) else path.rsplit("/", 1)
    store, _ = run_current_stream(spark, source, f"{work}/store", f"{work}/checkpoint", glob)
    return store


def streaming_current_employees(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "current-stream").current().select(*CURRENT_SUMMARY_COLUMNS)


def streaming_resignation_counts(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "resignation-stream").resignations()


def streaming_risk_rescoring(spark: SparkSession, root: str) -> DataFrame:
    return _stream(spark, root, "rescoring-stream").scores()
