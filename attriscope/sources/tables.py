"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv_files import as_type, read_csv
from .folders import exists
from .schemas import EMPLOYEE_REQUIRED, SCHEMAS


def table_path(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table under `root` (a folder or a single file)."""
    found = [path for path in (f"{root}/{name}.{fmt}", f"{root}/{name}") if exists(spark, path)]
    if not found:
        raise ValueError(f"no {fmt} table {name} in {root}")
    return found[0]


# Columns without which a table can't be used; all others may be absent and are null then.
REQUIRED = {
    "employee_records": EMPLOYEE_REQUIRED,
    "business_monthly": ["company_id", "month", "seq"],
    "financial_monthly": ["company_id", "month", "seq"],
    "companies": ["company_id"],
    "department_policy": ["department"],
}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table and conform it to its declared schema.

    Columns are taken by name in any order. Text that isn't a value of a column's
    type becomes null. Fails if a required column is missing. CSV tables may consist
    of many files, each with an order of its own.
    """
    path = table_path(spark, root, name, fmt)
    if fmt == "csv":
        return read_csv(spark, path, SCHEMAS[name], REQUIRED[name])
    raw = spark.read.parquet(path)
    missing = [c for c in REQUIRED[name] if c not in raw.columns]
    if missing:
        raise ValueError(f"{name} lacks required columns: {missing}")
    types = dict(raw.dtypes)
    return raw.select(*[
        (F.lit(None).cast(f.dataType) if f.name not in types else
         as_type(F.col(f.name), f.dataType) if types[f.name] == "string" and f.dataType.typeName() != "string"
         else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in SCHEMAS[name].fields])
