import datetime as dt

from attriscope.sources.schemas import EMPLOYEE_RECORDS

BASE_TS = dt.datetime(2025, 3, 1, 12, 0, 0)


def record(record_id, company_id, employee_id, days=0, received_days=None, **values):
    """An employee record with every schema column; unspecified values are null."""
    row = {f.name: None for f in EMPLOYEE_RECORDS.fields}
    row.update(record_id=record_id, company_id=company_id, employee_id=employee_id,
               extract_ts=BASE_TS + dt.timedelta(days=days),
               received_at=BASE_TS + dt.timedelta(days=days if received_days is None else received_days))
    row.update(values)
    return row


def records_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in EMPLOYEE_RECORDS.fields) for r in rows],
                                 EMPLOYEE_RECORDS)
