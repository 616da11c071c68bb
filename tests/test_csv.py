import datetime as dt
import os

import pytest

from attriscope.sources.csv_files import read_csv
from attriscope.sources.schemas import EMPLOYEE_RECORDS, EMPLOYEE_REQUIRED

# Invented deliveries, made up for these tests.
FIRST = '''record_id,company_id,employee_id,status,department,resignation_date,monthly_salary,hr_comment,job_satisfaction_score
1,10,E1,Active,HR,,52000.0,"said ""no"", then
left\\ early",7.5
2,10, E2 ,"",Legal,TBD,n/a,,NaN
3,10,E3,Active,HR,,52000.5,12d,12d
'''
SECOND = '''﻿hr_comment,department,status,company_id,record_id,employee_id,resignation_date,hr_comment,extra,extract_ts,age
late,Sales,RESIGNED,20,9007199254740993,Ä€語,2025-01-02,again,x,2025-03-01 12:00:00.123456,99999999999
short,Sales,Active,20,5
'''


def delivered(folder, **files):
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as f:
            f.write(text)
    return folder


def test_each_file_is_read_by_its_own_header(spark, scratch):
    rows = read_csv(spark, delivered(scratch, first=FIRST, second=SECOND), EMPLOYEE_RECORDS, EMPLOYEE_REQUIRED)
    by_id = {r.record_id: r for r in rows.collect()}
    assert rows.schema == EMPLOYEE_RECORDS and sorted(by_id) == [1, 2, 3, 5, 9007199254740993]
    one, two, three, wide = (by_id[i] for i in (1, 2, 3, 9007199254740993))
    assert (one.monthly_salary, one.hr_comment, one.job_satisfaction_score) == (52000, 'said "no", then\nleft\\ early', 7.5)
    assert (two.employee_id, two.status, two.monthly_salary, two.job_satisfaction_score) == (" E2 ", None, None, None)
    assert (three.monthly_salary, three.hr_comment, three.job_satisfaction_score) == (None, "12d", None)
    assert (wide.company_id, wide.department, wide.status, wide.employee_id) == (20, "Sales", "RESIGNED", "Ä€語")
    assert (wide.hr_comment, wide.age, wide.extract_ts) == ("late", None, dt.datetime(2025, 3, 1, 12, 0, 0, 123456))
    assert (by_id[5].department, by_id[5].employee_id) == ("Sales", None)


def test_a_file_without_a_required_column_stops_the_import(spark, scratch):
    with pytest.raises(ValueError, match="no CSV file"):
        read_csv(spark, scratch, EMPLOYEE_RECORDS, EMPLOYEE_REQUIRED)
    delivered(scratch, first=FIRST, other="record_id,company_id\n1,2\n")
    with pytest.raises(ValueError, match=r"other.csv lacks required columns: \['employee_id', 'status'"):
        read_csv(spark, scratch, EMPLOYEE_RECORDS, EMPLOYEE_REQUIRED)
