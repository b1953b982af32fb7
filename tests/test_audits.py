"""Audits with expected rows worked out by hand."""

import datetime as dt

from staffline.operators.landing import reconcile, time_skew_by_file
from staffline.operators.quality import enforce_employee_keys
from staffline.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS, LANDED_ROWS


def test_rows_that_break_a_key_are_set_aside(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [(1, "a", t, 1, 1), (1, "a", t, 1, 1), (2, "b", t, 1, 1), (2, "c", t, 1, 1), (None, "d", t, 1, 1),
            (3, "e", None, 9, 9), (4, "f", None, None, 9), (5, None, None, None, None)]
    got = enforce_employee_keys(
        spark.createDataFrame(rows, HIRED_EMPLOYEES),
        spark.createDataFrame([(1, "x"), (1, "y")], DEPARTMENTS), spark.createDataFrame([(1, "x")], JOBS))
    assert sorted((r.id or 0, r["name"] or "", r.copies, r.violation) for r in got.collect()) == [
        (0, "d", 1, "missing_id"), (1, "a", 2, None), (2, "b", 1, "conflicting_id"),
        (2, "c", 1, "conflicting_id"), (3, "e", 1, "orphan_department"), (4, "f", 1, "orphan_job"), (5, "", 1, None)]


def test_days_between_hire_and_landing(spark):
    names = [("h/2024-01-11/a.csv", f"2024-01-{d:02}") for d in range(1, 12)]
    names += [("h/2024-01-11/a.csv", "junk"), ("h/2024-02-30/b.csv", "2024-01-01"), ("c.csv", None)]
    rows = [(f, "1", "n", t, "1", "1") for f, t in names]
    got = {r[0]: tuple(r)[1:] for r in time_skew_by_file(spark.createDataFrame(rows, LANDED_ROWS)).collect()}
    assert got == {"h/2024-01-11/a.csv": (dt.date(2024, 1, 11), 11, 10, 10),
                   "h/2024-02-30/b.csv": (None, 1, None, None), "c.csv": (None, 0, None, None)}


def test_landed_rows_are_reconciled_with_the_fact_table(spark):
    t = dt.datetime(2021, 1, 1)
    fact = [(1, "a", t, 1, 1), (1, "a", t, 1, 1), (1, "b", t, 1, 1), (2, None, None, None, None), (None, "x", t, 1, 1)]
    landed = [("f", "1", "a", "2021-01-01", "1", "1"), ("f", "1.0", "a", "2021-01-01", "1", "1"),
              ("f", "1", "A", "2021-01-01", "1", "1"), ("f", "2", None, "junk", "NA", None),
              ("f", "3", "c", None, None, None), ("g", None, "x", "2021-01-01", "1", "1"), ("g", "x1", "x", None, None, None)]
    got = reconcile(spark.createDataFrame(landed, LANDED_ROWS), spark.createDataFrame(fact, HIRED_EMPLOYEES))
    assert got.columns == ["file_name", "equal_rows", "different_rows", "absent_rows", "invalid_rows"]
    assert {tuple(r) for r in got.collect()} == {("f", 3, 1, 1, 0), ("g", 0, 0, 0, 2)}
