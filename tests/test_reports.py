import datetime as dt

import pytest

from staffline.operators import reports
from staffline.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS
from tests.helpers import rows_of

def _t(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture()
def small(spark):
    # A tiny hiring data set with quarter and year edges, NULLs, an orphan and a repeated name.
    deps = spark.createDataFrame(
        [(1, "Engineering"), (2, "Sales"), (3, "Support"), (4, "Legal"), (5, "Sales"), (6, None)],
        DEPARTMENTS)
    jobs_ = spark.createDataFrame([(1, "Analyst"), (2, "Manager, Senior"), (3, "engineer")], JOBS)
    hires = [
        (1, "Ada North", "2021-01-01 00:00:00", 1, 1), (2, "Ben East", "2021-03-31 23:59:59", 1, 1),
        (3, "Cy South", "2021-04-01 00:00:00", 1, 2), (4, "Di West", "2021-12-31 23:59:59", 1, 3),
        (5, None, "2021-07-15 12:00:00", 1, None), (6, "Fay Hill", "2021-08-01 09:00:00", 2, 1),
        (7, "Gus Dale", "2021-10-01 09:00:00", 2, 1), (8, "Hal Lake", "2021-02-01 09:00:00", 5, 1),
        (9, "Ivy Moor", "2021-05-05 09:00:00", 6, 2), (10, "Jo Glen", "2022-01-01 00:00:00", 3, 1),
        (11, "Kit Vale", None, 3, 1), (12, "Lee Ford", "2021-06-01 09:00:00", None, 1),
        (13, "Max Reed", "2021-06-02 09:00:00", 99, 1), (14, "Noa Pike", "2020-12-31 23:59:59", 2, 2),
    ]
    fact = spark.createDataFrame([(a, b, _t(c), d, e) for a, b, c, d, e in hires], HIRED_EMPLOYEES)
    return fact, deps, jobs_


def test_quarters_and_order(small):
    fact, deps, jobs_ = small
    got = rows_of(reports.hires_by_quarter(fact, deps, jobs_, 2021))
    assert got == [
        ("Engineering", "Analyst", 2, 0, 0, 0), ("Engineering", "Manager, Senior", 0, 1, 0, 0),
        ("Engineering", "engineer", 0, 0, 0, 1), ("Sales", "Analyst", 1, 0, 1, 1),
        (None, "Manager, Senior", 0, 1, 0, 0),
    ]


def test_headcount_merges_names(small):
    fact, deps, _ = small
    assert rows_of(reports.headcount_by_department(fact, deps)) == [
        ("Engineering", 5), ("Sales", 4), ("Support", 2), (None, 1)]


def test_above_mean_variants(small):
    fact, deps, _ = small
    assert rows_of(reports.departments_above_mean(fact, deps, 2021)) == [(1, "Engineering", 5)]
    assert rows_of(reports.departments_above_mean(fact, deps, 2021, include_empty=True)) == [
        (1, "Engineering", 5), (2, "Sales", 2)]
    assert rows_of(reports.departments_above_mean(fact, deps, 2022)) == []
    assert rows_of(reports.departments_above_mean(fact, deps, 1999)) == []


def test_every_year_laws(small):
    fact, deps, jobs_ = small
    every = reports.hires_by_quarter_every_year(fact, deps, jobs_)
    y2021 = [r[1:] for r in rows_of(every) if r[0] == 2021]
    assert y2021 == rows_of(reports.hires_by_quarter(fact, deps, jobs_, 2021))
    above = [r[1:] for r in rows_of(reports.departments_above_mean_every_year(fact, deps))
             if r[0] == 2021]
    assert above == rows_of(reports.departments_above_mean(fact, deps, 2021))


@pytest.mark.parametrize("bad", ["20x1", "-1", "", " 2021"])
def test_yearly_reports_refuse_bad_years(small, bad):
    fact, deps, jobs_ = small
    with pytest.raises(ValueError):
        reports.yearly_reports(fact, deps, jobs_, bad)


def test_quarter_sum_law(small):
    fact, deps, jobs_ = small
    total = sum(sum(r[2:]) for r in rows_of(reports.hires_by_quarter(fact, deps, jobs_, 2021)))
    detail = [r for r in rows_of(reports.employee_detail(fact, deps, jobs_))
              if r[2] is not None and r[2].year == 2021]
    assert total == len(detail)


def test_headcount_over_time(small):
    fact, deps, _ = small
    rows = [tuple(r) for r in reports.headcount_over_time(fact, deps).collect()]
    engineering = [(str(r[1]), r[2], r[3]) for r in rows if r[0] == "Engineering"]
    assert engineering == [("2021-01-01", 2, 2), ("2021-04-01", 1, 3), ("2021-07-01", 1, 4),
                           ("2021-10-01", 1, 5)]


def test_repeated_dimension_ids_do_not_multiply_the_hires(spark):
    """A hundred billion joined rows, which only counting before the join can give."""
    hires = spark.range(1000).selectExpr(
        "id", "TIMESTAMP_NTZ'2021-05-01 10:00:00' AS datetime", "1L AS department_id", "2L AS job_id")
    departments = spark.range(10_000).selectExpr("1L AS id", "'Sales' AS department")
    jobs = spark.range(10_000).selectExpr("2L AS id", "'Analyst' AS job")
    report = reports.hires_by_quarter(hires, departments, jobs, 2021)
    assert [tuple(r) for r in report.collect()] == [("Sales", "Analyst", 0, 10 ** 11, 0, 0)]
