"""Hiring reports over the fact table and its two dimensions.

Joins are inner equi-joins: a hire with a NULL or unknown department or job id drops out, and
a dimension id that occurs twice multiplies the hire. Names are grouped byte for byte, so
equal names of different ids merge, case and blanks keep names apart, and NULL names form
one group. Year filters are half-open ranges on the wall-clock hire time, which Parquet can
push down. Dimensions are small and fixed in size, so Catalyst broadcasts them by its
size-checked planner; the fact table is never shuffled for a join, and every aggregation is
combined map-side before its shuffle, which absorbs hot departments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.parsing import validate_year, year_filter
from staffline.session import new_work_dir

QUARTER_COLUMNS = ["q1", "q2", "q3", "q4"]


def _departments(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("_dept_id"), F.col("department"))


def _jobs(jobs: DataFrame) -> DataFrame:
    return jobs.select(F.col("id").alias("_job_id"), F.col("job"))


def _with_department(fact: DataFrame, departments: DataFrame) -> DataFrame:
    return fact.join(_departments(departments), F.col("department_id") == F.col("_dept_id"))


def _with_names(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    return _with_department(fact, departments).join(
        _jobs(jobs), F.col("job_id") == F.col("_job_id")
    )


def employee_detail(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every hire with its department and job names (unordered)."""
    return _with_names(fact, departments, jobs).select(
        F.col("id").alias("employee_id"), "name", "datetime", "department", "job"
    )


def headcount_by_department(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """All-time hires per department name, largest first; non-NULL employee ids counted."""
    counts = _with_department(fact.select("id", "department_id"), departments).groupBy(
        "department"
    ).agg(F.count("id").alias("total_employees"))
    return counts.orderBy(F.desc("total_employees"), F.asc_nulls_last("department"))


def headcount_over_time(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires and headcount so far per department name and calendar quarter with a hire.

    Hires are counted before the running sum, so its window sees one row per quarter.
    """
    hires = fact.select("id", "datetime", "department_id").where(F.col("datetime").isNotNull())
    counts = _with_department(hires, departments).groupBy(
        "department", F.trunc("datetime", "quarter").alias("quarter_start")
    ).agg(F.count("id").alias("hires"))
    so_far = Window.partitionBy("department").orderBy("quarter_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("total_employees", F.sum("hires").over(so_far)).orderBy(
        F.asc_nulls_last("department"), "quarter_start")


def _quarter_counts(hires: DataFrame, departments: DataFrame, jobs: DataFrame, *keys: Column,
                    weight: str | None = None) -> DataFrame:
    """Hires per quarter, per ``keys`` and department and job name.

    They are counted per department and job id first. Each count is then multiplied by the copies of its
    dimension rows, so that repeated dimension ids never multiply the hires themselves.
    """
    q, one = F.quarter("datetime"), F.col(weight) if weight else F.lit(1)
    counts = hires.groupBy(*keys, "department_id", "job_id").agg(
        *[F.sum(F.when(q == i, one).otherwise(0)).alias(c) for i, c in enumerate(QUARTER_COLUMNS, 1)])
    kept = [c for c in counts.columns if c not in ("department_id", "job_id", *QUARTER_COLUMNS)]
    departments = departments.groupBy("id", "department").agg(F.count("*").alias("_dept_copies"))
    jobs = jobs.groupBy("id", "job").agg(F.count("*").alias("_job_copies"))
    joined = counts.join(departments, F.col("department_id") == departments["id"]).join(
        jobs, F.col("job_id") == jobs["id"])
    return joined.groupBy(
        *kept, F.col("department").alias("department_name"), F.col("job").alias("job_name")
    ).agg(*[F.sum(F.col(c) * F.col("_dept_copies") * F.col("_job_copies")).cast("bigint").alias(c)
            for c in QUARTER_COLUMNS])


def quarter_counts(fact: DataFrame, departments: DataFrame, jobs: DataFrame,
                   year: int) -> DataFrame:
    """Unordered quarterly hire counts of one year per department and job name."""
    hires = fact.select("datetime", "department_id", "job_id").where(
        year_filter("datetime", year)
    )
    return _quarter_counts(hires, departments, jobs)


def signed_quarter_counts(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                          year: int) -> DataFrame:
    """``quarter_counts`` per ``landing_date`` for hires that count as their ``sign``, zeros left out."""
    counts = _quarter_counts(hires.where(year_filter("datetime", year)), departments, jobs,
                             F.col("landing_date"), weight="sign")
    return counts.where(" OR ".join(f"{c} <> 0" for c in QUARTER_COLUMNS))


def signed_department_hires(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Hires per ``landing_date`` and department for hires that count as their ``sign``."""
    joined = _with_department(hires.where(year_filter("datetime", year)), departments)
    return joined.groupBy("landing_date", F.col("_dept_id").alias("department_id"),
                          F.col("department").alias("department_name")).agg(
        F.sum(F.when(F.col("id").isNotNull(), F.col("sign")).otherwise(0)).cast("bigint").alias("total_hires")
    ).where("total_hires <> 0")


def order_quarter_report(report: DataFrame) -> DataFrame:
    return report.orderBy(F.asc_nulls_last("department_name"), F.asc_nulls_last("job_name"))


def add_quarter_counts(report: DataFrame, delta: DataFrame) -> DataFrame:
    """A quarterly report plus the counts of newly loaded hires (counts are additive)."""
    both = report.unionByName(delta)
    return both.groupBy("department_name", "job_name").agg(
        *[F.sum(q).cast("bigint").alias(q) for q in QUARTER_COLUMNS]
    )


def hires_by_quarter(fact: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int) -> DataFrame:
    """Hires of one calendar year per department and job name, split into quarters.

    Only pairs with a hire that year appear, ordered by department then job name.
    """
    return order_quarter_report(quarter_counts(fact, departments, jobs, year))


def hires_by_quarter_every_year(fact: DataFrame, departments: DataFrame,
                                jobs: DataFrame) -> DataFrame:
    """The quarterly report for every calendar year with hires, with a ``year`` column."""
    hires = fact.select("datetime", "department_id", "job_id").where(
        F.col("datetime").isNotNull()
    )
    report = _quarter_counts(hires, departments, jobs, F.year("datetime").alias("year"))
    return report.orderBy(
        "year", F.asc_nulls_last("department_name"), F.asc_nulls_last("job_name")
    )


def _department_hires(hires: DataFrame, departments: DataFrame,
                      by_year: bool = False) -> DataFrame:
    keys = [F.year("datetime").alias("year")] if by_year else []
    return _with_department(hires, departments).groupBy(
        *keys, F.col("_dept_id").alias("department_id"),
        F.col("department").alias("department_name"),
    ).agg(F.count("id").alias("total_hires"))


def _above_mean_order(df: DataFrame, by_year: bool = False) -> DataFrame:
    keys = ["year"] if by_year else []
    return df.orderBy(*keys, F.desc("total_hires"), F.asc_nulls_last("department_id"),
                      F.asc_nulls_last("department_name"))


def departments_above_mean(fact: DataFrame, departments: DataFrame, year: int,
                           include_empty: bool = False) -> DataFrame:
    """Departments hiring strictly more in ``year`` than the mean, largest first.

    By default the mean is taken over the departments with a hire that year. With
    ``include_empty`` it is the year's hires divided by the number of distinct
    (id, department) pairs, so departments without a hire lower it.
    """
    hires = fact.select("id", "datetime", "department_id").where(year_filter("datetime", year))
    counts = _department_hires(hires, departments)
    if include_empty:
        pairs = departments.select("id", "department").distinct().agg(
            F.count("*").alias("_pairs")
        )
        total = counts.agg(F.sum("total_hires").alias("_sum"))
        mean = total.crossJoin(pairs).select(
            (F.col("_sum") / F.col("_pairs")).alias("_mean")
        )
    else:
        mean = counts.agg(F.avg("total_hires").alias("_mean"))
    # ``mean`` is a single-row aggregate, so broadcasting it is bounded by construction.
    above = counts.crossJoin(F.broadcast(mean)).where(F.col("total_hires") > F.col("_mean"))
    return _above_mean_order(above.select("department_id", "department_name", "total_hires"))


def departments_above_mean_every_year(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """For every year with hires, the departments above that year's mean."""
    hires = fact.select("id", "datetime", "department_id").where(F.col("datetime").isNotNull())
    counts = _department_hires(hires, departments, by_year=True)
    # One row per year: small and bounded by the calendar span of the data.
    means = counts.groupBy("year").agg(F.avg("total_hires").alias("_mean"))
    above = counts.join(means, "year").where(F.col("total_hires") > F.col("_mean"))
    return _above_mean_order(
        above.select(F.col("year").cast("int"), "department_id", "department_name", "total_hires"),
        by_year=True,
    )


def yearly_reports(fact: DataFrame, departments: DataFrame, jobs: DataFrame,
                   year_text: str) -> DataFrame:
    """Validate a requested year and stack both yearly reports for it.

    A year that is not non-empty ASCII digits raises ``ValueError``. The fact table is
    read and filtered to the year once; the year's rows are written and feed both reports. Rows with
    ``report = 'by_quarter'`` carry the quarterly report; rows with ``report = 'above_mean'``
    carry the departments above the mean.
    """
    year = validate_year(year_text)
    folder = new_work_dir(fact.sparkSession, "year-hires")
    (fact.select("id", "datetime", "department_id", "job_id").where(year_filter("datetime", year))
     .write.parquet(folder))
    year_hires = fact.sparkSession.read.parquet(folder)
    by_quarter = hires_by_quarter(year_hires, departments, jobs, year)
    above = departments_above_mean(year_hires, departments, year)
    null_long = F.lit(None).cast("bigint")
    left = by_quarter.select(
        F.lit("by_quarter").alias("report"), null_long.alias("department_id"),
        "department_name", "job_name", *QUARTER_COLUMNS, null_long.alias("total_hires"),
    )
    right = above.select(
        F.lit("above_mean").alias("report"), "department_id", "department_name",
        F.lit(None).cast("string").alias("job_name"),
        *[null_long.alias(q) for q in QUARTER_COLUMNS], "total_hires",
    )
    return left.unionByName(right)
