"""Physical-plan checks: pushdown, broadcast of dimensions, no Python in any plan."""

import re

import pytest

from staffline import jobs
from tests.helpers import rows_of
from pyspark.sql import functions as F
from staffline.functions import parse_hire_time, parse_id
from staffline.plans import publish
from staffline.schemas import LANDED_ROWS
from staffline.sources.id_index import IdIndex
from staffline.sources.store import StateStore


def plan_of(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_year_range_reaches_the_parquet_scan(spark, sf001):
    plan = plan_of(jobs.hires_by_quarter(spark, sf001))
    assert "GreaterThanOrEqual(datetime,2021-01-01T00:00)" in plan
    assert "LessThan(datetime,2022-01-01T00:00)" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "ReadSchema: struct<datetime:timestamp_ntz,department_id:bigint,job_id:bigint>" in plan


@pytest.mark.parametrize("name", ["hires_by_quarter", "data_quality_summary", "landed_quality_by_file",
                                  "pending_landed_rows", "conform_landed_rows", "employees_by_id",
                                  "dedup_staging_by_id", "merge_staging_into_employees"])
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_reports_do_not_depend_on_session_zone(spark, sf001):
    utc = sorted(rows_of(jobs.hires_by_quarter(spark, sf001)), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = sorted(rows_of(jobs.hires_by_quarter(spark, sf001)), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_looking_up_known_ids_does_not_move_them(spark, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        index = IdIndex(spark, scratch, 8)
        folders = [index.add(spark.range(0, 900, 3), "a"), index.add(spark.range(1, 900, 3), "b")]
        index.add(spark.range(900), "never-committed")
        new = spark.range(1000).withColumn("name", F.lit("n"))
        found = new.join(index.read(folders), "id", "left_anti")
        assert sorted(r.id for r in found.collect()) == [*range(2, 900, 3), *range(900, 1000)]
        plan = found._jdf.queryExecution().executedPlan().toString().split("+- == Initial Plan ==")[0]
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        spark.sql(f"DROP TABLE {index.name}")            # as in a session that did not write the index
        again = new.join(IdIndex(spark, scratch, 8).read(folders), "id", "left_anti")
        assert again.count() == found.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_year_is_read_from_its_part_alone(spark, scratch):
    time = F.make_timestamp_ntz(F.col("id") % 3 + 2020, F.lit(5), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    fact = spark.range(30).select("id", F.lit("n").alias("name"), F.when(F.col("id") > 2, time).alias("datetime"),
                                  F.lit(1).cast("long").alias("department_id"), F.lit(1).cast("long").alias("job_id"))
    store = StateStore(spark, scratch)
    for _ in range(2):                                   # publishing again replaces the parts
        parts = {r.hire_year: r.row_count for r in publish.publish_by_year(fact, store).collect()}
        assert parts == {None: 3, 2020: 9, 2021: 9, 2022: 9}
        assert store.read("employees_by_year").count() == 30
    year = publish.hires_of_year(store, 2021)
    assert {r.datetime.year for r in year.collect()} == {2021}
    plan = year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hire_year" in plan


def test_typing_landed_rows_gives_code_that_the_jvm_compiles(spark):
    """Methods above 8,000 bytes of bytecode are interpreted, which is many times slower."""
    landed = spark.createDataFrame([], LANDED_ROWS)
    typed = landed.select(*[parse_id(c).alias(c) for c in ("id", "department_id", "job_id")],
                          parse_hire_time("datetime").alias("datetime"))
    code = spark._jvm.PythonSQLUtils.explainString(typed._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
