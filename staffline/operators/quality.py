"""Audits of keys that the tables declare but nothing enforces.

Every audit aggregates before it joins: counts per key are combined map-side, and only the
(small) per-key result meets the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.parsing import parse_hire_time, parse_id
from staffline.operators.merge import distinct_keys


def employee_key_audit(fact: DataFrame) -> DataFrame:
    """Ids on two or more rows, plus the NULL id if present: rows and distinct full rows."""
    per_row = fact.groupBy(*fact.columns).agg(F.count("*").alias("_n"))
    per_id = per_row.groupBy("id").agg(
        F.sum("_n").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    return per_id.where((F.col("row_count") > 1) | F.col("id").isNull()).select(
        "id", F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


def dimension_key_audit(departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Department and job ids that are repeated or NULL, with their row counts."""
    def audit(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy("id").agg(F.count("*").alias("row_count"))
        return counts.where((F.col("row_count") > 1) | F.col("id").isNull()).select(
            F.lit(name).alias("table_name"), "id", "row_count"
        )
    return audit(departments, "departments").unionByName(audit(jobs, "jobs"))


def orphans(fact: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` that match no dimension id, with their hire rows."""
    used = fact.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count("*").alias("row_count")
    )
    known = distinct_keys(dimension, "id")
    return used.join(known, F.col(column) == F.col("id"), "left_anti")


def conflicting_staged_ids(staged: DataFrame) -> DataFrame:
    """Staged ids with two or more distinct names (NULL counts as a name)."""
    per_name = staged.where(F.col("id").isNotNull()).groupBy("id", "name").agg(
        F.count("*").alias("_n")
    )
    per_id = per_name.groupBy("id").agg(
        F.count("*").cast("int").alias("distinct_names"), F.sum("_n").alias("staged_count")
    )
    return per_id.where(F.col("distinct_names") >= 2)


def stale_progress_files(progress: DataFrame, staged: DataFrame) -> DataFrame:
    """Files whose ledger ``records_processed`` differs from their staged row count."""
    counts = staged.groupBy("file_name").agg(F.count("*").alias("staged_count"))
    joined = progress.select("file_name", "records_processed").join(counts, "file_name", "full")
    return joined.where(
        F.coalesce("records_processed", F.lit(0)) != F.coalesce("staged_count", F.lit(0))
    ).select("file_name", "records_processed",
             F.coalesce("staged_count", F.lit(0)).alias("staged_count"))


def grown_landed_files(progress: DataFrame, landed: DataFrame,
                       processed: DataFrame) -> DataFrame:
    """Ledger files that now hold more landed rows than their recorded total."""
    counts = landed.groupBy("file_name").agg(F.count("*").alias("landed_count"))
    done = processed.select("file_name").distinct().withColumn("_listed", F.lit(True))
    grown = progress.select("file_name", "total_records").join(counts, "file_name")
    grown = grown.where(F.col("landed_count") > F.col("total_records"))
    return grown.join(done, "file_name", "left").select(
        "file_name", "total_records", "landed_count",
        F.coalesce("_listed", F.lit(False)).alias("listed_finished"),
    )


def files_with_blocked_rows(landed: DataFrame, fact: DataFrame) -> DataFrame:
    """Landed files with rows that ingestion never stages: invalid ids or known ids."""
    typed = landed.select("file_name", parse_id("id").alias("_id"))
    per_id = typed.groupBy("file_name", "_id").agg(F.count("*").alias("_n"))
    known = distinct_keys(fact, "id").withColumn("_known", F.lit(True))
    flagged = per_id.join(known, F.col("_id") == F.col("id"), "left")
    blocked = F.col("_id").isNull() | F.col("_known").isNotNull()
    per_file = flagged.groupBy("file_name").agg(
        F.sum("_n").alias("row_count"),
        F.sum(F.when(blocked, F.col("_n")).otherwise(0)).alias("blocked_rows"),
    )
    return per_file.where(F.col("blocked_rows") > 0).select(
        "file_name", F.col("row_count").cast("bigint"), F.col("blocked_rows").cast("bigint")
    )


def approx_distinct_employees(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct employee ids per department id (HyperLogLog++).

    The sketch is merged map-side, so memory per department is fixed whatever its size.
    """
    return fact.where(F.col("department_id").isNotNull()).groupBy("department_id").agg(
        F.approx_count_distinct("id", rsd=relative_error).cast("double").alias("estimated_employees")
    )


def data_quality_summary(fact: DataFrame, departments: DataFrame, jobs: DataFrame,
                         staged: DataFrame, landed: DataFrame) -> DataFrame:
    """Violation counts per (table_name, check_name); every check is always present.

    Each table is scanned once: per-id counts are combined map-side and then summed.
    """
    dep_ids = distinct_keys(departments, "id").select(F.col("id").alias("_dep"), F.lit(True).alias("_dep_ok"))
    job_ids = distinct_keys(jobs, "id").select(F.col("id").alias("_job"), F.lit(True).alias("_job_ok"))
    flagged = (fact.select("id", "datetime", "department_id", "job_id")
               .join(dep_ids, F.col("department_id") == F.col("_dep"), "left")
               .join(job_ids, F.col("job_id") == F.col("_job"), "left"))
    per_id = flagged.groupBy("id").agg(
        F.count("*").alias("_n"),
        F.sum(F.col("datetime").isNull().cast("long")).alias("_null_time"),
        F.sum((F.col("department_id").isNotNull() & F.col("_dep_ok").isNull()).cast("long"))
        .alias("_orphan_dep"),
        F.sum((F.col("job_id").isNotNull() & F.col("_job_ok").isNull()).cast("long"))
        .alias("_orphan_job"),
    )
    fact_checks = per_id.agg(
        F.sum(F.when(F.col("id").isNull(), F.col("_n")).otherwise(0)).alias("null_id"),
        F.sum(F.when(F.col("id").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0))
        .alias("repeated_id"),
        F.sum("_orphan_dep").alias("orphan_department"),
        F.sum("_orphan_job").alias("orphan_job"),
        F.sum("_null_time").alias("null_datetime"),
    )

    def key_checks(df: DataFrame, with_null: bool) -> DataFrame:
        per = df.groupBy("id").agg(F.count("*").alias("_n"))
        aggs = [F.sum(F.when(F.col("id").isNotNull() & (F.col("_n") > 1), F.col("_n"))
                      .otherwise(0)).alias("repeated_id")]
        if with_null:
            aggs.insert(0, F.sum(F.when(F.col("id").isNull(), F.col("_n")).otherwise(0))
                        .alias("null_id"))
        return per.agg(*aggs)

    landed_checks = landed.select(
        parse_id("id").isNull().cast("long").alias("_invalid"),
        (F.col("datetime").isNotNull() & parse_hire_time("datetime").isNull()).cast("long")
        .alias("_bad_time"),
    ).agg(F.sum("_invalid").alias("invalid_id"), F.sum("_bad_time").alias("bad_datetime"))

    def stacked(df: DataFrame, table: str) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                     F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations"))
            for c in df.columns
        ])).alias("_c")).select("_c.*")

    parts = [
        stacked(fact_checks, "hired_employees"),
        stacked(key_checks(staged, True), "staged_rows"),
        stacked(key_checks(departments, False), "departments"),
        stacked(key_checks(jobs, False), "jobs"),
        stacked(landed_checks, "landed_rows"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce_employee_keys(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every distinct row of the fact table with its ``copies`` and the key it violates, if any.

    Exact repeats are no violation. Rows that share an id but differ are all set aside.
    """
    rows = fact.groupBy(*fact.columns).agg(F.count("*").alias("copies"))
    versions = (rows.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("_id"))
                .agg(F.count("*").alias("_versions")).where("_versions > 1"))
    known_departments = departments.select(F.col("id").alias("_department")).distinct()
    known_jobs = jobs.select(F.col("id").alias("_job")).distinct()
    violation = (F.when(F.col("id").isNull(), "missing_id")
                 .when(F.col("_versions").isNotNull(), "conflicting_id")
                 .when(F.col("department_id").isNotNull() & F.col("_department").isNull(),
                       "orphan_department")
                 .when(F.col("job_id").isNotNull() & F.col("_job").isNull(), "orphan_job"))
    return (rows.join(versions, F.col("id") == F.col("_id"), "left")
            .join(known_departments, F.col("department_id") == F.col("_department"), "left")
            .join(known_jobs, F.col("job_id") == F.col("_job"), "left")
            .select(*fact.columns, "copies", violation.alias("violation")))
