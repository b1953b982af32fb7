"""Jobs over a folder of hiring tables stored as ``<name>.parquet``.

Each function takes ``(spark, tables_dir)``, reads the tables it needs with their declared
schemas and returns the job's result as a DataFrame. Jobs that keep state write it under a
fresh folder inside ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators import (dedup, history, landing, merge, ordering, quality, reports,
                                 sketches)
from staffline.plans import ingestion, publish, upload
from staffline.schemas import EMPLOYEE_COLUMNS, HIRED_EMPLOYEES, MAX_UPLOAD_ROWS
from staffline.session import new_work_dir
from staffline.sources.store import StateStore
from staffline.sources.tables import read_table, read_tables

REPORT_YEAR = 2021


def employee_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps, jobs = read_tables(spark, tables_dir, "hired_employees", "departments", "jobs")
    return reports.employee_detail(fact, deps, jobs)


def headcount_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps = read_tables(spark, tables_dir, "hired_employees", "departments")
    return reports.headcount_by_department(fact, deps)


def headcount_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps = read_tables(spark, tables_dir, "hired_employees", "departments")
    return reports.headcount_over_time(fact, deps)


def hires_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps, jobs = read_tables(spark, tables_dir, "hired_employees", "departments", "jobs")
    return reports.hires_by_quarter(fact, deps, jobs, REPORT_YEAR)


def hires_by_quarter_every_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps, jobs = read_tables(spark, tables_dir, "hired_employees", "departments", "jobs")
    return reports.hires_by_quarter_every_year(fact, deps, jobs)


def departments_above_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps = read_tables(spark, tables_dir, "hired_employees", "departments")
    return reports.departments_above_mean(fact, deps, REPORT_YEAR)


def departments_above_mean_all_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps = read_tables(spark, tables_dir, "hired_employees", "departments")
    return reports.departments_above_mean(fact, deps, REPORT_YEAR, include_empty=True)


def departments_above_mean_every_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps = read_tables(spark, tables_dir, "hired_employees", "departments")
    return reports.departments_above_mean_every_year(fact, deps)


def yearly_hiring_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps, jobs = read_tables(spark, tables_dir, "hired_employees", "departments", "jobs")
    return reports.yearly_reports(fact, deps, jobs, str(REPORT_YEAR))


def publish_employees_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one part per hire year, and write the yearly reports from the part they need."""
    fact, deps, jobs = read_tables(spark, tables_dir, "hired_employees", "departments", "jobs")
    store = StateStore(spark, new_work_dir(spark, "published"))
    parts = publish.publish_by_year(fact, store)
    publish.yearly_reports(store, deps, jobs, REPORT_YEAR).write.parquet(
        f"{store.root}/reports/{REPORT_YEAR}")
    return parts


# -- key and data-quality audits --------------------------------------------------------------

def employee_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.employee_key_audit(read_table(spark, tables_dir, "hired_employees"))


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    deps, jobs_ = read_tables(spark, tables_dir, "departments", "jobs")
    return quality.dimension_key_audit(deps, jobs_)


def orphan_department_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps = read_tables(spark, tables_dir, "hired_employees", "departments")
    return quality.orphans(fact, deps, "department_id")


def orphan_job_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, jobs_ = read_tables(spark, tables_dir, "hired_employees", "jobs")
    return quality.orphans(fact, jobs_, "job_id")


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    fact, deps, jobs_, staged, landed = read_tables(
        spark, tables_dir, "hired_employees", "departments", "jobs", "staged_rows", "landed_rows")
    return quality.data_quality_summary(fact, deps, jobs_, staged, landed)


def approx_distinct_hires_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_employees(read_table(spark, tables_dir, "hired_employees"))


def approx_distinct_hires_rolling_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch per department and quarter, and read the report from those alone."""
    stored = new_work_dir(spark, "employee-sketches")
    sketches.quarterly_employees(read_table(spark, tables_dir, "hired_employees")).write.parquet(stored)
    return sketches.rolling_employees(spark.read.parquet(stored))


def employee_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.employee_versions(read_table(spark, tables_dir, "landed_rows")).select(
        *EMPLOYEE_COLUMNS, "valid_from", "valid_to")


def headcount_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed, deps = read_tables(spark, tables_dir, "landed_rows", "departments")
    return history.headcount_as_known(history.employee_versions(landed), deps)


def employees_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.sort_with_rank(read_table(spark, tables_dir, "hired_employees"), "id")


def conflicting_staged_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_staged_ids(read_table(spark, tables_dir, "staged_rows"))


def stale_progress_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    progress, staged = read_tables(spark, tables_dir, "file_progress", "staged_rows")
    return quality.stale_progress_files(progress, staged)


def grown_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    progress, landed, processed = read_tables(
        spark, tables_dir, "file_progress", "landed_rows", "processed_files")
    return quality.grown_landed_files(progress, landed, processed)


def files_with_blocked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed, fact = read_tables(spark, tables_dir, "landed_rows", "hired_employees")
    return quality.files_with_blocked_rows(landed, fact)


# -- landed rows ------------------------------------------------------------------------------

def landed_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows of every landed file and upsert the counts into the stored totals ledger."""
    progress, landed = read_tables(spark, tables_dir, "file_progress", "landed_rows")
    store = StateStore(spark, new_work_dir(spark, "file-totals"),
                       base={"file_totals": progress.select("file_name", "total_records")})
    tx = store.begin("totals")
    counted = tx.write("landed_counts", landing.file_totals(landed))
    tx.write("file_totals", ingestion.upsert_totals(store.read("file_totals"), counted))
    tx.commit()
    return counted


def landed_time_skew_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.time_skew_by_file(read_table(spark, tables_dir, "landed_rows"))


def reconcile_landing_with_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.reconcile(*read_tables(spark, tables_dir, "landed_rows", "hired_employees"))


def enforce_employee_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write rows that keep the declared keys and rows that break them to separate folders."""
    fact, deps, jobs_ = read_tables(spark, tables_dir, "hired_employees", "departments", "jobs")
    out = new_work_dir(spark, "employee-keys")
    checked = quality.enforce_employee_keys(fact, deps, jobs_)
    checked.withColumn("kept", F.col("violation").isNull()).write.partitionBy("kept").parquet(out)
    return spark.read.schema(checked.schema).parquet(f"{out}/*")


def coerce_landed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.coerce_ids(read_table(spark, tables_dir, "landed_rows"))


def parse_hire_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.hire_times(read_table(spark, tables_dir, "landed_rows"))


def normalize_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.normalize_landed(read_table(spark, tables_dir, "landed_rows"), ["NA"])


def conform_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.conform(read_table(spark, tables_dir, "landed_rows"))


def rejected_landed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.rejected_ids(read_table(spark, tables_dir, "landed_rows"))


def landed_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.quality_by_file(read_table(spark, tables_dir, "landed_rows"))


# -- incremental ingestion ----------------------------------------------------------------------

TICK_TIME = dt.datetime(2025, 1, 1)
STATE_TABLES = ("hired_employees", "staged_rows", "file_progress", "processed_files")


def given_state(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The stored ingestion state as given in the tables folder (the store's base)."""
    return {name: read_table(spark, tables_dir, name) for name in STATE_TABLES}


def ingestion_over(spark: SparkSession, tables_dir: str, batch_size: int | None = 1000,
                   label: str = "ingest") -> ingestion.Ingestion:
    """An ingestion of the folder's landed rows over its stored state, in a fresh store."""
    store = StateStore(spark, new_work_dir(spark, label), base=given_state(spark, tables_dir))
    landed = read_table(spark, tables_dir, "landed_rows")
    return ingestion.Ingestion(store, lambda: landed, batch_size)


def pending_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed, staged, fact, progress = read_tables(
        spark, tables_dir, "landed_rows", "staged_rows", "hired_employees", "file_progress")
    return ingestion.pending_rows(landed, staged, fact, progress)


def next_ingest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingestion.next_batch(pending_landed_rows(spark, tables_dir), 1000, TICK_TIME)


def forecast_file_loading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingestion.forecast(pending_landed_rows(spark, tables_dir), 1000, TICK_TIME)


def dedup_staging_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_rows")
    return dedup.keep_first(staged.where(F.col("id").isNotNull()), ["id"], ingestion.STAGED_ORDER)


def dedup_staging_by_id_and_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = read_table(spark, tables_dir, "staged_rows")
    order = [c for c in ingestion.STAGED_ORDER if c != "name"]
    return dedup.keep_first(staged, ["id", "name"], order)


def merge_staging_into_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the deduplicated staging rows into the fact table; the result is written to a
    new folder, never over the table it reads."""
    fact = read_table(spark, tables_dir, "hired_employees")
    source = dedup_staging_by_id(spark, tables_dir).select(*EMPLOYEE_COLUMNS)
    merged = merge.upsert(fact, source, "id", ["datetime", "department_id", "job_id"])
    out = new_work_dir(spark, "merged") + "/hired_employees"
    merged.write.parquet(out)
    return spark.read.schema(HIRED_EMPLOYEES).parquet(out)


def update_file_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    progress, staged, landed = read_tables(
        spark, tables_dir, "file_progress", "staged_rows", "landed_rows")
    return ingestion.refresh_progress(progress, ingestion.staged_counts(staged),
                                      landing.file_totals(landed), TICK_TIME)


def mark_finished_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    progress, landed, processed = read_tables(
        spark, tables_dir, "file_progress", "landed_rows", "processed_files")
    fresh = ingestion.newly_finished(progress, landing.file_totals(landed), processed, TICK_TIME)
    return processed.unionByName(fresh)


def ingestion_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed, staged, fact, progress, processed = read_tables(
        spark, tables_dir, "landed_rows", "staged_rows", "hired_employees", "file_progress",
        "processed_files")
    return ingestion.ingestion_status(landed, staged, fact, progress, processed)


def ingest_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ingestion_over(spark, tables_dir)
    run.tick(TICK_TIME)
    return run.target()


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ingestion_over(spark, tables_dir, label="resume")
    run.resume(TICK_TIME)
    run.resume(TICK_TIME + dt.timedelta(minutes=2))
    return run.target()


def ingestion_ticks_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of a drain by ticks of 1,000 rows, one row per committed tick."""
    run = ingestion_over(spark, tables_dir, label="ticks-log")
    run.drain(TICK_TIME)
    return run.ticks_log()


def update_file_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals ledger after a recount of the landing folder, written to a new folder."""
    progress, landed = read_tables(spark, tables_dir, "file_progress", "landed_rows")
    ledger = progress.select("file_name", "total_records")
    out = new_work_dir(spark, "totals") + "/file_totals"
    ingestion.upsert_totals(ledger, landing.file_totals(landed)).write.parquet(out)
    return spark.read.parquet(out)


def ingest_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ingestion_over(spark, tables_dir, label="drain")
    run.drain(TICK_TIME)
    return run.target()


def ingest_drain_uncapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = ingestion_over(spark, tables_dir, batch_size=None, label="drain-all")
    run.drain(TICK_TIME)
    return run.target()


def ingest_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the landing rows into the fact table, then report 2021 hires by quarter.

    The drained table is already persisted by the store; the report is written as a table.
    """
    run = ingestion_over(spark, tables_dir, label="ingest-report")
    run.drain(TICK_TIME)
    deps, jobs_ = read_tables(spark, tables_dir, "departments", "jobs")
    report = reports.hires_by_quarter(run.target(), deps, jobs_, REPORT_YEAR)
    out = run.store.root + "/reports/hires_by_quarter"
    report.write.parquet(out)
    return spark.read.parquet(out).orderBy(
        F.asc_nulls_last("department_name"), F.asc_nulls_last("job_name"))


def retry_interrupted_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fail a tick after each of its writes in turn, retry it, and check that every state
    table equals that of one uninterrupted tick; return the final fact table."""
    clean = ingestion_over(spark, tables_dir, label="retry-clean")
    clean.tick(TICK_TIME)
    tables = ("hired_employees", "staged_rows", "file_totals", "file_progress", "processed_files")
    expected = {t: row_sums(clean.store.read(t)) for t in tables}
    result = None
    for step in ingestion.STEPS:
        run = ingestion_over(spark, tables_dir, label=f"retry-{step}")

        def stop(name: str, at: str = step) -> None:
            if name == at:
                raise InterruptedTick(at)

        try:
            run.tick(TICK_TIME, after_write=stop)
        except InterruptedTick:
            pass
        run.tick(TICK_TIME)
        for table in tables:
            # Both stores began with the same rows, so only what they wrote needs a row-by-row comparison.
            a, b = (s.read_commits(table, s.log()) for s in (run.store, clean.store))
            if (row_sums(run.store.read(table)) != expected[table]
                    or a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count()):
                raise AssertionError(f"{table} differs after retrying from {step}")
        result = run.target()
    return result


def row_sums(df: DataFrame) -> tuple:
    """The number of rows and the sum of their hashes, in any order; no row is moved for it."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first())


class InterruptedTick(Exception):
    """Raised on purpose to stop a tick right after one of its writes."""


def reset_ingestion_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty staging, the fact table and the ledgers; dimensions stay. Returns row counts."""
    run = ingestion_over(spark, tables_dir, label="reset")
    run.tick(TICK_TIME)
    run.reset()
    deps, jobs_ = read_tables(spark, tables_dir, "departments", "jobs")
    counts = [run.store.read(t).select(F.lit(t).alias("table_name"))
              for t in ("hired_employees", "staged_rows", "file_totals", "file_progress",
                        "processed_files")]
    counts += [deps.select(F.lit("departments").alias("table_name")),
               jobs_.select(F.lit("jobs").alias("table_name"))]
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    tables = spark.createDataFrame(
        [(t,) for t in ("hired_employees", "staged_rows", "file_totals", "file_progress",
                        "processed_files", "departments", "jobs")], "table_name string")
    return tables.join(rows.groupBy("table_name").agg(F.count("*").alias("row_count")),
                       "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


# -- uploads ------------------------------------------------------------------------------------

def route_upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upload.route(read_table(spark, tables_dir, "upload_lines"))


def explain_failed_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upload.explain_failures(read_table(spark, tables_dir, "upload_lines"))


def simultaneous_uploads(spark: SparkSession, tables_dir: str, writers: int = 4) -> DataFrame:
    """Several writers upload their share of the files at the same time; returns the fact table."""
    lines, fact = read_tables(spark, tables_dir, "upload_lines", "hired_employees")
    root = new_work_dir(spark, "simultaneous")
    ranks = ordering.dense_rank_keys(lines, "file_name", "_rank")

    def write(writer: int) -> None:
        own = ranks.where(F.col("_rank") % writers == writer).select("file_name")
        upload.upload_each(lines.join(own, "file_name", "left_semi"),
                           StateStore(spark, root).begin("upload"))

    with ThreadPoolExecutor(writers) as pool:
        list(pool.map(write, range(writers)))
    return StateStore(spark, root, base={"hired_employees": fact}).read("hired_employees")


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside malformed upload lines; they are written to their own table."""
    quarantined = upload.quarantine(read_table(spark, tables_dir, "upload_lines"))
    out = new_work_dir(spark, "quarantine") + "/quarantined_lines"
    quarantined.write.parquet(out)
    return spark.read.parquet(out)


def upload_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upload.quality_by_file(read_table(spark, tables_dir, "upload_lines"))


def bounded_upload_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept uploads of 1 to 1,000 lines; accepted, valid files are appended."""
    lines = read_table(spark, tables_dir, "upload_lines")
    store = StateStore(spark, new_work_dir(spark, "bounded-upload"))
    tx = store.begin("upload")
    upload.upload(lines.select("file_name", "line"), tx, max_rows=MAX_UPLOAD_ROWS)
    tx.commit()
    return upload.bounded(upload.quality_by_file(lines), MAX_UPLOAD_ROWS)


def reload_dimensions_from_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace departments and jobs by their newest good uploads; return both tables' rows."""
    deps, jobs_ = read_tables(spark, tables_dir, "departments", "jobs")
    store = StateStore(spark, new_work_dir(spark, "reload-dimensions"),
                       base={**given_state(spark, tables_dir), "departments": deps, "jobs": jobs_})
    tx = store.begin("reload")
    upload.reload_from_newest(read_table(spark, tables_dir, "upload_lines"), tx, ["departments", "jobs"])
    tx.commit()
    return store.read("departments").select(
        F.lit("departments").alias("table_name"), "id", F.col("department").alias("name")).unionByName(
        store.read("jobs").select(F.lit("jobs").alias("table_name"), "id", F.col("job").alias("name")))


def upsert_landed_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the latest landed correction of each already loaded employee; the corrected
    fact table is written to a new folder, never over the table it reads."""
    fact, landed = read_tables(spark, tables_dir, "hired_employees", "landed_rows")
    out = new_work_dir(spark, "corrected") + "/hired_employees"
    ingestion.apply_corrections(fact, landed).write.parquet(out)
    return spark.read.schema(HIRED_EMPLOYEES).parquet(out)
