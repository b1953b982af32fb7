"""Every exactly stated job against its reference SQL in DuckDB, on two table folders."""

import pytest

from staffline import jobs
from staffline.operators import landing_sql, quality_sql
from staffline.plans import ingestion_sql, upload_sql
from tests.helpers import assert_matches_sql, duck, rows_of

CASES = {
    "employee_key_audit": quality_sql.EMPLOYEE_KEY_AUDIT_SQL,
    "dimension_key_audit": quality_sql.DIMENSION_KEY_AUDIT_SQL,
    "orphan_department_audit": quality_sql.ORPHAN_DEPARTMENT_AUDIT_SQL,
    "orphan_job_audit": quality_sql.ORPHAN_JOB_AUDIT_SQL,
    "data_quality_summary": quality_sql.DATA_QUALITY_SUMMARY_SQL,
    "employees_by_id": quality_sql.EMPLOYEES_BY_ID_SQL,
    "conflicting_staged_ids": quality_sql.CONFLICTING_STAGED_IDS_SQL,
    "stale_progress_files": quality_sql.STALE_PROGRESS_FILES_SQL,
    "grown_landed_files": quality_sql.GROWN_LANDED_FILES_SQL,
    "files_with_blocked_rows": quality_sql.FILES_WITH_BLOCKED_ROWS_SQL,
    "landed_file_totals": landing_sql.LANDED_FILE_TOTALS_SQL,
    "coerce_landed_ids": landing_sql.COERCE_LANDED_IDS_SQL,
    "parse_hire_times": landing_sql.PARSE_HIRE_TIMES_SQL,
    "normalize_null_tokens": landing_sql.NORMALIZE_NULL_TOKENS_SQL,
    "conform_landed_rows": landing_sql.CONFORM_LANDED_ROWS_SQL,
    "rejected_landed_ids": landing_sql.REJECTED_LANDED_IDS_SQL,
    "landed_quality_by_file": landing_sql.LANDED_QUALITY_BY_FILE_SQL,
    "pending_landed_rows": ingestion_sql.PENDING_LANDED_ROWS_SQL,
    "next_ingest_batch": ingestion_sql.NEXT_INGEST_BATCH_SQL,
    "dedup_staging_by_id": ingestion_sql.DEDUP_STAGING_BY_ID_SQL,
    "dedup_staging_by_id_and_name": ingestion_sql.DEDUP_STAGING_BY_ID_AND_NAME_SQL,
    "merge_staging_into_employees": ingestion_sql.MERGE_STAGING_INTO_EMPLOYEES_SQL,
    "update_file_progress": ingestion_sql.UPDATE_FILE_PROGRESS_SQL,
    "mark_finished_files": ingestion_sql.MARK_FINISHED_FILES_SQL,
    "ingestion_status": ingestion_sql.INGESTION_STATUS_SQL,
    "ingest_tick": ingestion_sql.INGEST_TICK_SQL,
    "resume_after_stop": ingestion_sql.RESUME_AFTER_STOP_SQL,
    "reset_ingestion_state": ingestion_sql.RESET_INGESTION_STATE_SQL,
    "route_upload_files": upload_sql.ROUTE_UPLOAD_FILES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(getattr(jobs, name)(spark, tables), duck(tables), CASES[name])


def test_approx_distinct_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = dict(r[:2] for r in jobs.approx_distinct_hires_by_department(spark, tables).collect())
    exact = dict(duck(tables).sql(
        "SELECT department_id, COUNT(DISTINCT id) FROM hired_employees "
        "WHERE department_id IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_corrections_change_only_known_rows(spark, data_root):
    tables = f"{data_root}/odd"
    before = sorted(duck(tables).sql("SELECT id, name FROM hired_employees").fetchall(), key=str)
    corrected = jobs.upsert_landed_corrections(spark, tables)
    assert sorted(rows_of(corrected.select("id", "name")), key=str) == before
