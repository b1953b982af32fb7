"""Reference SQL for the ingestion steps, written for DuckDB over the given state as views.

Tick time 2025-01-01 00:00:00 and batch size 1,000, as the jobs in ``staffline.jobs`` use.
"""

from staffline.functions.parsing_sql import parse_hire_time_sql, parse_id_sql

TICK = "TIMESTAMP '2025-01-01 00:00:00'"

PENDING_LANDED_ROWS_SQL = f"""
SELECT file_name, id, name, datetime, department_id, job_id FROM (
  SELECT file_name, {parse_id_sql('id')} AS id, name, datetime, department_id, job_id
  FROM landed_rows
) t
WHERE id IS NOT NULL
  AND id NOT IN (SELECT id FROM staged_rows WHERE id IS NOT NULL)
  AND id NOT IN (SELECT id FROM hired_employees WHERE id IS NOT NULL)
  AND file_name NOT IN (SELECT file_name FROM file_progress WHERE records_processed >= total_records)
"""

NEXT_INGEST_BATCH_SQL = f"""
SELECT id, name, {parse_hire_time_sql('datetime')} AS datetime,
       {parse_id_sql('department_id')} AS department_id, {parse_id_sql('job_id')} AS job_id,
       file_name, {TICK} AS loaded_at
FROM ({PENDING_LANDED_ROWS_SQL}) p
ORDER BY id, file_name, name NULLS LAST, datetime NULLS LAST, department_id NULLS LAST,
         job_id NULLS LAST
LIMIT 1000
"""

_EARLIEST = ("loaded_at NULLS LAST, file_name NULLS LAST, name NULLS LAST, datetime NULLS LAST, "
             "department_id NULLS LAST, job_id NULLS LAST")
_COLUMNS = "id, name, datetime, department_id, job_id, file_name, loaded_at"

DEDUP_STAGING_BY_ID_SQL = f"""
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_EARLIEST}) AS rn
  FROM staged_rows WHERE id IS NOT NULL
) WHERE rn = 1
"""

DEDUP_STAGING_BY_ID_AND_NAME_SQL = f"""
SELECT {_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id, name ORDER BY loaded_at NULLS LAST, file_name NULLS LAST,
    datetime NULLS LAST, department_id NULLS LAST, job_id NULLS LAST) AS rn
  FROM staged_rows
) WHERE rn = 1
"""

MERGE_STAGING_INTO_EMPLOYEES_SQL = f"""
WITH src AS ({DEDUP_STAGING_BY_ID_SQL})
SELECT e.id, e.name,
  CASE WHEN s.id IS NOT NULL THEN s.datetime ELSE e.datetime END AS datetime,
  CASE WHEN s.id IS NOT NULL THEN s.department_id ELSE e.department_id END AS department_id,
  CASE WHEN s.id IS NOT NULL THEN s.job_id ELSE e.job_id END AS job_id
FROM hired_employees e LEFT JOIN src s ON e.id = s.id
UNION ALL
SELECT id, name, datetime, department_id, job_id FROM src
WHERE id NOT IN (SELECT id FROM hired_employees WHERE id IS NOT NULL)
"""

_LANDED_COUNTS = "SELECT file_name, COUNT(*) AS n FROM landed_rows GROUP BY file_name"

UPDATE_FILE_PROGRESS_SQL = f"""
WITH staged AS (SELECT file_name, COUNT(*) AS n FROM staged_rows GROUP BY file_name),
landed AS ({_LANDED_COUNTS}),
upd AS (
  SELECT s.file_name, s.n AS records_processed, l.n AS total_records, {TICK} AS last_processed_at
  FROM staged s JOIN landed l ON s.file_name = l.file_name
)
SELECT * FROM file_progress WHERE file_name NOT IN (SELECT file_name FROM upd)
UNION ALL SELECT * FROM upd
"""

MARK_FINISHED_FILES_SQL = f"""
WITH landed AS ({_LANDED_COUNTS})
SELECT file_name, processed_at FROM processed_files
UNION ALL
SELECT DISTINCT p.file_name, {TICK}
FROM file_progress p JOIN landed l ON p.file_name = l.file_name
WHERE p.records_processed >= l.n
  AND p.file_name NOT IN (SELECT file_name FROM processed_files)
"""

INGESTION_STATUS_SQL = f"""
WITH landed AS ({_LANDED_COUNTS}),
staged AS (SELECT file_name, COUNT(*) AS n FROM staged_rows GROUP BY file_name),
pending AS (SELECT file_name, COUNT(*) AS n FROM ({PENDING_LANDED_ROWS_SQL}) GROUP BY file_name),
files AS (SELECT file_name FROM landed UNION SELECT file_name FROM file_progress)
SELECT f.file_name, coalesce(l.n, 0) AS landed_count, coalesce(s.n, 0) AS staged_count,
       coalesce(pd.n, 0) AS pending_count, p.records_processed, p.total_records,
       f.file_name IN (SELECT file_name FROM processed_files) AS finished
FROM files f
LEFT JOIN landed l ON f.file_name = l.file_name
LEFT JOIN staged s ON f.file_name = s.file_name
LEFT JOIN pending pd ON f.file_name = pd.file_name
LEFT JOIN file_progress p ON f.file_name = p.file_name
"""


def _merged_target(staged: str) -> str:
    return f"""
WITH staged_all AS ({staged}),
earliest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_EARLIEST}) AS rn
    FROM staged_all WHERE id IS NOT NULL
  ) WHERE rn = 1
)
SELECT id, name, datetime, department_id, job_id FROM hired_employees
UNION ALL
SELECT id, name, datetime, department_id, job_id FROM earliest
WHERE id NOT IN (SELECT id FROM hired_employees WHERE id IS NOT NULL)
"""


INGEST_TICK_SQL = _merged_target(
    f"SELECT {_COLUMNS} FROM staged_rows UNION ALL SELECT {_COLUMNS} FROM ({NEXT_INGEST_BATCH_SQL})"
)

RESUME_AFTER_STOP_SQL = _merged_target(f"SELECT {_COLUMNS} FROM staged_rows")

RESET_INGESTION_STATE_SQL = """
SELECT table_name, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('hired_employees'), ('staged_rows'), ('file_totals'), ('file_progress'),
             ('processed_files')) t(table_name)
UNION ALL SELECT 'departments', COUNT(*) FROM departments
UNION ALL SELECT 'jobs', COUNT(*) FROM jobs
"""
