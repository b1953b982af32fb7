"""Reference SQL for the landing stream's final state, written for DuckDB."""

from staffline.functions.parsing_sql import parse_hire_time_sql, parse_id_sql

_FIRST_COPIES = f"""
typed AS (
  SELECT file_name, {parse_id_sql('id')} AS id, name, datetime AS datetime_text,
         department_id AS department_id_text, job_id AS job_id_text FROM landed_rows
),
first_copies AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name, name NULLS LAST,
      datetime_text NULLS LAST, department_id_text NULLS LAST, job_id_text NULLS LAST) AS rn
    FROM typed WHERE id IS NOT NULL
  ) WHERE rn = 1 AND id NOT IN (SELECT id FROM hired_employees WHERE id IS NOT NULL)
)"""

_NEW_ROWS = (f"SELECT id, name, {parse_hire_time_sql('datetime_text')} AS datetime, "
             f"{parse_id_sql('department_id_text')} AS department_id, "
             f"{parse_id_sql('job_id_text')} AS job_id FROM first_copies")

STREAM_INGEST_LANDING_SQL = f"""
WITH {_FIRST_COPIES}
SELECT id, name, datetime, department_id, job_id FROM hired_employees
UNION ALL {_NEW_ROWS}
"""

STREAM_FILE_PROGRESS_SQL = f"""
WITH {_FIRST_COPIES},
received AS (
  SELECT file_name, COUNT(*) AS received_rows,
         CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS rejected_rows
  FROM typed GROUP BY file_name
),
loaded AS (SELECT file_name, COUNT(*) AS n FROM first_copies GROUP BY file_name)
SELECT r.file_name, r.received_rows, r.rejected_rows, coalesce(l.n, 0) AS loaded_rows,
       r.received_rows - r.rejected_rows - coalesce(l.n, 0) AS skipped_rows
FROM received r LEFT JOIN loaded l ON r.file_name = l.file_name
"""

STREAM_STALLED_FILES_SQL = """
WITH landed AS (
    SELECT file_name, count(*) AS landed_count,
           try_cast(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$', 1) AS DATE) AS landing_date
    FROM landed_rows GROUP BY file_name),
staged AS (
    SELECT file_name, count(*) AS staged_count, max(loaded_at) AS last_at FROM staged_rows GROUP BY file_name)
SELECT file_name, landed_count, coalesce(staged_count, 0) AS staged_count,
       coalesce(last_at, CAST(landing_date AS TIMESTAMP)) AS last_progress_at
FROM landed LEFT JOIN staged USING (file_name)
WHERE coalesce(staged_count, 0) < landed_count
  AND coalesce(last_at, CAST(landing_date AS TIMESTAMP))
      < (SELECT max(loaded_at) FROM staged_rows) - INTERVAL 5 MINUTE
"""
