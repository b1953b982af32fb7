"""Reference SQL for the key audits, written for DuckDB over the tables as views."""

from staffline.functions.parsing_sql import parse_hire_time_sql, parse_id_sql

EMPLOYEE_KEY_AUDIT_SQL = """
WITH per_row AS (
  SELECT id, name, datetime, department_id, job_id, COUNT(*) AS n
  FROM hired_employees GROUP BY ALL
)
SELECT id, CAST(SUM(n) AS BIGINT) AS row_count, CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM per_row GROUP BY id
HAVING SUM(n) > 1 OR id IS NULL
"""

DIMENSION_KEY_AUDIT_SQL = """
SELECT 'departments' AS table_name, id, COUNT(*) AS row_count FROM departments
GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
UNION ALL
SELECT 'jobs', id, COUNT(*) FROM jobs GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL
"""

ORPHAN_DEPARTMENT_AUDIT_SQL = """
SELECT department_id, COUNT(*) AS row_count FROM hired_employees e
WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = e.department_id)
GROUP BY department_id
"""

ORPHAN_JOB_AUDIT_SQL = """
SELECT job_id, COUNT(*) AS row_count FROM hired_employees e
WHERE job_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = e.job_id)
GROUP BY job_id
"""

CONFLICTING_STAGED_IDS_SQL = """
SELECT id, CAST(COUNT(DISTINCT coalesce(name, chr(0) || 'null')) AS INTEGER) AS distinct_names,
       COUNT(*) AS staged_count
FROM staged_rows WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(DISTINCT coalesce(name, chr(0) || 'null')) >= 2
"""

STALE_PROGRESS_FILES_SQL = """
WITH staged AS (SELECT file_name, COUNT(*) AS staged_count FROM staged_rows GROUP BY file_name)
SELECT coalesce(p.file_name, s.file_name) AS file_name, p.records_processed,
       coalesce(s.staged_count, 0) AS staged_count
FROM file_progress p FULL OUTER JOIN staged s ON p.file_name = s.file_name
WHERE coalesce(p.records_processed, 0) <> coalesce(s.staged_count, 0)
"""

GROWN_LANDED_FILES_SQL = """
WITH landed AS (SELECT file_name, COUNT(*) AS landed_count FROM landed_rows GROUP BY file_name)
SELECT p.file_name, p.total_records, l.landed_count,
       EXISTS (SELECT 1 FROM processed_files f WHERE f.file_name = p.file_name) AS listed_finished
FROM file_progress p JOIN landed l ON p.file_name = l.file_name
WHERE l.landed_count > p.total_records
"""

FILES_WITH_BLOCKED_ROWS_SQL = f"""
WITH typed AS (SELECT file_name, {parse_id_sql('id')} AS tid FROM landed_rows),
flagged AS (
  SELECT file_name,
         tid IS NULL OR tid IN (SELECT id FROM hired_employees WHERE id IS NOT NULL) AS blocked
  FROM typed
)
SELECT file_name, COUNT(*) AS row_count, CAST(SUM(CASE WHEN blocked THEN 1 ELSE 0 END) AS BIGINT) AS blocked_rows
FROM flagged GROUP BY file_name HAVING SUM(CASE WHEN blocked THEN 1 ELSE 0 END) > 0
"""

DATA_QUALITY_SUMMARY_SQL = f"""
WITH fact_ids AS (SELECT id, COUNT(*) AS n FROM hired_employees GROUP BY id),
staged_ids AS (SELECT id, COUNT(*) AS n FROM staged_rows GROUP BY id),
dep_ids AS (SELECT id, COUNT(*) AS n FROM departments GROUP BY id),
job_ids AS (SELECT id, COUNT(*) AS n FROM jobs GROUP BY id)
SELECT 'hired_employees' AS table_name, 'null_id' AS check_name,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM hired_employees
UNION ALL SELECT 'hired_employees', 'repeated_id',
       CAST(coalesce(SUM(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) FROM fact_ids
UNION ALL SELECT 'hired_employees', 'orphan_department', CAST(count(*) AS BIGINT)
  FROM hired_employees e WHERE department_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.id = e.department_id)
UNION ALL SELECT 'hired_employees', 'orphan_job', CAST(count(*) AS BIGINT)
  FROM hired_employees e WHERE job_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.id = e.job_id)
UNION ALL SELECT 'hired_employees', 'null_datetime',
  CAST(count(*) FILTER (WHERE datetime IS NULL) AS BIGINT) FROM hired_employees
UNION ALL SELECT 'staged_rows', 'null_id',
  CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM staged_rows
UNION ALL SELECT 'staged_rows', 'repeated_id',
  CAST(coalesce(SUM(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) FROM staged_ids
UNION ALL SELECT 'departments', 'repeated_id',
  CAST(coalesce(SUM(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) FROM dep_ids
UNION ALL SELECT 'jobs', 'repeated_id',
  CAST(coalesce(SUM(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0) AS BIGINT) FROM job_ids
UNION ALL SELECT 'landed_rows', 'invalid_id',
  CAST(count(*) FILTER (WHERE {parse_id_sql('id')} IS NULL) AS BIGINT) FROM landed_rows
UNION ALL SELECT 'landed_rows', 'bad_datetime',
  CAST(count(*) FILTER (WHERE datetime IS NOT NULL AND {parse_hire_time_sql('datetime')} IS NULL) AS BIGINT)
  FROM landed_rows
"""

EMPLOYEES_BY_ID_SQL = """
SELECT id, name, datetime, department_id, job_id,
       CASE WHEN id IS NOT NULL THEN dense_rank() OVER (ORDER BY id) END AS rank
FROM hired_employees
ORDER BY id NULLS LAST
"""
