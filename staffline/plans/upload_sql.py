"""Reference SQL for upload routing and bulk-load round trips, written for DuckDB."""

from staffline.functions.parsing_sql import parse_hire_time_sql, parse_id_sql

ROUTE_UPLOAD_FILES_SQL = """
SELECT file_name, base_name,
  CASE base_name WHEN 'departments.csv' THEN 'departments' WHEN 'jobs.csv' THEN 'jobs'
                 WHEN 'hired_employees.csv' THEN 'hired_employees' END AS target_table
FROM (SELECT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base_name
      FROM (SELECT DISTINCT file_name FROM upload_lines))
"""

BULK_LOAD_DEPARTMENTS_SQL = "SELECT id, department FROM departments"
BULK_LOAD_JOBS_SQL = "SELECT id, job FROM jobs"
BULK_LOAD_HIRED_EMPLOYEES_SQL = "SELECT id, name, datetime, department_id, job_id FROM hired_employees"

BULK_LOAD_LANDING_FOLDER_SQL = f"""
SELECT {parse_id_sql('id')} AS id, name, {parse_hire_time_sql('datetime')} AS datetime,
       {parse_id_sql('department_id')} AS department_id, {parse_id_sql('job_id')} AS job_id
FROM landed_rows
WHERE {parse_id_sql('id')} IS NOT NULL
  AND (department_id IS NULL OR {parse_id_sql('department_id')} IS NOT NULL)
  AND (job_id IS NULL OR {parse_id_sql('job_id')} IS NOT NULL)
"""

LIST_LANDING_FILES_SQL = """
SELECT file_name, CAST(SUM(strlen(concat_ws(',', coalesce(id, ''), coalesce(name, ''),
       coalesce(datetime, ''), coalesce(department_id, ''), coalesce(job_id, ''))) + 1) AS BIGINT)
       AS size_bytes
FROM landed_rows GROUP BY file_name
"""
