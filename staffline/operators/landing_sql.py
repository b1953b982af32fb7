"""Reference SQL for typing and checking landed rows, written for DuckDB."""

from staffline.functions.parsing_sql import parse_hire_time_sql, parse_id_sql

LANDED_FILE_TOTALS_SQL = """
SELECT file_name, COUNT(*) AS total_records FROM landed_rows GROUP BY file_name
"""

COERCE_LANDED_IDS_SQL = f"""
SELECT id_text, {parse_id_sql('id_text')} AS id, {parse_id_sql('id_text')} IS NOT NULL AS valid
FROM (SELECT DISTINCT id AS id_text FROM landed_rows WHERE id IS NOT NULL)
"""

PARSE_HIRE_TIMES_SQL = f"""
SELECT datetime_text, {parse_hire_time_sql('datetime_text')} AS hire_time
FROM (SELECT DISTINCT datetime AS datetime_text FROM landed_rows WHERE datetime IS NOT NULL)
"""

NORMALIZE_NULL_TOKENS_SQL = """
SELECT file_name,
  CASE WHEN id IN ('', 'NA') THEN NULL ELSE id END AS id,
  CASE WHEN name IN ('', 'NA') THEN NULL ELSE name END AS name,
  CASE WHEN datetime IN ('', 'NA') THEN NULL ELSE datetime END AS datetime,
  CASE WHEN department_id IN ('', 'NA') THEN NULL ELSE department_id END AS department_id,
  CASE WHEN job_id IN ('', 'NA') THEN NULL ELSE job_id END AS job_id
FROM landed_rows
"""

_TYPED = f"""
SELECT file_name, id AS id_text, {parse_id_sql('id')} AS id, name,
       datetime AS datetime_text, {parse_hire_time_sql('datetime')} AS datetime,
       department_id AS department_id_text, {parse_id_sql('department_id')} AS department_id,
       job_id AS job_id_text, {parse_id_sql('job_id')} AS job_id
FROM landed_rows
"""

CONFORM_LANDED_ROWS_SQL = f"""
SELECT file_name, id, name, datetime, department_id, job_id,
  CAST((id_text IS NOT NULL AND id IS NULL)::INT + (datetime_text IS NOT NULL AND datetime IS NULL)::INT
     + (department_id_text IS NOT NULL AND department_id IS NULL)::INT
     + (job_id_text IS NOT NULL AND job_id IS NULL)::INT AS INTEGER) AS bad_values,
  id IS NULL AS rejected
FROM ({_TYPED})
"""

REJECTED_LANDED_IDS_SQL = f"""
SELECT file_name, id AS id_text,
       CASE WHEN id IS NULL OR id = '' THEN 'missing' ELSE 'invalid' END AS reason
FROM landed_rows WHERE {parse_id_sql('id')} IS NULL
"""

LANDED_QUALITY_BY_FILE_SQL = f"""
WITH t AS ({_TYPED}),
id_counts AS (SELECT id, COUNT(*) AS n FROM t WHERE id IS NOT NULL GROUP BY id)
SELECT file_name, COUNT(*) AS row_count,
  CAST(count(*) FILTER (WHERE id_text IS NULL OR id_text = '') AS BIGINT) AS missing_ids,
  CAST(count(*) FILTER (WHERE NOT (id_text IS NULL OR id_text = '') AND t.id IS NULL) AS BIGINT) AS invalid_ids,
  CAST(count(*) FILTER (WHERE t.id IN (SELECT id FROM id_counts WHERE n > 1)) AS BIGINT) AS repeated_id_rows,
  CAST(count(*) FILTER (WHERE datetime_text IS NOT NULL AND datetime IS NULL) AS BIGINT) AS bad_times,
  CAST(count(*) FILTER (WHERE (department_id_text IS NOT NULL AND department_id IS NULL)
                           OR (job_id_text IS NOT NULL AND job_id IS NULL)) AS BIGINT) AS bad_keys
FROM t GROUP BY file_name
"""
