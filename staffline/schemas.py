"""Schemas of the hiring tables, the ingestion state and the upload routing rules."""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTMENTS = _struct(("id", _L), ("department", _S))
JOBS = _struct(("id", _L), ("job", _S))
HIRED_EMPLOYEES = _struct(
    ("id", _L), ("name", _S), ("datetime", _TS), ("department_id", _L), ("job_id", _L)
)
EMPLOYEE_COLUMNS = HIRED_EMPLOYEES.fieldNames()

# Landed rows as the landing folder presents them: the file path relative to the landing
# root and the first five comma-separated fields as text.
LANDED_ROWS = _struct(
    ("file_name", _S), ("id", _S), ("name", _S), ("datetime", _S),
    ("department_id", _S), ("job_id", _S),
)
LANDED_FIELDS = LANDED_ROWS.fieldNames()[1:]

STAGED_ROWS = _struct(
    ("id", _L), ("name", _S), ("datetime", _TS), ("department_id", _L), ("job_id", _L),
    ("file_name", _S), ("loaded_at", _TS),
)
FILE_TOTALS = _struct(("file_name", _S), ("total_records", _L))
FILE_PROGRESS = _struct(
    ("file_name", _S), ("records_processed", _L), ("total_records", _L),
    ("last_processed_at", _TS),
)
PROCESSED_FILES = _struct(("file_name", _S), ("processed_at", _TS))
UPLOAD_LINES = _struct(("file_name", _S), ("line_no", _L), ("line", _S))

# Rows set aside by a load because a key field could not be typed.
REJECTED_ROWS = _struct(
    ("file_name", _S), ("id", _S), ("name", _S), ("datetime", _S),
    ("department_id", _S), ("job_id", _S), ("reason", _S),
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "jobs": JOBS,
    "hired_employees": HIRED_EMPLOYEES,
    "landed_rows": LANDED_ROWS,
    "staged_rows": STAGED_ROWS,
    "file_totals": FILE_TOTALS,
    "file_progress": FILE_PROGRESS,
    "processed_files": PROCESSED_FILES,
    "upload_lines": UPLOAD_LINES,
    "rejected_rows": REJECTED_ROWS,
}


class TableSpec:
    """How an uploaded CSV file maps to a table: its exact base name and positional columns."""

    def __init__(self, table: str, base_name: str, schema: T.StructType,
                 id_columns: tuple[str, ...], time_columns: tuple[str, ...] = ()):
        self.table = table
        self.base_name = base_name
        self.schema = schema
        self.columns = schema.fieldNames()
        self.id_columns = id_columns
        self.time_columns = time_columns

    @property
    def field_count(self) -> int:
        return len(self.columns)


# Upload routing: exact, case-sensitive base names and the table each one loads.
UPLOAD_SPECS: dict[str, TableSpec] = {
    "departments.csv": TableSpec("departments", "departments.csv", DEPARTMENTS, ("id",)),
    "jobs.csv": TableSpec("jobs", "jobs.csv", JOBS, ("id",)),
    "hired_employees.csv": TableSpec(
        "hired_employees", "hired_employees.csv", HIRED_EMPLOYEES,
        ("id", "department_id", "job_id"), ("datetime",),
    ),
}
SPECS_BY_TABLE: dict[str, TableSpec] = {s.table: s for s in UPLOAD_SPECS.values()}

# Largest batch an upload may append in one request.
MAX_UPLOAD_ROWS = 1000
# Rows staged per incremental tick.
DEFAULT_BATCH_SIZE = 1000

# Rows a landing stream inserted, with the file their winning copy came from.
LOADED_ROWS = _struct(*[(f.name, f.dataType) for f in HIRED_EMPLOYEES.fields], ("file_name", _S))
# Per landed file, what a landing stream did with its rows.
STREAM_FILE_PROGRESS = _struct(
    ("file_name", _S), ("received_rows", _L), ("rejected_rows", _L), ("loaded_rows", _L),
    ("skipped_rows", _L),
)
HIRES_REPORT = _struct(
    ("department_name", _S), ("job_name", _S), ("q1", _L), ("q2", _L), ("q3", _L), ("q4", _L)
)
UPLOAD_OUTCOMES = _struct(
    ("file_name", _S), ("target_table", _S), ("outcome", _S), ("rows_loaded", _L)
)
# Staged rows per file (NULL ids and repeats included), advanced by each tick's batch.
STAGED_COUNTS = _struct(("file_name", _S), ("records_processed", _L))
# Records set aside by a bulk load, as text, with what is wrong with them.
REJECTED_RECORDS = _struct(("file_name", _S), ("line_no", _L), ("line", _S), ("reason", _S))
# The fact table as published, one part per hire year.
EMPLOYEES_BY_YEAR = _struct(*[(f.name, f.dataType) for f in HIRED_EMPLOYEES.fields],
                            ("hire_year", T.IntegerType()))
# What every landing date changed in the hiring reports, and the reports as they stood after it.
_DATE = ("landing_date", T.DateType())
_PAIR = [(f.name, f.dataType) for f in HIRES_REPORT.fields]
_TOTALS = [("department_id", _L), ("department_name", _S), ("total_hires", _L)]
# Files that stalled or went on, as a stream noticed it.
STALL_EVENTS = _struct(("file_name", _S), ("landed_count", _L), ("staged_count", _L), ("last_micros", _L),
                       ("stalled", T.BooleanType()), ("epoch", _L))
TABLE_SCHEMAS.update({
    "stall_events": STALL_EVENTS,
    "landed_winners": LANDED_ROWS,
    "quarter_changes": _struct(_DATE, *_PAIR),
    "department_changes": _struct(_DATE, *_TOTALS),
    "quarters_by_date": _struct(_DATE, *_PAIR),
    "above_mean_by_date": _struct(_DATE, *_TOTALS),
    "employees_by_year": EMPLOYEES_BY_YEAR,
    "rejected_records": REJECTED_RECORDS,
    "staged_counts": STAGED_COUNTS,
    "landed_counts": FILE_TOTALS,
    "loaded_rows": LOADED_ROWS,
    "stream_file_progress": STREAM_FILE_PROGRESS,
    "hires_report": HIRES_REPORT,
    "upload_outcomes": UPLOAD_OUTCOMES,
})
