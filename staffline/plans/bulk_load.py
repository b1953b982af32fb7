"""Bulk loads of headerless CSV files into the typed tables.

A bulk load appends every row of the files as typed by the schema; it neither deduplicates
nor checks keys (the audits in ``staffline.operators.quality`` report those). Loading the
same file twice appends its rows twice; use incremental ingestion for repeat-safe loads.

A record is malformed if its number of fields is not that of the table, or if one of its numbers cannot
be read. One malformed record fails the load, which then changes nothing, unless such records are to
be set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.parsing import csv_fields, parse_hire_time, parse_id
from staffline.schemas import EMPLOYEE_COLUMNS, SPECS_BY_TABLE, TableSpec
from staffline.sources.files import read_landing
from staffline.sources.records import read_records
from staffline.sources.store import Transaction


def typed_fields(fields: Column, spec: TableSpec) -> list[Column]:
    """The columns of a table from the text fields of a record."""
    columns = []
    for i, field in enumerate(spec.schema.fields):
        value = F.get(fields, F.lit(i))
        if field.name in spec.id_columns:
            value = parse_id(value)
        elif field.name in spec.time_columns:
            value = parse_hire_time(value)
        columns.append(value.cast(field.dataType).alias(field.name))
    return columns


def parsed_records(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Every record with its typed ``row`` and what is wrong with it as ``reason``: ``field_count``,
    ``bad_number`` or NULL."""
    # The output of a generator is made once, not for every expression that uses it.
    once = lambda column, name: F.explode(F.array(column)).alias(name)
    records = read_records(spark, path).select("*", once(csv_fields("line"), "fields"))
    records = records.select("*", once(F.struct(*typed_fields(F.col("fields"), spec)), "row"))
    unreadable = F.lit(False)
    for c in spec.id_columns:
        text = F.get("fields", F.lit(spec.columns.index(c)))
        unreadable = unreadable | (text.isNotNull() & F.col(f"row.{c}").isNull())
    reason = (F.when(F.size("fields") != spec.field_count, F.lit("field_count"))
              .when(unreadable, F.lit("bad_number")))
    return records.select("file_name", "line_no", "line", "row", reason.alias("reason"))


def read_typed_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The records of a headerless CSV file (or folder) for ``table``, typed; empty fields are NULL.

    The query fails at a malformed record.
    """
    records = parsed_records(spark, path, SPECS_BY_TABLE[table])
    where = F.format_string(f"%s, line %d: malformed record for {table} (%s)", "file_name", "line_no", "reason")
    checked = F.when(F.col("reason").isNull(), F.col("row")).otherwise(F.raise_error(where))
    return records.select(checked.alias("row")).select("row.*")


def bulk_load(spark: SparkSession, path: str, table: str, tx: Transaction,
              set_aside: bool = False) -> DataFrame:
    """Append the records of the CSV file (or folder) at ``path`` to ``table``; return them.

    A malformed record fails the load before anything is committed. With ``set_aside`` such records go
    to ``rejected_records`` as text, and the others are loaded.
    """
    if not set_aside:
        return tx.write(table, read_typed_csv(spark, path, table))
    parsed = tx.pin("bulk_records", parsed_records(spark, path, SPECS_BY_TABLE[table]))
    tx.write("rejected_records", parsed.where(F.col("reason").isNotNull()))
    return tx.write(table, parsed.where(F.col("reason").isNull()).select("row.*"))


def load_landing_folder(spark: SparkSession, root: str, tx: Transaction) -> DataFrame:
    """Load every CSV file under ``root`` into the fact table, setting aside rows that cannot
    be typed: an invalid id, or a department or job id that is present but not a number.

    Rejected rows keep their text and their file path relative to ``root``.
    """
    landed = read_landing(spark, root)
    marked = landed.select(
        "*",
        parse_id("id").alias("_id"), parse_id("department_id").alias("_dep"),
        parse_id("job_id").alias("_job"),
    )
    reject = (marked["_id"].isNull()
              | (marked["_dep"].isNull() & marked["department_id"].isNotNull())
              | (marked["_job"].isNull() & marked["job_id"].isNotNull()))
    rejected = marked.where(reject).select(
        "file_name", "id", "name", "datetime", "department_id", "job_id",
        F.when(F.col("_id").isNull(), "invalid_id").otherwise("invalid_key").alias("reason"),
    )
    loaded = marked.where(~reject).select(
        F.col("_id").alias("id"), "name", parse_hire_time("datetime").alias("datetime"),
        F.col("_dep").alias("department_id"), F.col("_job").alias("job_id"),
    )
    tx.write("rejected_rows", rejected)
    return tx.write("hired_employees", loaded.select(*EMPLOYEE_COLUMNS))
