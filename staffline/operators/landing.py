"""Typing and checking rows of the landing folder (all fields arrive as text)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.parsing import normalize_nulls, parse_hire_time, parse_id
from staffline.schemas import EMPLOYEE_COLUMNS

KEY_FIELDS = ("department_id", "job_id")


def coerce_ids(landed: DataFrame, column: str = "id") -> DataFrame:
    """Each distinct non-NULL id text with its 64-bit value and whether it is valid."""
    texts = landed.select(F.col(column).alias("id_text")).where(F.col("id_text").isNotNull())
    typed = texts.distinct().select("id_text", parse_id("id_text").alias("id"))
    return typed.select("id_text", "id", F.col("id").isNotNull().alias("valid"))


def hire_times(landed: DataFrame, column: str = "datetime") -> DataFrame:
    """Each distinct non-NULL hire-time text with its parsed wall-clock time."""
    texts = landed.select(F.col(column).alias("datetime_text")).where(
        F.col("datetime_text").isNotNull()
    )
    return texts.distinct().select("datetime_text", parse_hire_time("datetime_text").alias("hire_time"))


def normalize_landed(landed: DataFrame, tokens: Iterable[str] = ("NA",)) -> DataFrame:
    """Landed rows with empty text and the given null tokens turned into NULL."""
    return normalize_nulls(landed, tokens, columns=[c for c in landed.columns if c != "file_name"])


def typed_landed(landed: DataFrame) -> DataFrame:
    """Landed rows typed to the fact schema, keeping the text next to each typed field."""
    return landed.select(
        "file_name",
        F.col("id").alias("id_text"), parse_id("id").alias("id"),
        "name",
        F.col("datetime").alias("datetime_text"), parse_hire_time("datetime").alias("datetime"),
        F.col("department_id").alias("department_id_text"),
        parse_id("department_id").alias("department_id"),
        F.col("job_id").alias("job_id_text"), parse_id("job_id").alias("job_id"),
    )


def _untyped(text: str, value: str) -> F.Column:
    return (F.col(text).isNotNull() & F.col(value).isNull()).cast("int")


def conform(landed: DataFrame) -> DataFrame:
    """Every landed row typed to the fact schema, with its count of untypable fields.

    ``bad_values`` counts id, datetime, department_id and job_id text that typed to NULL;
    ``rejected`` is true when the typed id is NULL.
    """
    t = typed_landed(landed)
    bad = (_untyped("id_text", "id") + _untyped("datetime_text", "datetime")
           + _untyped("department_id_text", "department_id") + _untyped("job_id_text", "job_id"))
    return t.select(
        "file_name", "id", "name", "datetime", "department_id", "job_id",
        bad.cast("int").alias("bad_values"), F.col("id").isNull().alias("rejected"),
    )


def rejected_ids(landed: DataFrame) -> DataFrame:
    """Landed rows whose id is missing (NULL or empty) or not a number."""
    rows = landed.select("file_name", F.col("id").alias("id_text"),
                         parse_id("id").alias("_id"))
    return rows.where(F.col("_id").isNull()).select(
        "file_name", "id_text",
        F.when(F.col("id_text").isNull() | (F.col("id_text") == ""), "missing")
        .otherwise("invalid").alias("reason"),
    )


def file_totals(landed: DataFrame) -> DataFrame:
    """Rows per landed file, every row counted (repeats, junk and NULL ids included)."""
    return landed.groupBy("file_name").agg(F.count("*").alias("total_records"))


def quality_by_file(landed: DataFrame) -> DataFrame:
    """Per landed file: rows, missing and invalid ids, ids repeated anywhere in the landing,
    unparsable hire times and untypable department or job ids.

    Repeats are found with two aggregations (per file and id, then per id), both combined
    map-side, so a hot id never gathers its rows in one task.
    """
    t = typed_landed(landed)
    flags = t.select(
        "file_name", "id",
        (F.col("id_text").isNull() | (F.col("id_text") == "")).alias("_missing"),
        (F.col("datetime_text").isNotNull() & F.col("datetime").isNull()).alias("_bad_time"),
        ((F.col("department_id_text").isNotNull() & F.col("department_id").isNull())
         | (F.col("job_id_text").isNotNull() & F.col("job_id").isNull())).alias("_bad_key"),
    )
    per_file_id = flags.groupBy("file_name", "id").agg(
        F.count("*").alias("_rows"),
        F.sum(F.col("_missing").cast("long")).alias("_missing"),
        F.sum(F.col("_bad_time").cast("long")).alias("_bad_time"),
        F.sum(F.col("_bad_key").cast("long")).alias("_bad_key"),
    )
    per_id = per_file_id.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.sum("_rows").alias("_id_rows")
    )
    joined = per_file_id.join(per_id, "id", "left")
    return joined.groupBy("file_name").agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_missing").alias("missing_ids"),
        F.sum(F.when(F.col("id").isNull(), F.col("_rows") - F.col("_missing")).otherwise(0))
        .alias("invalid_ids"),
        F.sum(F.when(F.col("_id_rows") > 1, F.col("_rows")).otherwise(0)).alias("repeated_id_rows"),
        F.sum("_bad_time").alias("bad_times"),
        F.sum("_bad_key").alias("bad_keys"),
    ).select(
        "file_name", *[F.col(c).cast("bigint").alias(c) for c in
                       ["row_count", "missing_ids", "invalid_ids", "repeated_id_rows",
                        "bad_times", "bad_keys"]]
    )


def landing_date(file_name: str) -> Column:
    """The landing date of a file, which is the name of the folder that holds it, or NULL."""
    folder = F.try_element_at(F.split(file_name, "/"), F.lit(-2))
    return F.when(folder.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parse_hire_time(folder)).cast("date")


# Which landed copy of an id is its record: the one in the latest file (file names start with their
# landing date), then the greatest remaining text.
COPY_ORDER = ["file_name", "name", "datetime", "department_id", "job_id"]


def winning_copies(landed: DataFrame, *keys: str) -> DataFrame:
    """The latest cleanly typed landed copy of each id, or of each id and ``keys``, as the struct ``copy``.

    Structs of several calls can be compared: the greater one is the later copy. Copies with a field
    that fails typing are left out. Copies are combined before they are shuffled.
    """
    typed = landed.select(
        *keys, parse_id("id").alias("id"), parse_hire_time("datetime").alias("_time"),
        parse_id("department_id").alias("_dep"), parse_id("job_id").alias("_job"),
        *[F.col(c).alias(f"_t_{c}") for c in COPY_ORDER])
    clean = typed.where(
        F.col("id").isNotNull()
        & (F.col("_t_datetime").isNull() | F.col("_time").isNotNull())
        & (F.col("_t_department_id").isNull() | F.col("_dep").isNotNull())
        & (F.col("_t_job_id").isNull() | F.col("_job").isNotNull()))
    return clean.groupBy(*keys, "id").agg(F.max(F.struct(
        *[F.col(f"_t_{c}").alias(f"{c}_text") for c in COPY_ORDER], F.col("_time").alias("datetime"),
        F.col("_dep").alias("department_id"), F.col("_job").alias("job_id"))).alias("copy"))


def latest_copies(landed: DataFrame, *keys: str) -> DataFrame:
    """The typed record that ``winning_copies`` picks per id, or per id and ``keys``."""
    return winning_copies(landed, *keys).select(
        *keys, "id", F.col("copy.name_text").alias("name"), "copy.datetime", "copy.department_id",
        "copy.job_id")


def time_skew_by_file(landed: DataFrame) -> DataFrame:
    """Per landed file, how many days its hire times reach back from the landing date.

    The landing date is the name of the folder that holds the file. ``p95_days_back`` is the
    smallest distance that 95% of the readable hire times do not exceed.
    """
    days = landed.select("file_name", landing_date("file_name").alias("landing_date"),
                         parse_hire_time("datetime").cast("date").alias("_hired")).withColumn(
        "_days", F.datediff("landing_date", "_hired"))
    return days.groupBy("file_name", "landing_date").agg(
        F.count("_hired").alias("timed_rows"),
        F.expr("CAST(percentile_disc(0.95) WITHIN GROUP (ORDER BY _days) AS INT)").alias("p95_days_back"),
        F.max("_days").alias("max_days_back"))


def reconcile(landed: DataFrame, fact: DataFrame) -> DataFrame:
    """Per landed file, whether its rows reached the fact table, and with the same values.

    Every landed row counts once: ``equal_rows`` if some fact row has the same five values (NULL
    equals NULL), ``different_rows`` if only its id is there, ``absent_rows`` if not even that,
    and ``invalid_rows`` if its id is missing or not a number. Repeated fact rows count once.
    """
    typed = landed.select("file_name", parse_id("id").alias("id"), "name",
                          parse_hire_time("datetime").alias("datetime"),
                          parse_id("department_id").alias("department_id"),
                          parse_id("job_id").alias("job_id"))
    valid = typed.where(F.col("id").isNotNull()).alias("l")
    known = fact.where(F.col("id").isNotNull())
    same = known.select(*EMPLOYEE_COLUMNS).distinct().withColumn("_same", F.lit(True)).alias("f")
    on = F.col("l.id") == F.col("f.id")
    for c in EMPLOYEE_COLUMNS[1:]:
        on = on & F.col(f"l.{c}").eqNullSafe(F.col(f"f.{c}"))
    compared = valid.join(same, on, "left").select("file_name", "l.id", "_same")
    held = known.select("id").distinct().withColumn("_held", F.lit(True))
    # Rows without an id stay out of the joins, where they would all meet in one task.
    states = compared.join(held, "id", "left").select(
        "file_name", F.when(F.col("_same"), "equal").when(F.col("_held"), "different")
        .otherwise("absent").alias("state"))
    states = states.unionByName(typed.where(F.col("id").isNull())
                                .select("file_name", F.lit("invalid").alias("state")))
    return states.groupBy("file_name").agg(
        *[F.count_if(F.col("state") == s).alias(f"{s}_rows")
          for s in ("equal", "different", "absent", "invalid")])
