"""Typing rules for landed and uploaded text.

Every rule is a composition of built-in Spark SQL functions, so it stays inside whole-stage
code generation and never calls back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An id is an optional sign, digits, and optionally a dot followed by digits.
NUMBER_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?$"

# A hire time: YYYY-MM-DD, optionally T or one space and HH:MM:SS, optionally a dot and
# 1 to 9 fraction digits, optionally Z or a +HH:MM / -HH:MM offset.
HIRE_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.[0-9]{1,9})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)

# Stands for a comma that separates fields while a CSV line is cut up; no text file holds it.
_SEPARATOR = "\x01"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id(text: ColumnOrName) -> Column:
    """Type id text as a 64-bit integer; NULL when the text is not a number.

    Surrounding blanks are trimmed. A fraction rounds half away from zero (``7.5`` gives 8,
    ``-7.5`` gives -8), as the cast to a decimal does. Values outside the signed 64-bit range
    give NULL. The expression is kept short: rows have several ids, and the JVM only compiles
    methods of up to 8,000 bytes of bytecode.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_hire_time(text: ColumnOrName) -> Column:
    """Type hire-time text as a wall-clock ``timestamp_ntz`` in whole seconds.

    The written date and clock time are kept: a zone or offset is dropped, not applied, and
    a fraction is truncated. A bare date gives midnight. Impossible dates or times and any
    other layout give NULL. Nothing depends on the session time zone.

    The layout is checked by one regex; the date and clock then sit at fixed positions and
    a ``try_cast`` to ``timestamp_ntz`` rejects impossible values (Feb 30, hour 24, second 60).
    """
    t = _col(text)
    clock = F.substring(t, 12, 8)
    wall = F.concat(F.substring(t, 1, 10), F.lit(" "),
                    F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(
        t.rlike(HIRE_TIME_PATTERN) & (F.substring(t, 1, 4) != "0000"),
        wall.try_cast("timestamp_ntz"),
    )


def is_blank(text: ColumnOrName) -> Column:
    """True for NULL or empty text."""
    c = _col(text)
    return c.isNull() | (c == "")


def normalize_nulls(df, tokens: Iterable[str] = (), columns: Iterable[str] | None = None):
    """Turn empty text and exact (case-sensitive, untrimmed) null tokens into NULL."""
    tokens = list(tokens)
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    ]
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in names:
            missing = c == ""
            if tokens:
                missing = missing | c.isin(tokens)
            c = F.when(~missing | c.isNull(), c)
        out.append(c.alias(name))
    return df.select(*out)


def csv_fields(line: ColumnOrName) -> Column:
    """Split one CSV line into its fields, as ``array<string>``.

    Commas outside double quotes separate fields. A field enclosed in double quotes loses
    the enclosing quotes and each doubled quote inside becomes one quote. A trailing carriage
    return is dropped. An empty field, quoted or not, is NULL.
    """
    text = F.regexp_replace(_col(line), "\r$", "")
    # Cut at the quotes, every other piece lies outside them: only its commas separate fields.
    pieces = F.transform(F.split(text, '"', -1), lambda piece, n: F.when(
        n % 2 == 0, F.translate(piece, ",", _SEPARATOR)).otherwise(piece))
    fields = F.split(F.array_join(pieces, '"'), _SEPARATOR, -1)

    def clean(field: Column) -> Column:
        quoted = field.rlike(r'^"[\s\S]*"$') & (F.length(field) >= 2)
        inner = F.regexp_replace(F.regexp_extract(field, r'^"([\s\S]*)"$', 1), '""', '"')
        value = F.when(quoted, inner).otherwise(field)
        return F.when(value != "", value)

    plain = F.transform(F.split(text, ",", -1), lambda field: F.when(field != "", field))
    return F.when(F.contains(text, F.lit('"')), F.transform(fields, clean)).otherwise(plain)


def validate_year(year: str | int) -> int:
    """Accept a year given as non-empty ASCII digits; raise ``ValueError`` otherwise."""
    text = str(year)
    if not text or not all("0" <= ch <= "9" for ch in text):
        raise ValueError(f"year must be written with digits only, got {text!r}")
    return int(text)


def year_bounds(year: int) -> tuple[Column, Column | None]:
    """Half-open wall-clock bounds of a calendar year as ``timestamp_ntz`` literals."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = None if year >= 9999 else F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return start, end


def year_filter(ts: ColumnOrName, year: int) -> Column:
    """A range predicate on ``ts`` for one calendar year; Parquet can push both bounds."""
    if year < 1 or year > 9999:
        return F.lit(False)
    c = _col(ts)
    start, end = year_bounds(year)
    cond = c >= start
    if end is not None:
        cond = cond & (c < end)
    return cond
