"""Column expressions that type landed and uploaded text; all run inside the JVM."""

from staffline.functions.parsing import (
    csv_fields,
    is_blank,
    normalize_nulls,
    parse_hire_time,
    parse_id,
    validate_year,
    year_bounds,
    year_filter,
)

__all__ = [
    "csv_fields", "is_blank", "normalize_nulls", "parse_hire_time", "parse_id",
    "validate_year", "year_bounds", "year_filter",
]
