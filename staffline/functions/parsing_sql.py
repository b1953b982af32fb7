"""The typing rules written as DuckDB SQL expressions, for reference SQL in tests.

The SQL states each rule independently of the Spark expressions: numbers go through a
decimal cast and ``round``, hire times through ``try_strptime``.
"""

NUMBER_REGEX = r"[+-]?[0-9]+(\.[0-9]+)?"
HIRE_TIME_REGEX = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)


def parse_id_sql(text: str) -> str:
    """A 64-bit id from text, rounding half away from zero; NULL when not a number."""
    t = f"trim({text})"
    return (f"(CASE WHEN regexp_full_match({t}, '{NUMBER_REGEX}') "
            f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,9))) AS BIGINT) END)")


def parse_hire_time_sql(text: str) -> str:
    """Wall-clock time from hire-time text; zone and fraction dropped; NULL when invalid."""
    clock = f"coalesce(nullif(substr({text}, 12, 8), ''), '00:00:00')"
    return (f"(CASE WHEN regexp_full_match({text}, '{HIRE_TIME_REGEX}') "
            f"AND substr({text}, 1, 4) <> '0000' "
            f"THEN try_strptime(substr({text}, 1, 10) || ' ' || {clock}, '%Y-%m-%d %H:%M:%S') END)")
