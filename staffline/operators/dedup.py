"""Keep one row per key, chosen by an explicit order.

The winner is found with ``min`` over a struct of the ordering columns followed by the rest
of the row. ``min`` is an ordinary aggregate, so Spark combines rows map-side before the
shuffle: a key that holds a third of all rows still sends only one row per map task, which a
window with ``row_number`` cannot do (it shuffles and sorts every row of the key in one
task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(order: Sequence[str]) -> list:
    """Struct fields that sort ascending with NULLs last on each of ``order``."""
    fields = []
    for i, name in enumerate(order):
        fields.append(F.col(name).isNull().alias(f"_o{i}_null"))
        fields.append(F.col(name).alias(f"_o{i}"))
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys group together): the first by ``order``.

    Ordering is ascending, byte-wise for text, NULLs last, and the remaining columns break
    any tie, so the result is deterministic; rows equal in every column are interchangeable.
    """
    rest = [c for c in df.columns if c not in keys]
    tie = [c for c in rest if c not in order]
    payload = F.struct(*first_by(list(order) + tie), *[F.col(c).alias(f"_v_{c}") for c in rest])
    picked = df.groupBy(*keys).agg(F.min(payload).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first._v_{c}").alias(c) for c in rest]).select(
        *df.columns
    )
