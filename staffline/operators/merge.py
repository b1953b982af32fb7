"""Upserts on plain DataFrames.

The default catalog cannot ``MERGE`` into Parquet, so an upsert returns the merged rows as a
new DataFrame and the caller writes them to a new location; nothing overwrites its own input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL distinct values of ``key``; duplicates are combined before the shuffle."""
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def anti_join_keys(rows: DataFrame, known: DataFrame, key: str, known_key: str | None = None) -> DataFrame:
    """Rows of ``rows`` whose ``key`` matches no ``known`` key; a NULL key always survives.

    NULL keys bypass the join, so that many NULLs never pile into one shuffle partition.
    """
    known_key = known_key or key
    keys = known.select(F.col(known_key).alias("_known")).where(F.col("_known").isNotNull())
    nulls = rows.where(F.col(key).isNull())
    kept = rows.where(F.col(key).isNotNull()).join(
        keys, F.col(key) == F.col("_known"), "left_anti"
    )
    return kept.unionByName(nulls)


def unique_keys(source: DataFrame, key: str) -> DataFrame:
    """``source`` without NULL keys; the query fails if a key occurs more than once."""
    rows = F.struct(*source.columns)
    repeated = F.concat(F.lit(f"repeated source key {key} = "), F.col(key).cast("string"))
    return (source.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count("*").alias("_copies"), F.first(rows).alias("_row"))
            .select(F.when(F.col("_copies") == 1, F.col("_row"))
                    .otherwise(F.raise_error(repeated)).alias("_row"))
            .select("_row.*"))


def upsert(target: DataFrame, source: DataFrame, key: str, update_columns: Sequence[str],
           keep_when_missing: bool = False) -> DataFrame:
    """Merge ``source`` into ``target`` on ``key``.

    Target rows whose key matches a source row take ``update_columns`` from it, NULLs
    included unless ``keep_when_missing``; their other columns are kept. Repeated target rows of one key are each updated.
    Target rows with a NULL or unmatched key are unchanged. Source rows whose key is not in
    the target are inserted. Nothing is deleted. A key that ``source`` holds more than once fails the
    query. Both sides are read once and meet in one join.
    """
    cols = target.columns
    # NULL keys match nothing; a hash of the row spreads them over the tasks of the join.
    spread = F.when(F.col(key).isNull(), F.xxhash64(*cols)).otherwise(0)
    held = target.select(*cols, F.lit(True).alias("_held"), spread.alias("_spread"))
    source = unique_keys(source, key).select(
        F.lit(True).alias("_given"), F.when(F.col(key).isNull(), 1).otherwise(0).alias("_src_spread"),
        *[F.col(c).alias(f"_src_{c}") for c in cols])
    joined = held.join(source, (F.col(key) == F.col(f"_src_{key}"))
                       & (F.col("_spread") == F.col("_src_spread")), "full")

    def merged(c: str) -> Column:
        taken = F.coalesce(f"_src_{c}", c) if keep_when_missing else F.col(f"_src_{c}")
        from_source = F.col("_held").isNull() if c not in update_columns else F.col("_given")
        return F.when(from_source, taken).otherwise(F.col(c)).alias(c)

    return joined.select(*map(merged, cols))


def insert_missing(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose non-NULL ``key`` is absent from ``target``."""
    candidates = rows.where(F.col(key).isNotNull())
    return anti_join_keys(candidates, target, key)
