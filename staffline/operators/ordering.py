"""Global ordering and ranking without a window over all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.session import new_work_dir

# Up to here Spark's own top-k is best: every task keeps its best rows, one task merges them.
TOP_K_ROWS = 10_000


def with_position(df: DataFrame, order: Sequence[str], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Every row with its place in the ascending order of the columns ``order``, from 1.

    NULLs come last; any sortable type will do. The rows are cut into ranges, sorted there and
    written once, each with its number within its range. The number of rows in all lower ranges, a
    table with one row per range, makes it a global position.
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, "ordered")
    keys = [F.asc_nulls_last(c) for c in order]
    # The id of a sorted row holds its range in the upper bits and its number there in the lower 33.
    ranges = [partitions] if partitions else []
    (df.repartitionByRange(*ranges, *keys).sortWithinPartitions(*keys)
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder))
    rows = spark.read.parquet(folder).withColumn("_range", F.shiftright("_row", 33))
    ranges = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_offset"))
    within = F.col("_row") - F.shiftleft("_range", 33)
    return rows.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_offset") + within + 1).cast("bigint").alias(name))


def lowest(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in the ascending order of the columns ``order``, NULLs last.

    ``order`` starts with a number. Many rows are not brought into one task: a quantile of that
    number, taken a little too high, leaves few more rows than needed, and those are numbered.
    """
    if n <= TOP_K_ROWS:
        return df.orderBy(*[F.asc_nulls_last(c) for c in order]).limit(n)
    total, error = df.count(), 0.005
    if n >= total:
        return df
    cut = df.approxQuantile(order[0], [min(1.0, n / total + 2 * error)], error)
    near = df.where(F.col(order[0]) <= cut[0]) if cut else df
    # Quantiles leave NULLs out, so they may be too low where many rows have none.
    if cut and near.count() < n:
        near = df
    return with_position(near, order, "_position").where(F.col("_position") <= n).drop("_position")


def dense_rank_keys(keys: DataFrame, key: str, rank: str = "rank",
                    partitions: int | None = None) -> DataFrame:
    """Rank distinct non-NULL ``key`` values from 1 in ascending order."""
    return with_position(keys.select(key).where(F.col(key).isNotNull()).distinct(), [key], rank,
                         partitions)


def sort_with_rank(df: DataFrame, key: str, rank: str = "rank") -> DataFrame:
    """Every row of ``df`` ordered by ``key`` (NULLs last) with the dense rank of its key.

    Rows that share a key are spread over range partitions by a per-row tie-breaker taken
    from the scan, so one hot key does not land in a single task.
    """
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranks = dense_rank_keys(df, key, "_rank")
    ranked = tagged.where(F.col(key).isNotNull()).join(ranks, key)
    ranked = ranked.unionByName(
        tagged.where(F.col(key).isNull()).withColumn("_rank", F.lit(None).cast("bigint"))
    )
    return ranked.orderBy(F.asc_nulls_last(key), "_tie").select(
        *df.columns, F.col("_rank").alias(rank)
    )
