"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.session import new_work_dir


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours to its smallest neighbour."""
    if large:
        edges = edges.union(edges.select("b", "a"))
    else:
        edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = edges.join(least, "a")
    moved = linked.filter("b > a" if large else "b <> m").select(F.col("b").alias("a"),
                                                                F.col("m").alias("b"))
    if not large:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node with a link.

    ``edges`` has the columns ``a`` and ``b``. Each round is written to the shared folder, so a
    lost executor costs one round; the rounds grow with the logarithm of the longest chain.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    edges.filter("a <> b").distinct().write.parquet(f"{folder}/0")
    state, step = None, 0
    while True:
        current = spark.read.parquet(f"{folder}/{step}")
        seen = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())
        if seen == state or not seen[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                current.select("b", "b").distinct())
        state, step = seen, step + 1
        star(star(current, large=True), large=False).write.parquet(f"{folder}/{step}")
