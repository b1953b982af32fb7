"""Which rows each of many coming ticks will stage, worked out at once.

A tick takes the pending rows with the lowest ids up to its cap. Copies of an id that no longer fit are
known ids at the next tick and are never staged, so every batch starts with a new id, and where it
starts depends on all batches before it. Ranges of ids are therefore first looked at on their own:
for every number of rows that the batch open at the start of a range may hold, how many batches fill up
in it and how many rows are left over. These small tables are chained, and each range then deals its ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.session import new_work_dir


def through_range(copies: np.ndarray, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Batches filled in a range, and rows in the batch left open, by rows in the batch open at its start."""
    bounds = np.concatenate([[0], np.cumsum(copies)])
    start = -np.arange(batch_size)
    filled = np.zeros(batch_size, "int64")
    going = np.arange(batch_size)
    while going.size:
        place = np.searchsorted(bounds, start[going] + batch_size)
        going, place = going[place < bounds.size], place[place < bounds.size]
        start[going] = bounds[place]
        filled[going] += 1
    return filled, bounds[-1] - start


def deal_range(copies: np.ndarray, taken: int, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per id of a range: its batch, from 0 for the open one with ``taken`` rows, and the copies that fit."""
    bounds = np.concatenate([[0], np.cumsum(copies)])
    starts = [-taken]
    while (place := np.searchsorted(bounds, starts[-1] + batch_size)) < bounds.size:
        starts.append(bounds[place])
    starts = np.array(starts)
    before = bounds[:-1]
    batch = np.searchsorted(starts, before, side="right") - 1
    return batch, np.minimum(copies, starts[batch] + batch_size - before)


def deal_ids(pending: DataFrame, batch_size: int) -> DataFrame:
    """Each pending ``id`` with its ``copies``, its ``batch`` from 0 on, and how many copies it ``stages``."""
    spark = pending.sparkSession
    folder = new_work_dir(spark, "pending-ids")
    (pending.groupBy("id").agg(F.count("*").alias("copies")).repartitionByRange("id")
     .withColumn("range", F.spark_partition_id()).write.parquet(folder))
    ids = spark.read.parquet(folder)

    def through(rows: pd.DataFrame) -> pd.DataFrame:
        filled, left = through_range(rows.sort_values("id")["copies"].to_numpy(), batch_size)
        return pd.DataFrame({"range": [rows["range"].iloc[0]], "filled": [filled], "left": [left]})

    tables = ids.groupBy("range").applyInPandas(through, "range int, filled array<long>, left array<long>")
    entered, batch, taken = {}, 0, 0
    for row in sorted(tables.collect(), key=lambda r: r["range"]):
        entered[row["range"]] = batch, taken
        batch, taken = batch + row["filled"][taken], row["left"][taken]

    def deal(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        first, open_rows = entered[rows["range"].iloc[0]]
        dealt, stages = deal_range(rows["copies"].to_numpy(), open_rows, batch_size)
        return pd.DataFrame({"id": rows["id"], "copies": rows["copies"], "batch": first + dealt,
                             "stages": stages})

    return ids.groupBy("range").applyInPandas(deal, "id long, copies long, batch long, stages long")
