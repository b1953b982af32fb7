"""The ids that ingestion has loaded so far, kept in buckets so that looking them up moves none of them.

Ids lie in a Parquet table that is bucketed and sorted by id, with one partition per run that added
some. A join on the id then shuffles only the rows to look up. The files are the index; the catalog
entry that tells Spark about the buckets is made again in every session.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE = "known_ids"


class IdIndex:
    """An index under ``root``; its number of buckets is part of its folder's name.

    Take as many buckets as the largest tick should have tasks, and keep to them.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.folder = f"{TABLE}-{buckets}"
        self.path = f"{root}/{self.folder}"
        self.name = f"{TABLE}_{hashlib.sha256(self.path.encode()).hexdigest()[:24]}"

    def _declared(self) -> str:
        if not self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"CREATE TABLE {self.name} (id BIGINT, run STRING) USING parquet PARTITIONED BY (run) "
                f"CLUSTERED BY (id) SORTED BY (id) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        return self.name

    def add(self, ids: DataFrame, run: str) -> str:
        """Write distinct ids as one file per bucket; they count once a commit names the folder returned."""
        (ids.repartition(self.buckets, "id").select("id", F.lit(run).alias("run")).write.mode("append")
         .partitionBy("run").bucketBy(self.buckets, "id").sortBy("id").format("parquet")
         .saveAsTable(self._declared()))
        return f"{self.folder}/run={run}"

    def read(self, folders: list[str]) -> DataFrame:
        """The ids that these runs added."""
        runs = []
        for folder in folders:
            own, run = folder.split("/run=")
            if own != self.folder:
                raise ValueError(f"the ids were written as {own}, not as {self.folder}")
            runs.append(run)
        name = self._declared()
        known = {p[0].split("=", 1)[1] for p in self.spark.sql(f"SHOW PARTITIONS {name}").collect()}
        if not set(runs) <= known:           # written by another session
            self.spark.sql(f"MSCK REPAIR TABLE {name}")
        return self.spark.table(name).where(F.col("run").isin(runs)).select("id")
