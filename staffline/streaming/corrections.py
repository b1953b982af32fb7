"""Keep the yearly hiring reports current while landed corrections change hires already reported.

The landing folder is read as a stream. A corrected hire is taken out of its old quarter, department and
job and counted in its new ones, so a batch costs as much as it changes. Every landing date in a batch is
worked out on its own: which copy of an id stood before it and which stands after it.

The fact table stays as given. An id it holds takes the fields that its latest landed copy fills; an id it
lacks counts with that copy's values. Hires count however late they land.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.operators import reports
from staffline.operators.landing import COPY_ORDER, landing_date, winning_copies
from staffline.schemas import LANDED_ROWS
from staffline.sources.files import read_landing
from staffline.sources.store import StateStore, stream_id, until_committed

FIELDS = ("datetime", "department_id", "job_id")
# Days that sort before all landing dates: that of earlier batches, and that of files without a date.
EARLIER, UNDATED = -20_000_000, -10_000_000


class CorrectionStream:
    """Report changes of one year, written into ``store``; ``fact`` is the table that was reported on."""

    def __init__(self, spark: SparkSession, landing_root: str, store: StateStore, checkpoint: str,
                 fact: DataFrame, departments: DataFrame, jobs: DataFrame, year: int,
                 max_files_per_trigger: int | None = None):
        self.spark, self.landing_root, self.store, self.checkpoint = spark, landing_root, store, checkpoint
        self.fact, self.departments, self.jobs, self.year = fact, departments, jobs, year
        self.max_files_per_trigger = max_files_per_trigger

    def run_until_idle(self) -> None:
        rows = read_landing(self.spark, self.landing_root, stream=True,
                            max_files_per_trigger=self.max_files_per_trigger)
        (rows.writeStream.foreachBatch(lambda batch, epoch: until_committed(lambda: self._load(batch, epoch)))
         .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
         .awaitTermination())

    def _load(self, batch: DataFrame, epoch: int) -> None:
        stream = stream_id(batch)
        self.store.log(refresh=True)
        if self.store.has_batch(stream, epoch):
            return
        tx = self.store.begin("corrections", stream=stream, epoch=epoch)
        batch = tx.pin("arrived", batch)
        changes = tx.pin("signed_hires", self.signed_hires(batch))
        tx.write("landed_winners", _as_landed(winning_copies(batch)))
        dates = batch.select(landing_date("file_name").alias("landing_date")).distinct()
        quarters, totals = self.quarters(), self.totals()
        moved = tx.write("quarter_changes", reports.signed_quarter_counts(
            changes, self.departments, self.jobs, self.year))
        tx.write("quarters_by_date", _after_each_date(
            quarters, moved, dates, ["department_name", "job_name"], reports.QUARTER_COLUMNS))
        moved = tx.write("department_changes", reports.signed_department_hires(
            changes, self.departments, self.year))
        by_date = _after_each_date(totals, moved, dates, ["department_id", "department_name"],
                                   ["total_hires"])
        mean = F.avg("total_hires").over(Window.partitionBy("landing_date"))
        tx.write("above_mean_by_date", by_date.withColumn("_mean", mean).where("total_hires > _mean"))
        tx.commit()

    def signed_hires(self, batch: DataFrame) -> DataFrame:
        """Hires that the batch takes out of the reports (``sign`` -1) or puts in (1), by landing date."""
        dated = batch.withColumn("_day", F.coalesce(F.unix_date(landing_date("file_name")), F.lit(UNDATED)))
        arrived = winning_copies(dated, "_day")
        ids = arrived.select("id").distinct()
        stored = winning_copies(self.store.read("landed_winners")).join(ids, "id", "left_semi")
        copies = arrived.unionByName(stored.withColumn("_day", F.lit(EARLIER)))
        # An id has one copy per landing date here, which bounds its window.
        in_order = Window.partitionBy("id").orderBy("_day")
        steps = copies.withColumn("new", F.max("copy").over(in_order))
        steps = steps.withColumn("old", F.lag("new").over(in_order)).where(
            (F.col("_day") > EARLIER) & ~F.col("new").eqNullSafe(F.col("old"))).drop("copy")
        held = self.fact.select(F.col("id").alias("_id"), F.struct(*FIELDS).alias("given"))
        steps = steps.join(held, F.col("id") == F.col("_id"), "left")

        def hire(copy: str, sign: int) -> Column:
            fields = [F.coalesce(F.col(f"{copy}.{c}"), F.col(f"given.{c}")).alias(c) for c in FIELDS]
            there = F.col(copy).isNotNull() | F.col("given").isNotNull()
            return F.when(there, F.struct(F.lit(sign).alias("sign"), *fields))

        date = F.when(F.col("_day") > UNDATED, F.date_from_unix_date("_day")).alias("landing_date")
        return steps.select(date, "id", F.explode(F.array(hire("old", -1), hire("new", 1))).alias("h")).where(
            F.col("h").isNotNull()).select("landing_date", "id", "h.*")

    # -- results --------------------------------------------------------------------------
    def quarters(self) -> DataFrame:
        """The quarterly report as it stands."""
        given = reports.quarter_counts(self.fact, self.departments, self.jobs, self.year)
        return _sums(given.unionByName(self.store.read("quarter_changes").drop("landing_date")),
                     ["department_name", "job_name"], reports.QUARTER_COLUMNS)

    def totals(self) -> DataFrame:
        """The year's hires per department as they stand."""
        given = reports.signed_department_hires(
            self.fact.withColumn("sign", F.lit(1)).withColumn("landing_date", F.lit(None).cast("date")),
            self.departments, self.year)
        return _sums(given.unionByName(self.store.read("department_changes")).drop("landing_date"),
                     ["department_id", "department_name"], ["total_hires"])

    def changes(self) -> DataFrame:
        """What each landing date changed in the quarterly report, also if it came in several batches."""
        return _sums(self.store.read("quarter_changes"), ["landing_date", "department_name", "job_name"],
                     reports.QUARTER_COLUMNS)


def _as_landed(winners: DataFrame) -> DataFrame:
    texts = {c: F.col(f"copy.{c}_text") for c in COPY_ORDER} | {"id": F.col("id").cast("string")}
    return winners.select(*[texts[c].alias(c) for c in LANDED_ROWS.fieldNames()])


def _sums(rows: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """Summed counts per key; keys whose counts are all zero drop out."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts]).where(
        " OR ".join(f"{c} <> 0" for c in counts))


def _after_each_date(before: DataFrame, changes: DataFrame, dates: DataFrame, keys: list[str],
                     counts: list[str]) -> DataFrame:
    """A report as it stood after each of ``dates``, from its state before and the dated changes.

    Reports have one row per pair of names and ``dates`` one per landing date, so both stay small
    however many hires there are.
    """
    day = lambda c: F.coalesce(F.unix_date(c), F.lit(UNDATED))
    steps = before.withColumn("_day", F.lit(EARLIER)).unionByName(
        changes.withColumn("_day", day("landing_date")).drop("landing_date"))
    in_order = Window.partitionBy(*keys).orderBy("_day")
    held = steps.select(*keys, "_day", F.lead("_day").over(in_order).alias("_until"),
                        *[F.sum(c).over(in_order).alias(c) for c in counts])
    asked = F.broadcast(dates.withColumn("_asked", day("landing_date")))
    on = (F.col("_day") <= F.col("_asked")) & (F.col("_until").isNull() | (F.col("_until") > F.col("_asked")))
    return held.join(asked, on).where(" OR ".join(f"{c} <> 0" for c in counts)).drop("_day", "_until", "_asked")
