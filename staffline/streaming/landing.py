"""Continuous ingestion of a landing folder with Structured Streaming.

The file source reads each new CSV file once, with an explicit all-text schema, and keeps
the files it has seen in the query's checkpoint. Each micro-batch is handled in
``foreachBatch``:

* rows are typed; rows whose id is missing or not a number are set aside;
* the first copy of each id in the batch wins (by file name, then the other fields as text),
  and ids already in the fact table are skipped, so the first load of an id wins and later
  corrections never change it;
* new rows are appended to the fact table, the per-file ledger gets one row per file, and
  the quarterly report is updated by adding the counts of the new rows.

No watermark is used: admission depends on ids, never on hire times, so late rows with old
hire times still count in their quarter. Deduplication against the fact table is a join
inside the batch rather than streaming state that would grow without bound.

Every batch's writes are committed in the ``StateStore`` under the batch's epoch; when Spark
replays an epoch after a failure, the committed epoch is recognised and skipped, so each row
is loaded exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.functions.parsing import parse_hire_time, parse_id
from staffline.operators import reports
from staffline.operators.dedup import keep_first
from staffline.operators.merge import anti_join_keys
from staffline.schemas import EMPLOYEE_COLUMNS, LANDED_FIELDS
from staffline.sources.files import read_landing
from staffline.sources.store import StateStore, stream_id, until_committed

# Which landed copy of an id wins within a batch.
COPY_ORDER = ["file_name", "name", "datetime_text", "department_id_text", "job_id_text"]


class LandingStream:
    """A landing-folder stream writing into ``store``.

    With ``departments``, ``jobs`` and ``report_year`` the stream also keeps the quarterly
    hires report of that year current in the store's ``hires_report`` table.
    """

    def __init__(self, spark: SparkSession, landing_root: str, store: StateStore,
                 checkpoint: str, departments: DataFrame | None = None,
                 jobs: DataFrame | None = None, report_year: int | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark = spark
        self.landing_root = landing_root
        self.store = store
        self.checkpoint = checkpoint
        self.departments = departments
        self.jobs = jobs
        self.report_year = report_year
        self.max_files_per_trigger = max_files_per_trigger
        store.snapshot_tables.add("hires_report")

    def start(self, available_now: bool = True,
              processing_time: str | None = None) -> StreamingQuery:
        """Start the stream: drain what is there (``available_now``) or poll on an interval."""
        rows = read_landing(self.spark, self.landing_root, stream=True,
                            max_files_per_trigger=self.max_files_per_trigger)
        writer = rows.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", self.checkpoint)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_until_idle(self) -> None:
        """Process every file present now, then stop."""
        query = self.start(available_now=True)
        query.awaitTermination()

    def process(self, batch: DataFrame, epoch: int) -> None:
        """Load one micro-batch, again if another writer commits first."""
        until_committed(lambda: self._load(batch, epoch))

    def _load(self, batch: DataFrame, epoch: int) -> None:
        stream = stream_id(batch)
        self.store.log(refresh=True)
        if self.store.has_batch(stream, epoch):
            return
        tx = self.store.begin("stream", stream=stream, epoch=epoch)
        typed = batch.select(
            "file_name", parse_id("id").alias("id"), "name",
            parse_hire_time("datetime").alias("datetime"),
            parse_id("department_id").alias("department_id"),
            parse_id("job_id").alias("job_id"),
            F.col("datetime").alias("datetime_text"),
            F.col("department_id").alias("department_id_text"),
            F.col("job_id").alias("job_id_text"),
            *[F.col(c).alias(f"_raw_{c}") for c in LANDED_FIELDS],
        )
        typed = tx.pin("arrived_rows", typed)
        rejected = typed.where(F.col("id").isNull()).select(
            "file_name", *[F.col(f"_raw_{c}").alias(c) for c in LANDED_FIELDS],
            F.when(F.col("_raw_id").isNull() | (F.col("_raw_id") == ""), "missing")
            .otherwise("invalid").alias("reason"),
        )
        tx.write("rejected_rows", rejected)
        valid = typed.where(F.col("id").isNotNull()).select(
            "id", *COPY_ORDER, "datetime", "department_id", "job_id")
        first = keep_first(valid, ["id"], COPY_ORDER)
        new = anti_join_keys(first, self.store.read("hired_employees"), "id")
        loaded = tx.write("loaded_rows", new.select(*EMPLOYEE_COLUMNS, "file_name"))
        tx.write("hired_employees", loaded.select(*EMPLOYEE_COLUMNS))

        received = typed.groupBy("file_name").agg(
            F.count("*").alias("received_rows"),
            F.sum(F.col("id").isNull().cast("long")).alias("rejected_rows"),
        )
        per_file = loaded.groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
        ledger = received.join(per_file, "file_name", "left").select(
            "file_name", "received_rows", "rejected_rows",
            F.coalesce("loaded_rows", F.lit(0)).cast("bigint").alias("loaded_rows"),
        ).withColumn("skipped_rows",
                     F.col("received_rows") - F.col("rejected_rows") - F.col("loaded_rows"))
        tx.write("stream_file_progress", ledger)

        if self.report_year is not None and self.departments is not None:
            self._update_report(tx, loaded)
        tx.commit()

    def _update_report(self, tx, loaded: DataFrame) -> None:
        has_report = any("hires_report" in c.tables for c in self.store.live_commits("hires_report")[0])
        if has_report:
            current = self.store.read("hires_report")
        else:
            base = self.store.read("hired_employees")
            current = reports.quarter_counts(base, self.departments, self.jobs, self.report_year)
        delta = reports.quarter_counts(loaded.select(*EMPLOYEE_COLUMNS), self.departments,
                                       self.jobs, self.report_year)
        tx.write("hires_report", reports.add_quarter_counts(current, delta))

    # -- results --------------------------------------------------------------------------
    def target(self) -> DataFrame:
        return self.store.read("hired_employees")

    def file_progress(self) -> DataFrame:
        return self.store.read("stream_file_progress")

    def report(self) -> DataFrame:
        return reports.order_quarter_report(self.store.read("hires_report"))
