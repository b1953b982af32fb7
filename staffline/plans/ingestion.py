"""Incremental ingestion of a landing folder into the fact table.

A tick does five steps, each a Spark job over the current state:

1. recount the rows of every landed file and upsert the totals ledger;
2. stage the next batch: pending landed rows (valid id, in neither staging nor the target,
   file not finished by the ledger) with the lowest ids, typed and stamped with the tick time;
3. merge staged rows whose id is not yet in the target, taking each id's earliest staged copy;
4. refresh the progress ledger: staged rows per file against its present row count;
5. record newly finished files once, keeping earlier entries.

The first load of an id wins: a later landed copy of a known id is never pending, so
corrections go through an explicit upsert instead. All state lives in a ``StateStore``, so a
tick that fails after any write can simply be run again (see the store's commit protocol).

The landing folder is passed as a DataFrame in the ``landed_rows`` layout (``read_landing``
gives one for a folder of CSV files); it is re-read on every tick so new files are seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from staffline.functions.parsing import parse_hire_time, parse_id
from staffline.operators.dedup import keep_first
from staffline.operators.landing import file_totals, latest_copies
from staffline.operators.merge import anti_join_keys, upsert
from staffline.operators.ordering import TOP_K_ROWS, lowest, with_position
from staffline.plans.tick_plan import deal_ids
from staffline.schemas import DEFAULT_BATCH_SIZE, EMPLOYEE_COLUMNS, LANDED_FIELDS
from staffline.sources.id_index import TABLE, IdIndex
from staffline.sources.store import StateStore, Transaction, tick_literal

# Tie-break order among landed copies: typed id, then file name and the other fields as text.
BATCH_ORDER = ["id", "file_name", "name", "datetime", "department_id", "job_id"]
# Earliest staged copy of an id: load time, then file name, then the other columns.
STAGED_ORDER = ["loaded_at", "file_name", "name", "datetime", "department_id", "job_id"]

# What a reset of the ingestion empties; dimensions and uploads are no part of it.
INGESTION_TABLES = ("hired_employees", "staged_rows", "file_totals", "file_progress",
                    "processed_files", "staged_counts", "landed_counts", "rejected_rows",
                    "loaded_rows", "stream_file_progress", "hires_report")

STEPS = ("totals", "staging", "target", "progress", "finished")

# The end of what no later tick changes.
FOR_GOOD = (1 << 63) - 1


def known_ids(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Ids already in staging or the target, each once."""
    return (staged.select("id").unionByName(target.select("id"))
            .where(F.col("id").isNotNull()).distinct())


def closed_files(progress: DataFrame) -> DataFrame:
    """Files whose ledger progress has reached the ledger total."""
    return progress.where(F.col("records_processed") >= F.col("total_records")).select("file_name")


def pending_rows(landed: DataFrame, staged: DataFrame, target: DataFrame,
                 progress: DataFrame) -> DataFrame:
    """Landed rows not yet ingested, with the typed id and the other fields as text.

    A row is pending when its id is a valid number that is neither staged nor in the target,
    and its file is not finished according to the progress ledger.
    """
    return unknown_rows(landed, progress, known_ids(staged, target))


def unknown_rows(landed: DataFrame, progress: DataFrame, *known: DataFrame) -> DataFrame:
    """Typed landed rows of open files whose id is in none of the ``known`` sets of ids."""
    typed = landed.select("file_name", parse_id("id").alias("id"), *LANDED_FIELDS[1:])
    typed = typed.where(F.col("id").isNotNull())
    # One name per finished file goes to every task, so the rows are not moved for it.
    open_rows = typed.join(F.broadcast(closed_files(progress)), "file_name", "left_anti")
    for ids in known:
        open_rows = open_rows.join(ids, "id", "left_anti")
    return open_rows.select(*typed.columns)


def lowest_pending(landed: DataFrame, progress: DataFrame, known: list[DataFrame], n: int) -> DataFrame:
    """Pending rows of the ``n`` lowest pending ids, which hold the ``n`` lowest rows.

    Only ids are moved to compare them with the known ones, not whole rows.
    """
    ids = unknown_rows(landed, progress, *known).select("id").distinct().orderBy("id").limit(n)
    return unknown_rows(landed, progress).join(F.broadcast(ids), "id", "left_semi")


def next_batch(pending: DataFrame, batch_size: int | None, tick_time: dt.datetime) -> DataFrame:
    """The pending rows with the lowest ids (``batch_size`` of them, or all), typed.

    Ties are broken on the file name and the other fields as text, ascending, NULLs last.
    Only a small cap brings its rows into one task; without a cap no sort is needed.
    """
    rows = pending if batch_size is None else lowest(pending, BATCH_ORDER, batch_size)
    return _staged(rows, tick_literal(tick_time))


def _staged(rows: DataFrame, loaded_at: Column, *others: str) -> DataFrame:
    return rows.select(
        "id", "name", parse_hire_time("datetime").alias("datetime"),
        parse_id("department_id").alias("department_id"), parse_id("job_id").alias("job_id"),
        "file_name", loaded_at.alias("loaded_at"), *others,
    )


def coming_batches(pending: DataFrame, batch_size: int, first_tick: int, start: dt.datetime,
                   step: dt.timedelta) -> DataFrame:
    """The batches that ticks from ``first_tick`` on will stage, as long as no file is finished before all
    its pending rows are staged. Each row has its ``_tick`` and ``_copies``, the rows of its id staged there."""
    dealt = pending.join(deal_ids(pending, batch_size), "id").withColumn("_tick", F.col("batch") + first_tick)
    # Only the last id of a batch can have more copies than fit.
    in_order = Window.partitionBy("id").orderBy(*[F.asc_nulls_last(c) for c in BATCH_ORDER[1:]])
    cut = dealt.where("stages < copies").withColumn("_place", F.row_number().over(in_order))
    rows = dealt.where("stages = copies").unionByName(cut.where("_place <= stages").drop("_place"))
    return _staged(rows.withColumnRenamed("stages", "_copies"),
                   tick_literal(start) + F.lit(step) * F.col("batch"), "_tick", "_copies")


def landing_mark(landed: DataFrame) -> Row:
    """A row that stays equal as long as the same ids lie in the same files, in whatever order."""
    place = F.xxhash64("file_name", F.col("id").isNull(), "id").cast("decimal(20,0)")
    return landed.agg(F.count("*"), F.sum(place)).first()


def counts_by_tick(counts: DataFrame, staged: DataFrame, before: int) -> DataFrame:
    """Staged rows per file after every tick that stages some, from the ``counts`` after tick ``before``.

    Each row holds from ``_tick`` until ``_until``.
    """
    added = staged.groupBy("file_name", "_tick").agg(F.count("*").alias("records_processed"))
    steps = counts.withColumn("_tick", F.lit(before).cast("bigint")).unionByName(added)
    in_order = Window.partitionBy("file_name").orderBy("_tick")
    return steps.select(
        "file_name", F.sum("records_processed").over(in_order).alias("records_processed"), "_tick",
        F.coalesce(F.lead("_tick").over(in_order), F.lit(FOR_GOOD)).alias("_until"))


def progress_by_tick(progress: DataFrame, counts: DataFrame, totals: DataFrame, before: int) -> DataFrame:
    """The progress ledger after every tick, as ``refresh_progress`` would leave it, from ``counts_by_tick``.

    A refreshed row has no time of its own, as each tick stamps it anew.
    """
    updates = counts.join(totals, "file_name").withColumn(
        "last_processed_at", F.lit(None).cast("timestamp_ntz"))
    replaced = updates.groupBy("file_name").agg(F.min("_tick").alias("_replaced"))
    kept = progress.join(replaced, "file_name", "left").select(
        *progress.columns, F.lit(before).cast("bigint").alias("_tick"),
        F.coalesce("_replaced", F.lit(FOR_GOOD)).alias("_until"))
    return kept.unionByName(updates)


def forecast(pending: DataFrame, batch_size: int, start: dt.datetime,
             step: dt.timedelta = dt.timedelta(minutes=2)) -> DataFrame:
    """When the pending rows of each file will be staged, by ticks of ``batch_size`` from ``start`` on.

    Rows are taken in batch order; rows that land or turn out to be known later are not foreseen.
    """
    placed = with_position(pending.select(*BATCH_ORDER), BATCH_ORDER)
    batch = F.ceil(F.col("position") / batch_size).cast("bigint")
    per_file = placed.groupBy("file_name").agg(
        F.count("*").alias("pending_rows"), F.min(batch).alias("first_batch"),
        F.max(batch).alias("last_batch"))
    wait = F.make_dt_interval(secs=(F.col("last_batch") - 1) * int(step.total_seconds()))
    return per_file.withColumn("done_at", tick_literal(start) + wait)


def staged_counts(staged: DataFrame) -> DataFrame:
    """Staged rows per file, NULL ids and repeats included."""
    return staged.groupBy("file_name").agg(F.count("*").alias("records_processed"))


def advance_counts(counts: DataFrame, batch: DataFrame) -> DataFrame:
    """Per-file staged counts after appending ``batch`` to staging (one row per file)."""
    added = staged_counts(batch).withColumnRenamed("records_processed", "_added")
    joined = counts.join(added, "file_name", "full")
    return joined.select("file_name", (F.coalesce("records_processed", F.lit(0))
                                       + F.coalesce("_added", F.lit(0))).alias("records_processed"))


def refresh_progress(progress: DataFrame, counts: DataFrame, totals: DataFrame,
                     tick_time: dt.datetime) -> DataFrame:
    """The progress ledger after a tick.

    Every file with staged rows (``counts``, as from ``staged_counts``) that is present in
    ``totals`` gets its staged row count, its present total and the tick time; other ledger
    rows keep their values.
    """
    updates = counts.join(totals, "file_name").select(
        "file_name", "records_processed", "total_records",
        tick_literal(tick_time).alias("last_processed_at"),
    )
    kept = progress.join(updates.select("file_name"), "file_name", "left_anti")
    return kept.unionByName(updates)


def newly_finished(progress: DataFrame, totals: DataFrame, processed: DataFrame,
                   tick_time: dt.datetime) -> DataFrame:
    """Files whose progress reached their present total and that are not yet recorded."""
    done = progress.join(totals, "file_name").where(
        F.col("records_processed") >= totals["total_records"]
    ).select("file_name")
    fresh = done.join(processed.select("file_name"), "file_name", "left_anti").distinct()
    return fresh.select("file_name", tick_literal(tick_time).alias("processed_at"))


def upsert_totals(ledger: DataFrame, totals: DataFrame) -> DataFrame:
    """Replace the totals of the listed files; keep the other ledger rows."""
    return ledger.join(totals.select("file_name"), "file_name", "left_anti").unionByName(totals)


def ingestion_status(landed: DataFrame, staged: DataFrame, target: DataFrame,
                     progress: DataFrame, processed: DataFrame) -> DataFrame:
    """Per file found in the landing folder or the progress ledger: landed, staged and
    pending rows, the ledger values and whether the file is recorded as finished."""
    landed_counts = landed.groupBy("file_name").agg(F.count("*").alias("landed_count"))
    staged_per_file = staged.groupBy("file_name").agg(F.count("*").alias("staged_count"))
    pending_counts = pending_rows(landed, staged, target, progress).groupBy("file_name").agg(
        F.count("*").alias("pending_count")
    )
    finished = processed.select("file_name").distinct().withColumn("finished", F.lit(True))
    files = landed_counts.join(progress.select("file_name", "records_processed", "total_records"),
                               "file_name", "full")
    out = (files.join(staged_per_file, "file_name", "left")
           .join(pending_counts, "file_name", "left")
           .join(finished, "file_name", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        F.coalesce("landed_count", zero).alias("landed_count"),
        F.coalesce("staged_count", zero).alias("staged_count"),
        F.coalesce("pending_count", zero).alias("pending_count"),
        "records_processed", "total_records",
        F.coalesce("finished", F.lit(False)).alias("finished"),
    )


class Ingestion:
    """Incremental ingestion of one landing folder into one state store.

    ``landed`` returns the landing folder's current rows (called once per tick). The ids of earlier
    ticks are kept in ``id_buckets`` buckets, so that a tick never shuffles them.
    """

    def __init__(self, store: StateStore, landed: Callable[[], DataFrame],
                 batch_size: int | None = DEFAULT_BATCH_SIZE, id_buckets: int = 16):
        self.store = store
        self.landed = landed
        self.batch_size = batch_size
        self.index = IdIndex(store.spark, store.root, id_buckets)

    # -- current state --------------------------------------------------------------------
    def target(self) -> DataFrame:
        return self.store.read("hired_employees")

    def staged(self) -> DataFrame:
        return self.store.read("staged_rows")

    def progress(self) -> DataFrame:
        return self.store.read("file_progress")

    def processed(self) -> DataFrame:
        return self.store.read("processed_files")

    def pending(self, landed: DataFrame | None = None) -> DataFrame:
        landed = landed if landed is not None else self.landed()
        indexed, since = self._ids()
        return unknown_rows(landed, self.progress(), *indexed, since)

    def _ids(self) -> tuple[list[DataFrame], DataFrame]:
        """The ids in the index, and those that commits have added since: by the last tick, or by
        uploads and streams into the same store."""
        store = self.store
        commits, base_live = store.live_commits("hired_employees")
        written = [c for c in commits if TABLE in c.tables]
        if not written:
            return [], known_ids(self.staged(), self.target())
        # A tick indexes what is there when it starts, so its own rows are still to come.
        later = [c for c in commits if c.tick >= written[-1].tick]
        return ([self.index.read([c.tables[TABLE] for c in written])],
                known_ids(*(store.read_commits(t, later) for t in ("staged_rows", "hired_employees"))))

    def status(self) -> DataFrame:
        return ingestion_status(self.landed(), self.staged(), self.target(), self.progress(),
                                self.processed())

    def has_pending(self) -> bool:
        return len(self.pending().limit(1).collect()) > 0

    # -- steps ------------------------------------------------------------------------------
    def _merge(self, tx: Transaction, batch: DataFrame, first_tick: bool) -> DataFrame:
        """Insert staged ids that are not yet in the target, from their earliest copy.

        A committed tick has merged everything it staged, so only this tick's batch can be
        unmerged, plus, on the first tick over given state, staged rows left behind by a run
        that stopped before its merge; those are found by id against the target.
        """
        source = batch
        if first_tick:
            leftover = anti_join_keys(
                self.store.read("staged_rows").where(F.col("id").isNotNull()),
                self.target(), "id",
            )
            source = leftover.unionByName(batch)
        source = source.where(F.col("id").isNotNull())
        # Neither pending rows nor leftovers are in the target.
        return keep_first(source, ["id"], STAGED_ORDER).select(*EMPLOYEE_COLUMNS)

    def _counts(self, tx: Transaction, batch: DataFrame) -> DataFrame:
        """Staged rows per file after this tick's batch.

        Staging only grows, so the counts are kept as a small ledger advanced by each batch;
        only the first tick over given (or reset) state counts all of staging.
        """
        kept = any("staged_counts" in c.tables for c in self.store.live_commits("staged_rows")[0])
        if kept:
            counts = advance_counts(self.store.read("staged_counts"), batch)
        else:
            counts = staged_counts(tx.read("staged_rows"))
        return tx.write("staged_counts", counts)

    def tick(self, tick_time: dt.datetime, stage: bool = True,
             after_write: Callable[[str], None] | None = None) -> Transaction:
        """Run one tick and commit it. ``stage=False`` only merges and refreshes ledgers.

        ``after_write`` is called with each step name right after its write; raising there
        abandons the attempt, which a later call of ``tick`` replaces.
        """
        hook = after_write or (lambda step: None)
        store = self.store
        first_tick = not any(c.kind == "tick" for c in store.live_commits("hired_employees")[0])
        tx = store.begin("tick", tick_time)
        landed = self.landed()

        # Counted once and written: all three ledgers read these few rows, not the landing folder.
        present = tx.write("landed_counts", file_totals(landed))
        tx.write("file_totals", upsert_totals(store.read("file_totals"), present))
        hook("totals")

        if stage:
            indexed, since = self._ids()
            if not first_tick:           # the index pays from the second tick on
                folder = self.index.add(since, tx.run)
                tx.include(TABLE, folder)
                since = self.index.read([folder])
            known, ledger = [*indexed, since], store.read("file_progress")
            if self.batch_size is not None and self.batch_size <= TOP_K_ROWS:
                pending = lowest_pending(landed, ledger, known, self.batch_size)
            else:
                pending = unknown_rows(landed, ledger, *known)
            batch = next_batch(pending, self.batch_size, tick_time)
        else:
            batch = store.empty("staged_rows")
        batch = tx.write("staged_rows", batch)
        hook("staging")

        inserts = tx.write("hired_employees", self._merge(tx, batch, first_tick))
        hook("target")

        progress = tx.write("file_progress", refresh_progress(
            store.read("file_progress"), self._counts(tx, batch), present, tick_time))
        hook("progress")

        tx.write("processed_files", newly_finished(progress, present, store.read("processed_files"),
                                                   tick_time))
        hook("finished")
        tx.stats = {"staged": batch.count(), "inserted": inserts.count()}
        tx.commit()
        return tx

    def drain(self, start: dt.datetime, step: dt.timedelta = dt.timedelta(minutes=2),
              max_ticks: int | None = None) -> int:
        """Tick until nothing is pending after the ledgers are refreshed; return the ticks run.

        An empty batch alone does not stop the drain: a file that grew may reopen only once
        the progress ledger has been refreshed. After each tick the ones that follow are worked out
        together, from the landing folder as it is then; they leave the same state, tick by tick.
        """
        ticks = 0
        while True:
            closed = closed_files(self.progress())
            tx = self.tick(start + ticks * step)
            ticks += 1
            if max_ticks is not None and ticks >= max_ticks:
                return ticks
            # A batch below the cap took all that was pending, so only a reopened file can hold more.
            took_all = self.batch_size is None or tx.stats["staged"] < self.batch_size
            if took_all and not closed.join(closed_files(self.progress()), "file_name",
                                            "left_anti").limit(1).collect():
                return ticks
            if self.batch_size is not None and self.batch_size <= TOP_K_ROWS:
                more, took_all = self._run_ahead(start + ticks * step, step, max_ticks and max_ticks - ticks)
                ticks += more
                if took_all or max_ticks is not None and ticks >= max_ticks:
                    return ticks
            if not self.has_pending():
                return ticks

    def _run_ahead(self, start: dt.datetime, step: dt.timedelta, most: int | None) -> tuple[int, bool]:
        """Run the ticks that stage what is pending now, ``most`` at most.

        Returns their number, and whether they surely left nothing pending: they staged all there was, and
        the landing folder has not changed since. That saves comparing all its ids with the known ones again.

        Their batches and ledgers are worked out, written and committed together. It ends early after a
        tick that finishes a file with rows still pending, as the next batch lacks those.
        """
        store = self.store
        tx = store.begin("tick", start)
        first, before = tx.tick, tx.tick - 1
        landed = self.landed()
        mark = landing_mark(landed)
        present = tx.write("landed_counts", file_totals(landed))
        tx.write("file_totals", upsert_totals(store.read("file_totals"), present))
        pending = tx.pin("pending", self.pending(landed))
        staged = tx.write_ticks("staged_rows", coming_batches(pending, self.batch_size, first, start, step),
                                "_copies")
        # Few ids have several copies in a tick; only those need to be told apart.
        alone, repeated = staged.where("_copies = 1"), staged.where("_copies > 1")
        stats = staged.groupBy("_tick").agg(F.count("*"), F.count_if(F.col("_copies") == 1) + F.countDistinct(
            F.when(F.col("_copies") > 1, F.col("id")))).collect()
        ledger = store.read("file_progress")
        counts = tx.write_ticks("staged_counts", counts_by_tick(store.read("staged_counts"), staged, before))
        progress = tx.write_ticks("file_progress", progress_by_tick(ledger, counts, present, before))

        finished = progress.drop("total_records").join(present, "file_name").where(
            "records_processed >= total_records").withColumn("_tick", F.greatest("_tick", F.lit(first)))
        # A finished file that stages more later, or a ledger entry that the first refresh reopens.
        last = finished.where(F.col("_until").between(first + 1, FOR_GOOD - 1)).agg(F.min("_tick")).first()[0]
        grown = closed_files(ledger).join(closed_files(progress.where(F.col("_until") > first)),
                                          "file_name", "left_anti")
        if grown.limit(1).collect():
            last = first
        ticks = sorted(stats)[:most]
        if last is not None:
            ticks = [t for t in ticks if t[0] <= last]
        if not ticks:
            return 0, False

        tx.write_ticks("hired_employees", alone.unionByName(
            keep_first(repeated, ["id", "_tick"], STAGED_ORDER)))
        fresh = finished.groupBy("file_name").agg(F.min("_tick").alias("_tick")).join(
            store.read("processed_files").select("file_name"), "file_name", "left_anti")
        tx.write_ticks("processed_files", fresh.withColumn(
            "processed_at", tick_literal(start) + F.lit(step) * (F.col("_tick") - first)))
        tx.commit_ticks(step, [{"staged": n, "inserted": ids} for _, n, ids in ticks])
        all_staged = last is None and len(ticks) == len(stats)
        return len(ticks), all_staged and landing_mark(self.landed()) == mark

    def resume(self, tick_time: dt.datetime) -> Transaction | None:
        """Finish a tick that stopped between staging and merge, staging nothing new.

        A committed tick has merged all it staged, so only the state the store began with can
        hold such a tick; after any committed one there is nothing to resume.
        """
        self.store.log(refresh=True)
        if any(c.kind == "tick" for c in self.store.live_commits("hired_employees")[0]):
            return None
        return self.tick(tick_time, stage=False)

    def ticks_log(self) -> DataFrame:
        """One row per committed tick: its time, and the rows it staged and inserted."""
        return self.store.commits().where("kind = 'tick'").select(
            "tick_time", F.col("stats")["staged"].alias("staged_rows"),
            F.col("stats")["inserted"].alias("inserted_rows"))

    def reset(self) -> None:
        """Empty staging, the target and the ledgers; the next tick or stream starts afresh."""
        self.store.reset(INGESTION_TABLES)


def landed_corrections(landed: DataFrame, target: DataFrame) -> DataFrame:
    """The latest cleanly typed landed copy of each id that the target already holds.

    Incremental loads ignore such rows (first load wins); this applies them explicitly.
    """
    known = target.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    latest = latest_copies(landed)
    return latest.join(known, F.col("id") == F.col("_known"), "left_semi")


def apply_corrections(target: DataFrame, landed: DataFrame) -> DataFrame:
    """The target with each known id's hire time, department and job taken from its latest
    landed correction; names stay as first loaded, and no row is added or removed. A field that
    the correction leaves empty keeps its loaded value."""
    return upsert(target, landed_corrections(landed, target), "id",
                  ["datetime", "department_id", "job_id"], keep_when_missing=True)
