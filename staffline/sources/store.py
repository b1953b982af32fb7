"""Commit-marked Parquet state for ingestion.

Plain Parquet has no transactions, yet an ingestion tick writes five tables and must be safe
to retry after a failure at any point. The store gives each tick a number and each attempt a
fresh run id. Every table write of the attempt goes to its own new folder
``<root>/<table>/run=<run>``, and a commit record, one file per tick under ``<root>/commit_log``, is
created last. Readers only see folders of committed attempts, so a failed attempt's
files are never read and the retry simply writes again. Nothing is overwritten or deleted.

Tables are of two kinds:

* append tables (staging, the fact table, finished files, rejects...) are the union of the
  given base rows and every committed write;
* snapshot tables (file totals, file progress, reports) are the latest committed write, or
  the given base rows before the first write.

A commit may also empty tables by name: their base and all earlier writes stop counting, while
the schemas and all other tables stay. What the same commit writes to such a table is its new
content, so a table can be replaced in one step.

Two writers may begin at the same tick. A record is created whole and only if its tick has none, so
the first to commit wins for good; the other gets a ``CommitConflict`` and can run again on the new
state. A commit that only appends does not depend on the state and takes the next free tick instead.

Ticks that are worked out together share one folder per table, whose rows carry the tick they belong to.
They are committed by one record that lists each tick's time and counts, so all of them count or none, and
the next record follows the last of them. In a snapshot table such a row holds from its tick until
another one; a time it leaves open is that of the tick read.

The commit log holds one small file per record and is the only thing read on the driver. A store
reads it once; after that it only looks for the next ticks.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.schemas import TABLE_SCHEMAS
from staffline.sources.exclusive import create_once, read_text

COMMIT_SCHEMA = T.StructType([
    T.StructField("tick", T.LongType(), False),
    T.StructField("run", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("tick_time", T.TimestampNTZType(), True),
    T.StructField("stream", T.StringType(), True),
    T.StructField("epoch", T.LongType(), True),
    T.StructField("cleared", T.ArrayType(T.StringType()), True),
    T.StructField("tables", T.ArrayType(T.StringType()), False),
    T.StructField("stats", T.MapType(T.StringType(), T.LongType()), True),
])

SNAPSHOT_TABLES = frozenset({"file_totals", "file_progress", "staged_counts", "landed_counts"})


class CommitConflict(Exception):
    """Another writer committed the same tick first; nothing of this attempt counts."""


class Commit:
    """A record of the log; ``tables`` maps each table written to its folder under the root."""

    def __init__(self, record: dict):
        self.tick, self.run, self.kind = record["tick"], record["run"], record["kind"]
        time = record["tick_time"]
        self.tick_time = None if time is None else dt.datetime.fromisoformat(time)
        self.stream, self.epoch = record["stream"], record["epoch"]
        self.cleared, self.tables, self.stats = record["cleared"], record["tables"], record["stats"]
        self.shared = record.get("shared", [])      # tables whose folder holds rows of other ticks too


def commits_of(text: str) -> list[Commit]:
    """The commit of a record, or those of all ticks that it commits together."""
    record = json.loads(text)
    return [Commit(record | tick) for tick in record.pop("ticks", [{}])]


class StateStore:
    """Ingestion state under ``root``, optionally layered over given base tables."""

    def __init__(self, spark: SparkSession, root: str,
                 base: dict[str, DataFrame] | None = None,
                 schemas: dict[str, T.StructType] | None = None,
                 snapshot_tables: Iterable[str] = ()):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self.schemas = {**TABLE_SCHEMAS, **(schemas or {})}
        self.snapshot_tables = set(SNAPSHOT_TABLES) | set(snapshot_tables)
        self._log: list[Commit] | None = None

    # -- commit log --------------------------------------------------------------------
    def _record_path(self, tick: int) -> str:
        return f"{self.root}/commit_log/{tick:012d}.json"

    def log(self, refresh: bool = False) -> list[Commit]:
        if self._log is None:
            try:
                texts = (self.spark.read.option("wholetext", "true").text(f"{self.root}/commit_log")
                         .collect())
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                texts = []            # nothing has been committed yet
            self._log = sorted((c for t in texts for c in commits_of(t[0])), key=lambda c: c.tick)
        elif refresh:
            while text := read_text(self.spark, self._record_path(self.last_tick() + 1)):
                self._log.extend(commits_of(text))
        return self._log

    def last_tick(self) -> int:
        return self._log[-1].tick if self._log else 0

    def live_commits(self, table: str) -> tuple[list[Commit], bool]:
        """Commits since ``table`` was last emptied, and whether its base still counts."""
        log = self.log()
        emptied = [i for i, c in enumerate(log) if table in c.cleared]
        return (log[emptied[-1]:], False) if emptied else (log, True)

    def has_batch(self, stream: str | None, epoch: int) -> bool:
        """Whether this micro-batch of this stream has been committed.

        A stream on a fresh checkpoint has another id, so it loads everything again.
        """
        return any(c.stream == stream and c.epoch == epoch for c in self.log())

    def commits(self) -> DataFrame:
        """The commit log as a DataFrame (one row per committed tick)."""
        log = self.log()
        rows = [(c.tick, c.run, c.kind, c.tick_time, c.stream, c.epoch, c.cleared,
                 sorted(c.tables), c.stats) for c in log]
        return self.spark.createDataFrame(rows, COMMIT_SCHEMA)

    # -- reading -----------------------------------------------------------------------
    def _written(self, table: str, commits: Iterable[Commit], more: list[str]) -> list[DataFrame]:
        """What these commits wrote to an append table, and the rows in the folders ``more``."""
        own, shared = [], {}
        for c in commits:
            if table in c.shared:
                shared.setdefault(c.tables[table], []).append(c.tick)
            elif table in c.tables:
                own.append(f"{self.root}/{c.tables[table]}")
        parts = [self._read_paths(table, own + more)] if own or more else []
        return parts + [self._shared(table, folder).where(F.col("_tick").between(ticks[0], ticks[-1]))
                        .drop("_tick") for folder, ticks in shared.items()]

    def _shared(self, table: str, folder: str, *others: str) -> DataFrame:
        schema = T.StructType(self.schemas[table].fields
                              + [T.StructField(c, T.LongType()) for c in ("_tick", *others)])
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")

    def _snapshot(self, table: str, commit: Commit) -> DataFrame:
        """A snapshot table as this commit left it."""
        if table not in commit.shared:
            return self._read_paths(table, [f"{self.root}/{commit.tables[table]}"])
        rows = self._shared(table, commit.tables[table], "_until").where(
            (F.col("_tick") <= commit.tick) & (F.col("_until") > commit.tick))
        return rows.select(*[
            F.coalesce(f.name, tick_literal(commit.tick_time)).alias(f.name)
            if f.dataType == T.TimestampNTZType() else f.name for f in self.schemas[table].fields])

    def empty(self, table: str) -> DataFrame:
        return self.spark.createDataFrame([], self.schemas[table])

    def _read_paths(self, table: str, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def read(self, table: str, extra: dict[str, list[str]] | None = None) -> DataFrame:
        """Current rows of ``table``; ``extra`` adds folders written by an open transaction."""
        commits, base_live = self.live_commits(table)
        pending = (extra or {}).get(table, [])
        schema = self.schemas[table]
        if table in self.snapshot_tables:
            if pending:
                return self._read_paths(table, pending[-1:])
            if written := [c for c in commits if table in c.tables]:
                return self._snapshot(table, written[-1])
            if base_live and table in self.base:
                return self.base[table].select(*schema.fieldNames())
            return self.empty(table)
        parts = []
        if base_live and table in self.base:
            parts.append(self.base[table].select(*schema.fieldNames()))
        return self._union(table, parts + self._written(table, commits, pending))

    def _union(self, table: str, parts: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, parts) if parts else self.empty(table)

    def read_commits(self, table: str, commits: list[Commit]) -> DataFrame:
        """Rows that these commits wrote to ``table``."""
        if table in self.snapshot_tables:
            return self._union(table, [self._snapshot(table, c) for c in commits if table in c.tables])
        return self._union(table, self._written(table, commits, []))

    def written(self, table: str, tick: int) -> DataFrame:
        """Rows that the committed tick ``tick`` wrote to ``table`` (empty if none)."""
        return self.read_commits(table, [c for c in self.log() if c.tick == tick])

    # -- writing -----------------------------------------------------------------------
    def begin(self, kind: str = "tick", tick_time: dt.datetime | None = None,
              stream: str | None = None, epoch: int | None = None) -> Transaction:
        self.log(refresh=True)
        return Transaction(self, self.last_tick() + 1, kind, tick_time, stream, epoch)

    def reset(self, tables: Iterable[str]) -> None:
        """Empty the named tables, keeping their schemas; their base stops counting."""
        tx = self.begin("reset")
        tx.clear(*tables)
        tx.commit()


class Transaction:
    """One attempt at one tick: writes go to fresh folders, ``commit`` publishes them."""

    def __init__(self, store: StateStore, tick: int, kind: str,
                 tick_time: dt.datetime | None, stream: str | None, epoch: int | None):
        self.store = store
        self.tick = tick
        self.run = uuid.uuid4().hex[:16]
        self.kind = kind
        self.tick_time = tick_time
        self.stream = stream
        self.epoch = epoch
        self.cleared: list[str] = []
        self.paths: dict[str, list[str]] = {}
        self.included: dict[str, str] = {}
        self.shared: dict[str, str] = {}
        self.stats: dict[str, int] = {}

    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as this attempt's rows of ``table`` and return them read back.

        Reading back pins the rows: later steps see exactly what was written, even though
        the tables that ``df`` was computed from change afterwards. With ``partition_by`` each value
        of that column gets a folder, so that a filter on it reads that folder alone.
        """
        schema = self.store.schemas[table]
        path = f"{self.store.root}/{table}/run={self.run}"
        writer = df.select(*schema.fieldNames()).write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
        self.paths[table] = [path]
        return self.store._read_paths(table, [path])

    def write_parts(self, table: str, df: DataFrame, part: str) -> Callable[[str], str]:
        """Write ``df`` with one folder per value of ``part``; they count once ``commit_part`` names them.

        Returns the folder of a value, which must be safe as a folder name.
        """
        folder = f"{table}/run={self.run}"
        (df.select(*self.store.schemas[table].fieldNames(), part).write.partitionBy(part)
         .mode("errorifexists").parquet(f"{self.store.root}/{folder}"))
        return lambda value: f"{folder}/{part}={value}"

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows that several steps of this attempt need, and return them read back.

        They are no table of the store; they save reading and parsing the source again.
        """
        path = f"{self.store.root}/pinned/{name}/run={self.run}"
        df.write.mode("errorifexists").parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def include(self, name: str, folder: str) -> None:
        """Let the commit name a folder that was written by other means."""
        self.included[name] = folder

    def clear(self, *tables: str) -> None:
        """Empty these tables with this commit; call it before writing their new rows."""
        self.cleared = sorted({*self.cleared, *tables})

    def read(self, table: str) -> DataFrame:
        """Current rows of ``table`` including this attempt's uncommitted writes."""
        if table in self.cleared:
            own = self.paths.get(table)
            return self.store._read_paths(table, own) if own else self.store.empty(table)
        return self.store.read(table, extra=self.paths)

    def _record(self, tables: dict[str, str], stats: dict[str, int], **more: list[dict]) -> bool:
        record = {"tick": self.tick, "run": self.run, "kind": self.kind,
                  "tick_time": self.tick_time and self.tick_time.isoformat(), "stream": self.stream,
                  "epoch": self.epoch, "cleared": self.cleared, "tables": tables, "stats": stats,
                  "shared": sorted(self.shared), **more}
        return create_once(self.store.spark, self.store._record_path(self.tick), json.dumps(record))

    def write_ticks(self, table: str, df: DataFrame, *others: str) -> DataFrame:
        """Write rows of this and later ticks, told apart by ``_tick``; ``commit_ticks`` publishes them.

        Rows of a snapshot table also need ``_until``, the tick from which they no longer hold. The whole
        numbers in the columns ``others`` are for this attempt only: the table is read without them.
        """
        extra = ["_tick", *(["_until"] if table in self.store.snapshot_tables else []), *others]
        folder = f"{table}/run={self.run}"
        columns = [*self.store.schemas[table].fieldNames(), *extra]
        df.select(*columns).write.mode("errorifexists").parquet(f"{self.store.root}/{folder}")
        self.shared[table] = folder
        return self.store._shared(table, folder, *extra[1:])

    def commit_ticks(self, step: dt.timedelta, stats: list[dict[str, int]]) -> None:
        """Commit these ticks together, ``step`` apart, each with its own ``stats``."""
        skip = len(self.store.root) + 1
        tables = {t: p[-1][skip:] for t, p in self.paths.items()} | self.included | self.shared
        created = self._record(tables, {}, ticks=[
            {"tick": self.tick + n, "tick_time": (self.tick_time + n * step).isoformat(), "stats": tick_stats}
            for n, tick_stats in enumerate(stats)])
        self.store.log(refresh=True)
        if not created:
            raise CommitConflict(f"tick {self.tick} was committed by another writer")

    def commit(self) -> None:
        """Publish this attempt, or raise ``CommitConflict`` if the tick is taken."""
        skip = len(self.store.root) + 1
        written = {t: p[-1][skip:] for t, p in self.paths.items()}
        created = self._record(written | self.included, self.stats)
        self.store.log(refresh=True)
        if not created:
            raise CommitConflict(f"tick {self.tick} was committed by another writer")

    def commit_part(self, tables: dict[str, str], stats: dict[str, int]) -> None:
        """Publish folders of ``write_parts`` by a commit of their own, at the next free tick."""
        while not self._record(tables, stats):
            self.store.log(refresh=True)
            self.tick = self.store.last_tick() + 1
        self.tick += 1


def until_committed(attempt: Callable[[], None]) -> None:
    """Run an attempt again, on the new state, as long as other writers commit first."""
    while True:
        try:
            return attempt()
        except CommitConflict:
            continue


def stream_id(batch: DataFrame) -> str | None:
    """The id of the streaming query that runs this micro-batch; it lives in the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def tick_literal(ts: dt.datetime) -> F.Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
