"""Drop lines that repeat across documents, with levelled sorted runs of line hashes.

Documents are taken in batches. The store keeps every line key once, in sorted runs: a batch
merge-anti-joins the runs, adds its new keys as a run of its own, and notes how often it met known
ones. Whenever a level holds more than ``fanout`` runs they are compacted into one run of the next
level, so a key is rewritten a logarithmic number of times. Batches and runs lie in the same
buckets: each batch is shuffled once, and the runs never again.

A line's key is the line without ASCII white space at its ends and with A-Z in lower case. Null
and empty texts have one empty line. Ids may have any type that can be ordered. Rows without an id
neither count nor lose lines; rows with the same id count as one document. An empty table gives an
empty table.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from xxhash import xxh3_128_digest

from staffline.llm.batches import keyed_text, map_batches, slices
from staffline.session import new_work_dir

WHITE = b" \t\n\x0b\x0c\r"


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """A 128-bit hash per line, or None where the key is too short to count."""
    keys = []
    for line in text.encode("utf-8", "surrogatepass").split(b"\n"):
        key = line.strip(WHITE).lower()
        long = len(key) >= min_chars and (len(key) >= 4 * min_chars
                                          or len(key.decode("utf-8", "surrogatepass")) >= min_chars)
        keys.append(xxh3_128_digest(key) if long else None)
    return keys


class LineRuns:
    """The keys of all batches so far, each once, with the document count and largest id of the
    batch that brought it; ``repeats`` holds the same for keys that a batch found known."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 2):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.repeats: list[DataFrame] = []
        self.written = 0

    def _write(self, keys: DataFrame) -> DataFrame:
        self.written += 1
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.write.format("parquet").bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{self.folder}/run-{self.written}").saveAsTable(name))
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")     # only its name; the files stay and are read
        return run

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Add a batch of ``key``, ``n_docs``, ``last``; no document may be in two batches."""
        new = batch = self._write(batch)
        if self.runs():
            for run in self.runs():
                new = new.join(run, "key", "left_anti")
            new = self._write(new)
            self.repeats.append(batch.join(new, "key", "left_anti"))
        self.levels[0].append(new)
        for i, level in enumerate(self.levels):
            if len(level) <= self.fanout:
                break
            if i + 1 == len(self.levels):
                self.levels.append([])
            self.levels[i + 1].append(self._write(reduce(DataFrame.union, level)))
            self.levels[i] = []

    def repeated(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the largest id that holds each."""
        found = reduce(DataFrame.union, self.runs() + self.repeats)
        return (found.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last").alias("last"))
                .filter(F.col("n_docs") >= min_docs).select("key", "last"))


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int,
                   id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``drop``: the keys whose lines that document loses."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "line-runs")
    id_type = docs.schema[id_col].dataType

    def rows(arrow_batches):
        for whole in arrow_batches:
            for batch in slices(whole, "text", 4 << 20):
                ids, keys = [], []
                for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    own = {k for k in line_keys(text, min_chars) if k}
                    ids += [i] * len(own)
                    keys += own
                yield [ids, keys]

    schema = StructType([StructField("id", id_type), StructField("key", BinaryType())])
    held = keyed_text(docs, id_col, text_col).filter("id IS NOT NULL")
    map_batches(held, schema, rows).withColumn("turn", F.expr(f"pmod(xxhash64(id), {batches})")).write.partitionBy(
        "turn").parquet(f"{folder}/lines")
    lines = spark.read.schema(schema.add("turn", LongType())).parquet(f"{folder}/lines")
    store = LineRuns(spark, folder)
    for k in range(batches):
        store.add(lines.filter(F.col("turn") == k).groupBy("key").agg(
            F.countDistinct("id").alias("n_docs"), F.max("id").alias("last")))
    return (lines.join(store.repeated(min_docs), "key").filter("id <> last")
            .groupBy("id").agg(F.collect_set("key").alias("drop")))


def other_lines(text: str, drop: list[bytes] | None, min_chars: int) -> list[str]:
    """The lines of a text whose keys are not in ``drop``."""
    lines = text.split("\n")
    if not drop:
        return lines
    gone = set(drop)
    return [x for x, k in zip(lines, line_keys(text, min_chars)) if k not in gone]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the remaining ``text_col``, ``n_lines`` before and ``n_dropped``.

    A key of at least ``min_chars`` code points found in at least ``min_docs`` documents keeps its
    lines only in the document with the largest id.
    """
    drops = repeated_lines(docs, min_chars, min_docs, batches, id_col, text_col)

    def rows(arrow_batches):
        for whole in arrow_batches:
            for batch in slices(whole, "text", 4 << 20):
                kept, n_lines, n_dropped = [], [], []
                for text, drop in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                    lines = other_lines(text, drop, min_chars)
                    kept.append("\n".join(lines))
                    n_lines.append(text.count("\n") + 1)
                    n_dropped.append(n_lines[-1] - len(lines))
                yield [batch.column(0), pa.array(kept, pa.string()), n_lines, n_dropped]

    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         StructField(text_col, StringType()), StructField("n_lines", LongType()),
                         StructField("n_dropped", LongType())])
    texts = keyed_text(docs, id_col, text_col).join(drops, "id", "left").select("id", "text", "drop")
    return map_batches(texts, schema, rows)


def clean_documents(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, without the lines that repeat.

    Every row stays, if need be with an empty text; a null text stays null.
    """
    drops = repeated_lines(docs, min_chars, min_docs, batches, id_col, text_col)
    at = docs.columns.index(text_col)

    def rows(arrow_batches):
        for whole in arrow_batches:
            columns = [*whole.column(0).flatten(), whole.column(1)]
            both = pa.RecordBatch.from_arrays(columns, [str(n) for n in range(len(columns))])
            for batch in slices(both, at, 4 << 20):
                *columns, drop = batch.columns
                columns[at] = pa.array(
                    ["\n".join(other_lines(t, d, min_chars)) if d else t
                     for t, d in zip(columns[at].to_pylist(), drop.to_pylist())], pa.string())
                yield columns

    held = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    return map_batches(held.join(drops, "id", "left").select("row", "drop"), docs.schema, rows)
