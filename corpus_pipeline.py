"""Prepare a training corpus: filter, deduplicate, decontaminate and encode the documents.

``run(spark, tables_dir)`` applies the stages of ``STAGES`` to the ``documents`` table. Every stage
gets what the one before kept, written as Parquet in the shared folder, so a lost executor costs
one stage at most. All stages but the last return the columns of ``documents``. Null and empty
texts pass through unless a stage's rule catches them; equal rows stay or go together; an empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import bpe, decontamination, line_dedup, quality, simhash
from staffline.llm.batches import read
from staffline.llm.jobs import tokenizer_file
from staffline.session import new_work_dir

GOOD_SCORE = 0.7


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is not among ``ids``; the ids are all that joins them."""
    gone = ids.select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, tables_dir, "labels")), GOOD_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that other documents hold too; every document stays, if need be without text."""
    clean = line_dedup.clean_documents(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return without(docs, simhash.near_duplicates(docs).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = decontamination.questions_and_answers(read(spark, tables_dir, "benchmark"))
    return without(docs, decontamination.contaminated(docs, items))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``tokens``, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, tokenizer_file()).select(
        "doc_id", (F.length("tokens") / 4).cast("bigint").alias("n_tokens"), "tokens")


STAGES = [("quality classifier", keep_good), ("line dedup", drop_lines),
          ("near duplicates", drop_near_duplicates), ("decontamination", drop_contaminated),
          ("token encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
