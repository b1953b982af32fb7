"""One function per job over the tables of a folder, taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import (bpe, chat, decontamination, exact_dedup, fill_in_middle, html_text,
                           language, license_scan, line_dedup, quality, repeated_bytes, simhash,
                           turn_repair)
from staffline.llm.batches import read


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every whole text, decode it again, and return digests of both."""
    vocabulary = tokenizer_file()
    return (bpe.decode(bpe.encode(read(spark, tables_dir, "documents"), vocabulary), vocabulary)
            .select("doc_id", (F.length("tokens") / 4).cast("bigint").alias("n_tokens"),
                    F.sha2("tokens", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, by equality of the whole normalised text."""
    return exact_dedup.exact_duplicates(read(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines repeated across documents, and return a digest of what each text keeps."""
    return (line_dedup.drop_repeated_lines(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")))


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop long byte strings that occurred before, and return a digest of what each text keeps."""
    return (repeated_bytes.remove_repeats(read(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    items = decontamination.questions_and_answers(read(spark, tables_dir, "benchmark"))
    return decontamination.contaminated(read(spark, tables_dir, "documents"), items)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, on which no model learns."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training, and return digests read back from the result."""
    return chat.read_back(chat.format_conversations(turns))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair the turns of every conversation, and return what the edits come to.

    ``conversations`` lists the ids to report; one without any turn is whole and empty.
    """
    found = turn_repair.summaries(turn_repair.repair(turns))
    every = conversations.select(F.col("conv_id").alias("_id")).distinct()
    unset = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    return every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, unset.get(c, F.lit(0).cast("bigint"))).alias(c) for c in found.columns[1:]])


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every whole text to fill in its middle, put it back, and return digests of both."""
    out = fill_in_middle.fill_in_middle(read(spark, tables_dir, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                      F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored().cast("binary"), 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most likely language of every document, learned from those not held out."""
    docs = read(spark, tables_dir, "documents")
    model = language.fit(docs.filter(~held_out()))
    return language.predict(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("nearest").alias("lang_pred"), "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from labels of those not held out."""
    docs = read(spark, tables_dir, "documents")
    model = quality.fit(docs, read(spark, tables_dir, "labels").filter(~held_out()))
    return quality.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_passages")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence text or notice in the documents."""
    return license_scan.scan_licenses(read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return (html_text.extract(read(spark, tables_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
