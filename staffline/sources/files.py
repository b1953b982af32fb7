"""Headerless CSV folders and upload files.

Files are always read with an explicit all-text schema: nothing is inferred, and typing is
done afterwards by the rules in ``staffline.functions``. Each row carries its file's path
relative to the folder root, because base names repeat across subfolders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.schemas import LANDED_FIELDS


def _root_path(root: str) -> str:
    """The path part of a folder URI, as Spark reports it in ``_metadata.file_path``.

    A relative root is refused: which folder it means depends on the cluster's file system.
    """
    path = root.rstrip("/")
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
            break
    if "://" in path:
        return path
    if not path.startswith("/"):
        raise ValueError(f"the folder must be an absolute path or a URI: {root!r}")
    return "/" + posixpath.normpath(path).lstrip("/")


def relative_to(file_path: Column, root: str) -> Column:
    """Path of a file relative to ``root``, from a (percent-encoded) file URI.

    ``_metadata.file_path`` encodes characters such as blanks as ``%20`` but keeps ``+``;
    the ``+`` is protected before decoding so that only percent escapes are undone.
    """
    decoded = F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))
    marker = _root_path(root) + "/"
    pos = F.instr(decoded, marker)
    return F.when(pos > 0, decoded.substr(pos + F.lit(len(marker)), F.lit(1 << 30)))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (subfolders included): relative path and size in bytes.

    Uses the binary-file source without reading contents. Hidden files (``_`` or ``.``
    prefix) are skipped, as Spark's file sources skip them.
    """
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length")
    )
    marker = _root_path(root) + "/"
    pos = F.instr(F.col("path"), marker)
    return df.select(
        F.col("path").substr(pos + F.lit(len(marker)), F.lit(1 << 30)).alias("file_name"),
        F.col("length").alias("size_bytes"),
    )


def read_landing(spark: SparkSession, root: str, stream: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as the stage presents it: ``landed_rows`` columns, all text.

    Landing files are unquoted CSV; ``file_name`` is the path relative to ``root``.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDED_FIELDS])
    reader = spark.readStream if stream else spark.read
    reader = (reader.schema(schema).option("header", "false").option("quote", "\u0000")
              .option("recursiveFileLookup", "true"))
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(root)
    return df.select(
        relative_to(F.col("_metadata.file_path"), root).alias("file_name"), *LANDED_FIELDS
    )


def scan_lines(spark: SparkSession, path: str, stream: bool = False,
               separator: str | None = None) -> DataFrame:
    """Text lines of a file, or of every file under a folder, as scanned: ``file_name``, the start of
    their file split as ``_block``, and ``line``."""
    reader = spark.readStream if stream else spark.read
    if separator:
        reader = reader.option("lineSep", separator)
    name = F.coalesce(relative_to(F.col("_metadata.file_path"), path), F.col("_metadata.file_name"))
    return reader.option("recursiveFileLookup", "true").format("text").load(path).select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"))


def read_lines(spark: SparkSession, root: str, stream: bool = False,
               numbered: bool = True) -> DataFrame:
    """Text lines of every file under ``root``: ``file_name``, ``line_no`` (from 1), ``line``.

    Line numbers are exact at any file size without putting a file into one task: each
    split's rows are numbered from the scan's monotonically increasing id, and splits are
    offset by the line counts of the earlier splits of the same file (a small table).
    Line terminators (``\\n``, ``\\r\\n``, ``\\r``) are not part of a line.
    With ``numbered=False`` the lines come without ``line_no`` (no numbering work is done).
    A stream returns ``file_name, _block, line``; ``number_lines`` numbers a micro-batch.
    """
    raw = scan_lines(spark, root, stream)
    if stream:
        return raw
    if not numbered:
        return raw.drop("_block")
    return number_lines(raw)


def number_lines(raw: DataFrame) -> DataFrame:
    """Turn (file_name, _block, line) rows of one scan into numbered lines.

    ``raw`` must come straight from the file scan (no shuffle in between), so that the
    monotonically increasing id follows the order of lines within each split.
    """
    raw = raw.withColumn("_row", F.monotonically_increasing_id())
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n")
    )
    w = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = raw.join(splits.select("file_name", "_block", "_first", "_offset"),
                        ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
