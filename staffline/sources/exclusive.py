"""Small files that are created whole, once: of simultaneous writers exactly one succeeds."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    """The path as the cluster's file system sees it, and that file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file with all its text, or return False if it exists.

    The text goes to a hidden draft first, which then takes the file's name in one step that fails if
    the name is taken. On a local or mounted file system that step is a hard link.
    """
    _, files = _hadoop(spark, path)
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    if files.getUri().getScheme() != "file":
        return _rename_once(spark, draft, path, text)
    local = lambda p: unquote(urlparse(p).path) if p.startswith("file:") else p
    os.makedirs(local(folder), exist_ok=True)
    with open(local(draft), "x", encoding="utf-8") as out:
        out.write(text)
    try:
        os.link(local(draft), local(path))
        return True
    except FileExistsError:
        return False
    finally:
        os.unlink(local(draft))


def _rename_once(spark: SparkSession, draft: str, path: str, text: str) -> bool:
    source, files = _hadoop(spark, draft)
    target, _ = _hadoop(spark, path)
    out = files.create(source, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    try:
        context.rename(source, target, no_options)
        return True
    except Exception:
        if not files.exists(target):
            raise
        files.delete(source, False)
        return False


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if it is not there."""
    target, files = _hadoop(spark, path)
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
