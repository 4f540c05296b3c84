"""Output of micro-batches that must count once.

A batch writes into a new attempt folder, and a marker file written last names the attempt that
holds. A batch that runs again after a restart finds its marker; attempts without one are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, fs = _fs(spark, path)
    return fs.exists(target)


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that have a folder, newest first."""
    root, fs = _fs(spark, folder)
    found = fs.listStatus(root) if fs.exists(root) else []
    return sorted((int(b.getPath().getName().removeprefix("batch=")) for b in found), reverse=True)


def attempt_of(spark: SparkSession, folder: str, batch: int) -> str | None:
    """The attempt that holds a batch's output, or None if the batch is not committed."""
    marker, fs = _fs(spark, f"{folder}/batch={batch}/{MARKER}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def new_attempt(folder: str, batch: int) -> str:
    return f"{folder}/batch={batch}/attempt=a{uuid.uuid4().hex}"


def commit(spark: SparkSession, folder: str, batch: int, attempt: str) -> None:
    marker, fs = _fs(spark, f"{folder}/batch={batch}/{MARKER}")
    out = fs.create(marker, False)
    out.write(bytearray(attempt.encode("utf-8")))
    out.close()


def latest_batch(spark: SparkSession, folder: str) -> int | None:
    """The newest committed batch."""
    return next((b for b in _batches(spark, folder) if attempt_of(spark, folder, b)), None)


def latest_attempt(spark: SparkSession, folder: str, before: int | None = None) -> str | None:
    """The newest committed attempt, of the batches below ``before`` if given.

    Batch ids have no gaps, so the batch just below ``before`` is looked up without a listing.
    """
    if before is not None:
        return attempt_of(spark, folder, before - 1) if before else None
    return next((a for b in _batches(spark, folder) if (a := attempt_of(spark, folder, b))), None)


def all_attempts(spark: SparkSession, folder: str) -> list[str]:
    return [a for b in _batches(spark, folder) if (a := attempt_of(spark, folder, b))]
