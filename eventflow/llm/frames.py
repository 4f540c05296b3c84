"""Helpers shared by the corpus operators: table reads, Arrow functions, cut lineage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import ship_package, work_dir
from eventflow.sources.tables import table_path


#: Spark's setting that removes a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(folder, name))


def on_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
             schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def per_text(spark: SparkSession, function: Callable[[list[bytes | None]], dict[str, list]],
             schema: str) -> Callable[[str], Column]:
    """A column function: whole texts in, one struct of results for each text out.

    ``function`` gets a batch of texts as UTF-8 bytes (None for null) and returns one list per
    field of ``schema``. Use it as ``per_text(...)("text")`` on any DataFrame, whatever its
    other columns are.
    """
    ship_package(spark)

    @F.arrow_udf(schema)
    def run(texts: pa.Array) -> pa.Array:
        columns = function(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()],
                                          names=list(columns))

    return lambda column: run(F.col(column).cast("binary"))


def stored(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there.

    Cuts the lineage, so that a lost executor costs the running tasks and not what led there. The shuffle
    files on the way to the stored rows are freed at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new query, so that the setting holds for it
    finally:
        conf.set(FREE_SHUFFLES, before)


def crc_modulo(column: str, divisor: int) -> Column:
    """CRC-32 of the value as text, modulo ``divisor``: a split that never changes."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor
