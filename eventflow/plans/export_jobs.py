"""File sinks and sources: JSON-lines export of ticks and incremental file loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.session import run_dir
from eventflow.sources.tables import TICK_COLUMNS, read_ticks
from eventflow.sources.text import JSON_OPTIONS, read_lines, write_json_lines
from eventflow.plans.stream_jobs import run_stream


def ticks_json_lines_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Distinct ticks written as JSON lines to a folder; returns the written lines."""
    target = out_dir or run_dir(spark, "ticks_json_lines_export")
    ticks = read_ticks(spark, folder).dropDuplicates(["seq"]).select(*TICK_COLUMNS)
    write_json_lines(ticks, target)
    return read_lines(spark, target).withColumnRenamed("value", "line")


def load_new_files(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                   max_files: int | None = None, stop_after_batches: int | None = None) -> DataFrame:
    """Load the JSON-lines files of ``source`` not loaded before into ``out_dir``/table.

    A file stream with a checkpoint: each run reads only files it has not committed yet,
    appends them to the table and stops when none is left (or after
    ``stop_after_batches`` micro-batches). Returns the whole table.
    """
    reader = spark.readStream.schema(schema).options(**JSON_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.json(source)
    return run_stream(spark, stream, f"{out_dir}/table", f"{out_dir}/checkpoint",
                      stop_after_batches=stop_after_batches)
