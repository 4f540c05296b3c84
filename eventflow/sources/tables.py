"""Fixed schemas of the input tables and their batch and streaming readers.

Schemas are declared, never inferred: a stream must know its schema before the first file
arrives, and inference over 100 TB would scan the data twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TICK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("producer", T.IntegerType()),
    T.StructField("uuid", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("action", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

TICK_COLUMNS = [f.name for f in TICK_SCHEMA.fields]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "ticks": TICK_SCHEMA,
    "left_ticks": TICK_SCHEMA,
    "right_ticks": TICK_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "broker_ticks": MESSAGE_SCHEMA,
    "lines": LINE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table's files, oldest first, with its fixed schema.

    ``path`` is a folder that new files arrive in, or a single file (then its folder is
    watched for that file name only). A micro-batch takes the files that are there, up to a
    number of them if given, or else up to a size (one file at least).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_file(spark, path):
        folder, base = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_ticks(spark: SparkSession, folder: str, name: str = "ticks") -> DataFrame:
    return read_table(spark, folder, name)
