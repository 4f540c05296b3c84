"""Tick producers as a distributed table or stream.

``producers`` instances each count ``value`` from 1, one tick per ``interval_seconds``, with
a fresh id per tick and action 'click'. Ids are derived from (seed, producer, value) with
MD5, so a rerun or a retried task makes the same rows; ``null_every`` leaves the id out of
every n-th tick of a producer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import TICK_COLUMNS

DEFAULT_START = dt.datetime(2024, 1, 1)


def _uuid_of(seed: int, producer: Column, value: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), producer.cast("string"), value.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _ticks_from_ids(ids: DataFrame, producers: int, interval_seconds: float, seed: int,
                    null_every: int | None, start: dt.datetime, ingest: Column | None) -> DataFrame:
    producer = (F.col("id") % producers).cast("int")
    value = (F.floor(F.col("id") / producers) + 1).cast("int")
    base = F.lit(start).cast("timestamp_ntz")
    ts = F.timestamp_add("MICROSECOND", (value - 1).cast("bigint") * int(interval_seconds * 1e6), base)
    uuid = _uuid_of(seed, producer, value)
    if null_every:
        uuid = F.when(value % null_every != 0, uuid)
    out = ids.select(F.col("id").alias("seq"), producer.alias("producer"), uuid.alias("uuid"),
                     value.alias("value"), ts.alias("ts"), F.lit("click").alias("action"),
                     (ingest if ingest is not None else ts).alias("ingested_at"))
    return out.select(*TICK_COLUMNS)


def generate_ticks(spark: SparkSession, producers: int, count: int,
                   interval_seconds: float = 0.01, seed: int = 0, null_every: int | None = None,
                   start: dt.datetime = DEFAULT_START) -> DataFrame:
    """``count`` ticks from each of ``producers`` instances, as a table."""
    ids = spark.range(producers * count)
    return _ticks_from_ids(ids, producers, interval_seconds, seed, null_every, start, None)


def stream_generated_ticks(spark: SparkSession, producers: int, rows_per_batch: int,
                           interval_seconds: float = 0.01, seed: int = 0,
                           null_every: int | None = None,
                           start: dt.datetime = DEFAULT_START) -> DataFrame:
    """The same ticks as an unbounded stream, ``rows_per_batch`` per micro-batch."""
    rate = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
            .load().withColumnRenamed("value", "id"))
    ingest = F.col("timestamp").cast("timestamp_ntz")
    return _ticks_from_ids(rate, producers, interval_seconds, seed, null_every, start, ingest)
