"""Broker records from Kafka through Spark's Kafka connector.

The records come in the connector's schema (key, value, topic, partition, offset,
timestamp, timestampType), the same schema the broker-record jobs read from files, so a
job runs unchanged on a live topic. The connector jar must be on the classpath
(``spark.jars.packages`` with ``spark-sql-kafka-0-10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.records import decode_utf8

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_kafka_records(spark: SparkSession, servers: str, topic: str, *,
                       group_id: str | None = None, starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None,
                       streaming: bool = True) -> DataFrame:
    """Records of ``topic``: a stream (offsets kept in the query's checkpoint) or, with
    ``streaming=False``, a batch read of what the topic holds now.

    ``group_id`` sets the consumer group the connector uses; ``starting_offsets`` is
    'earliest', 'latest' or a JSON object of offsets per partition, used only when the
    query starts without a checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    if max_offsets_per_trigger and streaming:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*RECORD_COLUMNS)


def as_strings(records: DataFrame) -> DataFrame:
    """Each record's position and its value decoded as UTF-8 text (malformed bytes
    replaced), the string schema of a plain consumer."""
    return records.select("topic", "partition", "offset", decode_utf8(F.col("value")).alias("text"))
