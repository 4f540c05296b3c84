"""Batch jobs over broker records: decoding, offset audit, retry removal, tick validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.records import decode_utf8, parse_tick_record, tick_document
from eventflow.operators.dedup import flag_sliding
from eventflow.operators.scan import scan, slice_keys
from eventflow.session import run_dir
from eventflow.sources.tables import read_table

TICK_TOPIC = "tick-events"
RETRY_SECONDS = 60
POSITION = ["topic", "partition", "offset"]


def kafka_value_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its key and value decoded as UTF-8 text."""
    m = read_table(spark, folder, "messages")
    return m.select(*POSITION, decode_utf8(F.col("key")).alias("key_text"),
                    decode_utf8(F.col("value")).alias("text"))


def kafka_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records, offset range and gaps, empty payloads and producer
    times that run backwards.

    A topic has few partitions, each holding a large share of the records, so the
    previous-record lookup uses the keyed scan, which cuts large partitions into offset
    ranges.
    """
    m = read_table(spark, folder, "messages").select(
        *POSITION, "timestamp", F.col("value").isNull().alias("no_value"),
        (F.length("value") == 0).alias("empty"))  # payloads stay out of the shuffle
    keys = ["topic", "partition"]
    prev = scan(slice_keys(m, keys, "offset"), keys, ["offset"], previous=["timestamp"])
    backward = F.col("timestamp") < F.col("_prev")["timestamp"]
    agg = prev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if("no_value").cast("bigint").alias("null_values"),
        F.count_if("empty").cast("bigint").alias("empty_values"),
        F.count_if(backward).cast("bigint").alias("backward_timestamps"))
    return agg.select(*keys, "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
                      .alias("missing_offsets"),
                      "null_values", "empty_values", "backward_timestamps")


KAFKA_OFFSET_AUDIT_SQL = """
WITH p AS (SELECT *, lag(timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM messages)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       count(*) FILTER (WHERE timestamp < prev_ts) AS backward_timestamps
FROM p GROUP BY ALL
"""


def retry_key(df: DataFrame) -> DataFrame:
    """``_dk``: the duplicate key of a record (topic, partition, key and value bytes); a
    missing key is a value of its own, equal to other missing keys. Digests stand for the
    bytes, so that no payload is a shuffle key."""
    return df.withColumn("_dk", F.struct(
        "topic", "partition", F.col("key").isNull().alias("no_key"),
        F.sha2(F.coalesce(F.col("key"), F.lit(b"")), 256).alias("key"), F.sha2("value", 256).alias("value")))


def flag_retries(messages: DataFrame, ttl: float = RETRY_SECONDS) -> DataFrame:
    """Records with ``kept``: false for a repeat of the same key and payload in the same
    partition less than ``ttl`` seconds after the previous one (by record timestamp, in
    offset order). Records with a null value are always kept."""
    keyed = retry_key(messages)
    return flag_sliding(keyed, ["_dk"], time="timestamp", order=["offset"], ttl_seconds=ttl,
                        id_col="value", flag="kept").drop("_dk")


def kafka_payload_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records without the producer retries."""
    m = read_table(spark, folder, "messages")
    return flag_retries(m).where("kept").select("topic", "partition", "offset", "timestamp")


KAFKA_PAYLOAD_DEDUP_SQL = """
SELECT topic, "partition", "offset", timestamp FROM messages
QUALIFY value IS NULL OR coalesce(timestamp >= lag(timestamp) OVER (
  PARTITION BY topic, "partition", key IS NULL, coalesce(key, ''::BLOB), value ORDER BY "offset")
  + INTERVAL 60 SECOND, true)
"""


def parsed_ticks(messages: DataFrame) -> DataFrame:
    """Tick-topic records with ``_t``: the validation reason and the parsed tick fields."""
    return (messages.where(F.col("topic") == TICK_TOPIC)
            .withColumn("_doc", tick_document(F.col("value")))
            .withColumn("_t", parse_tick_record(F.col("value"), doc=F.col("_doc"))).drop("_doc"))


def valid_ticks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("_t.reason").isNull()).select(
        *POSITION, F.col("_t.uuid").alias("uuid"), F.col("_t.value").alias("value"),
        F.col("_t.ts").alias("ts"), F.col("_t.action").alias("action"),
        F.col("timestamp").alias("kafka_ts"))


def rejected_ticks(parsed: DataFrame, *more: Column) -> DataFrame:
    return parsed.where(F.col("_t.reason").isNotNull()).select(
        *POSITION, F.col("_t.reason").alias("reason"), F.col("value").alias("raw"), *more)


def kafka_tick_rejects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine table: tick-topic records that fail validation, with the first failing
    check. Written to ``out_dir``, a new folder, and read back."""
    target = out_dir or run_dir(spark, "kafka_tick_rejects")
    rejected_ticks(parsed_ticks(read_table(spark, folder, "messages"))).write.parquet(target)
    return spark.read.parquet(target)


def backfill_ticks(messages: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Reload the whole tick topic into ``out_dir``/ticks and ``out_dir``/rejects.

    Each load goes to a new ``load=<n>`` folder and readers take the newest load, so a rerun
    replaces the tables without deleting what an earlier run wrote, and the same input
    gives the same tables.
    """
    spark = messages.sparkSession
    parsed = parsed_ticks(messages)
    load = 1 + max(latest_load_number(spark, f"{out_dir}/{table}", finished=False) for table in ("ticks", "rejects"))
    valid_path, reject_path = f"{out_dir}/ticks/load={load}", f"{out_dir}/rejects/load={load}"
    valid_ticks(parsed).write.parquet(valid_path)
    rejected_ticks(parsed, F.col("timestamp").alias("kafka_ts")).write.parquet(reject_path)
    return spark.read.parquet(valid_path), spark.read.parquet(reject_path)


def latest_load_number(spark: SparkSession, table_dir: str, finished: bool = True) -> int:
    """The largest ``load=<n>`` under ``table_dir`` (0 when there is none). Loads that broke off
    count only if ``finished`` is false."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    numbers = [int(s.getPath().getName().split("=", 1)[1]) for s in fs.listStatus(path)
               if s.getPath().getName().startswith("load=")
               and (not finished or fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))]
    return max(numbers, default=0)


def read_latest_load(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/load={latest_load_number(spark, table_dir)}")


def kafka_tick_backfill(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Batch reload of the tick topic: the valid ticks (rejects go to the quarantine)."""
    target = out_dir or run_dir(spark, "kafka_tick_backfill")
    valid, _ = backfill_ticks(read_table(spark, folder, "messages"), target)
    return valid


def mended_ticks(rejects: DataFrame) -> DataFrame:
    """Rejected records that pass every check once their quoted values and day-first times are read,
    with the ``reason`` for which they were rejected."""
    tick = F.col("_t")
    return rejects.withColumn("_t", parse_tick_record(F.col("raw"), mend=True)).where(tick["reason"].isNull()) \
        .select(*POSITION, *[tick[name].alias(name) for name in ("uuid", "value", "ts", "action")], "kafka_ts", "reason")


def repair_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Move what can be mended from ``out_dir``/rejects to ``out_dir``/ticks, tables made by ``backfill_ticks``.

    The repaired records are stored first, in a new load of ``out_dir``/repaired. A run that broke off is
    made good by the next one, which adds no tick that the table holds. Returns the records repaired by this run.
    """
    ticks = f"{out_dir}/ticks/load={latest_load_number(spark, f'{out_dir}/ticks')}"
    rejects = read_latest_load(spark, f"{out_dir}/rejects")
    number = latest_load_number(spark, f"{out_dir}/repaired", finished=False) + 1
    mended_ticks(rejects).write.parquet(f"{out_dir}/repaired/load={number}")
    repaired = spark.read.parquet(f"{out_dir}/repaired/load={number}")
    if not repaired.isEmpty():
        held = spark.read.parquet(ticks).select(*POSITION)
        repaired.drop("reason").join(held, POSITION, "left_anti").write.mode("append").parquet(ticks)
        number = 1 + max(latest_load_number(spark, f"{out_dir}/{t}", finished=False) for t in ("ticks", "rejects"))
        rejects.join(repaired, POSITION, "left_anti").write.parquet(f"{out_dir}/rejects/load={number}")
    return repaired


def kafka_reject_repair(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the tick topic, then mend the rejected records whose fault has one clear reading."""
    target = out_dir or run_dir(spark, "kafka_reject_repair")
    backfill_ticks(read_table(spark, folder, "messages"), target)
    return repair_rejects(spark, target)
