"""Jobs over a live topic of tick records, judged as the broker appended them.

``records`` may be any stream in the broker's schema: files of broker records, or a topic read by
``eventflow.sources.kafka``. Within a partition the append time never falls, so repeats are told on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import as_micros
from eventflow.plans.record_jobs import parsed_ticks, rejected_ticks, valid_ticks
from eventflow.plans.stream_jobs import TTL_SECONDS, judged_rows, run_stream
from eventflow.session import run_dir
from eventflow.sources.tables import stream_table, table_path
from eventflow.streaming import commits
from eventflow.streaming.ledger import KEPT, SLIDING, VERSION, Ledger, Rule
from eventflow.streaming.runner import StopRequest, run_batches

POSITION = ["partition", "offset", "pos"]
AS_APPENDED = Rule(SLIDING, ["partition", "uuid", "action"], "timestamp", ["offset", "pos"], POSITION, "uuid",
                   ttl_seconds=TTL_SECONDS)


def fan_out_records(records: DataFrame) -> DataFrame:
    """Each valid tick record as two rows, its own action and an impression; each invalid one as one
    row with ``rejected`` and no fields."""
    tick = F.col("_t")
    actions = F.when(tick["reason"].isNull(), F.array(tick["action"], F.lit("impression"))) \
        .otherwise(F.array(F.lit(None).cast("string")))
    return parsed_ticks(records).select(
        "partition", "offset", "timestamp", tick["uuid"].alias("uuid"), tick["value"].alias("value"),
        tick["ts"].alias("ts"), tick["reason"].isNotNull().alias("rejected"), F.posexplode(actions).alias("pos", "action"))


def dedup_tick_topic(records: DataFrame, base: str, **run) -> DataFrame:
    """Rows kept of a topic's ticks: those of an id and action not seen for 60 seconds before, kept or
    not. Invalid records go to ``base``/quarantine with the first check that they fail."""
    run_stream(records.sparkSession, rejected_ticks(parsed_ticks(records)), f"{base}/quarantine",
               f"{base}/quarantine_checkpoint", stop_after_batches=run.get("stop_after_batches"))
    return judged_rows(fan_out_records(records), AS_APPENDED, base, **run) \
        .where(F.col(KEPT) & ~F.col("rejected")).select(*POSITION, "uuid", "value", "ts", "action")


def minute_counts(rows: DataFrame) -> DataFrame:
    """Per minute: records, rejected ones, rows kept and dropped, and clicks and impressions kept."""
    kept, dropped = F.col(KEPT) & ~F.col("rejected"), ~F.col(KEPT)
    count = lambda condition: F.count_if(condition).cast("bigint")
    return rows.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        count(F.col("pos") == 0).alias("records"), count("rejected").alias("rejected"),
        count(kept).alias("rows_kept"), count(dropped).alias("rows_dropped"),
        count(kept & (F.col("action") == "click")).alias("kept_clicks"),
        count(kept & (F.col("action") == "impression")).alias("kept_impressions"))


def read_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The newest counts of every minute published in a folder."""
    found = commits.all_attempts(spark, folder)
    if not found:
        raise ValueError(f"nothing published yet in {folder}")
    first = Window.partitionBy("minute").orderBy(F.desc(VERSION))
    return spark.read.parquet(*found).withColumn("_place", F.row_number().over(first)).where("_place = 1") \
        .drop("_place", VERSION)


def run_dashboard(records: DataFrame, base: str, every: str | None = None, stop: StopRequest | None = None,
                  stop_after_batches: int | None = None) -> DataFrame:
    """Count a tick topic by minute in ``base``/minutes until everything is read or, with ``every``, until
    a stop is requested.

    Each micro-batch publishes the minutes that its verdicts change, counted anew from the judged rows, so
    one that runs again after a restart counts nothing twice. ``read_dashboard`` reads them at any time.
    """
    spark, minutes = records.sparkSession, f"{base}/minutes"
    stream = fan_out_records(records)
    minute = F.date_trunc("minute", "timestamp")

    def publish(verdicts: DataFrame, batch_id: int) -> None:
        if commits.attempt_of(spark, minutes, batch_id):
            return
        changed = verdicts.select(minute.alias("minute")).distinct()
        since = changed.agg(F.min(as_micros(F.col("minute"), stream.schema["timestamp"].dataType))).first()[0] or 0
        counts = minute_counts(ledger.newest(ledger.stored(since))).join(changed, "minute", "left_semi")
        attempt = commits.new_attempt(minutes, batch_id)
        counts.withColumn(VERSION, F.lit(batch_id)).write.parquet(attempt)
        commits.commit(spark, minutes, batch_id, attempt)

    ledger = Ledger(spark, f"{base}/judged", stream.schema, AS_APPENDED, publish)
    run_batches(stream, ledger.add, checkpoint=f"{base}/checkpoint", every=every, stop=stop,
                stop_after_batches=stop_after_batches)
    return read_dashboard(spark, minutes)


LATEST_COLUMNS = ["uuid", "first_ts", "last_ts", "last_action", "last_value", "records"]


def merge_visitors(parts: DataFrame) -> DataFrame:
    """One row for each visitor from rows that each sum up some of its records."""
    return parts.groupBy("uuid").agg(
        F.min("first_ts").alias("first_ts"), F.max("last").alias("last"), F.sum("records").alias("records"))


def parts_up_to(batch: int) -> list[int]:
    """The micro-batches whose stored parts make up everything up to ``batch``.

    The part of the n-th micro-batch covers as many of them as the largest power of two that divides n, so
    a reader merges few parts, and a row is written again only once for each doubling of their number.
    """
    parts, n = [], batch + 1
    while n:
        parts.append(n - 1)
        n &= n - 1
    return parts


def read_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """The latest tick of every visitor, from the parts in a folder."""
    newest = commits.latest_batch(spark, folder)
    if newest is None:
        raise ValueError(f"nothing stored yet in {folder}")
    parts = spark.read.parquet(*[commits.attempt_of(spark, folder, b) for b in parts_up_to(newest)])
    return merge_visitors(parts).select("uuid", "first_ts", "last.ts", "last.action", "last.value", "records") \
        .toDF(*LATEST_COLUMNS)


def keep_latest_ticks(records: DataFrame, base: str, **run) -> DataFrame:
    """Keep ``base``/visitors up to date with a tick topic: one row for each visitor's latest tick.

    Invalid records go to ``base``/quarantine. A micro-batch that runs again finds its part stored and counts
    nothing twice, and the order of arrival doesn't matter.
    """
    spark, visitors = records.sparkSession, f"{base}/visitors"
    parsed = parsed_ticks(records)
    run_stream(spark, rejected_ticks(parsed), f"{base}/quarantine", f"{base}/quarantine_checkpoint",
               stop_after_batches=run.get("stop_after_batches"))

    def store(batch: DataFrame, batch_id: int) -> None:
        if commits.attempt_of(spark, visitors, batch_id):
            return
        ticks = valid_ticks(batch).where("uuid is not null").select(
            "uuid", F.col("ts").alias("first_ts"), F.struct("ts", "partition", "offset", "action", "value").alias("last"),
            F.lit(1).cast("bigint").alias("records"))
        # The parts before this one that its own part takes in.
        since = (batch_id + 1) & batch_id
        earlier = [b for b in parts_up_to(batch_id - 1) if b >= since]
        if earlier:
            stored = spark.read.schema(ticks.schema).parquet(*[commits.attempt_of(spark, visitors, b) for b in earlier])
            ticks = ticks.unionByName(stored)
        attempt = commits.new_attempt(visitors, batch_id)
        merge_visitors(ticks).sortWithinPartitions("uuid").write.parquet(attempt)
        commits.commit(spark, visitors, batch_id, attempt)

    # Records are picked in the batch function, where they are parsed already. A filter in the stream itself would
    # move below the parsing and repeat it.
    run_batches(parsed.drop("key", "value"), store, checkpoint=f"{base}/checkpoint", **run)
    return read_visitors(spark, visitors)


def kafka_tick_click_dedup_stream_arrival(spark: SparkSession, folder: str, source=None, out_dir=None,
                                          max_files=None, stop_after_batches=None) -> DataFrame:
    """The stored tick records as a stream, fanned out and de-duplicated as the broker appended them."""
    records = stream_table(spark, source or table_path(folder, "broker_ticks"), "broker_ticks", max_files)
    return dedup_tick_topic(records, out_dir or run_dir(spark, "kafka_tick_click_dedup_stream_arrival"),
                            stop_after_batches=stop_after_batches)


def live_tick_dashboard_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                               max_files=None, **run) -> DataFrame:
    """The stored tick records as a stream, counted by minute."""
    records = stream_table(spark, source or table_path(folder, "broker_ticks"), "broker_ticks", max_files)
    return run_dashboard(records, out_dir or run_dir(spark, "live_tick_dashboard_stream"), **run)


def visitor_latest_tick_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                               max_files=None, **run) -> DataFrame:
    """The stored tick records as a stream, kept as every visitor's latest tick."""
    records = stream_table(spark, source or table_path(folder, "broker_ticks"), "broker_ticks", max_files)
    return keep_latest_ticks(records, out_dir or run_dir(spark, "visitor_latest_tick_stream"), **run)
