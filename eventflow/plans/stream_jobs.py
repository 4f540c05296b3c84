"""Checkpointed streaming jobs.

Each job reads its table's files as a stream (fixed schema, oldest file first), runs the
stateful rule, and appends what it emits to a file sink; the checkpoint makes stops and
restarts lose and repeat nothing. Run with ``available_now`` the stream drains what is
there and stops; the same function with a processing-time trigger keeps running.

Tick streams run on the arrival clock: time is ``ingested_at`` and order is ``seq``. Their rows are
judged in a ledger (``eventflow.streaming.ledger``), so the result is the same for any micro-batches
and for files in any order. Every ``*_stream`` function takes the
folder of input tables and returns the sink read back as a table; ``source`` (a file or
folder of the input) and ``out_dir`` can be given to run over other files or to resume.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.records import decode_utf8
from eventflow.functions.ticks import fan_out
from eventflow.functions.tokens import tokens
from eventflow.functions.time import SECOND, floor_to, micros_since_epoch
from eventflow.operators.count_windows import LEFT, RIGHT, tag_sides
from eventflow.operators.scan import deal
from eventflow.plans import count_window_jobs as cw
from eventflow.plans import dedup_jobs as dj
from eventflow.plans.record_jobs import (
    KAFKA_PAYLOAD_DEDUP_SQL, parsed_ticks, rejected_ticks, retry_key, valid_ticks,
)
from eventflow.session import run_dir
from eventflow.sources.tables import TICK_COLUMNS, stream_table, table_path
from eventflow.sources.text import JSON_OPTIONS, write_json_lines
from eventflow.streaming import arrival_join, commits
from eventflow.streaming.ledger import FIXED, KEPT, NUMBER, NUMBERED, SLIDING, START, Ledger, Rule
from eventflow.streaming.runner import StopRequest, drain, run_batches, start

TTL_SECONDS = 60

#: Size of the tick files of a micro-batch, whose rows are cached while they are judged.
BATCH_BYTES = 256 << 20
BATCH_BYTES_CONF = "eventflow.batchBytes"


def _paths(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _source(folder: str, name: str, source: str | None) -> str:
    return source or table_path(folder, name)


def run_stream(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
               fmt: str = "parquet", stop_after_batches: int | None = None) -> DataFrame:
    """Drain ``stream`` into ``out`` and return the sink as a table. With
    ``stop_after_batches`` the run is stopped at a micro-batch boundary after that many
    batches (a later run resumes from the checkpoint)."""
    options = JSON_OPTIONS if fmt == "json" else None
    if stop_after_batches is None:
        drain(stream, checkpoint=checkpoint, path=out, fmt=fmt, options=options)
    else:
        query = start(stream, checkpoint=checkpoint, path=out, fmt=fmt, options=options)
        stop = StopRequest()
        stop.attach(spark, query, after_batches=stop_after_batches)
        stop.wait_and_stop(spark, query)
    reader = spark.read.schema(stream.schema)
    if fmt == "json":
        reader = reader.options(**JSON_OPTIONS)
    return reader.format(fmt).load(out)


def _tick_stream(spark, folder, source, max_files, name="ticks"):
    return stream_table(spark, _source(folder, name, source), name, max_files,
                        int(spark.conf.get(BATCH_BYTES_CONF, str(BATCH_BYTES))))


def judged_rows(stream: DataFrame, rule: Rule, base: str,
                expand: Callable[[DataFrame], DataFrame] | None = None,
                read: Callable[[Ledger], DataFrame] = Ledger.rows, **run) -> DataFrame:
    """Run a stream through a ledger in ``base``; every row that arrived, or that ``expand`` made of it,
    with its verdict, or what else ``read`` makes of the ledger."""
    schema = (expand(stream) if expand else stream).schema
    ledger = Ledger(stream.sparkSession, f"{base}/judged", schema, rule, expand=expand)
    run_batches(stream, ledger.add, checkpoint=f"{base}/checkpoint", **run)
    return read(ledger)


def on_arrival(kind: str, key: list[str], order: tuple[str, ...] = ("seq",), **options) -> Rule:
    """A rule for ticks on the arrival clock."""
    return Rule(kind, key, "ingested_at", list(order), list(order), "uuid", **options)


SLIDING_TICKS = on_arrival(SLIDING, ["uuid", "action"], ttl_seconds=TTL_SECONDS)
FIXED_TICKS = on_arrival(FIXED, ["uuid", "action"], ttl_seconds=TTL_SECONDS)
FIRST_SEEN = on_arrival(FIXED, ["uuid"], ttl_seconds=TTL_SECONDS)
OCCURRENCES = on_arrival(NUMBERED, ["uuid"], ttl_seconds=TTL_SECONDS, within=("action",))
FANNED_TICKS = on_arrival(SLIDING, ["uuid", "action"], ("seq", "pos"), ttl_seconds=TTL_SECONDS)
WINDOWS = on_arrival(NUMBERED, ["uuid"])


def _judged_ticks(spark: SparkSession, folder: str, name: str, rule: Rule, source=None, out_dir=None,
                  max_files=None, stop_after_batches=None, columns: list[str] = TICK_COLUMNS, read=Ledger.rows) -> DataFrame:
    return judged_rows(_tick_stream(spark, folder, source, max_files).select(columns), rule, out_dir or run_dir(spark, name),
                       read=read, stop_after_batches=stop_after_batches)


def ticks_sliding_ttl_dedup_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Sliding 60 s de-duplication by (uuid, action) as a checkpointed stream."""
    return _judged_ticks(spark, folder, "ticks_sliding_ttl_dedup_stream", SLIDING_TICKS, **kw) \
        .where(KEPT).select(TICK_COLUMNS)


def ticks_shared_ttl_dedup_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Shared-clock de-duplication per uuid as a checkpointed stream."""
    return _judged_ticks(spark, folder, "ticks_shared_ttl_dedup_stream", OCCURRENCES, **kw) \
        .where(KEPT).select(TICK_COLUMNS)


def ticks_fixed_ttl_dedup_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Fixed-wait de-duplication by (uuid, action) as a checkpointed stream."""
    return _judged_ticks(spark, folder, "ticks_fixed_ttl_dedup_stream", FIXED_TICKS, **kw) \
        .where(KEPT).select(TICK_COLUMNS)


def ticks_first_seen_flag_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Every tick with ``is_first`` (fixed 60 s memory per uuid) as a checkpointed stream."""
    return _judged_ticks(spark, folder, "ticks_first_seen_flag_stream", FIRST_SEEN, **kw) \
        .select(*TICK_COLUMNS, F.col(KEPT).alias("is_first"))


def ticks_occurrence_count_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Occurrence numbers per uuid activity span as a checkpointed stream."""
    return _judged_ticks(spark, folder, "ticks_occurrence_count_stream", OCCURRENCES, **kw) \
        .select("seq", "uuid", "action", "ts", F.col(NUMBER).alias("occurrence"))


def click_impression_dedup_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                                  max_files=None, stop_after_batches=None) -> DataFrame:
    """Job A as a checkpointed stream: fan-out, then 60 s sliding de-duplication on the
    arrival clock."""
    ticks = _tick_stream(spark, folder, source, max_files) \
        .select("seq", "uuid", "value", "ts", "action", "ingested_at")
    return judged_rows(ticks, FANNED_TICKS, out_dir or run_dir(spark, "click_impression_dedup_stream"),
                       expand=fan_out, stop_after_batches=stop_after_batches) \
        .where(KEPT).select("seq", "pos", "uuid", "value", "ts", "action")


#: What count windows of ticks need of a tick.
WINDOW_COLUMNS = ["seq", "uuid", "value", "ts", "ingested_at"]


def full_windows(ledger: Ledger, key: str, size: int, *parts: Column) -> DataFrame:
    """The full count windows of a ledger's numbered rows: ``key``, ``pane`` and ``parts``, aggregates over the
    window's ``size`` rows. Incomplete windows have no row."""
    numbered = ledger.rows().where(F.col(key).isNotNull()).withColumn("pane", F.floor((F.col(NUMBER) - 1) / size).cast("long"))
    return deal(numbered, ledger.size(), key, START, "pane").groupBy(key, START, "pane") \
        .agg(F.count("*").alias("_rows"), *parts).where(F.col("_rows") == size).drop("_rows", START)


def window_pairs(ledger: Ledger, key: str, size: int, carry: list[str]) -> DataFrame:
    """``left`` and ``right`` structs of ``carry``: every pair of a left and a right row in a full window."""
    side = lambda which: F.collect_list(F.when(F.col("side") == which, F.struct(*carry)))
    both = full_windows(ledger, key, size, side(LEFT).alias("lefts"), side(RIGHT).alias("rights"))
    return both.select(key, F.explode("lefts").alias("left"), "rights").select(key, "left", F.explode("rights").alias("right"))


def tick_count_window_sums_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    """Count windows of two ticks per uuid as a checkpointed stream (arrival order)."""
    def sums(ledger: Ledger) -> DataFrame:
        return full_windows(
            ledger, "uuid", 2, F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
            F.min_by("ts", "seq").alias("start_ts"), F.max_by("ts", "seq").alias("end_ts"),
            F.sum("value").alias("value_sum"))

    return _judged_ticks(spark, folder, "tick_count_window_sums_stream", WINDOWS, columns=WINDOW_COLUMNS, read=sums, **kw)


def click_view_count_join_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                                 max_files=None, stop_after_batches=None) -> DataFrame:
    """Each uuid's clicks and views joined in count windows of two, as a checkpointed
    stream."""
    both = (_tick_stream(spark, folder, source, max_files)
            .where(F.col("uuid").isNotNull() & F.col("action").isin("click", "view"))
            .withColumn("side", F.when(F.col("action") == "click", LEFT).otherwise(RIGHT))
            .select(*WINDOW_COLUMNS, "side"))
    pairs = judged_rows(both, WINDOWS, out_dir or run_dir(spark, "click_view_count_join_stream"),
                        read=lambda ledger: window_pairs(ledger, "uuid", 2, ["seq", "ts", "value"]),
                        stop_after_batches=stop_after_batches)
    return pairs.select(
        F.col("left.seq").alias("left_seq"), F.col("right.seq").alias("right_seq"), "uuid", "left.ts",
        (F.col("left.value").cast("bigint") + F.col("right.value")).alias("value"))


def value_count_window_join_timeout_stream(spark: SparkSession, folder: str, size: int = 3,
                                           idle_seconds: float | None = 24 * 3600, left_source=None,
                                           right_source=None, out_dir=None, max_files=None,
                                           stop_after_batches=None) -> DataFrame:
    """Job B as a checkpointed stream with count windows of ``size`` rows per value.

    A window that its value's silence of ``idle_seconds`` leaves incomplete is given up, and its state
    is released; without ``idle_seconds`` it waits forever. A full window emits every pair of a left
    and a right row in it. Rows of a value are in order of arrival, left before right.
    """
    both = tag_sides(
        stream_table(spark, _source(folder, "left_ticks", left_source), "left_ticks", max_files),
        stream_table(spark, _source(folder, "right_ticks", right_source), "right_ticks", max_files))
    rule = Rule(NUMBERED, ["value"], "ingested_at", ["ingested_at", "side", "seq"], ["side", "seq"], "value",
                ttl_seconds=idle_seconds)
    pairs = judged_rows(both, rule, out_dir or run_dir(spark, "value_count_window_join_timeout_stream"),
                        read=lambda ledger: window_pairs(ledger, "value", size, ["seq", "producer", "uuid", "ts", "action"]),
                        stop_after_batches=stop_after_batches)
    return pairs.select(F.col("left.seq").alias("left_seq"), F.col("right.seq").alias("right_seq"), "left.producer",
                        "left.uuid", "left.ts", "left.action", (2 * F.col("value").cast("bigint")).alias("value"))


def value_count_window_join_stream(spark: SparkSession, folder: str, left_source=None,
                                   right_source=None, out_dir=None, max_files=None,
                                   stop_after_batches=None) -> DataFrame:
    """Job B as a checkpointed stream: left and right ticks joined on value in count
    windows of two, in arrival order (ingested_at, left before right, seq), written as
    JSON lines.

    Either side may run ahead; see ``eventflow.streaming.arrival_join``. Pairs of rows that the
    other side has not passed yet are provisional and lie in a folder of their own.
    """
    both = tag_sides(
        stream_table(spark, _source(folder, "left_ticks", left_source), "left_ticks", max_files),
        stream_table(spark, _source(folder, "right_ticks", right_source), "right_ticks", max_files))
    base = out_dir or run_dir(spark, "value_count_window_join_stream")
    batches = f"{base}/batches"

    def join(rows: DataFrame) -> DataFrame:
        return cw.join_ticks_on_value(rows, time=arrival_join.CLOCK, order=arrival_join.ORDER)

    run_batches(both, arrival_join.pair_arrivals(batches, "value", join, write_json_lines),
                checkpoint=f"{base}/checkpoint", stop_after_batches=stop_after_batches)
    provisional = write_json_lines(join(arrival_join.waiting_rows(spark, batches, both.schema)),
                                   f"{base}/provisional/{uuid.uuid4().hex}", read_back=True)
    paths = arrival_join.pair_folders(spark, batches)
    if not paths:
        return provisional
    return spark.read.schema(provisional.schema).options(**JSON_OPTIONS).json(paths).unionByName(provisional)


def kafka_payload_dedup_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                               max_files=None, stop_after_batches=None) -> DataFrame:
    """Producer retries dropped from the broker stream (same partition, key and payload
    within 60 s of record time), resumable after a stop."""
    messages = stream_table(spark, _source(folder, "messages", source), "messages", max_files)
    position = ["topic", "partition", "offset"]
    retries = retry_key(messages).select(*position, "timestamp", F.when(F.col("value").isNotNull(), F.col("_dk")).alias("payload"))
    rule = Rule(SLIDING, ["payload"], "timestamp", ["offset"], position, "payload", ttl_seconds=TTL_SECONDS, steady=False)
    return judged_rows(retries, rule, out_dir or run_dir(spark, "kafka_payload_dedup_stream"),
                       stop_after_batches=stop_after_batches).where(KEPT).select(*position, "timestamp")


def kafka_string_ingest(spark: SparkSession, folder: str, source=None, out_dir=None,
                        max_files=None, stop_after_batches=None) -> DataFrame:
    """Job C: broker records decoded as UTF-8 text and written as text lines (one JSON
    line per record, so a record holding a line feed stays one line), resumable."""
    messages = stream_table(spark, _source(folder, "messages", source), "messages", max_files)
    decoded = messages.select("topic", "partition", "offset",
                              decode_utf8(F.col("value")).alias("text"))
    out, ck = _paths(spark, "kafka_string_ingest", out_dir)
    return run_stream(spark, decoded, out, ck, fmt="json", stop_after_batches=stop_after_batches)


def consumer_group_offset_resume(spark: SparkSession, folder: str, group: str = "ingest",
                                 source=None, out_dir=None) -> DataFrame:
    """Broker records read by a consumer group, each once: a first run stops after one
    micro-batch and a second continues from the group's committed offsets.

    Spark commits a group's offsets to its checkpoint as each micro-batch completes. Every
    group has its own checkpoint and output under ``out_dir``.
    """
    base = f"{out_dir or run_dir(spark, 'consumer_group_offset_resume')}/{group}"
    kafka_string_ingest(spark, folder, source, base, max_files=1, stop_after_batches=1)
    return kafka_string_ingest(spark, folder, source, base, max_files=1)


def kafka_tick_ingest(spark: SparkSession, folder: str, source=None, out_dir=None,
                      max_files=None, stop_after_batches=None) -> DataFrame:
    """Tick records from the broker stream, validated: valid ticks to the tick table,
    invalid records (with the first failing check) to the quarantine. Two file sinks, each
    with its own checkpoint, read the same source."""
    base = out_dir or run_dir(spark, "kafka_tick_ingest")
    valid, rejects = tick_ingest_streams(spark, folder, source, max_files)
    quarantine = run_stream(spark, rejects, f"{base}/quarantine", f"{base}/quarantine_checkpoint",
                            stop_after_batches=stop_after_batches)
    del quarantine
    return run_stream(spark, valid, f"{base}/ticks", f"{base}/ticks_checkpoint",
                      stop_after_batches=stop_after_batches)


def tick_ingest_streams(spark, folder, source=None, max_files=None):
    messages = stream_table(spark, _source(folder, "messages", source), "messages", max_files)
    parsed = parsed_ticks(messages)
    return valid_ticks(parsed), rejected_ticks(parsed)


def kafka_tick_click_dedup_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                                  max_files=None, stop_after_batches=None) -> DataFrame:
    """Jobs C and A chained: tick records parsed from the broker stream (invalid ones
    quarantined), fanned out and de-duplicated by (uuid, action) with a 60 s sliding expiry
    on the payload's event time."""
    base = out_dir or run_dir(spark, "kafka_tick_click_dedup_stream")
    valid, rejects = tick_ingest_streams(spark, folder, source, max_files)
    run_stream(spark, rejects, f"{base}/quarantine", f"{base}/quarantine_checkpoint",
               stop_after_batches=stop_after_batches)
    fanned = fan_out(valid.select("partition", "offset", "uuid", "value", "ts", "action"))
    order = ["partition", "offset", "pos"]
    rule = Rule(SLIDING, ["uuid", "action"], "ts", ["ts", *order], order, "uuid", ttl_seconds=TTL_SECONDS)
    return judged_rows(fanned, rule, base, stop_after_batches=stop_after_batches) \
        .where(KEPT).select(*order, "uuid", "value", "ts", "action")


# How far event times of lines can run behind earlier lines; windows older than this
# behind the newest line can no longer change, and their state is released.
LINE_LATENESS = "15 minutes"


def socket_line_word_count_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                                  max_files=None, stop_after_batches=None) -> DataFrame:
    """Sliding 5 s word counts over lines read as a stream.

    The aggregation runs in update mode: each micro-batch writes the counts it changed,
    tagged with the batch id, and the result is the latest count of every (window, word).
    So windows still open when the input ends are counted too, and a watermark of
    ``LINE_LATENESS`` releases windows that can no longer change without dropping lines
    that are at most that late.
    """
    lines = stream_table(spark, _source(folder, "lines", source), "lines", max_files)
    words = lines.select(floor_to(F.col("ts"), SECOND).alias("_s"),
                         F.explode(tokens(F.col("value"))).alias("word"))
    spread = (words.select("word", "_s", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("_k"))
              .select("word", F.timestamp_add("SECOND", -F.col("_k"), F.col("_s"))
                      .alias("window_start")))
    # The window start as an instant carries the watermark, so finished windows are
    # released from state.
    spread = spread.withColumn("_w", F.timestamp_micros(micros_since_epoch(F.col("window_start")))) \
        .withWatermark("_w", LINE_LATENESS)
    counts = spread.groupBy("_w", "window_start", "word").agg(F.count(F.lit(1)).alias("count"))
    base = out_dir or run_dir(spark, "socket_line_word_count_stream")
    updates = f"{base}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if commits.attempt_of(spark, updates, batch_id):
            return
        attempt = commits.new_attempt(updates, batch_id)
        batch.select("window_start", "word", "count", F.lit(batch_id).cast("bigint").alias("batch")) \
            .write.parquet(attempt)
        commits.commit(spark, updates, batch_id, attempt)

    run_batches(counts, write_batch, checkpoint=f"{base}/checkpoint", output_mode="update",
                stop_after_batches=stop_after_batches)
    return latest_counts(spark, updates)


def latest_counts(spark: SparkSession, updates: str) -> DataFrame:
    """The newest count of each (window, word) over all committed batch updates."""
    from pyspark.sql import Window
    paths = commits.all_attempts(spark, updates)
    schema = "window_start timestamp_ntz, word string, count bigint, batch bigint"
    if not paths:
        return spark.createDataFrame([], schema).select(
            "window_start", F.col("window_start").alias("window_end"), "word", "count")
    all_updates = spark.read.schema(schema).parquet(*paths)
    w = Window.partitionBy("window_start", "word").orderBy(F.col("batch").desc())
    newest = all_updates.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return newest.select("window_start",
                         F.timestamp_add("SECOND", F.lit(5), F.col("window_start")).alias("window_end"),
                         "word", "count")


def dedup_drop_report_stream(spark: SparkSession, folder: str, source=None, out_dir=None,
                             max_files=None, stop_after_batches=None) -> DataFrame:
    """Running rows in / kept / dropped per action of the streaming sliding
    de-duplication, published after every micro-batch.

    Each micro-batch adds its counts to the previous batch's published counters and writes
    the sum as a new snapshot, once per batch id; a batch run again after a restart finds
    its snapshot already written, so nothing is counted twice. The result is the newest
    snapshot.
    """
    ticks = _tick_stream(spark, folder, source, max_files)
    base = out_dir or run_dir(spark, "dedup_drop_report_stream")
    snapshots = f"{base}/counters"
    schema = "action string, rows_in bigint, rows_kept bigint"

    def publish(verdicts: DataFrame, batch_id: int) -> None:
        if commits.attempt_of(spark, snapshots, batch_id):
            return
        # A row judged again is no new row, and counts as kept only if it was not before.
        before = F.col("kept_before")
        counts = verdicts.groupBy("action").agg(
            F.count_if(before.isNull()).alias("rows_in"),
            F.sum(F.col(KEPT).cast("bigint") - F.coalesce(before, F.lit(False)).cast("bigint")).alias("rows_kept"))
        previous = _latest_snapshot(spark, snapshots, schema, before=batch_id)
        total = (previous.unionByName(counts)
                 .groupBy("action").agg(F.sum("rows_in").alias("rows_in"),
                                         F.sum("rows_kept").alias("rows_kept")))
        attempt = commits.new_attempt(snapshots, batch_id)
        total.write.parquet(attempt)
        commits.commit(spark, snapshots, batch_id, attempt)

    ledger = Ledger(spark, f"{base}/judged", ticks.schema, SLIDING_TICKS, publish)
    run_batches(ticks, ledger.add, checkpoint=f"{base}/checkpoint", stop_after_batches=stop_after_batches)
    latest = _latest_snapshot(spark, snapshots, schema)
    return latest.select("action", "rows_in", "rows_kept",
                         (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"))


def _latest_snapshot(spark: SparkSession, snapshots: str, schema: str,
                     before: int | None = None) -> DataFrame:
    """The counters after the newest batch (below ``before`` if given)."""
    attempt = commits.latest_attempt(spark, snapshots, before)
    return spark.read.schema(schema).parquet(attempt) if attempt else spark.createDataFrame([], schema)


def on_arrival_clock(sql: str) -> str:
    """A batch rule's reference SQL restated on the arrival clock: time ``ingested_at``,
    order ``seq`` (ingested_at never decreases along seq)."""
    out = (sql.replace("ORDER BY ts, seq, pos", "ORDER BY seq, pos")
           .replace("ORDER BY ts, seq", "ORDER BY seq")
           .replace("ts >= lag(ts)", "ingested_at >= lag(ingested_at)")
           .replace("{'ts': ts, 'seq': seq}", "{'ts': ingested_at, 'seq': seq}")
           .replace("{'ts': t.ts, 'seq': t.seq}", "{'ts': t.ingested_at, 'seq': t.seq}")
           .replace("WHERE t.ts >= k.m.ts", "WHERE t.ingested_at >= k.m.ts")
           .replace("arg_min(seq, (ts, seq))", "arg_min(seq, seq)")
           .replace("arg_max(seq, (ts, seq))", "arg_max(seq, seq)")
           .replace("min(ts) AS start_ts, max(ts) AS end_ts",
                    "arg_min(ts, seq) AS start_ts, arg_max(ts, seq) AS end_ts"))
    return out


SLIDING_TTL_DEDUP_STREAM_SQL = on_arrival_clock(dj.SLIDING_TTL_DEDUP_SQL)
SHARED_TTL_DEDUP_STREAM_SQL = on_arrival_clock(dj.SHARED_TTL_DEDUP_SQL)
FIXED_TTL_DEDUP_STREAM_SQL = on_arrival_clock(dj.FIXED_TTL_DEDUP_SQL)
FIRST_SEEN_FLAG_STREAM_SQL = on_arrival_clock(dj.FIRST_SEEN_FLAG_SQL)
OCCURRENCE_COUNT_STREAM_SQL = on_arrival_clock(dj.OCCURRENCE_COUNT_SQL)
CLICK_IMPRESSION_DEDUP_STREAM_SQL = on_arrival_clock(dj.CLICK_IMPRESSION_DEDUP_SQL)
TICK_COUNT_WINDOW_SUMS_STREAM_SQL = on_arrival_clock(cw.TICK_COUNT_WINDOW_SUMS_SQL)
CLICK_VIEW_COUNT_JOIN_STREAM_SQL = on_arrival_clock(cw.CLICK_VIEW_COUNT_JOIN_SQL)
#: Windows of three rows, given up after a day of silence.
VALUE_COUNT_WINDOW_JOIN_TIMEOUT_STREAM_SQL = """
WITH rows AS (SELECT DISTINCT 0 AS side, * FROM left_ticks UNION ALL SELECT DISTINCT 1 AS side, * FROM right_ticks),
gaps AS (SELECT *, coalesce(ingested_at >= lag(ingested_at) OVER w + INTERVAL 24 HOUR, true) AS starts FROM rows
         WINDOW w AS (PARTITION BY value ORDER BY ingested_at, side, seq)),
spans AS (SELECT *, sum(starts::INT) OVER (PARTITION BY value ORDER BY ingested_at, side, seq) AS span FROM gaps),
panes AS (SELECT *, (row_number() OVER (PARTITION BY value, span ORDER BY ingested_at, side, seq) - 1) // 3 AS pane FROM spans),
full_panes AS (SELECT * FROM panes QUALIFY count(*) OVER (PARTITION BY value, span, pane) = 3)
SELECT l.seq AS left_seq, r.seq AS right_seq, l.producer, l.uuid, l.ts, l.action, l.value::BIGINT + r.value AS value
FROM full_panes l JOIN full_panes r USING (value, span, pane) WHERE l.side = 0 AND r.side = 1
"""
VALUE_COUNT_WINDOW_JOIN_STREAM_SQL = cw.VALUE_COUNT_WINDOW_JOIN_SQL.replace(
    "ORDER BY ts, side, seq", "ORDER BY ingested_at, side, seq")
KAFKA_PAYLOAD_DEDUP_STREAM_SQL = KAFKA_PAYLOAD_DEDUP_SQL

DEDUP_DROP_REPORT_STREAM_SQL = f"""
WITH k AS ({SLIDING_TTL_DEDUP_STREAM_SQL})
SELECT t.action, count(*) AS rows_in, count(k.seq) AS rows_kept, count(*) - count(k.seq) AS rows_dropped
FROM (SELECT DISTINCT * FROM ticks) t LEFT JOIN k USING (seq) GROUP BY t.action
"""
