"""Hot keys cut into time slices give the same answers as whole keys.

A tiny slice size forces every key with more than a handful of rows through the slicing
path, so the repair of each slice's first rows is exercised on real data.
"""

import os

import pytest
from pyspark.sql import functions as F

from eventflow.operators import scan
from eventflow.plans import dedup_jobs as d
from eventflow.plans import stream_jobs as sj
from eventflow.sources.tables import TICK_COLUMNS, read_ticks
from tests.conftest import check_against_sql
from tests.test_late_rows import split_newest_first
from tests.test_stream_jobs import TICK_CASES, compare

SMALL = 7


def sliding(spark, folder):
    return d.sliding_ticks(read_ticks(spark, folder), max_rows=SMALL).where("kept") \
        .select(*TICK_COLUMNS)


def shared(spark, folder):
    return d.shared_ticks(read_ticks(spark, folder), max_rows=SMALL).where("kept") \
        .select(*TICK_COLUMNS)


def occurrence(spark, folder):
    return d.shared_ticks(read_ticks(spark, folder), occurrence="occurrence",
                          max_rows=SMALL).select("seq", "uuid", "action", "ts", "occurrence")


def fixed(spark, folder):
    return d.fixed_ticks(read_ticks(spark, folder), max_rows=SMALL).where("kept") \
        .select(*TICK_COLUMNS)


CASES = [
    (sliding, d.SLIDING_TTL_DEDUP_SQL),
    (shared, d.SHARED_TTL_DEDUP_SQL),
    (occurrence, d.OCCURRENCE_COUNT_SQL),
    (fixed, d.FIXED_TTL_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_sliced_keys_match(spark, request, table_set, job, sql):
    folder = request.getfixturevalue(table_set)
    check_against_sql(job(spark, folder), folder, sql)


def _sliced_panes(spark, folder):
    from pyspark.sql import functions as F
    from eventflow.operators.count_windows import panes
    ticks = read_ticks(spark, folder)
    keyed = panes(ticks.where(F.col("uuid").isNotNull()), ["uuid"], time="ts",
                  order=["ts", "seq"], copy_key=["seq"], max_rows=SMALL)
    missing = (ticks.where(F.col("uuid").isNull()).dropDuplicates(["seq"])
               .withColumn("pane", F.lit(None).cast("bigint")).withColumn("full", F.lit(False)))
    cols = ["seq", "uuid", "ts", "pane", "full"]
    return keyed.select(*cols).unionByName(missing.select(*cols))


def _sliced_join(spark, folder):
    from pyspark.sql import functions as F
    from eventflow.operators.count_windows import count_window_join, tag_sides
    both = tag_sides(read_ticks(spark, folder, "left_ticks"), read_ticks(spark, folder, "right_ticks"))
    j = count_window_join(both, ["value"], time="ts", order=["ts", "side", "seq"],
                          carry=["side", "seq", "producer", "uuid", "ts", "action", "value"],
                          copy_key=["side", "seq"], max_rows=SMALL)
    return j.select(F.col("left.seq").alias("left_seq"), F.col("right.seq").alias("right_seq"),
                    F.col("left.producer").alias("producer"), F.col("left.uuid").alias("uuid"),
                    F.col("left.ts").alias("ts"), F.col("left.action").alias("action"),
                    (F.col("left.value").cast("bigint") + F.col("right.value")).alias("value"))


def _sliced_losses(spark, folder):
    from eventflow.operators.count_windows import join_accounting, tag_sides
    both = tag_sides(read_ticks(spark, folder, "left_ticks"), read_ticks(spark, folder, "right_ticks"))
    return join_accounting(both, ["value"], time="ts", order=["ts", "side", "seq"],
                           copy_key=["side", "seq"], max_rows=SMALL).select(
        "value", "left_rows", "right_rows", "matched_panes", "lost_left", "lost_right", "buffered")


def _sliced_audit(spark, folder):
    from pyspark.sql import functions as F
    from eventflow.operators.scan import scan, slice_keys
    from eventflow.sources.tables import read_table
    m = read_table(spark, folder, "messages").select("topic", "partition", "offset", "value",
                                                       "timestamp")
    keys = ["topic", "partition"]
    prev = scan(slice_keys(m, keys, "offset", SMALL), keys, ["offset"], previous=["timestamp"])
    return prev.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset")).select(
        *keys, "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        F.lit(0).cast("bigint").alias("null_values"), F.lit(0).cast("bigint").alias("empty_values"),
        F.lit(0).cast("bigint").alias("backward_timestamps")).drop(
        "null_values", "empty_values", "backward_timestamps").join(
        prev.groupBy(*keys).agg(
            F.count_if(F.col("value").isNull()).cast("bigint").alias("null_values"),
            F.count_if(F.length("value") == 0).cast("bigint").alias("empty_values"),
            F.count_if(F.col("timestamp") < F.col("_prev")["timestamp"]).cast("bigint")
            .alias("backward_timestamps")), keys)


def test_sliced_count_windows(spark, sf001, odd):
    from eventflow.plans import count_window_jobs as cw
    from eventflow.plans import record_jobs as rj
    for folder in (sf001, odd):
        check_against_sql(_sliced_panes(spark, folder), folder, cw.TICK_COUNT_PANES_SQL)
        check_against_sql(_sliced_join(spark, folder), folder, cw.VALUE_COUNT_WINDOW_JOIN_SQL)
        check_against_sql(_sliced_losses(spark, folder), folder, cw.COUNT_WINDOW_JOIN_LOSSES_SQL)
        check_against_sql(_sliced_audit(spark, folder), folder, rj.KAFKA_OFFSET_AUDIT_SQL)


def test_threshold_from_session_setting(spark, sf001):
    """The session setting slices keys the same way an explicit argument does."""
    spark.conf.set("eventflow.hotKeyRows", str(SMALL))
    try:
        check_against_sql(d.ticks_sliding_ttl_dedup(spark, sf001), sf001, d.SLIDING_TTL_DEDUP_SQL)
        from eventflow.operators.scan import slice_keys
        sliced = slice_keys(read_ticks(spark, sf001).where("uuid IS NOT NULL"), ["uuid"], "ts")
        assert sliced.where("_hot").count() > 0
    finally:
        spark.conf.unset("eventflow.hotKeyRows")


@pytest.fixture
def small_slices(spark):
    """Streams cut keys into slices of a few rows; small partitions are not merged."""
    conf = {"eventflow.hotKeyRows": "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in conf.items():
        spark.conf.set(name, value)
    yield
    for name in conf:
        spark.conf.unset(name)


@pytest.mark.parametrize("job,key", [
    (sj.ticks_shared_ttl_dedup_stream, ["uuid"]),
    (sj.tick_count_window_sums_stream, ["uuid"]),
    (sj.click_impression_dedup_stream, ["uuid", "action"]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_many_tasks_judge_a_busy_key_of_a_stream(spark, tiny, tmp_path, small_slices, job, key):
    """Each task writes a file of the rows it judged."""
    compare(job(spark, tiny, out_dir=str(tmp_path)), tiny, dict(TICK_CASES)[job])
    judged = spark.read.parquet(f"{tmp_path}/judged/*/*/rows").where("uuid is not null").select(*key, F.input_file_name().alias("file"))
    busiest = judged.groupBy(*key).agg(F.count("*").alias("n"), F.count_distinct("file").alias("files")) \
        .orderBy(F.desc("n")).first()
    assert busiest.n > 100 and busiest.files > 2


@pytest.mark.parametrize("job", [sj.tick_count_window_sums_stream, sj.click_view_count_join_stream],
                         ids=lambda job: job.__name__)
def test_more_rows_of_a_stream_take_more_tasks(spark, tiny, tmp_path, monkeypatch, job):
    """A session has few shuffle partitions; the rows of a task must not grow with the input."""
    monkeypatch.setattr(scan, "TASK_ROWS", 20)
    windows = job(spark, tiny, out_dir=str(tmp_path))
    judged = spark.read.parquet(f"{tmp_path}/judged/*/*/rows").where("uuid is not null")
    few = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert judged.select(F.input_file_name()).distinct().count() > few
    assert windows.rdd.getNumPartitions() > few
    compare(windows, tiny, dict(TICK_CASES)[job])


RULES = [sj.ticks_fixed_ttl_dedup_stream, sj.ticks_occurrence_count_stream, sj.tick_count_window_sums_stream]


@pytest.mark.parametrize("job", RULES, ids=[job.__name__ for job in RULES])
def test_sliced_keys_match_in_streams_with_late_files(spark, tiny, tmp_path, small_slices, job):
    source = split_newest_first(os.path.join(tiny, "ticks.parquet"), str(tmp_path / "in"), 2)
    compare(job(spark, tiny, source=source, out_dir=str(tmp_path / "run"), max_files=1), tiny, dict(TICK_CASES)[job])
