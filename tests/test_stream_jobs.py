"""Streaming jobs: one run over a table, and runs over many files with a stop and a restart,
both against the reference SQL of the rule on the arrival clock."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from eventflow.plans import stream_jobs as sj
from tests.conftest import assert_same_rows, duck

TICK_CASES = [
    (sj.ticks_sliding_ttl_dedup_stream, sj.SLIDING_TTL_DEDUP_STREAM_SQL),
    (sj.ticks_shared_ttl_dedup_stream, sj.SHARED_TTL_DEDUP_STREAM_SQL),
    (sj.ticks_fixed_ttl_dedup_stream, sj.FIXED_TTL_DEDUP_STREAM_SQL),
    (sj.ticks_first_seen_flag_stream, sj.FIRST_SEEN_FLAG_STREAM_SQL),
    (sj.ticks_occurrence_count_stream, sj.OCCURRENCE_COUNT_STREAM_SQL),
    (sj.click_impression_dedup_stream, sj.CLICK_IMPRESSION_DEDUP_STREAM_SQL),
    (sj.tick_count_window_sums_stream, sj.TICK_COUNT_WINDOW_SUMS_STREAM_SQL),
    (sj.click_view_count_join_stream, sj.CLICK_VIEW_COUNT_JOIN_STREAM_SQL),
    (sj.dedup_drop_report_stream, sj.DEDUP_DROP_REPORT_STREAM_SQL),
]


def split_table(src: str, dest: str, parts: int) -> str:
    """Write the rows of one parquet file, in their order, as ``parts`` files whose
    modification times follow that order (a stream reads them oldest first)."""
    os.makedirs(dest)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


def compare(df, folder, sql):
    assert_same_rows(df.toPandas(), duck(folder).execute(sql).df())


@pytest.mark.parametrize("job,sql", [c for c in TICK_CASES if c[0] in (
    sj.ticks_occurrence_count_stream, sj.ticks_shared_ttl_dedup_stream, sj.tick_count_window_sums_stream,
    sj.click_impression_dedup_stream)],
    ids=lambda x: getattr(x, "__name__", ""))
def test_size_of_micro_batches_is_bounded(spark, tiny, tmp_path, job, sql):
    """A backlog of files is judged in several micro-batches, with the same result."""
    source = split_table(os.path.join(tiny, "ticks.parquet"), str(tmp_path / "in"), 3)
    spark.conf.set("eventflow.batchBytes", "1000")  # less than a file
    try:
        compare(job(spark, tiny, source=source, out_dir=str(tmp_path / "run")), tiny, sql)
    finally:
        spark.conf.unset("eventflow.batchBytes")
    assert len(list((tmp_path / "run" / "judged").glob("batch=*"))) == 3


@pytest.mark.parametrize("job,sql", TICK_CASES, ids=[c[0].__name__ for c in TICK_CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_one_run(spark, request, table_set, job, sql):
    folder = request.getfixturevalue(table_set)
    compare(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job,sql", TICK_CASES, ids=[c[0].__name__ for c in TICK_CASES])
def test_many_files_with_restart(spark, sf001, tmp_path, job, sql):
    """Files in arrival order (replayed copies arrive a little after their originals,
    often in a later micro-batch), one file per micro-batch, stopped after two batches
    and resumed from the checkpoint."""
    source = split_table(os.path.join(sf001, "ticks.parquet"), str(tmp_path / "in"), 5)
    out = str(tmp_path / "run")
    job(spark, sf001, source=source, out_dir=out, max_files=1, stop_after_batches=2)
    result = job(spark, sf001, source=source, out_dir=out, max_files=1)
    compare(result, sf001, sql)


def test_value_join_stream_one_run(spark, sf001):
    compare(sj.value_count_window_join_stream(spark, sf001), sf001,
            sj.VALUE_COUNT_WINDOW_JOIN_STREAM_SQL)


def test_value_join_stream_with_one_side_ahead(spark, sf001, tmp_path):
    """All left rows come at once, right rows in six files, two of them after a first run."""
    source = split_table(os.path.join(sf001, "right_ticks.parquet"), str(tmp_path / "all"), 6)
    arriving = str(tmp_path / "in")
    os.makedirs(arriving)
    files = sorted(os.listdir(source))
    run = lambda: sj.value_count_window_join_stream(
        spark, sf001, right_source=arriving, out_dir=str(tmp_path / "run"), max_files=1)
    for part in (files[:4], files[4:]):
        for name in part:
            shutil.copy2(os.path.join(source, name), arriving)
        result = run()
    compare(result, sf001, sj.VALUE_COUNT_WINDOW_JOIN_STREAM_SQL)


def test_value_join_stream_with_files_out_of_arrival_order(spark, sf001, tmp_path):
    """The newest right rows come first, so that later micro-batches change panes already written."""
    source = split_table(os.path.join(sf001, "right_ticks.parquet"), str(tmp_path / "in"), 4)
    for i, name in enumerate(sorted(os.listdir(source), reverse=True)):
        os.utime(os.path.join(source, name), (1_700_000_000 + i, 1_700_000_000 + i))
    result = sj.value_count_window_join_stream(spark, sf001, right_source=source,
                                               out_dir=str(tmp_path / "run"), max_files=1)
    compare(result, sf001, sj.VALUE_COUNT_WINDOW_JOIN_STREAM_SQL)


def test_payload_dedup_stream_with_restart(spark, sf001, tmp_path):
    source = split_table(os.path.join(sf001, "messages.parquet"), str(tmp_path / "in"), 4)
    out = str(tmp_path / "run")
    sj.kafka_payload_dedup_stream(spark, sf001, source=source, out_dir=out, max_files=1,
                                  stop_after_batches=1)
    result = sj.kafka_payload_dedup_stream(spark, sf001, source=source, out_dir=out, max_files=1)
    compare(result, sf001, sj.KAFKA_PAYLOAD_DEDUP_STREAM_SQL)


def test_string_ingest_with_restart(spark, sf001, tmp_path):
    source = split_table(os.path.join(sf001, "messages.parquet"), str(tmp_path / "in"), 3)
    out = str(tmp_path / "run")
    sj.kafka_string_ingest(spark, sf001, source=source, out_dir=out, max_files=1,
                           stop_after_batches=1)
    result = sj.kafka_string_ingest(spark, sf001, source=source, out_dir=out, max_files=1)
    rows = duck(sf001).execute('SELECT topic, "partition", "offset", value FROM messages').fetchall()
    expected = {(t, p, o): None if v is None else v.decode("utf-8", "replace") for t, p, o, v in rows}
    got = [((r.topic, r.partition, r.offset), r.text) for r in result.collect()]
    assert len(got) == len(expected)
    assert dict(got) == expected


def test_tick_ingest_matches_backfill(spark, sf001, tmp_path):
    from eventflow.plans import record_jobs as rj
    source = split_table(os.path.join(sf001, "messages.parquet"), str(tmp_path / "in"), 3)
    out = str(tmp_path / "run")
    sj.kafka_tick_ingest(spark, sf001, source=source, out_dir=out, max_files=1,
                         stop_after_batches=1)
    streamed = sj.kafka_tick_ingest(spark, sf001, source=source, out_dir=out, max_files=1)
    batch = rj.kafka_tick_backfill(spark, sf001, out_dir=str(tmp_path / "batch"))
    assert sorted(streamed.collect()) == sorted(batch.collect())
    quarantine = spark.read.parquet(str(tmp_path / "run" / "quarantine"))
    assert quarantine.count() == rj.kafka_tick_rejects(spark, sf001).count()


def split_in_arrival_order(src: str, dest: str, parts: int) -> str:
    """The rows sorted by seq (arrival order, copies next to their original), then split."""
    import pyarrow.compute as pc
    os.makedirs(dest)
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[("seq", "ascending")]))
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


ODD_CASES = [TICK_CASES[0], TICK_CASES[2], TICK_CASES[4], TICK_CASES[6]]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows_in_arrival_order_with_restart(spark, odd, tmp_path, job, sql):
    source = split_in_arrival_order(os.path.join(odd, "ticks.parquet"), str(tmp_path / "in"), 4)
    out = str(tmp_path / "run")
    job(spark, odd, source=source, out_dir=out, max_files=1, stop_after_batches=1)
    result = job(spark, odd, source=source, out_dir=out, max_files=1)
    compare(result, odd, sql)


def test_a_stop_leaves_work_that_the_next_run_does(spark, sf001, tmp_path):
    from eventflow.plans.stream_jobs import kafka_string_ingest

    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    messages.repartition(30).write.parquet(source)
    run = lambda **kw: kafka_string_ingest(spark, sf001, source=source, out_dir=out, max_files=1, **kw).count()
    first = run(stop_after_batches=1)
    assert 0 < first < messages.count()
    assert run() == messages.count()


def test_consumer_groups_resume_from_their_own_offsets(spark, sf001, tmp_path):
    source = f"{tmp_path}/in"
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    first, later = messages.where("offset % 2 = 0"), messages.where("offset % 2 = 1")
    first.repartition(3).write.parquet(source)
    run = lambda group: sj.consumer_group_offset_resume(spark, sf001, group, source, f"{tmp_path}/out").count()
    assert run("a") == first.count()
    later.repartition(2).write.mode("append").parquet(source)
    assert run("a") == run("b") == messages.count()


@pytest.mark.parametrize("job", [sj.tick_count_window_sums_stream, sj.click_view_count_join_stream], ids=lambda job: job.__name__)
def test_count_windows_store_only_what_they_need_of_a_tick(spark, tiny, tmp_path, job):
    job(spark, tiny, out_dir=str(tmp_path))
    assert not {"producer", "action"} & set(spark.read.parquet(f"{tmp_path}/judged/*/*/rows").columns)
