"""Streams whose files come newest first, stopped and resumed: the result is that of the batch rule."""

import os

import pytest

from eventflow.plans import stream_jobs as sj
from tests.conftest import assert_same_rows, duck
from tests.test_stream_jobs import TICK_CASES, compare, split_table


def split_newest_first(src: str, dest: str, parts: int) -> str:
    split_table(src, dest, parts)
    for i, name in enumerate(sorted(os.listdir(dest), reverse=True)):
        os.utime(os.path.join(dest, name), (1_700_000_000 + i, 1_700_000_000 + i))
    return dest


@pytest.mark.parametrize("job,sql", TICK_CASES, ids=[c[0].__name__ for c in TICK_CASES])
def test_newest_files_first_with_restart(spark, tiny, tmp_path, job, sql):
    source = split_newest_first(os.path.join(tiny, "ticks.parquet"), str(tmp_path / "in"), 3)
    run = dict(source=source, out_dir=str(tmp_path / "run"), max_files=1)
    job(spark, tiny, stop_after_batches=1, **run)
    compare(job(spark, tiny, **run), tiny, sql)


@pytest.mark.parametrize("size", [2, 3, 5])
def test_windows_of_any_size_with_timeout(spark, tiny, tmp_path, size):
    """Left files come in order and right files newest first, with a restart."""
    sources = dict(
        left_source=split_table(os.path.join(tiny, "left_ticks.parquet"), str(tmp_path / "left"), 3),
        right_source=split_newest_first(os.path.join(tiny, "right_ticks.parquet"), str(tmp_path / "right"), 3))
    run = lambda **kw: sj.value_count_window_join_timeout_stream(
        spark, tiny, size=size, out_dir=str(tmp_path / "run"), max_files=1, **sources, **kw)
    run(stop_after_batches=1)
    sql = sj.VALUE_COUNT_WINDOW_JOIN_TIMEOUT_STREAM_SQL.replace("// 3", f"// {size}").replace("= 3", f"= {size}")
    assert_same_rows(run().toPandas(), duck(tiny).execute(sql).df())


def test_windows_with_timeout_in_one_run(spark, sf001, odd):
    for folder in (sf001, odd):
        compare(sj.value_count_window_join_timeout_stream(spark, folder), folder,
                sj.VALUE_COUNT_WINDOW_JOIN_TIMEOUT_STREAM_SQL)


def test_idle_keys_leave_the_state(spark, sf001, tmp_path):
    """Only ids seen in the last minute before the newest tick have a row in the state."""
    sj.ticks_sliding_ttl_dedup_stream(spark, sf001, out_dir=str(tmp_path))
    state = spark.read.parquet(str(tmp_path / "judged/*/*/state"))
    live = duck(sf001).execute("""SELECT count(DISTINCT (uuid, action)) FROM ticks WHERE uuid IS NOT NULL
        AND ingested_at > (SELECT max(ingested_at) FROM ticks) - INTERVAL 60 SECOND""").fetchone()[0]
    assert state.count() == live
