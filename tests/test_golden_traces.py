"""Small hand-made traces that separate the expiry rules and the join interleavings.

All rows here are made up for the tests: one id seen at chosen seconds, and tick streams
whose arrival letters (L, R) give the side of each row.
"""

import datetime as dt

import pytest

from eventflow.plans import count_window_jobs as cw
from eventflow.plans import dedup_jobs as dj
from eventflow.sources.tables import TICK_SCHEMA

T0 = dt.datetime(2024, 1, 1)

# seq, seconds after T0, action, and the expected result of each rule:
# sliding per (uuid, action), shared per uuid, fixed per (uuid, action), first-seen per
# uuid, occurrence number per uuid span.
TRACE = [
    (1, 0, "click", 1, 1, 1, 1, 1),
    (2, 40, "click", 0, 0, 0, 0, 2),
    (3, 80, "click", 0, 0, 1, 1, 3),
    (4, 100, "impression", 1, 1, 1, 0, 1),
    (5, 150, "click", 1, 0, 1, 1, 4),
    (6, 165, "impression", 1, 0, 1, 0, 2),
    (7, 225, "click", 1, 1, 1, 1, 1),
    (8, 284, "click", 0, 0, 0, 0, 2),
    (9, 285, "click", 0, 0, 1, 1, 3),
    (10, 345, "click", 1, 1, 1, 1, 1),
]


def write_ticks(spark, folder, rows, name="ticks"):
    spark.createDataFrame(rows, TICK_SCHEMA).write.parquet(str(folder / f"{name}.parquet"))


@pytest.fixture
def trace_folder(spark, tmp_path):
    rows = [(seq, 0, "u", seq, T0 + dt.timedelta(seconds=t), a, T0 + dt.timedelta(seconds=t))
            for seq, t, a, *_ in TRACE]
    # A replayed copy of row 5 counts once.
    rows.append(rows[4])
    write_ticks(spark, tmp_path, rows)
    return str(tmp_path)


def kept(df):
    return {r.seq for r in df.collect()}


def expected(col):
    return {row[0] for row in TRACE if row[col] == 1}


def test_sliding(spark, trace_folder):
    assert kept(dj.ticks_sliding_ttl_dedup(spark, trace_folder)) == expected(3)


def test_shared(spark, trace_folder):
    assert kept(dj.ticks_shared_ttl_dedup(spark, trace_folder)) == expected(4)


def test_fixed(spark, trace_folder):
    assert kept(dj.ticks_fixed_ttl_dedup(spark, trace_folder)) == expected(5)


def test_first_seen(spark, trace_folder):
    got = {r.seq: r.is_first for r in dj.ticks_first_seen_flag(spark, trace_folder).collect()}
    assert got == {row[0]: bool(row[6]) for row in TRACE}


def test_occurrence(spark, trace_folder):
    got = {r.seq: r.occurrence for r in dj.ticks_occurrence_count(spark, trace_folder).collect()}
    assert got == {row[0]: row[7] for row in TRACE}


def test_missing_ids_always_pass(spark, tmp_path):
    ts = T0
    rows = [(1, 0, None, 1, ts, "click", ts), (2, 0, None, 2, ts, "click", ts),
            (3, 0, "a", 3, ts, "click", ts), (4, 0, "a", 4, ts, "click", ts)]
    write_ticks(spark, tmp_path, rows)
    assert kept(dj.ticks_sliding_ttl_dedup(spark, str(tmp_path))) == {1, 2, 3}


JOIN_CASES = [
    ("LR", [(1, 2)]), ("RL", [(2, 1)]), ("L", []), ("LLRR", []), ("RRL", []),
    ("RRLR", [(3, 4)]), ("LRRL", [(1, 2), (4, 3)]),
]


@pytest.mark.parametrize("arrivals,pairs", JOIN_CASES, ids=[c[0] for c in JOIN_CASES])
def test_count_window_join(spark, tmp_path, arrivals, pairs):
    left, right = [], []
    for i, side in enumerate(arrivals, start=1):
        ts = T0 + dt.timedelta(seconds=i)
        (left if side == "L" else right).append((i, 0, f"id{i}", 7, ts, "click", ts))
    write_ticks(spark, tmp_path, left, "left_ticks")
    write_ticks(spark, tmp_path, right, "right_ticks")
    out = cw.value_count_window_join(spark, str(tmp_path), out_dir=str(tmp_path / "out")).collect()
    assert sorted((r.left_seq, r.right_seq) for r in out) == pairs
    assert all(r.value == 14 for r in out)
    acc = cw.count_window_join_losses(spark, str(tmp_path)).collect()
    for r in acc:
        assert r.left_rows + r.right_rows == (2 * r.matched_panes + r.lost_left + r.lost_right
                                              + r.buffered)
        assert r.matched_panes == len(pairs)
