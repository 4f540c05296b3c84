"""Approximate jobs within their stated error, and file sinks read back exactly."""

import json
import datetime as dt

import pytest

from eventflow.plans import approx_jobs as aj
from eventflow.plans import export_jobs as ej
from eventflow.plans import stream_jobs as sj
from eventflow.sources.tables import LINE_SCHEMA
from eventflow.sources.text import JSON_OPTIONS
from tests.conftest import check_against_sql, duck


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_distinct_ids_within_bound(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    exact = dict(duck(folder).execute(
        "SELECT date_trunc('hour', ts), count(DISTINCT uuid) FROM ticks GROUP BY 1").fetchall())
    rows = dict(duck(folder).execute(
        "SELECT date_trunc('hour', ts), count(DISTINCT seq) FROM ticks GROUP BY 1").fetchall())
    got = aj.approx_distinct_ids_hourly(spark, folder).collect()
    assert len(got) == len(rows)
    errors = []
    for r in got:
        assert r.rows == rows[r.hour]
        true = exact[r.hour]
        errors.append(abs(r.approx_ids - true) / true if true else r.approx_ids)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_heavy_ids(spark, sf001):
    check_against_sql(aj.approx_heavy_ids(spark, sf001), sf001, aj.APPROX_HEAVY_IDS_SQL)


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_first_sighting_bounds(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    from eventflow.plans.dedup_jobs import FIRST_SIGHTING_SQL
    exact = duck(folder).execute(FIRST_SIGHTING_SQL).df()
    got = aj.approx_first_sighting(spark, folder).toPandas()
    target = set(exact.seq)
    assert set(got.seq) <= target
    assert len(got) == len(set(got.seq))
    assert set(exact[exact.uuid.isna()].seq) <= set(got.seq)
    missed = len(target - set(got.seq))
    assert missed <= 0.01 * exact.uuid.notna().sum()


def test_small_filter_never_keeps_a_repeat(spark, sf001):
    """A deliberately undersized filter misses many first sightings but keeps no repeat."""
    from eventflow.operators.sketches import bloom_first_sighting
    from eventflow.sources.tables import read_ticks
    got = bloom_first_sighting(read_ticks(spark, sf001), ["uuid", "action"], order=["ts", "seq"],
                               id_col="uuid", copy_key=["seq"], expected_keys=10,
                               fpr=0.2).toPandas()
    exact = duck(sf001).execute("SELECT seq FROM (SELECT DISTINCT * FROM ticks) QUALIFY uuid IS NULL "
                                "OR row_number() OVER (PARTITION BY uuid, action ORDER BY ts, seq) = 1").df()
    assert set(got.seq) <= set(exact.seq)


def test_json_lines_round_trip(spark, sf001, tmp_path):
    lines = ej.ticks_json_lines_export(spark, sf001, out_dir=str(tmp_path / "out")).collect()
    parsed = sorted((d["seq"], d.get("uuid"), d["value"], d["ts"], d["action"], d["ingested_at"],
                     d["producer"]) for d in (json.loads(r.line) for r in lines))
    expected = duck(sf001).execute(
        "SELECT DISTINCT seq, uuid, value, ts, action, ingested_at, producer FROM ticks ORDER BY seq").fetchall()
    iso = lambda v: dt.datetime.fromisoformat(v)
    assert [(a, b, c, iso(d), e, iso(f), g) for a, b, c, d, e, f, g in parsed] == \
        [tuple(r) for r in expected]


def test_text_lines_round_trip(spark, sf001, tmp_path):
    from eventflow.sources.text import read_lines
    from eventflow.sources.tables import read_table
    path = str(tmp_path / "lines")
    read_table(spark, sf001, "lines").select("value").write.option("lineSep", "\n").text(path)
    got = sorted(r.value for r in read_lines(spark, path).collect())
    expected = sorted(v for (v,) in duck(sf001).execute("SELECT value FROM lines").fetchall())
    assert got == expected


def test_incremental_file_load(spark, sf001, tmp_path):
    from eventflow.sources.tables import read_table
    source, out = str(tmp_path / "src"), str(tmp_path / "load")
    lines = read_table(spark, sf001, "lines")
    lines.where("line_id <= 500").repartition(2).write.options(**JSON_OPTIONS).json(source)
    ej.load_new_files(spark, source, LINE_SCHEMA, out)
    lines.where("line_id > 500").repartition(3).write.mode("append").options(**JSON_OPTIONS).json(source)
    ej.load_new_files(spark, source, LINE_SCHEMA, out, max_files=1, stop_after_batches=1)
    table = ej.load_new_files(spark, source, LINE_SCHEMA, out)
    assert sorted(table.collect()) == sorted(lines.collect())


def test_broker_click_dedup_stream_one_run(spark, sf001):
    """One micro-batch holds every record, so the stream equals the rule in event time."""
    got = sj.kafka_tick_click_dedup_stream(spark, sf001).toPandas()
    from eventflow.plans.record_jobs import kafka_tick_backfill
    import pandas as pd
    valid = kafka_tick_backfill(spark, sf001).toPandas()
    fanned = pd.concat([valid.assign(pos=0), valid.assign(pos=1, action="impression")])
    fanned = fanned.sort_values(["ts", "partition", "offset", "pos"])
    last, keep = {}, []
    for r in fanned.itertuples():
        if r.uuid is None:
            keep.append((r.partition, r.offset, r.pos))
            continue
        k = (r.uuid, r.action)
        if k not in last or (r.ts - last[k]).total_seconds() >= 60:
            keep.append((r.partition, r.offset, r.pos))
        last[k] = r.ts
    assert sorted(zip(got.partition, got.offset, got.pos)) == sorted(keep)
