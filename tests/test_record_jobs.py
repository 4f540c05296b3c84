"""Broker-record jobs against reference SQL or a plain-Python model of the rules."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from eventflow.functions.records import parse_tick_record
from eventflow.plans import record_jobs as rj
from eventflow.sources.tables import MESSAGE_SCHEMA
from tests.conftest import check_against_sql, duck

UUID = re.compile(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}")
TS = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?", re.ASCII)


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def py_validate(raw):
    """The tick-record rules, written directly in Python: (reason, uuid, value, ts, action)."""
    if raw is None:
        return ("null_value",) + (None,) * 4
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_utf8",) + (None,) * 4
    try:
        doc = json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constants)
    except ValueError:
        return ("bad_json",) + (None,) * 4
    if not isinstance(doc, dict):
        return ("bad_json",) + (None,) * 4
    u = doc.get("uuid")
    if u is not None and not (isinstance(u, str) and UUID.fullmatch(u)):
        return ("bad_uuid",) + (None,) * 4
    v = doc.get("value")
    if isinstance(v, bool) or not isinstance(v, int) or not -(2 ** 31) <= v < 2 ** 31:
        return ("bad_value",) + (None,) * 4
    t = doc.get("ts")
    m = TS.fullmatch(t) if isinstance(t, str) else None
    try:
        ts = dt.datetime(*[int(g) for g in m.groups()[:6]],
                         int((m.group(7) or ".0")[1:].ljust(6, "0"))) if m else None
    except ValueError:
        ts = None
    if ts is None:
        return ("bad_ts",) + (None,) * 4
    a = doc.get("action")
    if a is not None and not isinstance(a, str):
        return ("bad_action",) + (None,) * 4
    return (None, u.lower() if u else None, v, ts, "click" if a is None else a)


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_tick_validation_matches_python(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    rows = duck(folder).execute(
        "SELECT \"partition\", \"offset\", value FROM messages WHERE topic = 'tick-events'").fetchall()
    expected_valid, expected_rejects = {}, {}
    for p, o, raw in rows:
        r = py_validate(raw)
        if r[0] is None:
            expected_valid[(p, o)] = r[1:]
        else:
            expected_rejects[(p, o)] = r[0]
    got_valid = {(r.partition, r.offset): (r.uuid, r.value, r.ts, r.action)
                 for r in rj.kafka_tick_backfill(spark, folder).collect()}
    got_rejects = {(r.partition, r.offset): r.reason
                   for r in rj.kafka_tick_rejects(spark, folder).collect()}
    assert got_rejects == expected_rejects
    assert got_valid == expected_valid


def test_crafted_payloads(spark):
    # Made-up payloads covering each validation rule.
    cases = {
        b'{"uuid": "ABCDEF12-3456-7890-abcd-ef1234567890", "value": 7, "ts": "2024-03-04T00:00:00"}': None,
        b'{"value": 7, "ts": "2024-03-04T00:00:00.123456", "action": null}': None,
        b'{"value": 7, "ts": "2024-03-04T00:00:00.1234567"}': "bad_ts",
        b'{"value": 7, "ts": "2024-02-30T00:00:00"}': "bad_ts",
        b'{"value": 7, "ts": "2024-03-04T23:59:60"}': "bad_ts",
        b'{"value": "7", "ts": "2024-03-04T00:00:00"}': "bad_value",
        b'{"value": 7.0, "ts": "2024-03-04T00:00:00"}': "bad_value",
        b'{"value": 2147483648, "ts": "2024-03-04T00:00:00"}': "bad_value",
        b'{"uuid": 5, "value": 1, "ts": "2024-03-04T00:00:00"}': "bad_uuid",
        b'{"value": 1, "ts": "2024-03-04T00:00:00", "action": 3}': "bad_action",
        b'{"value": 1}{"value": 2}': "bad_json",
        b'[1]': "bad_json",
        b'': "bad_json",
        b'{"value": 1, "ts": "2024-03-04T00:00:00", "action": "a\xffb"}': "bad_utf8",
        None: "null_value",
    }
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(k,) for k in cases], "value binary")
    got = {bytes(r.value) if r.value is not None else None: r.reason
           for r in df.select("value", parse_tick_record(F.col("value"))["reason"].alias("reason")).collect()}
    assert got == cases


def test_times_of_tick_records(spark):
    """The payloads are made up for the test."""
    times = {"0000-01-01T00:00:00": "0000-01-01 00:00:00", "9999-12-31T23:59:59.999999": "9999-12-31 23:59:59.999999",
             "2024-02-29T01:02:03.5": "2024-02-29 01:02:03.5", "2023-02-29T01:02:03": None, "2024-03-04T24:00:00": None,
             "2024-03-04T23:59:60": None, "2024-03-04 01:02:03": None, "2024-03-04T01:02:03Z": None, "2024-03-04": None}
    records = spark.createDataFrame([(t, bytearray(f'{{"value": 1, "ts": "{t}"}}'.encode())) for t in times], "time string, value binary")
    parsed = records.select("time", parse_tick_record(F.col("value"))["ts"].cast("string").alias("ts"))
    assert {r.time: r.ts for r in parsed.collect()} == times


def test_a_record_is_parsed_once(spark):
    parsed = rj.parsed_ticks(spark.createDataFrame([], MESSAGE_SCHEMA)).select("_t")
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_decode_matches_python(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    rows = duck(folder).execute('SELECT topic, "partition", "offset", key, value FROM messages').fetchall()
    dec = lambda b: None if b is None else b.decode("utf-8", "replace")
    expected = {(t, p, o): (dec(k), dec(v)) for t, p, o, k, v in rows}
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.text)
           for r in rj.kafka_value_decode(spark, folder).collect()}
    assert got == expected


CASES = [
    (rj.kafka_offset_audit, rj.KAFKA_OFFSET_AUDIT_SQL),
    (rj.kafka_payload_dedup, rj.KAFKA_PAYLOAD_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, table_set, job, sql):
    folder = request.getfixturevalue(table_set)
    check_against_sql(job(spark, folder), folder, sql)


def test_backfill_rerun_gives_same_tables(spark, sf001, tmp_path):
    from eventflow.sources.tables import read_table
    m = read_table(spark, sf001, "messages")
    first, first_rej = rj.backfill_ticks(m, str(tmp_path))
    second, second_rej = rj.backfill_ticks(m, str(tmp_path))
    assert sorted(first.collect()) == sorted(second.collect())
    assert rj.read_latest_load(spark, str(tmp_path / "rejects")).count() == first_rej.count()


def test_values_that_end_in_a_line_feed_are_rejected(spark):
    # Made-up records with a stray line feed inside a field.
    uuid = "00000000-0000-0000-0000-00000000000a"
    records = [f'{{"uuid": "{uuid}\\n", "value": 1, "ts": "2024-03-04T00:00:00"}}',
               f'{{"uuid": "{uuid}", "value": 1, "ts": "2024-03-04T00:00:00\\n"}}',
               f'{{"uuid": "{uuid}", "value": 1, "ts": "2024-03-04T00:00:00"}}']

    rows = spark.createDataFrame([(i, bytearray(r.encode())) for i, r in enumerate(records)], "i int, value binary") \
        .select("i", parse_tick_record(F.col("value"))["reason"].alias("reason")).collect()
    assert [r.reason for r in sorted(rows)] == ["bad_uuid", "bad_ts", None]


def test_an_unfinished_load_is_not_the_latest(spark, tmp_path):
    from eventflow.plans.record_jobs import latest_load_number

    (tmp_path / "load=1").mkdir()
    (tmp_path / "load=1" / "_SUCCESS").touch()
    (tmp_path / "load=2").mkdir()
    assert latest_load_number(spark, str(tmp_path)) == 1
    assert latest_load_number(spark, str(tmp_path), finished=False) == 2


def test_repair_of_rejected_records(spark, tmp_path):
    """The payloads are made up for the test."""
    day_first, iso = "05/03/2024 10:11:12", "2024-03-05T10:11:12"
    payloads = [('"12"', day_first, "bad_value"), ("7", day_first, "bad_ts"), ('"-3"', iso, "bad_value"),
                ('"+5"', iso, None), ('" 5"', iso, None), ('"1.0"', iso, None), ('"007"', iso, None),
                ('"3000000000"', iso, None), ("null", iso, None), ("1", "31/02/2024 10:11:12", None),
                ("1", "05/03/2024 10:11:60", None), ("1", "2024/03/05 10:11:12", None), ("1", iso, None)]
    rows = [(None, bytearray(f'{{"uuid": null, "value": {value}, "ts": "{ts}"}}'.encode()), "tick-events", 0, i,
             dt.datetime(2024, 3, 5), 0) for i, (value, ts, _) in enumerate(payloads)]
    base = str(tmp_path)
    rj.backfill_ticks(spark.createDataFrame(rows, MESSAGE_SCHEMA), base)
    repaired = rj.repair_rejects(spark, base)
    assert {r.offset: r.reason for r in repaired.collect()} == {i: r for i, (*_, r) in enumerate(payloads) if r}
    assert {(r.value, r.ts, r.action) for r in repaired.collect()} == \
        {(v, dt.datetime(2024, 3, 5, 10, 11, 12), "click") for v in (12, 7, -3)}
    tables = lambda: [sorted(r.offset for r in rj.read_latest_load(spark, f"{base}/{t}").collect()) for t in ("ticks", "rejects")]
    assert tables() == [[0, 1, 2, 12], list(range(3, 12))]
    assert rj.repair_rejects(spark, base).isEmpty() and tables() == [[0, 1, 2, 12], list(range(3, 12))]


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_repaired_records_were_rejected(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    found = rj.kafka_reject_repair(spark, folder)
    reasons = {(r.topic, r.partition, r.offset): r.reason for r in rj.kafka_tick_rejects(spark, folder).collect()}
    rows = found.collect()
    assert all(reasons[r.topic, r.partition, r.offset] == r.reason in ("bad_value", "bad_ts") for r in rows)
    assert rows or table_set == "odd"
