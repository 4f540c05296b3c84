"""Jobs over a tick topic: any stream in the broker's schema, in one run, out of order and on a timer."""

import os

import pytest
from pyspark.sql import functions as F

from eventflow.operators.dedup import flag_sliding
from eventflow.plans import live_jobs as lj
from eventflow.plans.record_jobs import parsed_ticks, valid_ticks
from eventflow.sources.tables import read_table, stream_table
from tests.conftest import assert_same_rows
from tests.test_late_rows import split_newest_first
from tests.test_stream_jobs import split_table


def judged_in_batch(spark, folder):
    rows = lj.fan_out_records(read_table(spark, folder, "broker_ticks"))
    return flag_sliding(rows, ["partition", "uuid", "action"], time="timestamp", order=["offset", "pos"],
                        ttl_seconds=60, id_col="uuid")


def kept_in_batch(spark, folder):
    return judged_in_batch(spark, folder).where("kept and not rejected") \
        .select("partition", "offset", "pos", "uuid", "value", "ts", "action").toPandas()


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_one_run(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    assert_same_rows(lj.kafka_tick_click_dedup_stream_arrival(spark, folder).toPandas(), kept_in_batch(spark, folder))
    counts = lj.live_tick_dashboard_stream(spark, folder)
    assert_same_rows(counts.toPandas(), lj.minute_counts(judged_in_batch(spark, folder)).toPandas())
    assert counts.where("rows_kept + rows_dropped <> 2 * (records - rejected)").isEmpty()


def test_newest_records_first_with_restart(spark, tiny, tmp_path):
    source = split_newest_first(os.path.join(tiny, "broker_ticks.parquet"), str(tmp_path / "in"), 3)
    run = dict(source=source, out_dir=str(tmp_path / "run"), max_files=1)
    lj.kafka_tick_click_dedup_stream_arrival(spark, tiny, stop_after_batches=1, **run)
    found = lj.kafka_tick_click_dedup_stream_arrival(spark, tiny, **run)
    assert_same_rows(found.toPandas(), kept_in_batch(spark, tiny))
    quarantine = spark.read.parquet(f"{run['out_dir']}/quarantine")
    assert quarantine.count() == judged_in_batch(spark, tiny).where("rejected").count()


def test_dashboard_on_a_timer_stops_and_resumes(spark, tiny, tmp_path):
    """The stream comes from a caller, as one from a live topic would. It runs every second until two
    micro-batches are published, and then again from there on."""
    source = split_table(os.path.join(tiny, "broker_ticks.parquet"), str(tmp_path / "in"), 4)
    run = lambda batches: lj.run_dashboard(stream_table(spark, source, "broker_ticks", 1), str(tmp_path / "run"),
                                           every="1 second", stop_after_batches=batches)
    expected = lj.minute_counts(judged_in_batch(spark, tiny))
    first = run(2).agg(F.sum("records")).first()[0]
    assert 0 < first < expected.agg(F.sum("records")).first()[0]
    while run(1).agg(F.sum("records")).first()[0] < expected.agg(F.sum("records")).first()[0]:
        pass
    assert_same_rows(lj.read_dashboard(spark, str(tmp_path / "run/minutes")).toPandas(), expected.toPandas())


def latest_in_pandas(spark, folder):
    ticks = valid_ticks(parsed_ticks(read_table(spark, folder, "broker_ticks"))).where("uuid is not null").toPandas()
    by_id = ticks.sort_values(["ts", "partition", "offset"]).groupby("uuid")
    return by_id.agg(first_ts=("ts", "first"), last_ts=("ts", "last"), last_action=("action", "last"),
                     last_value=("value", "last"), records=("ts", "size")).reset_index()


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_latest_tick_of_every_visitor(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    assert_same_rows(lj.visitor_latest_tick_stream(spark, folder).toPandas(), latest_in_pandas(spark, folder))


def test_latest_ticks_with_newest_records_first_and_restarts(spark, tiny, tmp_path):
    source = split_newest_first(os.path.join(tiny, "broker_ticks.parquet"), str(tmp_path / "in"), 7)
    run = dict(source=source, out_dir=str(tmp_path / "run"), max_files=1)
    lj.visitor_latest_tick_stream(spark, tiny, stop_after_batches=3, **run)
    found = lj.visitor_latest_tick_stream(spark, tiny, **run)
    assert_same_rows(found.toPandas(), latest_in_pandas(spark, tiny))
    assert lj.parts_up_to(6) == [6, 5, 3]
