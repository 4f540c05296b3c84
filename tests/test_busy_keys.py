"""The fixed-wait rule over slices of one key that is never silent, against a plain row-by-row model."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.operators import busy_keys
from eventflow.operators.dedup import flag_fixed
from eventflow.operators.scan import SLICE, slice_keys


def passed_rows(times, ttl, last=None):
    kept = []
    for t in times:
        if last is None or t >= last + ttl:
            kept.append(t)
            last = t
    return kept


@pytest.mark.parametrize("seed", range(60))
def test_outcomes_of_a_slice(seed):
    rng = np.random.default_rng(seed)
    ttl = int(rng.integers(2, 40))
    times = np.sort(rng.integers(100, 100 + int(rng.integers(2, 400)), int(rng.integers(1, 300))))
    outcomes = busy_keys.Outcomes(ttl)
    for part in np.array_split(times, int(rng.integers(1, 6))):
        if len(part):
            outcomes.feed(part)
    for entry in range(int(times[0]) - ttl - 3, int(times[0])):
        expected = [entry, *passed_rows(times.tolist(), ttl, entry)][-1]
        assert busy_keys.last_passed(entry, ttl, *outcomes.table()) == expected


def test_one_busy_key_in_many_slices(spark):
    """One id, made up for the test, seen every few seconds for a day."""
    rng = np.random.default_rng(5)
    seconds = np.cumsum(rng.integers(0, 12, 15_000)).tolist()
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(i, "u", start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)],
                                 "seq bigint, uuid string, ts timestamp_ntz")
    found = flag_fixed(rows, ["uuid"], time="ts", order=["ts", "seq"], ttl_seconds=60, id_col="uuid", max_rows=500)
    kept = [r.ts for r in found.where("kept").orderBy("ts").collect()]
    assert kept == [start + dt.timedelta(seconds=s) for s in passed_rows(seconds, 60)]
    assert found.count() == len(seconds)
    assert slice_keys(rows, ["uuid"], "ts", 500).agg(F.count_distinct(SLICE)).first()[0] == 30
