"""Report and row-level jobs over ticks against their reference SQL."""

import datetime as dt
import math

import pytest
from eventflow.plans import tick_reports as r
from tests.conftest import duck


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_gap_quantiles_are_gaps_of_nearly_the_asked_rank(spark, request, table_set):
    folder = request.getfixturevalue(table_set)
    exact = duck(folder).execute(
        f"WITH {r.GAPS_CTE} SELECT action, list(gap_us ORDER BY gap_us) FROM g WHERE gap_us IS NOT NULL GROUP BY action")
    gaps = dict(exact.fetchall())
    rows = r.approx_gap_quantiles(spark, folder).collect()
    assert {row.action: row.gaps for row in rows} == {action: len(values) for action, values in gaps.items()}
    for row in rows:
        values = gaps[row.action]
        for share, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, value in enumerate(values, 1) if value == round(estimate * 1_000_000)]
            allowed = max(1, len(values) / 100)
            assert min(abs(i - math.ceil(share * len(values))) for i in ranks) <= allowed
