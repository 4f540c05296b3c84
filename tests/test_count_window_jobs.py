"""Count-window jobs against their reference SQL."""

import pytest

from eventflow.plans import count_window_jobs as c
from tests.conftest import check_against_sql

CASES = [
    (c.tick_count_panes, c.TICK_COUNT_PANES_SQL),
    (c.tick_count_window_sums, c.TICK_COUNT_WINDOW_SUMS_SQL),
    (c.click_view_count_join, c.CLICK_VIEW_COUNT_JOIN_SQL),
    (c.value_count_window_join, c.VALUE_COUNT_WINDOW_JOIN_SQL),
    (c.count_window_join_losses, c.COUNT_WINDOW_JOIN_LOSSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, table_set, job, sql):
    folder = request.getfixturevalue(table_set)
    check_against_sql(job(spark, folder), folder, sql)
