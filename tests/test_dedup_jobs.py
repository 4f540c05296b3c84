"""De-duplication jobs against their reference SQL on the sf0.01 and odd tables."""

import pytest

from eventflow.plans import dedup_jobs as d
from tests.conftest import check_against_sql

CASES = [
    (d.ticks_sliding_ttl_dedup, d.SLIDING_TTL_DEDUP_SQL),
    (d.id_sliding_ttl_dedup, d.ID_SLIDING_TTL_DEDUP_SQL),
    (d.ticks_shared_ttl_dedup, d.SHARED_TTL_DEDUP_SQL),
    (d.ticks_occurrence_count, d.OCCURRENCE_COUNT_SQL),
    (d.ticks_fixed_ttl_dedup, d.FIXED_TTL_DEDUP_SQL),
    (d.ticks_first_seen_flag, d.FIRST_SEEN_FLAG_SQL),
    (d.first_sighting_per_id, d.FIRST_SIGHTING_SQL),
    (d.click_impression_dedup, d.CLICK_IMPRESSION_DEDUP_SQL),
    (d.uuid_keyed_action_dedup, d.UUID_KEYED_ACTION_DEDUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, table_set, job, sql):
    folder = request.getfixturevalue(table_set)
    check_against_sql(job(spark, folder), folder, sql)
