"""Visit jobs against their reference SQL, on clean and odd tables."""

import pytest

from eventflow.plans import visit_jobs as vj
from tests.conftest import check_against_sql

JOBS = [(vj.visitor_activity_spans, vj.VISITOR_ACTIVITY_SPANS_SQL), (vj.click_last_impression, vj.CLICK_LAST_IMPRESSION_SQL),
        (vj.visitor_retention_by_day, vj.VISITOR_RETENTION_BY_DAY_SQL)]


@pytest.mark.parametrize("job, sql", JOBS)
@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, table):
    folder = request.getfixturevalue(table)
    check_against_sql(job(spark, folder), folder, sql)
