"""Physical plans of the batch keyed jobs: no Python stage, and in a single keyed pass only
the window's shuffle and the slice summary's aggregates are partitioned by (key, slice)."""

import re

import pytest

from eventflow.plans import approx_jobs
from eventflow.plans import count_window_jobs as cw
from eventflow.plans import dedup_jobs as dj


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    dj.ticks_sliding_ttl_dedup, dj.click_impression_dedup, cw.tick_count_window_sums,
], ids=lambda x: x.__name__)
def test_single_pass_plans(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    # The window's shuffle, the slice summary's aggregate, and for row numbers the exact
    # distinct count of rows per slice.
    keyed = set(re.findall(r"Exchange hashpartitioning\(([^)]*_slice[^)]*)\)", plan))
    assert 1 <= len(keyed) <= 3, keyed


@pytest.mark.parametrize("job", [dj.ticks_shared_ttl_dedup, dj.ticks_occurrence_count,
                                 cw.count_window_join_losses], ids=lambda x: x.__name__)
def test_chained_scan_plans_stay_in_the_jvm(spark, sf001, job):
    plan = executed_plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hourly_sketches_are_held_per_hour(spark, sf001):
    """No aggregate keeps a sketch of ids for each tick."""
    plan = executed_plan(approx_jobs.approx_distinct_ids_hourly(spark, sf001))
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\], functions=\[[^\]]*approx_count_distinct", plan)
    assert keys and not any("seq" in k for k in keys), keys
