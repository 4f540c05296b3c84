"""The lasting action dictionary: every action once, codes that stay, ticks that can be decoded."""

import pytest
from pyspark.sql import functions as F

from eventflow.plans import dictionary_jobs as dj
from eventflow.sources.tables import TICK_COLUMNS, read_ticks
from tests.conftest import assert_same_rows, check_against_sql


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_load_by_day(spark, request, tmp_path, table_set):
    folder = request.getfixturevalue(table_set)
    found = dj.action_dictionary_load(spark, folder, out_dir=str(tmp_path))
    check_against_sql(found.drop("code"), folder, dj.ACTIONS_BY_FIRST_DAY_SQL)
    codes = {r.action: r.code for r in found.collect()}
    assert sorted(codes.values()) == list(range(len(codes)))
    assert (codes["click"], codes["impression"]) == (0, 1)
    decoded = dj.read_coded_ticks(spark, str(tmp_path)).join(dj.read_dictionary(spark, f"{tmp_path}/dictionary"), "code")
    assert_same_rows(decoded.select(*TICK_COLUMNS).toPandas(), read_ticks(spark, folder).distinct().toPandas())


def test_codes_stay_whatever_arrives_later(spark, tiny, tmp_path):
    base, ticks = str(tmp_path), read_ticks(spark, tiny)
    held = lambda: {r.action: r.code for r in dj.read_dictionary(spark, f"{base}/dictionary").collect()}
    dj.load_coded_ticks(ticks.where("action not in ('click', 'impression') and seq % 2 = 0"), base)
    before = held()
    assert min(before.values()) == 2
    dj.load_coded_ticks(ticks, base)
    after, rows = held(), dj.read_coded_ticks(spark, base).count()
    assert before.items() < after.items() and len(set(after.values())) == len(after)
    dj.load_coded_ticks(ticks.where(F.col("seq") % 3 == 0), base)
    assert held() == after and dj.read_coded_ticks(spark, base).count() == rows == ticks.distinct().count()
