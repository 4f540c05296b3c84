"""Count-window jobs: panes of two ticks per id, their sums, and count-window joins.

Replayed copies count once (rows equal in ``seq``, per table). Join outputs widen the
value sum to bigint, so it cannot wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.count_windows import (
    count_window_join, join_accounting, pairs, panes, tag_sides,
)
from eventflow.sources.tables import read_ticks
from eventflow.sources.text import write_json_lines

PANE = 2
ORDER = ["ts", "seq"]
JOIN_ORDER = ["ts", "side", "seq"]
JOIN_CARRY = ["side", "seq", "producer", "uuid", "ts", "action", "value"]


def tick_count_panes(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick with its pane of two rows per uuid and whether that pane is complete."""
    ticks = read_ticks(spark, folder)
    keyed = ticks.where(F.col("uuid").isNotNull())
    annotated = panes(keyed, ["uuid"], time="ts", order=ORDER, n=PANE, copy_key=["seq"])
    missing = (ticks.where(F.col("uuid").isNull()).dropDuplicates(["seq"])
               .withColumn("pane", F.lit(None).cast("bigint")).withColumn("full", F.lit(False)))
    cols = ["seq", "uuid", "ts", "pane", "full"]
    return annotated.select(*cols).unionByName(missing.select(*cols))


TICK_COUNT_PANES_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks),
p AS (
  SELECT seq, uuid, ts,
         (row_number() OVER (PARTITION BY uuid ORDER BY ts, seq) - 1) // 2 AS pane
  FROM t WHERE uuid IS NOT NULL)
SELECT seq, uuid, ts, pane::BIGINT AS pane, count(*) OVER (PARTITION BY uuid, pane) = 2 AS full
FROM p
UNION ALL SELECT seq, uuid, ts, NULL::BIGINT, false FROM t WHERE uuid IS NULL
"""


def tick_count_window_sums(spark: SparkSession, folder: str) -> DataFrame:
    """One row per full pane of two ticks per uuid, with the sum of their values."""
    ticks = read_ticks(spark, folder).where(F.col("uuid").isNotNull())
    p = pairs(ticks, ["uuid"], time="ts", order=ORDER, carry=["seq", "ts", "value"],
              copy_key=["seq"])
    return p.select(
        "uuid", "pane",
        F.col("first.seq").alias("first_seq"), F.col("second.seq").alias("last_seq"),
        F.col("first.ts").alias("start_ts"), F.col("second.ts").alias("end_ts"),
        (F.col("first.value").cast("bigint") + F.col("second.value")).alias("value_sum"))


TICK_COUNT_WINDOW_SUMS_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks WHERE uuid IS NOT NULL),
p AS (
  SELECT *, (row_number() OVER (PARTITION BY uuid ORDER BY ts, seq) - 1) // 2 AS pane FROM t)
SELECT uuid, pane::BIGINT AS pane,
       arg_min(seq, (ts, seq)) AS first_seq, arg_max(seq, (ts, seq)) AS last_seq,
       min(ts) AS start_ts, max(ts) AS end_ts, sum(value)::BIGINT AS value_sum
FROM p GROUP BY uuid, pane HAVING count(*) = 2
"""


def click_view_count_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each uuid's clicks (left) and views (right) joined inside panes of two rows."""
    ticks = read_ticks(spark, folder).where(F.col("uuid").isNotNull())
    clicks = ticks.where(F.col("action") == "click")
    views = ticks.where(F.col("action") == "view")
    both = tag_sides(clicks, views)
    j = count_window_join(both, ["uuid"], time="ts", order=ORDER, carry=JOIN_CARRY,
                          copy_key=["seq"])
    return j.select(F.col("left.seq").alias("left_seq"), F.col("right.seq").alias("right_seq"),
                    "uuid", F.col("left.ts").alias("ts"),
                    (F.col("left.value").cast("bigint") + F.col("right.value")).alias("value"))


CLICK_VIEW_COUNT_JOIN_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks WHERE uuid IS NOT NULL AND action IN ('click', 'view')),
p AS (SELECT *, (row_number() OVER (PARTITION BY uuid ORDER BY ts, seq) - 1) // 2 AS pane FROM t),
f AS (SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY uuid, pane) = 2)
SELECT l.seq AS left_seq, r.seq AS right_seq, l.uuid, l.ts, l.value::BIGINT + r.value AS value
FROM f l JOIN f r USING (uuid, pane)
WHERE l.action = 'click' AND r.action = 'view'
"""


def _join_input(spark: SparkSession, folder: str) -> DataFrame:
    return tag_sides(read_ticks(spark, folder, "left_ticks"),
                     read_ticks(spark, folder, "right_ticks"))


def join_ticks_on_value(both: DataFrame, time: str = "ts", order=JOIN_ORDER) -> DataFrame:
    """The count-window join of left and right ticks on ``value``, as job B emits it."""
    j = count_window_join(both, ["value"], time=time, order=order, carry=JOIN_CARRY,
                          copy_key=["side", "seq"])
    return j.select(F.col("left.seq").alias("left_seq"), F.col("right.seq").alias("right_seq"),
                    F.col("left.producer").alias("producer"), F.col("left.uuid").alias("uuid"),
                    F.col("left.ts").alias("ts"), F.col("left.action").alias("action"),
                    (F.col("left.value").cast("bigint") + F.col("right.value")).alias("value"))


def value_count_window_join(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Job B in batch: left and right ticks joined on value in panes of two rows, written
    as JSON lines and read back from the written files."""
    from eventflow.session import run_dir
    joined = join_ticks_on_value(_join_input(spark, folder))
    target = out_dir or run_dir(spark, "value_count_window_join")
    return write_json_lines(joined, target, read_back=True)


JOIN_PANES_CTE = """
b AS (
  SELECT DISTINCT *, 0 AS side FROM left_ticks
  UNION ALL SELECT DISTINCT *, 1 AS side FROM right_ticks),
p AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY ts, side, seq) - 1 AS rn FROM b),
q AS (SELECT *, rn // 2 AS pane, count(*) OVER (PARTITION BY value, rn // 2) AS n FROM p)
"""

VALUE_COUNT_WINDOW_JOIN_SQL = f"""
WITH {JOIN_PANES_CTE}
SELECT l.seq AS left_seq, r.seq AS right_seq, l.producer, l.uuid, l.ts, l.action,
       l.value::BIGINT + r.value AS value
FROM q l JOIN q r ON l.value = r.value AND l.pane = r.pane
WHERE l.side = 0 AND r.side = 1 AND l.n = 2
"""


def count_window_join_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Per join value: rows of each side, matched panes, rows lost in one-sided panes and
    the row left waiting forever."""
    acc = join_accounting(_join_input(spark, folder), ["value"], time="ts", order=JOIN_ORDER,
                          copy_key=["side", "seq"])
    return acc.select("value", "left_rows", "right_rows", "matched_panes", "lost_left",
                      "lost_right", "buffered")


COUNT_WINDOW_JOIN_LOSSES_SQL = f"""
WITH {JOIN_PANES_CTE},
k AS (SELECT value, pane, n, sum(side) AS rights FROM q GROUP BY ALL)
SELECT value,
       (SELECT count(*) FROM q WHERE q.value = v.value AND side = 0) AS left_rows,
       (SELECT count(*) FROM q WHERE q.value = v.value AND side = 1) AS right_rows,
       count(*) FILTER (WHERE n = 2 AND rights = 1) AS matched_panes,
       2 * count(*) FILTER (WHERE n = 2 AND rights = 0) AS lost_left,
       2 * count(*) FILTER (WHERE n = 2 AND rights = 2) AS lost_right,
       count(*) FILTER (WHERE n = 1) AS buffered
FROM k v GROUP BY value
"""
