"""Visits: activity spans of each visitor, the impression that led to each click, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.dedup import gap_at_least
from eventflow.operators.scan import scan, slice_keys
from eventflow.sources.tables import read_ticks

SPAN_SECONDS = 60
ORDER = ["ts", "seq"]


def visitor_activity_spans(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each span of a visitor's activity, ended by 60 seconds of silence.

    A tick without an id is a span of its own; replayed copies count once.
    """
    ticks = read_ticks(spark, folder).select("seq", "uuid", "ts", "action")
    keyed = slice_keys(ticks.where("uuid is not null"), ["uuid"], "ts")
    rows = scan(keyed, ["uuid"], ORDER, previous=["ts"], copy_name="copy", copy_key="seq").where("not copy")
    starts = gap_at_least(F.col("_prev")["ts"], F.col("ts"), SPAN_SECONDS, ticks.schema["ts"].dataType)
    spans = scan(rows.withColumn("start", F.when(starts, F.struct(*ORDER))).drop("_prev"), ["uuid"], ORDER,
                 running_max={"span": F.col("start")}).select("span", "seq", "uuid", "ts", "action")
    alone = ticks.where("uuid is null").dropDuplicates(["seq"]) \
        .select(F.struct(*ORDER).alias("span"), "seq", "uuid", "ts", "action")
    return spans.unionByName(alone).groupBy("uuid", "span").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_if(F.col("action") == "impression").alias("impressions"),
        F.count_distinct("action").alias("actions")) \
        .select(F.col("span.seq").alias("first_seq"), "uuid", F.col("span.ts").alias("start_ts"), "end_ts",
                "rows", "clicks", "impressions", "actions")


VISITOR_ACTIVITY_SPANS_SQL = """
WITH t AS (SELECT DISTINCT seq, uuid, ts, action FROM ticks),
s AS (SELECT *, uuid IS NULL OR coalesce(ts >= lag(ts) OVER w + INTERVAL 60 SECOND, true) AS start
      FROM t WINDOW w AS (PARTITION BY uuid ORDER BY ts, seq)),
n AS (SELECT *, sum(start::INT) OVER (PARTITION BY uuid ORDER BY ts, seq) AS span FROM s)
SELECT arg_min(seq, (ts, seq)) AS first_seq, uuid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS rows,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'impression') AS impressions, count(DISTINCT action) AS actions
FROM n GROUP BY uuid, span
"""


def click_last_impression(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with the latest impression its visitor saw before it, however long before."""
    ticks = read_ticks(spark, folder).select("seq", "uuid", "ts", "action") \
        .where(F.col("action").isin("click", "impression"))
    seen = F.when(F.col("action") == "impression", F.struct(*ORDER))
    rows = scan(slice_keys(ticks.where("uuid is not null"), ["uuid"], "ts"), ["uuid"], ORDER,
                running_max={"seen": seen}, copy_name="copy", copy_key="seq") \
        .where("action = 'click' and not copy").select("seq", "uuid", "ts", "seen")
    unknown = ticks.where("uuid is null and action = 'click'").dropDuplicates(["seq"]) \
        .select("seq", "uuid", "ts", F.lit(None).cast(rows.schema["seen"].dataType).alias("seen"))
    micros = lambda c: F.unix_micros(c.cast("timestamp"))
    return rows.unionByName(unknown).select(
        F.col("seq").alias("click_seq"), "uuid", F.col("ts").alias("click_ts"),
        F.col("seen.seq").alias("impression_seq"), F.col("seen.ts").alias("impression_ts"),
        ((micros(F.col("ts")) - micros(F.col("seen.ts"))) / 1e6).alias("delay_seconds"))


CLICK_LAST_IMPRESSION_SQL = """
WITH t AS (SELECT DISTINCT seq, uuid, ts, action FROM ticks WHERE action IN ('click', 'impression')),
i AS (SELECT *, max(CASE WHEN action = 'impression' AND uuid IS NOT NULL THEN {'ts': ts, 'seq': seq} END)
             OVER (PARTITION BY uuid ORDER BY ts, seq) AS seen FROM t)
SELECT seq AS click_seq, uuid, ts AS click_ts, seen.seq AS impression_seq, seen.ts AS impression_ts,
       (epoch_us(ts) - epoch_us(seen.ts)) / 1e6 AS delay_seconds
FROM i WHERE action = 'click'
"""


def visitor_retention_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """For the visitors first seen on a day, how many are active on that and each later day.

    A visitor's days are gathered before the shuffle, so a busy visitor costs no more than any other.
    """
    visitors = read_ticks(spark, folder).where("uuid is not null").groupBy("uuid") \
        .agg(F.collect_set(F.to_date("ts")).alias("days"))
    counts = visitors.select(F.array_min("days").alias("first_day"), F.explode("days").alias("active_day")) \
        .groupBy("first_day", "active_day").agg(F.count(F.lit(1)).alias("visitors"))
    # One row for each pair of days. All visitors of a first day are active on it.
    everyone = F.max("visitors").over(Window.partitionBy("first_day"))
    return counts.withColumn("share", F.col("visitors") / everyone)


VISITOR_RETENTION_BY_DAY_SQL = """
WITH a AS (SELECT DISTINCT uuid, CAST(ts AS DATE) AS active_day FROM ticks WHERE uuid IS NOT NULL),
f AS (SELECT *, min(active_day) OVER (PARTITION BY uuid) AS first_day FROM a),
n AS (SELECT first_day, count(DISTINCT uuid) AS everyone FROM f GROUP BY first_day)
SELECT first_day, active_day, count(*) AS visitors, count(*) / any_value(everyone) AS share
FROM f JOIN n USING (first_day) GROUP BY first_day, active_day
"""
