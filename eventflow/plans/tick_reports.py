"""Reports over the de-duplication of ticks: what each rule drops, when and for whom.

They all reuse one keyed pass of the rule they report on, then aggregate with map-side
combine, so a report costs little more than the de-duplication itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import HOUR, MINUTE, floor_to
from eventflow.operators.dedup import flag_fixed, flag_gaps, split_missing_ids
from eventflow.plans.dedup_jobs import (
    CLICK_IMPRESSION_DEDUP_SQL, EVENT_ORDER, FIXED_TTL_DEDUP_SQL, SHARED_TTL_DEDUP_SQL,
    SLIDING_TTL_DEDUP_SQL, TTL_SECONDS, click_impression_dedup, shared_ticks, sliding_ticks,
)
from eventflow.sources.tables import read_ticks

RULES = ("sliding", "shared", "fixed")
SWEEP_TTLS = (1, 10, 30, 59, 60, 61, 300, 3600, 86400)
TOP_IDS = 100


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den)


def dedup_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, kept and dropped per action under each expiry rule."""
    ticks = read_ticks(spark, folder).select("seq", "uuid", "action", "ts")
    # One keyed pass gives both the fixed and the sliding flags (the sliding rule's kept
    # rows are where the fixed rule's chains restart); the shared rule keys by uuid.
    both = flag_fixed(ticks, ["uuid", "action"], time="ts", order=EVENT_ORDER,
                      ttl_seconds=TTL_SECONDS, id_col="uuid", copy_key=["seq"], flag="fixed",
                      sliding_flag="sliding")
    per_action = both.groupBy("action").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if("sliding").cast("bigint").alias("sliding"),
        F.count_if("fixed").cast("bigint").alias("fixed"))
    by_rule = per_action.selectExpr(
        "action", "rows_in", "stack(2, 'sliding', sliding, 'fixed', fixed) AS (rule, rows_kept)")
    shared = (shared_ticks(ticks).groupBy("action").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if("kept").cast("bigint").alias("rows_kept"))
        .withColumn("rule", F.lit("shared")))
    agg = by_rule.unionByName(shared)
    return agg.select("rule", "action", "rows_in", "rows_kept",
                      (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"))


def ttl_sweep_kept_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks kept by the sliding rule at several TTLs, from one pass of gaps."""
    ticks = read_ticks(spark, folder).select("seq", "uuid", "action", "ts")
    keyed = flag_gaps(ticks, ["uuid", "action"], time="ts", order=EVENT_ORDER, id_col="uuid",
                      copy_key=["seq"]).select("gap_us")
    _, missing = split_missing_ids(ticks, "uuid", ["seq"])
    gaps = keyed.unionByName(missing.select(F.lit(None).cast("bigint").alias("gap_us")))
    kept = [F.count_if(F.col("gap_us").isNull() | (F.col("gap_us") >= ttl * 1_000_000))
            .cast("bigint").alias(f"k{ttl}") for ttl in SWEEP_TTLS]
    wide = gaps.agg(F.count(F.lit(1)).alias("rows_in"), *kept)
    pairs = ", ".join(f"{ttl}, k{ttl}" for ttl in SWEEP_TTLS)
    long = wide.selectExpr("rows_in", f"stack({len(SWEEP_TTLS)}, {pairs}) AS (ttl_seconds, rows_kept)")
    return long.select(F.col("ttl_seconds").cast("int"), "rows_in", "rows_kept",
                       _ratio(F.col("rows_kept"), F.col("rows_in")).alias("keep_ratio"))


def top_ids_by_dropped_rows(spark: SparkSession, folder: str, top: int = TOP_IDS) -> DataFrame:
    """The uuids losing most rows to the 60 s sliding rule (a top-k report)."""
    flagged = sliding_ticks(read_ticks(spark, folder)).where(F.col("uuid").isNotNull())
    per_id = flagged.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("kept")).cast("bigint").alias("rows_dropped"))
    ranked = (per_id.where(F.col("rows_dropped") > 0)
              .orderBy(F.col("rows_dropped").desc(), F.col("uuid").asc()).limit(top))
    # At most ``top`` rows remain, so one ordered window over them is cheap.
    w = Window.orderBy(F.col("rows_dropped").desc(), F.col("uuid").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "uuid",
                         "rows_in", "rows_dropped")


def duplicate_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of ts: rows in, rows dropped by the 60 s sliding rule and their share."""
    flagged = sliding_ticks(read_ticks(spark, folder).select("seq", "uuid", "action", "ts"))
    agg = flagged.groupBy(floor_to(F.col("ts"), HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.col("kept")).cast("bigint").alias("rows_dropped"))
    return agg.withColumn("drop_rate", _ratio(F.col("rows_dropped"), F.col("rows_in")))


def deduped_action_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Rows job A keeps, per minute of ts and action."""
    kept = click_impression_dedup(spark, folder)
    return (kept.groupBy(floor_to(F.col("ts"), MINUTE).alias("minute"), "action")
            .agg(F.count(F.lit(1)).alias("rows")))


def deduped_click_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly clicks per impression after the shared-clock de-duplication."""
    kept = shared_ticks(read_ticks(spark, folder).select("seq", "uuid", "action", "ts")) \
        .where("kept")
    agg = kept.groupBy(floor_to(F.col("ts"), HOUR).alias("hour")).agg(
        F.count_if(F.col("action") == "click").cast("bigint").alias("clicks"),
        F.count_if(F.col("action") == "impression").cast("bigint").alias("impressions"))
    return agg.withColumn("click_rate", _ratio(F.col("clicks"), F.col("impressions")))


# Gap buckets: (label, upper bound in microseconds, bound included).
GAP_BUCKETS = [
    ("0s", 0, True),
    ("<1s", 1_000_000, False),
    ("<59s", 59_000_000, False),
    ("59-61s", 61_000_000, True),
    ("<10min", 600_000_000, False),
    ("<1h", 3_600_000_000, False),
]
LAST_BUCKET = ">=1h"


def _gaps(spark: SparkSession, folder: str) -> DataFrame:
    ticks = read_ticks(spark, folder).select("seq", "uuid", "action", "ts")
    return flag_gaps(ticks, ["uuid", "action"], time="ts", order=EVENT_ORDER, id_col="uuid",
                     copy_key=["seq"]).where(F.col("gap_us").isNotNull())


def gap_distribution_by_action(spark: SparkSession, folder: str) -> DataFrame:
    """Time between repeats of a (uuid, action), bucketed, per action."""
    gap = F.col("gap_us")
    bucket = F.lit(LAST_BUCKET)
    for label, bound, inclusive in reversed(GAP_BUCKETS):
        bucket = F.when(gap <= bound if inclusive else gap < bound, F.lit(label)).otherwise(bucket)
    return (_gaps(spark, folder).groupBy("action", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("gaps")))


QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the gaps per action.

    ``percentile_approx`` keeps a mergeable summary per task, so the cost does not depend on
    how many gaps one action has; its rank error is at most gaps / accuracy.
    """
    gaps = _gaps(spark, folder).withColumn("gap_s", F.col("gap_us") / F.lit(1_000_000.0))
    q = F.percentile_approx("gap_s", list(QUANTILES), QUANTILE_ACCURACY)
    agg = gaps.groupBy("action").agg(F.count(F.lit(1)).alias("gaps"), q.alias("_q"))
    return agg.select("action", "gaps", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}")
                                          for i, p in enumerate(QUANTILES)])



GAPS_CTE = """
t AS (SELECT DISTINCT * FROM ticks WHERE uuid IS NOT NULL),
g AS (SELECT action, date_diff('microsecond', lag(ts) OVER (PARTITION BY uuid, action ORDER BY ts, seq), ts) AS gap_us FROM t)
"""

GAP_DISTRIBUTION_SQL = f"""
WITH {GAPS_CTE}
SELECT action, CASE WHEN gap_us = 0 THEN '0s' WHEN gap_us < 1000000 THEN '<1s'
  WHEN gap_us < 59000000 THEN '<59s' WHEN gap_us <= 61000000 THEN '59-61s'
  WHEN gap_us < 600000000 THEN '<10min' WHEN gap_us < 3600000000 THEN '<1h' ELSE '>=1h' END AS bucket,
  count(*) AS gaps
FROM g WHERE gap_us IS NOT NULL GROUP BY ALL
"""

SLIDING_FLAGS_CTE = """
t AS (SELECT DISTINCT * FROM ticks),
f AS (SELECT *, uuid IS NULL OR coalesce(ts >= lag(ts) OVER (PARTITION BY uuid, action ORDER BY ts, seq)
        + INTERVAL 60 SECOND, true) AS kept FROM t)
"""

DUPLICATE_RATE_HOURLY_SQL = f"""
WITH {SLIDING_FLAGS_CTE}
SELECT date_trunc('hour', ts) AS hour, count(*) AS rows_in, count(*) FILTER (WHERE NOT kept) AS rows_dropped,
       (count(*) FILTER (WHERE NOT kept))::DOUBLE / count(*) AS drop_rate
FROM f GROUP BY 1
"""

TOP_IDS_BY_DROPPED_ROWS_SQL = f"""
WITH {SLIDING_FLAGS_CTE},
p AS (SELECT uuid, count(*) AS rows_in, count(*) FILTER (WHERE NOT kept) AS rows_dropped
      FROM f WHERE uuid IS NOT NULL GROUP BY uuid HAVING rows_dropped > 0)
SELECT (row_number() OVER (ORDER BY rows_dropped DESC, uuid))::INT AS rank, uuid, rows_in, rows_dropped
FROM p ORDER BY rows_dropped DESC, uuid LIMIT 100
"""

TTL_SWEEP_KEPT_ROWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks),
g AS (SELECT uuid, date_diff('microsecond', lag(ts) OVER (PARTITION BY uuid, action ORDER BY ts, seq), ts) AS gap_us FROM t),
s AS (SELECT unnest([1, 10, 30, 59, 60, 61, 300, 3600, 86400]) AS ttl_seconds)
SELECT ttl_seconds::INT AS ttl_seconds, count(*) AS rows_in,
       count(*) FILTER (WHERE uuid IS NULL OR gap_us IS NULL OR gap_us >= ttl_seconds::BIGINT * 1000000) AS rows_kept,
       rows_kept::DOUBLE / rows_in AS keep_ratio
FROM s, g GROUP BY ttl_seconds
"""

DEDUPED_ACTION_COUNTS_PER_MINUTE_SQL = f"""
WITH k AS ({CLICK_IMPRESSION_DEDUP_SQL})
SELECT date_trunc('minute', ts) AS minute, action, count(*) AS rows FROM k GROUP BY ALL
"""

DEDUPED_CLICK_RATE_HOURLY_SQL = f"""
WITH k AS ({SHARED_TTL_DEDUP_SQL})
SELECT date_trunc('hour', ts) AS hour,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(*) FILTER (WHERE action = 'impression') AS impressions,
       CASE WHEN impressions > 0 THEN clicks::DOUBLE / impressions END AS click_rate
FROM k GROUP BY 1
"""


def _rule_counts(rule: str, kept_sql: str) -> str:
    return f"""
  SELECT '{rule}' AS rule, t.action, count(*) AS rows_in, count(k.seq) AS rows_kept
  FROM (SELECT DISTINCT * FROM ticks) t LEFT JOIN ({kept_sql}) k USING (seq) GROUP BY ALL"""


DEDUP_DROP_REPORT_SQL = f"""
SELECT rule, action, rows_in, rows_kept, rows_in - rows_kept AS rows_dropped FROM (
{_rule_counts('sliding', SLIDING_TTL_DEDUP_SQL)}
  UNION ALL
{_rule_counts('shared', SHARED_TTL_DEDUP_SQL)}
  UNION ALL
{_rule_counts('fixed', FIXED_TTL_DEDUP_SQL)})
"""
