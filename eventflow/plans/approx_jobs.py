"""Approximate and sketch-based jobs over ticks: audience counts, hot keys, first
sightings with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import HOUR, floor_to
from eventflow.operators.sketches import bloom_first_sighting
from eventflow.plans.dedup_jobs import COPY_KEY, EVENT_ORDER
from eventflow.sources.tables import TICK_COLUMNS, read_ticks

DISTINCT_RSD = 0.01
TOP_HEAVY = 20


def approx_distinct_ids_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour: exact distinct rows and an HLL++ estimate of distinct uuids
    (relative standard deviation 1%, so nearly all hours fall within 3%).

    The two are counted apart: beside an exact distinct count, Spark would hold a sketch for every
    ``seq`` instead of one for every hour.
    """
    ticks = read_ticks(spark, folder).select(floor_to(F.col("ts"), HOUR).alias("hour"), "seq", "uuid")
    rows = ticks.groupBy("hour").agg(F.count_distinct("seq").alias("rows")).alias("r")
    ids = ticks.groupBy("hour").agg(F.approx_count_distinct("uuid", DISTINCT_RSD).alias("approx_ids")).alias("i")
    return rows.join(ids, F.col("r.hour").eqNullSafe(F.col("i.hour"))).select("r.hour", "rows", "approx_ids")


def approx_heavy_ids(spark: SparkSession, folder: str, top: int = TOP_HEAVY) -> DataFrame:
    """The ``top`` uuids by distinct rows (a top-k report).

    Counting is exact here: partial aggregation already keeps one counter per uuid and task
    before the shuffle, which costs less than a sketch and has no error; each task then
    keeps only its best ``top`` candidates for the final ordering.
    """
    ticks = read_ticks(spark, folder).where(F.col("uuid").isNotNull()).select("uuid", "seq")
    counts = ticks.distinct().groupBy("uuid").agg(F.count(F.lit(1)).alias("est_rows"))
    best = counts.orderBy(F.col("est_rows").desc(), F.col("uuid").asc()).limit(top)
    w = Window.orderBy(F.col("est_rows").desc(), F.col("uuid").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "uuid", "est_rows")


def approx_first_sighting(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting of each (uuid, action) with a Bloom filter per task."""
    return bloom_first_sighting(read_ticks(spark, folder), ["uuid", "action"],
                                order=EVENT_ORDER, id_col="uuid",
                                copy_key=COPY_KEY).select(*TICK_COLUMNS)


APPROX_HEAVY_IDS_SQL = """
SELECT (row_number() OVER (ORDER BY count(DISTINCT seq) DESC, uuid))::INT AS rank, uuid,
       count(DISTINCT seq) AS est_rows
FROM ticks WHERE uuid IS NOT NULL GROUP BY uuid ORDER BY est_rows DESC, uuid LIMIT 20
"""
