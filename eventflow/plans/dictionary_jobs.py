"""Ticks stored with coded actions, under a dictionary in which an action keeps its code for good."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.ticks import KNOWN_ACTIONS, is_known, tagged_code
from eventflow.plans.archive_jobs import add_missing, arrivals_by_day
from eventflow.session import run_dir
from eventflow.sources.tables import read_ticks
from eventflow.streaming import commits

DICTIONARY = "action string, code int"
CODED = ("seq bigint, producer int, uuid string, value int, ts timestamp_ntz, code int, ingested_at timestamp_ntz, "
         "arrival_day date")
# New actions are numbered in this many parts. Codes are 32-bit, so no part gets over 2.1 million of them.
PARTS = 1024


def read_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Every action met so far with its code."""
    found = commits.all_attempts(spark, folder)
    return spark.read.schema(DICTIONARY).parquet(*found) if found else spark.createDataFrame([], DICTIONARY)


def number_actions(actions: DataFrame, start: int) -> DataFrame:
    """Distinct actions with codes: 0 and 1 for the two known ones, from ``start`` up for the others."""
    others = actions.where(~is_known(F.col("action"))).withColumn("part", F.pmod(F.xxhash64("action"), F.lit(PARTS)))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = others.groupBy("part").count() \
        .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("action"))
    numbered = others.withColumn("place", place).join(F.broadcast(starts), "part") \
        .select("action", (F.col("before") + F.col("place") - 1 + start).cast("int").alias("code"))
    return actions.where(is_known(F.col("action"))).select("action", tagged_code(F.col("action")).alias("code")) \
        .unionByName(numbered)


def extend_dictionary(actions: DataFrame, folder: str) -> DataFrame:
    """Give a code to every action that has none yet, and return the dictionary."""
    spark = actions.sparkSession
    held = read_dictionary(spark, folder)
    new = actions.where("action is not null").select("action").distinct().join(held, "action", "left_anti")
    if not new.isEmpty():
        highest = held.agg(F.max("code")).first()[0]
        start = max(len(KNOWN_ACTIONS), 0 if highest is None else highest + 1)
        load = len(commits.all_attempts(spark, folder))
        attempt = commits.new_attempt(folder, load)
        number_actions(new, start).write.parquet(attempt)
        commits.commit(spark, folder, load, attempt)
    return read_dictionary(spark, folder)


def load_coded_ticks(ticks: DataFrame, base: str) -> None:
    """Add ticks to ``base``/ticks with the code of their action, after adding new actions to
    ``base``/dictionary. Ticks and actions that the tables hold are left as they are."""
    dictionary = extend_dictionary(ticks, f"{base}/dictionary")
    coded = ticks.join(dictionary, "action", "left").withColumn("arrival_day", F.to_date("ingested_at"))
    add_missing(coded.select("seq", "producer", "uuid", "value", "ts", "code", "ingested_at", "arrival_day"),
                f"{base}/ticks", "arrival_day")


def read_coded_ticks(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(CODED).parquet(f"{base}/ticks")


def action_dictionary_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every action with its code, the first day on which it arrived and its number of ticks, after one
    load for each day of arrival."""
    base = out_dir or run_dir(spark, "action_dictionary_load")
    for ticks in arrivals_by_day(read_ticks(spark, folder)):
        load_coded_ticks(ticks, base)
    counts = read_coded_ticks(spark, base).groupBy("code").agg(
        F.min("arrival_day").alias("first_day"), F.count(F.lit(1)).alias("rows"))
    return counts.join(read_dictionary(spark, f"{base}/dictionary"), "code", "left") \
        .select("action", "code", "first_day", "rows")


# Which codes the other actions get is left open, so this states all columns but ``code``.
ACTIONS_BY_FIRST_DAY_SQL = """
SELECT action, min(CAST(ingested_at AS DATE)) AS first_day, count(DISTINCT seq) AS rows FROM ticks GROUP BY action
"""
