"""De-duplication jobs over the tick table (batch).

Every job reads ``ticks`` with its fixed schema; replayed copies (rows equal in ``seq``)
count once. Ids are compared exactly, actions too (case, blanks and Unicode form matter).
Each job's reference SQL (for DuckDB over the same table) sits beside it and states the
result in plain window functions, as a check of the distributed plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.functions.ticks import fan_out
from eventflow.operators.dedup import (
    first_per_key, flag_fixed, flag_sliding, flag_spans, sliding_ttl_dedup,
)
from eventflow.sources.tables import TICK_COLUMNS, read_ticks

TTL_SECONDS = 60
EVENT_ORDER = ["ts", "seq"]
FANNED_ORDER = ["ts", "seq", "pos"]
COPY_KEY = ["seq"]


def sliding_ticks(ticks: DataFrame, keys=("uuid", "action"), ttl=TTL_SECONDS, flag="kept",
                  time="ts", order=EVENT_ORDER, max_rows=None) -> DataFrame:
    """Every distinct tick flagged by the sliding rule on ``keys``."""
    return flag_sliding(ticks, list(keys), time=time, order=list(order), ttl_seconds=ttl,
                        id_col="uuid", copy_key=COPY_KEY, flag=flag, max_rows=max_rows)


def shared_ticks(ticks: DataFrame, ttl=TTL_SECONDS, flag="kept", occurrence=None,
                 time="ts", order=EVENT_ORDER, max_rows=None) -> DataFrame:
    """Every distinct tick flagged by the shared-clock rule per uuid."""
    return flag_spans(ticks, id_col="uuid", action="action", time=time, order=list(order),
                      ttl_seconds=ttl, copy_key=COPY_KEY, occurrence=occurrence, flag=flag,
                      max_rows=max_rows)


def fixed_ticks(ticks: DataFrame, keys=("uuid", "action"), ttl=TTL_SECONDS, flag="kept",
                time="ts", order=EVENT_ORDER, max_rows=None) -> DataFrame:
    """Every distinct tick flagged by the fixed-wait rule on ``keys``."""
    return flag_fixed(ticks, list(keys), time=time, order=list(order), ttl_seconds=ttl,
                      id_col="uuid", copy_key=COPY_KEY, flag=flag, max_rows=max_rows)


def ticks_sliding_ttl_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose (uuid, action) was silent for 60 s before them; any sighting restarts
    the wait."""
    return sliding_ticks(read_ticks(spark, folder)).where("kept").select(*TICK_COLUMNS)


SLIDING_TTL_DEDUP_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks)
SELECT * FROM t
QUALIFY uuid IS NULL OR coalesce(
  ts >= lag(ts) OVER (PARTITION BY uuid, action ORDER BY ts, seq) + INTERVAL 60 SECOND, true)
"""


def id_sliding_ttl_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The sliding rule keyed by uuid alone: any action counts as a repeat."""
    return sliding_ticks(read_ticks(spark, folder), keys=("uuid",)).where("kept") \
        .select(*TICK_COLUMNS)


ID_SLIDING_TTL_DEDUP_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks)
SELECT * FROM t
QUALIFY uuid IS NULL OR coalesce(
  ts >= lag(ts) OVER (PARTITION BY uuid ORDER BY ts, seq) + INTERVAL 60 SECOND, true)
"""


def ticks_shared_ttl_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First tick of each action per uuid while the uuid stays active within 60 s."""
    return shared_ticks(read_ticks(spark, folder)).where("kept").select(*TICK_COLUMNS)


SHARED_SPANS_CTE = """
t AS (SELECT DISTINCT * FROM ticks),
g AS (
  SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY uuid ORDER BY ts, seq)
                           + INTERVAL 60 SECOND, true)::INT AS opens
  FROM t WHERE uuid IS NOT NULL),
s AS (
  SELECT *, sum(opens) OVER (PARTITION BY uuid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS span
  FROM g),
o AS (
  SELECT * EXCLUDE (opens, span),
         row_number() OVER (PARTITION BY uuid, span, action ORDER BY ts, seq) AS occurrence
  FROM s)
"""

SHARED_TTL_DEDUP_SQL = f"""
WITH {SHARED_SPANS_CTE}
SELECT * EXCLUDE (occurrence) FROM o WHERE occurrence = 1
UNION ALL SELECT * FROM t WHERE uuid IS NULL
"""


def ticks_occurrence_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrence number of each tick's action within its uuid's activity span."""
    return (shared_ticks(read_ticks(spark, folder), occurrence="occurrence")
            .select("seq", "uuid", "action", "ts", "occurrence"))


OCCURRENCE_COUNT_SQL = f"""
WITH {SHARED_SPANS_CTE}
SELECT seq, uuid, action, ts, occurrence FROM o
UNION ALL SELECT seq, uuid, action, ts, 1::BIGINT FROM t WHERE uuid IS NULL
"""


def ticks_fixed_ttl_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose (uuid, action) last *kept* tick is at least 60 s older."""
    return fixed_ticks(read_ticks(spark, folder)).where("kept").select(*TICK_COLUMNS)


def _fixed_chain_sql(keys: str) -> str:
    on = " AND ".join(f"t.{k} = k.{k}" for k in keys.split(", "))
    return f"""
t AS (SELECT DISTINCT * FROM ticks),
k AS (
  SELECT {keys}, min({{'ts': ts, 'seq': seq}}) AS m FROM t WHERE uuid IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT {', '.join('t.' + k for k in keys.split(', '))}, min({{'ts': t.ts, 'seq': t.seq}})
  FROM k JOIN t ON {on}
  WHERE t.ts >= k.m.ts + INTERVAL 60 SECOND GROUP BY ALL)
"""


FIXED_TTL_DEDUP_SQL = f"""
WITH RECURSIVE {_fixed_chain_sql('uuid, action')}
SELECT * FROM t WHERE seq IN (SELECT m.seq FROM k) OR uuid IS NULL
"""


def ticks_first_seen_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Every tick with ``is_first``: its uuid is new within a fixed 60 s memory."""
    return fixed_ticks(read_ticks(spark, folder), keys=("uuid",), flag="is_first") \
        .select(*TICK_COLUMNS, "is_first")


FIRST_SEEN_FLAG_SQL = f"""
WITH RECURSIVE {_fixed_chain_sql('uuid')}
SELECT *, (seq IN (SELECT m.seq FROM k) OR uuid IS NULL) AS is_first FROM t
"""


def first_sighting_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """The first tick ever of each (uuid, action), with no expiry."""
    return first_per_key(read_ticks(spark, folder), ["uuid", "action"], order=EVENT_ORDER,
                         id_col="uuid", copy_key=COPY_KEY).select(*TICK_COLUMNS)


FIRST_SIGHTING_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticks)
SELECT * FROM t
QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid, action ORDER BY ts, seq) = 1
"""


def click_impression_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fan each tick out to its own action and an impression, then drop repeats of a
    (uuid, action) seen within the last 60 seconds (sliding rule)."""
    fanned = fan_out(read_ticks(spark, folder).drop("producer", "ingested_at"))
    kept = flag_sliding(fanned, ["uuid", "action"], time="ts", order=FANNED_ORDER,
                        ttl_seconds=TTL_SECONDS, id_col="uuid", copy_key=["seq", "pos"],
                        flag="kept")
    return kept.where("kept").select("seq", "pos", "uuid", "value", "ts", "action")


FANNED_CTE = """
t AS (SELECT DISTINCT * FROM ticks),
f AS (
  SELECT seq, 0 AS pos, uuid, value, ts, action, ingested_at FROM t
  UNION ALL SELECT seq, 1 AS pos, uuid, value, ts, 'impression', ingested_at FROM t)
"""

CLICK_IMPRESSION_DEDUP_SQL = f"""
WITH {FANNED_CTE}
SELECT seq, pos, uuid, value, ts, action FROM f
QUALIFY uuid IS NULL OR coalesce(
  ts >= lag(ts) OVER (PARTITION BY uuid, action ORDER BY ts, seq, pos) + INTERVAL 60 SECOND, true)
"""


def uuid_keyed_action_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fan out, then keep the first row of each action while the uuid's shared 60 s clock
    runs."""
    fanned = fan_out(read_ticks(spark, folder).drop("producer", "ingested_at"))
    kept = flag_spans(fanned, id_col="uuid", action="action", time="ts", order=FANNED_ORDER,
                      ttl_seconds=TTL_SECONDS, copy_key=["seq", "pos"], flag="kept")
    return kept.where("kept").select("seq", "pos", "uuid", "value", "ts", "action")


UUID_KEYED_ACTION_DEDUP_SQL = f"""
WITH {FANNED_CTE},
g AS (
  SELECT *, coalesce(ts >= lag(ts) OVER (PARTITION BY uuid ORDER BY ts, seq, pos)
                           + INTERVAL 60 SECOND, true)::INT AS opens
  FROM f WHERE uuid IS NOT NULL),
s AS (
  SELECT *, sum(opens) OVER (PARTITION BY uuid ORDER BY ts, seq, pos ROWS UNBOUNDED PRECEDING)
         AS span FROM g)
SELECT seq, pos, uuid, value, ts, action FROM s
QUALIFY row_number() OVER (PARTITION BY uuid, span, action ORDER BY ts, seq, pos) = 1
UNION ALL SELECT seq, pos, uuid, value, ts, action FROM f WHERE uuid IS NULL
"""


def dedup_sliding_only(spark: SparkSession, folder: str, ttl: float) -> DataFrame:
    """Sliding de-duplication at any TTL (seconds), for callers choosing a time to live."""
    return sliding_ttl_dedup(read_ticks(spark, folder), ["uuid", "action"], time="ts",
                             order=EVENT_ORDER, ttl_seconds=ttl, id_col="uuid",
                             copy_key=COPY_KEY)
