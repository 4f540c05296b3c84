"""Ordered scans within keys that stay parallel when one key holds much of the data.

Every keyed rule of the library (expiry, spans, count windows, gaps) needs, for each row,
something about the rows before it in its key: the previous row, how many rows came
before, or a running maximum. A plain ``Window.partitionBy(key)`` computes that in one task
per key, so a key holding a third of a 100 TB table would be one task.

``slice_keys`` finds the keys with more than ``max_rows`` rows (an aggregate with map-side
combine; at most ``rows / max_rows`` keys can qualify, so that list is broadcast) and cuts
each of them into time slices of about ``max_rows`` rows. ``scan`` then runs the window
per ``(key, slice)`` and repairs the first rows of each slice from a per-slice summary of
the earlier slices of the same key. The repair join is on the window's own partitioning
columns, so the big side is not shuffled a second time.

Both small tables are bounded by construction: the hot-key list has at most
``rows / max_rows`` entries, and the slice summary has one row per slice of a hot key, at
most ``2 * rows / max_rows`` in all (ordinary keys contribute nothing to it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows per (key, slice) window partition above which a key is cut into time slices; the
# session setting below overrides it, and a ``max_rows`` argument overrides both.
HOT_KEY_ROWS = 1_000_000
HOT_KEY_ROWS_CONF = "eventflow.hotKeyRows"

#: Rows that ``deal`` gives to a task.
TASK_ROWS = 200_000

SLICE = "_slice"
HOT = "_hot"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed(start: Column, end: Column, dtype: T.DataType) -> Column:
    """``end - start`` in microseconds for timestamps, or plainly for numbers."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_diff("MICROSECOND", start, end)
    return end - start


def hot_key_rows(spark: SparkSession) -> int:
    """Rows above which a key is cut into time slices."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(HOT_KEY_ROWS)))


def deal(df: DataFrame, total: int, *columns: str) -> DataFrame:
    """Rows equal in ``columns`` together, in as many tasks as about ``total`` rows need.

    The number of shuffle partitions of a session is the same for any input, so its tasks grow with the input.
    """
    return df.repartition(total // TASK_ROWS + 1, *columns)


def hot_keys(df: DataFrame, keys: Sequence[str], time: str, max_rows: int | None = None) -> DataFrame:
    """The keys with more than ``max_rows`` rows, with the start and the width of their slices."""
    if max_rows is None:
        max_rows = hot_key_rows(df.sparkSession)
    dtype = df.schema[time].dataType
    stats = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(time).alias("_t0"),
                  F.max(time).alias("_t1"))
             .where(F.col("_n") > max_rows))
    span = elapsed(F.col("_t0"), F.col("_t1"), dtype) + 1
    width = F.ceil(span / F.ceil(F.col("_n") / F.lit(max_rows)))
    return stats.select(*keys, "_t0", width.alias("_w"))


def slice_keys(df: DataFrame, keys: Sequence[str], time: str, max_rows: int | None = None,
               hot: DataFrame | None = None) -> DataFrame:
    """Add ``_slice`` (0 for ordinary keys) and ``_hot`` (key was cut into slices).

    A hot key's time range is cut into ``ceil(rows / max_rows)`` equal slices. Rows with
    equal ``time`` always share a slice, so replayed copies stay next to each other. ``hot`` can
    give the ``hot_keys`` of some of the rows; earlier rows then lie in slices below 0.
    """
    dtype = df.schema[time].dataType
    stats = hot_keys(df, keys, time, max_rows) if hot is None else hot
    # Only keys above max_rows rows pass, so this table has at most rows / max_rows entries.
    joined = df.join(F.broadcast(stats), on=list(keys), how="left")
    slice_no = F.floor(elapsed(F.col("_t0"), F.col(time), dtype) / F.col("_w"))
    return (joined
            .withColumn(SLICE, F.coalesce(slice_no, F.lit(0)).cast("bigint"))
            .withColumn(HOT, F.col("_w").isNotNull())
            .drop("_t0", "_w"))


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
         previous: Sequence[str] = (), prev_name: str = "_prev",
         rank_name: str | None = None,
         running_max: dict[str, Column] | None = None,
         running_last: dict[str, Column] | None = None,
         running_sum: dict[str, Column] | None = None,
         has_next_name: str | None = None,
         copy_name: str | None = None, copy_key: str | None = None) -> DataFrame:
    """Per row, facts about the rows before it in its key, in ``order``.

    ``df`` carries ``_slice`` and ``_hot`` from ``slice_keys`` on the same keys, or on some of them.
    Without these columns each key is scanned whole.

    - ``previous``: struct ``prev_name`` of these columns from the previous row (null first).
    - ``rank_name``: number of distinct rows before this one (0 for the first row).
      Rows equal in every ``order`` column count once.
    - ``running_max``: for each name, the maximum of the expression over the rows up to
      and including this one.
    - ``running_last``, ``running_sum``: the same for the last value that is not null, and for the sum.
    - ``has_next_name``: whether a later row exists in the key.
    - ``copy_name``: true on the second and later of adjacent rows with equal ``copy_key``
      (replayed copies, which repeat every column and so sort next to their original).
    """
    running_max, running_last, running_sum = running_max or {}, running_last or {}, running_sum or {}
    sliced = SLICE in df.columns
    # Hot or not is a fact of the key. As a partitioning column it lets the filter on hot keys below
    # pass under the windows, so the summaries read no rows of other keys.
    part = [*keys, SLICE, HOT] if sliced else [*keys]
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = F.struct(*[_col(c) for c in order])

    within = []
    if previous:
        within.append(F.lag(F.struct(*previous)).over(w).alias("_prev_in"))
    if rank_name:
        within.append((F.dense_rank().over(w) - 1).alias("_rank_in"))
    for name, expr in running_max.items():
        within.append(F.max(expr).over(upto).alias(f"_max_in_{name}"))
    for name, expr in running_last.items():
        within.append(F.last(expr, ignorenulls=True).over(upto).alias(f"_last_in_{name}"))
    for name, expr in running_sum.items():
        within.append(F.sum(expr).over(upto).alias(f"_sum_in_{name}"))
    if has_next_name:
        within.append(F.lead(F.lit(1)).over(w).isNotNull().alias("_next_in"))
    if copy_name:
        within.append(F.coalesce(F.lag(copy_key).over(w) == F.col(copy_key), F.lit(False))
                      .alias(copy_name))
    out = df.select("*", *within)
    if not sliced:
        names = {"_prev_in": prev_name, "_rank_in": rank_name, "_next_in": has_next_name}
        names |= {f"_{kind}_in_{name}": name for kind, group in (
            ("max", running_max), ("last", running_last), ("sum", running_sum)) for name in group}
        names = {inner: name for inner, name in names.items() if inner in out.columns}
        return out.withColumns({name: F.col(inner) for inner, name in names.items()}).drop(*names)

    # Summary of every slice of the hot keys, then what each slice inherits from the
    # slices before it (or learns from the slices after it).
    aggs = []
    if previous:
        aggs.append(F.max_by(F.struct(*previous), ordered).alias("_last"))
    if rank_name:
        aggs.append(F.count_distinct(*[_col(c) for c in order]).alias("_cnt"))
    for name, expr in running_max.items():
        aggs.append(F.max(expr).alias(f"_mx_{name}"))
    for name, expr in running_last.items():
        aggs.append(F.max_by(expr, F.when(expr.isNotNull(), ordered)).alias(f"_ls_{name}"))
    for name, expr in running_sum.items():
        aggs.append(F.sum(expr).alias(f"_sm_{name}"))
    if not aggs:
        aggs.append(F.count(F.lit(1)).alias("_cnt_any"))
    # From the windowed rows, so the summary reads the window's shuffle output instead of
    # planning the input a second time.
    summary = out.where(F.col(HOT)).groupBy(*part).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(SLICE)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry = []
    if previous:
        carry.append(F.lag("_last").over(ws).alias("_c_prev"))
    if rank_name:
        carry.append(F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_c_rank"))
    for name in running_max:
        carry.append(F.max(f"_mx_{name}").over(before).alias(f"_c_max_{name}"))
    for name in running_last:
        carry.append(F.last(f"_ls_{name}", ignorenulls=True).over(before).alias(f"_c_last_{name}"))
    for name in running_sum:
        carry.append(F.sum(f"_sm_{name}").over(before).alias(f"_c_sum_{name}"))
    if has_next_name:
        carry.append(F.lead(SLICE).over(ws).isNotNull().alias("_c_next"))
    carry_df = summary.select(*part, *carry)
    out = out.join(carry_df, on=part, how="left")

    final = {}
    if previous:
        final[prev_name] = F.coalesce(F.col("_prev_in"), F.col("_c_prev"))
    if rank_name:
        final[rank_name] = F.col("_rank_in") + F.coalesce(F.col("_c_rank"), F.lit(0))
    for name in running_max:
        final[name] = F.greatest(F.col(f"_max_in_{name}"), F.col(f"_c_max_{name}"))
    for name in running_last:
        final[name] = F.coalesce(F.col(f"_last_in_{name}"), F.col(f"_c_last_{name}"))
    for name in running_sum:
        final[name] = F.col(f"_sum_in_{name}") + F.coalesce(F.col(f"_c_sum_{name}"), F.lit(0))
    if has_next_name:
        final[has_next_name] = F.col("_next_in") | F.coalesce(F.col("_c_next"), F.lit(False))
    out = out.withColumns(final)
    helpers = [c for c in out.columns
               if c.startswith(("_prev_in", "_rank_in", "_max_in_", "_last_in_", "_sum_in_", "_next_in", "_c_"))]
    return out.drop(*helpers)
