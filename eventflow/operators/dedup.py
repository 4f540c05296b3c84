"""Keyed de-duplication with expiring memory, in batch.

Three expiry rules decide whether a row repeats an earlier one of its key:

- sliding: a row passes if its key has been silent for a full TTL; every row, passed or
  not, restarts the wait, so a busy key stays suppressed.
- shared: an id's actions share one clock; within an activity span (split by a TTL of
  silence of the id, any action) the first row of each action passes.
- fixed: a row passes if the last *passed* row of its key is a TTL old; dropped rows do
  not extend the wait.

"Earlier" means earlier in ``order`` (for example ``(ts, seq)``); ``time`` is the clock the
TTL is measured on. Rows whose id is null are never duplicates: they always pass and skip
the keyed shuffle entirely. Replayed copies (rows equal in ``copy_key``) count once.

Each ``flag_*`` function returns every distinct row with a boolean column, so that the
same pass can feed both the de-duplicated output and drop reports.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.functions.time import as_micros
from eventflow.operators.busy_keys import ENTRY, SPAN, runs_of, slice_entries
from eventflow.operators.scan import HOT, SLICE, elapsed, scan, slice_keys
from eventflow.session import ship_package


def micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def split_missing_ids(df: DataFrame, id_col: str, copy_key: Sequence[str] | None):
    """Rows with an id, and the distinct rows without one (which pass every rule)."""
    missing = df.where(F.col(id_col).isNull())
    if copy_key:
        missing = missing.dropDuplicates(list(copy_key))
    return df.where(F.col(id_col).isNotNull()), missing


def _with_previous(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str],
                   copy_key: Sequence[str] | None, max_rows: int,
                   extra: Sequence[str] = (), rank_name: str | None = None,
                   has_next_name: str | None = None) -> DataFrame:
    """Distinct keyed rows with ``_prev`` (previous row's time and ``extra``) in the key."""
    if copy_key:
        df = df.withColumn("_copy_key", F.struct(*copy_key))
    sliced = slice_keys(df, keys, order[0], max_rows)
    out = scan(sliced, keys, order, previous=[time, *extra], rank_name=rank_name,
               copy_name="_copy" if copy_key else None,
               copy_key="_copy_key" if copy_key else None)
    if copy_key:
        out = out.where(~F.col("_copy")).drop("_copy", "_copy_key")
    if has_next_name:
        # After the copies are gone, so that a copy does not count as a later row.
        out = scan(out, keys, order, has_next_name=has_next_name)
    return out


def gap_at_least(prev_time: Column, time: Column, ttl_seconds: float | None,
                 dtype: T.DataType) -> Column:
    """True when there is no previous row, or it lies at least a TTL before ``time``."""
    if ttl_seconds is None:
        return prev_time.isNull()
    ttl = micros(ttl_seconds) if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) \
        else ttl_seconds
    return prev_time.isNull() | (elapsed(prev_time, time, dtype) >= F.lit(ttl))


def flag_sliding(df: DataFrame, keys: Sequence[str], *, time: str, order: Sequence[str],
                 ttl_seconds: float | None, id_col: str, copy_key: Sequence[str] | None = None,
                 flag: str = "kept", max_rows: int | None = None) -> DataFrame:
    """Every distinct row with ``flag``: true if the previous row of its key, kept or not,
    lies at least ``ttl_seconds`` earlier on ``time`` (or there is none)."""
    dtype = df.schema[time].dataType
    keyed, missing = split_missing_ids(df, id_col, copy_key)
    keyed = _with_previous(keyed, keys, time, order, copy_key, max_rows)
    keyed = (keyed.withColumn(flag, gap_at_least(F.col("_prev")[time], F.col(time),
                                                 ttl_seconds, dtype))
             .drop("_prev", SLICE, HOT))
    return keyed.unionByName(missing.withColumn(flag, F.lit(True)))


def flag_gaps(df: DataFrame, keys: Sequence[str], *, time: str, order: Sequence[str],
              id_col: str, copy_key: Sequence[str] | None = None,
              max_rows: int | None = None) -> DataFrame:
    """Distinct rows with a non-null id and ``gap_us``: microseconds since the previous row of
    the key (null for the key's first row)."""
    keyed = df.where(F.col(id_col).isNotNull())
    keyed = _with_previous(keyed, keys, time, order, copy_key, max_rows)
    dtype = df.schema[time].dataType
    return (keyed.withColumn("gap_us", elapsed(F.col("_prev")[time], F.col(time), dtype))
            .drop("_prev", SLICE, HOT))


def sliding_ttl_dedup(df: DataFrame, keys: Sequence[str], **kw) -> DataFrame:
    """Rows kept by the sliding rule, with the input's columns."""
    return flag_sliding(df, keys, flag="_kept", **kw).where("_kept").drop("_kept")


def first_per_key(df: DataFrame, keys: Sequence[str], *, order: Sequence[str],
                  id_col: str, copy_key: Sequence[str] | None = None) -> DataFrame:
    """The first row of every key, with no expiry; rows with a null id all pass.

    An aggregate rather than a window: partial aggregation keeps one candidate per key and
    task before the shuffle, so a hot key costs no more than any other.
    """
    keyed, missing = split_missing_ids(df, id_col, copy_key)
    cols = [c for c in df.columns]
    first = (keyed.groupBy(*keys)
             .agg(F.min_by(F.struct(*cols), F.struct(*order)).alias("_row"))
             .select("_row.*"))
    return first.unionByName(missing)


def flag_spans(df: DataFrame, *, id_col: str, action: str, time: str, order: Sequence[str],
               ttl_seconds: float, copy_key: Sequence[str] | None = None,
               occurrence: str | None = None, flag: str = "kept",
               max_rows: int | None = None) -> DataFrame:
    """The shared-clock rule. Every distinct row with ``flag`` (first row of its action in its
    id's activity span) and, if asked, ``occurrence`` (1-based number of the row among its
    span's rows with the same action).

    Spans of an id start at its first row and at every row whose previous row of the id,
    any action, lies at least a TTL earlier.
    """
    dtype = df.schema[time].dataType
    keyed, missing = split_missing_ids(df, id_col, copy_key)
    by_id = _with_previous(keyed, [id_col], time, order, copy_key, max_rows)
    starts = gap_at_least(F.col("_prev")[time], F.col(time), ttl_seconds, dtype)
    by_id = scan(by_id.withColumn("_start", starts), [id_col], order,
                 running_max={"_span": F.when(F.col("_start"), F.col(time))})
    by_id = by_id.drop("_prev", "_start", SLICE, HOT)

    # Previous row of the same action: if it lies before the span start, this row is the
    # span's first of its action. Rows of an earlier span are a full TTL before the start.
    by_key = slice_keys(by_id, [id_col, action], time, max_rows)
    by_key = scan(by_key, [id_col, action], order, previous=[time],
                  rank_name="_rank" if occurrence else None)
    prev_time = F.col("_prev")[time]
    first = prev_time.isNull() | (prev_time < F.col("_span"))
    by_key = by_key.withColumn(flag, first)
    if occurrence:
        by_key = scan(by_key, [id_col, action], order,
                      running_max={"_base": F.when(F.col(flag), F.col("_rank"))})
        by_key = by_key.withColumn(occurrence, (F.col("_rank") - F.col("_base") + 1)
                                   .cast("bigint")).drop("_rank", "_base")
    by_key = by_key.drop("_prev", "_span", SLICE, HOT)
    missing = missing.withColumn(flag, F.lit(True))
    if occurrence:
        missing = missing.withColumn(occurrence, F.lit(1).cast("bigint"))
    return by_key.unionByName(missing)


def _chain(time: str, group: Sequence[str], ttl: int):
    """Arrow batch function: the fixed-wait chain over rows sorted by (group, order).

    A row passes when it lies a TTL after the last passed row, which for the first row of a
    group is given by ``_entry``. Groups can continue into the next batch, so the chain's
    state is carried between batches.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None  # (group values, last passed time)
        for batch in batches:
            t = batch.column(time).cast(pa.int64()).to_numpy(zero_copy_only=False)
            kept = np.zeros(batch.num_rows, dtype=bool)
            for s, e, values in runs_of(batch, group):
                last = current[1] if current is not None and current[0] == values \
                    else batch.column(ENTRY)[s].as_py()
                seg = t[s:e]
                i = int(np.searchsorted(seg, last + ttl, side="left"))
                while i < len(seg):
                    kept[s + i] = True
                    last = int(seg[i])
                    i = int(np.searchsorted(seg, last + ttl, side="left"))
                current = (values, last)
            yield batch.append_column("_passed", pa.array(kept))

    return run


def chain_passed(rows: DataFrame, keys: Sequence[str], *, time: str, order: Sequence[str],
                 ttl_seconds: float, flag: str) -> DataFrame:
    """The rows with ``flag`` by the fixed-wait chain, which starts for each key and ``_span`` from
    a row passed at ``_span``. If the rows carry ``_slice`` and ``_hot``, the slices of a hot key are
    judged apart, each from the last row that passed before it."""
    ship_package(rows.sparkSession)
    ttl = micros(ttl_seconds)
    group = [*keys, SPAN]
    entry = as_micros(F.col(SPAN), rows.schema[SPAN].dataType)
    if SLICE in rows.columns:
        group.append(SLICE)
        known = slice_entries(rows.where(HOT), keys, time=time, ttl=ttl)
        rows = rows.join(known, group, "left").withColumn(ENTRY, F.coalesce(ENTRY, entry))
    else:
        rows = rows.withColumn(ENTRY, entry)
    schema = T.StructType(rows.schema.fields + [T.StructField("_passed", T.BooleanType())])
    return (rows.repartition(*group)
            .sortWithinPartitions(*group, *order)
            .mapInArrow(_chain(time, group, ttl), schema)
            .withColumnRenamed("_passed", flag).drop(ENTRY))


def flag_fixed(df: DataFrame, keys: Sequence[str], *, time: str, order: Sequence[str],
               ttl_seconds: float, id_col: str, copy_key: Sequence[str] | None = None,
               flag: str = "kept", sliding_flag: str | None = None,
               max_rows: int | None = None) -> DataFrame:
    """Every distinct row with ``flag``: true if the last *passed* row of its key lies at
    least a TTL earlier (or there is none). Dropped rows do not restart the wait. With
    ``sliding_flag``, the same pass also returns the sliding rule's flag, which is where
    the fixed rule's chains restart.

    The rule is a recurrence, so no window frame expresses it. It is cut where it can be:
    a row a full TTL after its key's previous row always passes and restarts the chain, so
    spans between such rows are independent; rows less than a TTL into their span are
    decided at once (only the span's first passes). Only the rest - rows of spans longer
    than a TTL - go through the chain, one span per group (one slice of it for a hot key),
    streamed in sorted order with constant memory.
    """
    dtype = df.schema[time].dataType
    ttl = micros(ttl_seconds)
    keyed, missing = split_missing_ids(df, id_col, copy_key)
    keyed = _with_previous(keyed, keys, time, order, copy_key, max_rows)
    keyed = keyed.withColumn("_start", gap_at_least(F.col("_prev")[time], F.col(time),
                                                    ttl_seconds, dtype))
    keyed = scan(keyed, keys, order, running_max={"_span": F.when(F.col("_start"), F.col(time))})
    keyed = keyed.drop("_prev")
    in_reach = elapsed(F.col("_span"), F.col(time), dtype) < F.lit(ttl)
    decided = keyed.where(in_reach).withColumn(flag, F.col("_start"))
    tail = keyed.where(~in_reach)
    chained = chain_passed(tail, keys, time=time, order=order, ttl_seconds=ttl_seconds, flag=flag)
    out = decided.unionByName(chained).drop("_span", SLICE, HOT)
    missing = missing.withColumn(flag, F.lit(True))
    if sliding_flag:
        out = out.withColumnRenamed("_start", sliding_flag)
        missing = missing.withColumn(sliding_flag, F.lit(True))
    else:
        out = out.drop("_start")
    return out.unionByName(missing)
