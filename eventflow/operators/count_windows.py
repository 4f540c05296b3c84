"""Count windows: consecutive, non-overlapping panes of ``n`` rows per key.

A key's rows, in order, form pane 0 (rows 1..n), pane 1 (rows n+1..2n) and so on; a pane
fires once it holds ``n`` rows and an incomplete last pane never fires. The count-window
join runs the same panes over the rows of two inputs together: a full pane emits every
(left, right) pair in it, so with ``n = 2`` a pane L,R or R,L gives one row and L,L or R,R
gives none (and its rows are gone).

Row numbers come from the keyed scan (hot keys are cut into time slices). For ``n = 2`` a
pane is a row and the row before it, so a pane is emitted by its second row from the
scan's previous-row struct, with no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.scan import HOT, SLICE, scan, slice_keys

LEFT, RIGHT = 0, 1


def numbered(df: DataFrame, keys: Sequence[str], *, time: str, order: Sequence[str],
             copy_key: Sequence[str] | None = None, previous: Sequence[str] = (),
             with_next: bool = False, max_rows: int | None = None) -> DataFrame:
    """Distinct rows with ``_rank`` (0-based row number in the key), ``_prev`` (struct of
    ``previous`` from the row before), and if asked ``_has_next``."""
    if copy_key:
        df = df.withColumn("_copy_key", F.struct(*copy_key))
    out = scan(slice_keys(df, keys, order[0], max_rows), keys, order,
               previous=previous, rank_name="_rank",
               copy_name="_copy" if copy_key else None,
               copy_key="_copy_key" if copy_key else None)
    if copy_key:
        out = out.where(~F.col("_copy")).drop("_copy", "_copy_key")
    if with_next:
        out = scan(out, keys, order, has_next_name="_has_next")
    return out.drop(SLICE, HOT)


def panes(df: DataFrame, keys: Sequence[str], *, time: str, order: Sequence[str], n: int = 2,
          copy_key: Sequence[str] | None = None, max_rows: int | None = None) -> DataFrame:
    """Distinct rows with ``pane`` (0-based) and ``full`` (the pane holds ``n`` rows)."""
    if n < 1:
        raise ValueError("n must be positive")
    out = numbered(df, keys, time=time, order=order, copy_key=copy_key, with_next=True,
                   max_rows=max_rows)
    pane = F.floor(F.col("_rank") / n).cast("bigint")
    # A pane is full when its last position is filled: that row exists if this row is at
    # position n-1, or if enough rows follow. Later rows are counted through the largest
    # rank of the key.
    last_pos = F.col("_rank") % n == n - 1
    out = out.withColumn("pane", pane)
    if n == 2:
        full = last_pos | F.col("_has_next")
    else:
        # A pane holds at most n rows, so this window is small even for a hot key.
        top = F.max("_rank").over(Window.partitionBy(*keys, "pane"))
        full = top % n == n - 1
    return out.withColumn("full", full).drop("_rank", "_has_next")


def pairs(df: DataFrame, keys: Sequence[str], *, time: str, order: Sequence[str],
          carry: Sequence[str], copy_key: Sequence[str] | None = None,
          max_rows: int | None = None) -> DataFrame:
    """Full panes of two rows, one row per pane: ``first`` (struct of ``carry`` from the
    pane's first row), ``second`` (the same from its second row) and ``pane``."""
    out = numbered(df, keys, time=time, order=order, copy_key=copy_key, previous=carry,
                   max_rows=max_rows)
    return (out.where(F.col("_rank") % 2 == 1)
            .select(*keys, (F.floor(F.col("_rank") / 2)).cast("bigint").alias("pane"),
                    F.col("_prev").alias("first"),
                    F.struct(*carry).alias("second")))


def tag_sides(left: DataFrame, right: DataFrame, side: str = "side") -> DataFrame:
    """One input of both sides, ``side`` = 0 for left rows and 1 for right rows."""
    return (left.withColumn(side, F.lit(LEFT))
            .unionByName(right.withColumn(side, F.lit(RIGHT))))


def count_window_join(both: DataFrame, keys: Sequence[str], *, time: str,
                      order: Sequence[str], carry: Sequence[str], side: str = "side",
                      copy_key: Sequence[str] | None = None,
                      max_rows: int | None = None) -> DataFrame:
    """Count-window join with panes of two: one row per full pane holding one row of each
    side, with structs ``left`` and ``right`` of ``carry`` (which should include ``side``)."""
    carry = list(dict.fromkeys([side, *carry]))
    p = pairs(both, keys, time=time, order=order, carry=carry, copy_key=copy_key,
              max_rows=max_rows)
    mixed = p.where(F.col("first")[side] != F.col("second")[side])
    first_is_left = F.col("first")[side] == LEFT
    return mixed.select(
        *keys, "pane",
        F.when(first_is_left, F.col("first")).otherwise(F.col("second")).alias("left"),
        F.when(first_is_left, F.col("second")).otherwise(F.col("first")).alias("right"))


def join_accounting(both: DataFrame, keys: Sequence[str], *, time: str,
                    order: Sequence[str], side: str = "side",
                    copy_key: Sequence[str] | None = None,
                    max_rows: int | None = None) -> DataFrame:
    """Per key of the count-window join: rows per side, matched panes, rows lost in
    one-sided panes and the row left waiting (panes of two)."""
    out = numbered(both, keys, time=time, order=order, copy_key=copy_key, previous=[side],
                   with_next=True, max_rows=max_rows)
    second = F.col("_rank") % 2 == 1
    prev_side = F.col("_prev")[side]
    is_left, is_right = F.col(side) == LEFT, F.col(side) == RIGHT

    def count_if(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    return out.groupBy(*keys).agg(
        count_if(is_left).alias("left_rows"),
        count_if(is_right).alias("right_rows"),
        count_if(second & (prev_side != F.col(side))).alias("matched_panes"),
        (2 * count_if(second & is_left & (prev_side == LEFT))).alias("lost_left"),
        (2 * count_if(second & is_right & (prev_side == RIGHT))).alias("lost_right"),
        count_if(~second & ~F.col("_has_next")).alias("buffered"))
