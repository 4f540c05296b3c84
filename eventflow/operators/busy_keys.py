"""The fixed-wait rule for keys that are never silent, spread over the key's time slices.

Which rows of a slice pass depends on the last row that passed before it, and on nothing else. So each
slice first works out, for every row that could be its first to pass, which row would be its last. A
chain over these short tables, one row for each slice, then tells every slice what passed before it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventflow.operators.scan import SLICE

SPAN = "_span"
ENTRY = "_entry"


def runs_of(batch: pa.RecordBatch, columns: Sequence[str]) -> Iterator[tuple[int, int, tuple]]:
    """Start, end and values of each run of rows equal in ``columns``."""
    n = batch.num_rows
    if n == 0:
        return
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for name in columns:
        column = batch.column(name)
        same = pc.equal(column.slice(1), column.slice(0, n - 1))
        change[1:] |= ~same.fill_null(False).to_numpy(zero_copy_only=False)
    starts = [*np.flatnonzero(change).tolist(), n]
    for start, end in zip(starts[:-1], starts[1:]):
        yield start, end, tuple(batch.column(name)[start].as_py() for name in columns)


class Outcomes:
    """What a slice makes of each row that could be its first to pass, fed with times in order.

    ``waits`` is a queue of the last rows passed so far, oldest first, each with the first rows that lead to
    it. Waits that end on the same row go on as one, so few are left after some rounds. First rows next to
    each other that share a wait are named by the latest of them.
    """

    def __init__(self, ttl: int) -> None:
        self.ttl, self.begin, self.complete = ttl, None, False
        self.waits: deque[tuple[int, list[int]]] = deque()

    def feed(self, times: np.ndarray) -> None:
        if self.begin is None:
            self.begin = int(times[0])
        if not self.complete:
            # What passed before lies before ``begin``, so the first to pass is no later than this row.
            latest = int(np.searchsorted(times, self.begin + self.ttl))
            known = self.waits[-1][0] if self.waits else self.begin - 1
            self.waits.extend((t, [t]) for t in np.unique(times[:latest + 1]).tolist() if t > known)
            self.complete = latest < len(times)
        while True:
            last, firsts = self.waits[0]
            following = int(np.searchsorted(times, last + self.ttl))
            if following == len(times):
                return
            self.waits.popleft()
            passed = int(times[following])
            if self.waits and self.waits[-1][0] == passed:
                joined = self.waits.pop()[1]
                firsts = (joined[:-1] if joined[-1] < firsts[0] else joined) + firsts
            self.waits.append((passed, firsts))

    def table(self) -> tuple[list[int], list[int]]:
        """First rows in order, and the last row to pass after each."""
        pairs = sorted((first, last) for last, firsts in self.waits for first in firsts)
        return [first for first, _ in pairs], [last for _, last in pairs]


def last_passed(entry: int, ttl: int, firsts: list[int], lasts: list[int]) -> int:
    """The last row passed at the end of a slice, from the last one passed before it."""
    place = bisect_left(firsts, entry + ttl)
    return lasts[place] if place < len(lasts) else entry


def _outcomes(group: Sequence[str], time: str, ttl: int):
    """Arrow batch function: one row for each run of ``group``, with its table of outcomes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, slice_, types = None, None, None

        def row():
            values = [pa.array([v], t) for v, t in zip(current, types)]
            firsts, lasts = slice_.table()
            return pa.RecordBatch.from_arrays(
                [*values, pa.array([firsts], pa.list_(pa.int64())), pa.array([lasts], pa.list_(pa.int64()))],
                [*group, "firsts", "lasts"])

        for batch in batches:
            types = [batch.schema.field(name).type for name in group]
            times = batch.column(time).cast(pa.int64()).to_numpy(zero_copy_only=False)
            for start, end, values in runs_of(batch, group):
                if values != current:
                    if current is not None:
                        yield row()
                    current, slice_ = values, Outcomes(ttl)
                slice_.feed(times[start:end])
        if current is not None:
            yield row()

    return run


def _entries(group: Sequence[str], ttl: int):
    """Arrow batch function: the last row passed before each slice, over slices in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, passed = None, None
        for batch in batches:
            spans = batch.column(SPAN).cast(pa.int64())
            entries = []
            for start, end, values in runs_of(batch, group):
                if values != current:
                    current, passed = values, spans[start].as_py()
                for i in range(start, end):
                    entries.append(passed)
                    passed = last_passed(passed, ttl, batch.column("firsts")[i].as_py(), batch.column("lasts")[i].as_py())
            yield batch.drop_columns(["firsts", "lasts"]).append_column(ENTRY, pa.array(entries, pa.int64()))

    return run


def slice_entries(rows: DataFrame, keys: Sequence[str], *, time: str, ttl: int) -> DataFrame:
    """For each key, span and slice of ``rows``: ``_entry``, the time in microseconds of the last row that
    passed before the slice. The span's first row, at ``_span``, is the first to pass."""
    group = [*keys, SPAN]
    one_slice = rows.select(*group, SLICE, time)
    fields = one_slice.schema.fields[:-1]
    longs = T.ArrayType(T.LongType())
    outcomes = one_slice.repartition(*group, SLICE).sortWithinPartitions(*group, SLICE, time) \
        .mapInArrow(_outcomes([*group, SLICE], time, ttl),
                    T.StructType([*fields, T.StructField("firsts", longs), T.StructField("lasts", longs)]))
    return outcomes.repartition(*group).sortWithinPartitions(*group, SLICE) \
        .mapInArrow(_entries(group, ttl), T.StructType([*fields, T.StructField(ENTRY, T.LongType())]))
