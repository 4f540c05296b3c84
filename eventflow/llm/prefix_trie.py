"""The trie of conversation beginnings: who shares which first turns, and what sharing would save.

Conversations are sorted by their turns, so those that start alike lie together. In a block of sorted
conversations, the number of turns that each shares with the one before it tells all: a beginning of
``d`` turns reaches left and right as long as that number stays at ``d`` or more. A sparse table of
range minima lets every candidate beginning search both ends by itself.

A block is a bounded run of the sorted rows. Nodes inside a block are final. Those that touch an end
of it may go on in the next one: they lie on the way from the root to its first or last conversation,
and only these few are added up over blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.frames import on_arrow, stored

#: A block ends at so many conversations or turns.
BLOCK_CONVERSATIONS = 50_000
BLOCK_TURNS = 2_000_000

#: Bytes of a turn's digest.
WIDTH = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = ("block long, path int, digest binary, conv_id long, depth long, parent_conv_id long, parent_path int, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
         "last_bytes long, n_ends long, first_end long, last_end long, ends string")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class RangeMinima:
    """Minima of the ranges of a list, from those of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = [values]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minimum from ``start`` to ``end``, both included."""
        level = np.frexp(end - start + 1)[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][start[own]], self.levels[k][end[own] - (1 << k) + 1])
        return out

    def right(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The last place after ``at`` up to which all values are ``floor`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            level = self.levels[k]
            fits = at + 1 < len(level)
            fits[fits] = level[at[fits] + 1] >= floor[fits]
            at[fits] += 1 << k
        return at

    def left(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The place before the first one from which all values up to ``at`` are ``floor`` or more."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            first = at - (1 << k) + 1
            fits = first >= 0
            fits[fits] = self.levels[k][first[fits]] >= floor[fits]
            at[fits] -= 1 << k
        return at


def shared_turns(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; -1 for the first."""
    both = np.minimum(lengths[1:], lengths[:-1])
    ends = np.cumsum(both)
    begins = ends - both
    step = np.arange(both.sum()) - np.repeat(begins, both)
    differ = (digests[np.repeat(starts[:-1], both) + step] != digests[np.repeat(starts[1:], both) + step]).any(axis=1)
    places = np.append(np.flatnonzero(differ), len(step))
    first = places[np.searchsorted(places, begins)]
    return np.append(-1, np.minimum(first, ends) - begins)


def prefix_digests(key: bytes) -> list[bytes]:
    """A digest for each beginning of a conversation, from no turn to all."""
    running = hashlib.md5()
    found = [running.digest()]
    for i in range(0, len(key), WIDTH):
        running.update(key[i:i + WIDTH])
        found.append(running.digest())
    return found


def nodes_of_block(block: int, ids: np.ndarray, keys: list[bytes], sizes: np.ndarray) -> pa.RecordBatch:
    """The trie nodes of conversations sorted by turns and id.

    ``sizes`` holds the UTF-8 bytes of all their turns one after another. Nodes with a ``path`` touch
    the first (0) or last conversation (1) of the block; what they count covers only the block, and
    only finished nodes below them.
    """
    n = len(ids)
    digests = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    lengths = np.array([len(k) // WIDTH for k in keys], np.int64)
    starts = np.cumsum(lengths) - lengths
    shared = shared_turns(digests, starts, lengths)
    before = np.append(0, np.cumsum(sizes))  # bytes of all turns before a place
    minima, smallest = RangeMinima(shared), RangeMinima(ids)

    # Each conversation proposes itself whole and what it shares with the one before it. Different
    # proposals of one group of conversations have the same ends.
    at = np.concatenate([np.arange(n), np.arange(1, n), [0]])
    depth = np.concatenate([lengths, shared[1:], [0]])
    left, right = minima.left(at, depth), minima.right(at, depth)
    _, kept = np.unique(left * n + (n - 1 - right), return_index=True)  # outer groups before inner ones
    left, right = left[kept], right[kept]
    inner = right > left
    depth = lengths[left]
    depth[inner] = minima.least(left[inner] + 1, right[inner])
    above = np.maximum(shared[left], np.append(shared, -1)[right + 1])  # turns of the next larger group
    around = np.maximum(above, 0)
    parent = np.searchsorted(left * n + (n - 1 - right),
                             minima.left(left, around) * n + (n - 1 - minima.right(left, around)))
    count = right - left + 1

    same = np.append(False, (shared[1:] == lengths[1:]) & (shared[1:] == lengths[:-1]))
    run_ends = np.append(np.flatnonzero(~same)[1:], n)
    ends = np.where(lengths[left] == depth, run_ends[np.searchsorted(run_ends, left, "right")] - left, 0)

    # Groups within a group follow it directly, so sums over a subtree are differences.
    edge = (left == 0) | (right == n - 1)
    last = np.searchsorted(left, right, "right")
    own = np.arange(len(left))

    def below(values: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(np.where(edge, 0, values)))
        return total[last] - total[own + 1]

    first = starts[left]
    saved = (count - 1) * (before[first + depth] - before[first + around])
    leaf = ends == count
    leaves_below, saved_below = below(leaf), below(saved)
    children = np.bincount(parent[~edge], minlength=len(left))

    # One row for every number of turns that a group shares.
    group = np.repeat(own, depth - above)
    steps = np.arange(len(group)) - np.repeat(np.cumsum(depth - above) - (depth - above), depth - above)
    turn = above[group] + 1 + steps
    whole, at_edge = turn == depth[group], edge[group]
    own_leaf = (leaf & ~edge)[group]
    own_saved = np.where(at_edge, 0, (count[group] - 1)
                         * (before[first[group] + depth[group]] - before[first[group] + np.maximum(turn - 1, 0)]))
    least = smallest.least(left, right)
    upper_edge = (turn == above[group] + 1) & edge[parent[group]] & ~at_edge
    upper = np.where(turn == above[group] + 1, least[parent[group]], least[group])
    texts = [",".join(map(str, ids[a:a + e])) if e else None for a, e in zip(left.tolist(), ends.tolist())]
    hashes = [hashlib.sha256(t.encode()).hexdigest() if t else NO_ENDS for t in texts]

    path = np.where(left[group] == 0, 0, 1)
    columns = {
        "block": np.full(len(group), block), "path": pa.array(path, pa.int32(), mask=~at_edge),
        "digest": None, "conv_id": least[group], "depth": turn,
        "parent_conv_id": pa.array(upper, mask=upper_edge | at_edge),
        "parent_path": pa.array(np.where(left[parent[group]] == 0, 0, 1), pa.int32(), mask=~upper_edge),
        "n_convs": count[group], "n_children": np.where(whole, children[group], np.where(at_edge, 0, 1)),
        "n_leaves": leaves_below[group] + own_leaf, "saved_tokens": saved_below[group] + own_saved,
        "ends_sha256": None, "last_bytes": np.where(turn > 0, sizes_at(sizes, first[group] + turn - 1), 0),
        "n_ends": np.where(whole, ends[group], 0),
        "first_end": ids[left[group]], "last_end": ids[left[group] + np.maximum(ends[group] - 1, 0)],
        "ends": None,
    }
    ways = [prefix_digests(keys[0]), prefix_digests(keys[-1])]
    columns["digest"] = pa.array([ways[p][t] if e else None for p, t, e in
                                  zip(path.tolist(), turn.tolist(), at_edge.tolist())], pa.binary())
    columns["ends_sha256"] = pa.array([hashes[g] if w else NO_ENDS for g, w in zip(group.tolist(), whole.tolist())])
    columns["ends"] = pa.array([texts[g] if w and e else None for g, w, e in
                                zip(group.tolist(), whole.tolist(), at_edge.tolist())], pa.string())
    found = pa.table(columns)
    # The way to the last conversation starts with nodes that the first one shares.
    common = found.filter(pa.array(at_edge & (left[group] == 0) & (right[group] == n - 1)))
    zeros = pa.array(np.zeros(len(common), np.int64))
    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends"):
        common = common.set_column(common.schema.get_field_index(name), name, zeros)
    common = common.set_column(1, "path", pa.array(np.ones(len(common), np.int32)))
    common = common.set_column(common.schema.get_field_index("ends"), "ends", pa.nulls(len(common), pa.string()))
    return pa.concat_tables([found, common]).combine_chunks()


def sizes_at(sizes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The sizes at some places; those before the first place or with no sizes at all are 0."""
    return np.append(sizes, 0)[places]


def find_nodes(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """The nodes of each block, of ``longest`` conversations or so, of a partition's sorted ones."""
    base, blocks = TaskContext.get().partitionId() << 32, 0
    waiting: list[pa.RecordBatch] = []

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal blocks, waiting
        table, waiting = pa.Table.from_batches(waiting), []
        sizes = table["sizes"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        yield from nodes_of_block(base + blocks, table["conv_id"].to_numpy(), table["key"].to_pylist(), sizes) \
            .to_batches(max_chunksize=100_000)
        blocks += 1

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= longest \
                or sum(len(b["sizes"].flatten()) for b in waiting) >= BLOCK_TURNS:
            yield from flush()
    if waiting:
        yield from flush()


def hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, whose parts come in order, one part at a time."""
    current, running = None, None
    for batch in batches:
        done = []
        for digest, ends in zip(batch["digest"].to_pylist(), batch["ends"].to_pylist()):
            if digest == current:
                running.update(b",")
            else:
                if current is not None:
                    done.append((current, running.hexdigest()))
                current, running = digest, hashlib.sha256()
            running.update(ends.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["digest", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([running.hexdigest()])],
                                         ["digest", "ends_sha256"])


def sort_key(turns: str) -> Column:
    """16 bytes for each turn, equal for equal roles and texts."""
    def digest(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))

    return F.unhex(F.array_join(F.transform(turns, digest), ""))


def prefix_nodes(conversations: DataFrame, block: int = BLOCK_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with ``role`` and ``text``, in
    order; a null role or text counts as empty, and no turns as the empty beginning. Rows with a null
    ``conv_id`` are left out, repeated ones count again, and other columns are ignored. An empty table
    has no nodes.

    - ``conv_id``, ``parent_conv_id``: the smallest conversation that starts so, and that of the parent;
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns, and childless nodes below;
    - ``saved_tokens``: bytes of text that need not be read again, over the node and all below it;
    - ``ends_sha256``: digest of the ids of the conversations that end here, ascending with commas.

    The turns of one conversation and the digests of a block (at most ``BLOCK_TURNS``, or one
    conversation more) must fit in memory; texts are only hashed.
    """
    rows = conversations.where("conv_id is not null").select(
        "conv_id", F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)).alias("turns")) \
        .select("conv_id", sort_key("turns").alias("key"),
                F.transform("turns", lambda t: F.coalesce(F.octet_length(t["text"]), F.lit(0))).alias("sizes"))
    # The id in the key splits a conversation that many others repeat.
    ordered = rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    found = stored(on_arrow(ordered, partial(find_nodes, longest=block), NODES))
    edges, inner = found.where("path is not null"), found.where("path is null")

    merged = edges.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.max("last_bytes").alias("last_bytes"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")],
        F.min(F.struct("block", "path")).alias("owner"))
    # On each way from the root to the end of a block, a node adds to all above it, once over all ways.
    way = Window.partitionBy("block", "path").orderBy(F.desc("depth"))
    owned = F.struct("block", "path") == F.col("owner")
    ways = edges.select("block", "path", "depth", "digest").join(merged, "digest").select(
        "*", F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("last_bytes")).otherwise(0)).over(way).alias("saved"),
        F.sum((owned & (F.col("n_ends") == F.col("n_convs"))).cast("long")).over(way).alias("leaves"),
        F.coalesce(F.lag(owned.cast("long")).over(way), F.lit(0)).alias("child"),
        F.lead("conv_id").over(way).alias("parent_conv_id"))
    lists = on_arrow(edges.where("ends is not null").select("digest", "first_end", "last_end", "ends")
                     .repartition("digest").sortWithinPartitions("digest", "first_end", "last_end")
                     .select("digest", "ends"), hash_lists, "digest binary, ends_sha256 string")
    outer = ways.groupBy("digest", "depth", "conv_id", "parent_conv_id", "n_convs").agg(
        (F.first("n_children") + F.sum("child")).alias("n_children"),
        (F.first("n_leaves") + F.sum("leaves")).alias("n_leaves"),
        (F.first("saved_tokens") + F.sum("saved")).alias("saved_tokens")) \
        .join(lists, "digest", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))

    parents = ways.select("block", F.col("path").alias("parent_path"), (F.col("depth") + 1).alias("depth"),
                          F.col("conv_id").alias("parent"))
    attached = inner.where("parent_path is not null").join(parents, ["block", "parent_path", "depth"]) \
        .withColumn("parent_conv_id", F.col("parent"))
    return inner.where("parent_path is null").select(RESULT).unionByName(attached.select(RESULT)) \
        .unionByName(outer.select(RESULT))
