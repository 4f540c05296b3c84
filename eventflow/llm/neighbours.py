"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

The trees are cut on a bounded sample, and every vector is filed in one leaf of each tree. A
query walks all trees with one shared priority queue, nearest leaves first, until it has met a
set share of the vectors; the members of those leaves are then ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.frames import on_arrow, read, stored
from eventflow.session import ship_package

#: Vectors that the trees are cut on.
SAMPLE_VECTORS = 20_000
TREES = 8
LEAVES = 64
#: Vectors or queries of a leaf that one task holds; larger leaves are compared block by block.
BLOCK = 50_000
#: The search share is set so that this share of the true neighbours is found in the sample.
RECALL = 0.96
RECALL_QUERIES = 100
SHARES = (0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.65, 0.8, 1.0, 1.3, 1.7, 2.2, 3.0, TREES)


@dataclass
class Tree:
    """Inner nodes in heap order (children of i: 2i + 1, 2i + 2), leaves after them."""

    normals: np.ndarray
    cuts: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        while len(at) and at[0] < len(self.cuts):
            right = np.einsum("ij,ij->i", points, self.normals[at]) > self.cuts[at]
            at = 2 * at + 1 + right
        return at - len(self.cuts)


def grow(points: np.ndarray, random: np.random.Generator) -> Tree:
    """Each node parts its points in halves across the line between two of them."""
    inner = LEAVES - 1
    normals, cuts = np.zeros((inner, points.shape[1]), np.float32), np.zeros(inner, np.float32)
    inside = {0: np.arange(len(points))}
    for node in range(inner):
        own = inside.pop(node)
        if len(own) > 1:
            a, b = points[random.choice(own, 2, replace=False)]
            normals[node] = (a - b) / max(np.linalg.norm(a - b), 1e-9)
        along = points[own] @ normals[node]
        cuts[node] = np.median(along) if len(own) else 0
        inside[2 * node + 1], inside[2 * node + 2] = own[along <= cuts[node]], own[along > cuts[node]]
    return Tree(normals, cuts)


@dataclass
class Forest:
    """The trees, how many vectors each leaf holds, and the share of all that a search meets.

    An extra coordinate gives all vectors one length, so that the largest inner product is the
    smallest distance.
    """

    trees: list[Tree]
    longest: float
    sizes: np.ndarray | None = None
    share: float = 1.0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        return np.c_[scaled, rest].astype(np.float32)

    def search(self, query: np.ndarray) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to look in, nearest first, through one queue for all trees."""
        point = np.r_[query / max(np.linalg.norm(query), 1e-300), 0].astype(np.float32)
        offsets = [tree.normals @ point - tree.cuts for tree in self.trees]
        queue = [(0.0, t, 0) for t in range(len(self.trees))]
        wanted, met, found = self.share * self.sizes[0].sum(), 0, []
        while queue and met < wanted:
            far, t, node = heapq.heappop(queue)
            inner = len(self.trees[t].cuts)
            while node < inner:
                side = offsets[t][node]
                near = 2 * node + 1 + (side > 0)
                heapq.heappush(queue, (max(far, abs(float(side))), t, 4 * node + 3 - near))
                node = near
            found.append((t, node - inner))
            met += self.sizes[t, node - inner]
        return found


def usable(vector: str) -> Column:
    """Vectors that are not null, not zero and hold only finite components."""
    return F.coalesce(
        F.expr(f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) "
               f"and abs(x) < double('infinity')) and exists({vector}, x -> x <> 0)"), F.lit(False))


def plant(vectors: DataFrame, nearest: int) -> Forest:
    """Cuts the trees on a sample chosen by hash, and sets the search share on it."""
    longest = vectors.agg(F.max(F.expr("sqrt(aggregate(embedding, 0D, (s, x) -> s + x * x))"))).first()[0]
    rows = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).toArrow()
    sample = np.array(rows["embedding"].to_pylist(), np.float64)
    random = np.random.default_rng(11)
    forest = Forest([], float(longest))
    points = forest.lifted(sample)
    forest.trees = [grow(points, random) for _ in range(TREES)]
    filed = np.stack([tree.leaves(points) for tree in forest.trees])
    forest.sizes = np.stack([np.bincount(leaves, minlength=LEAVES) for leaves in filed])

    queries = sample[random.choice(len(sample), min(RECALL_QUERIES, len(sample)), replace=False)]
    scores = queries @ sample.T
    best = np.argsort(-scores, axis=1)[:, :nearest + 1]
    for forest.share in SHARES:
        hits = 0
        for query, true in zip(queries, best):
            there = np.zeros(len(sample), bool)
            for t, leaf in forest.search(query):
                there |= filed[t] == leaf
            hits += there[true].mean()
        if hits >= RECALL * len(queries):
            break
    return forest


def search(table: DataFrame, is_query: Column, nearest: int = 20) -> DataFrame:
    """Each query's ``nearest`` other vectors by inner product, ties to the smaller ``vec_id``.

    ``table`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Vectors that are null, zero,
    not finite, or of another length than most take no part. Equal vectors are one entry of the
    index with their smallest ids: no more than ``nearest`` + 1 of them can be in a result.
    """
    spark = table.sparkSession
    ship_package(spark)
    valid = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                         F.coalesce(is_query, F.lit(False)).alias("is_query")) \
        .where(usable("embedding") & F.col("vec_id").isNotNull())
    length = valid.agg(F.mode(F.size("embedding"), True)).first()[0]
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("embedding") == length)
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    members = valid.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= nearest + 1)
    entries = stored(members.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                     .withColumn("entry", F.element_at("ids", 1)))
    forest = plant(entries, nearest)
    bare = spark.sparkContext.broadcast(forest)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = bare.value.lifted(np.array(batch.column("embedding").to_pylist()))
            for t, tree in enumerate(bare.value.trees):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree.leaves(points) + t * LEAVES), batch.column("entry"), batch.column("embedding")],
                    names=["leaf", "id", "embedding"])

    filed = on_arrow(entries.select("entry", "embedding"), file, "leaf long, id long, embedding array<double>")
    sizes = np.zeros(TREES * LEAVES, np.int64)
    for row in filed.groupBy("leaf").count().collect():
        sizes[row.leaf] = row["count"]
    forest.sizes = sizes.reshape(TREES, LEAVES)
    counted = spark.sparkContext.broadcast(forest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = np.array(batch.column("embedding").to_pylist())
            routes = [[t * LEAVES + leaf for t, leaf in counted.value.search(q)] for q in queries]
            counts = [len(r) for r in routes]
            rows = pa.array(np.repeat(np.arange(len(queries)), counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(routes).astype(np.int64)), batch.column("vec_id").take(rows),
                 batch.column("embedding").take(rows)], names=["leaf", "id", "embedding"])

    queries = valid.where("is_query").select("vec_id", "embedding")
    routed = on_arrow(queries, route, "leaf long, id long, embedding array<double>")
    # A leaf's vectors and queries form a grid of blocks, so that no task holds a whole leaf.
    down, across = -(-int(sizes.max()) // BLOCK), -(-queries.count() // BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    filed = filed.withColumn("down", block(down)).withColumn("across", every(across))
    routed = routed.withColumn("across", block(across)).withColumn("down", every(down))
    cell = ("leaf", "down", "across")

    def rank(key: tuple, asked: pa.Table, there: pa.Table) -> pa.Table:
        """The block's best entries for each query that looks in its leaf."""
        out = []
        if len(asked) and len(there):
            ids = there["id"].to_numpy()
            vectors = np.array(there["embedding"].to_pylist())
            for i in range(0, len(asked), 1000):
                block = asked.slice(i, 1000)
                queries = np.array(block["embedding"].to_pylist())
                scores = queries @ vectors.T
                top = np.argpartition(-scores, nearest, axis=1)[:, :nearest + 1] \
                    if len(ids) > nearest + 1 else np.tile(np.arange(len(ids)), (len(queries), 1))
                exact = np.einsum("qkd,qd->qk", vectors[top], queries)
                out.append(pa.table({"query_id": np.repeat(block["id"].to_numpy(), top.shape[1]),
                                     "entry": ids[top].ravel(), "score": exact.ravel()}))
        kinds = pa.schema([("query_id", pa.int64()), ("entry", pa.int64()), ("score", pa.float64())])
        return pa.concat_tables(out) if out else kinds.empty_table()

    ranked = routed.groupBy(*cell).cogroup(filed.groupBy(*cell)) \
        .applyInArrow(rank, "query_id long, entry long, score double")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "entry")
    best = ranked.groupBy("query_id", "entry").agg(F.max("score").alias("score")) \
        .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= nearest + 1)
    by_id = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.join(entries.select("entry", "ids"), "entry") \
        .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id") \
        .withColumn("rank", F.row_number().over(by_id)).where(F.col("rank") <= nearest) \
        .select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return search(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
