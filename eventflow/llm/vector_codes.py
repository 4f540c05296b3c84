"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks come from k-means in whole numbers, by balls: every entry is the centre of a ball around its
parts. An entry can only take a part from a ball if it lies within twice the ball's radius of its
centre. A part nearer to its centre than half the way to the next entry stays without any comparison;
the others compare just the entries within twice their own distance, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import on_arrow, read, stored

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: A component x counts as the whole number floor(SCALE * x), within these bounds.
SCALE = 256
LARGEST = 1 << 22

#: So many of the most frequent labels are joined apart; each other one has at most that part of the rows.
FREQUENT = 1000

ROWS = "vec_id long, label string, components binary, code binary, error long"


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to the entry in the same row."""
    return np.square(parts - entries).sum(axis=-1)


def nearest(parts: np.ndarray, entries: np.ndarray, own: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (on ties the first) and the squared distance to it.

    ``own`` is the entry whose ball each part is in, ``radii`` at least the balls' squared radii.
    """
    between = np.square(entries[:, None] - entries[None]).sum(axis=-1)
    code, error = own.copy(), distances(parts, entries[own])
    for ball in np.unique(own):
        neighbours = np.flatnonzero(between[ball] <= 4 * radii[ball])
        neighbours = neighbours[neighbours != ball]
        neighbours = neighbours[np.argsort(between[ball, neighbours], kind="stable")]
        inside = np.flatnonzero(own == ball)
        # In ring r, the r nearest neighbours may win; ring 0 is the stable core.
        ring = np.searchsorted(between[ball, neighbours], 4 * error[inside], "right")
        moving, ring = inside[ring > 0], ring[ring > 0]
        if not len(moving):
            continue
        begins = np.cumsum(ring) - ring
        which = np.repeat(np.arange(len(moving)), ring)
        rivals = neighbours[np.arange(len(which)) - begins[which]]
        found = distances(parts[moving][which], entries[rivals]) * len(entries) + rivals
        best = np.minimum(np.minimum.reduceat(found, begins), error[moving] * len(entries) + ball)
        code[moving], error[moving] = best % len(entries), best // len(entries)
    return code, error


def whole_numbers(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The components by row, part and position."""
    flat = np.frombuffer(b"".join(batch["components"].to_pylist()), np.int32).astype(np.int64)
    return flat.reshape(batch.num_rows, parts, -1)


def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of numbers as packed whole numbers, all parts in the ball of entry 0."""
    for batch in batches:
        vectors = batch["vector"].to_pylist()
        packed = [np.clip(np.floor(np.array(v, np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int32).tobytes()
                  for v in vectors]
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["label"], pa.array(packed, pa.binary()),
             pa.array([bytes(PARTS)] * len(packed), pa.binary()), pa.array(np.zeros(len(packed), np.int64))],
            ["vec_id", "label", "components", "code", "error"])


def assign(batches: Iterator[pa.RecordBatch], books: np.ndarray, radii: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows with the codes of their nearest entries and the squared distances, summed."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = whole_numbers(batch, len(books))
        own = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, len(books)).astype(np.int64)
        found = [nearest(parts[:, p], books[p], own[:, p], radii[p]) for p in range(len(books))]
        code = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
        error = np.sum([e for _, e in found], axis=0)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["label"], batch["components"],
             pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
            ["vec_id", "label", "components", "code", "error"])


def sum_balls(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per part and used entry: count, sums of the components, largest squared distance."""
    shape = books.shape[:2]
    counts, sums, radii = np.zeros(shape, np.int64), np.zeros(books.shape, np.int64), np.zeros(shape, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = whole_numbers(batch, len(books))
        code = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, len(books)).astype(np.int64)
        for p in range(len(books)):
            np.add.at(counts[p], code[:, p], 1)
            np.add.at(sums[p], code[:, p], parts[:, p])
            np.maximum.at(radii[p], code[:, p], distances(parts[:, p], books[p][code[:, p]]))
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(counts[part, entry]),
         pa.array(radii[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
        ["part", "entry", "n", "radius", "sums"])


def move_centres(rows: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries moved to their balls' means, rounded down, and bounds for the squared radii there."""
    width = books.shape[2]
    balls = on_arrow(rows, partial(sum_balls, books=books),
                     "part int, entry int, n long, radius long, sums array<long>")
    found = balls.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.max("radius").alias("radius"),
        F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).collect()
    moved, radii = books.copy(), np.zeros(books.shape[:2], np.int64)
    for ball in found:
        place = ball.part, ball.entry
        moved[place] = np.array(ball.sums) // ball.n
        # No member is farther from the new centre than from the old one and that from the new one.
        radii[place] = np.ceil((np.sqrt(ball.radius) + np.sqrt(distances(moved[place], books[place])) + 1) ** 2)
    return moved, radii


def encode(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for all vectors, and the codebooks (part, entry, position).

    ``vectors`` has ``vec_id``, ``vector`` (an array of numbers) and ``label``; other columns are
    ignored. Rows whose vector is null or holds a null or non-finite component are left out. All others
    must have equally many components, a multiple of ``PARTS``. Components beyond ``LARGEST / SCALE``
    count as that. Repeated rows are coded alike and count again in the means. Codebooks start from the
    vectors with the smallest ids, fewer than ``ENTRIES`` if there are fewer; entries without parts stay.

    The result has ``vec_id``, ``label`` (as text), ``code`` (a byte per part) and ``error`` (squared
    distances, summed). Each round stores the rows with their codes, so that no ball is lost with an
    executor. Only sums by part and entry reach the driver.
    """
    usable = F.expr("vector is not null and size(vector) > 0 and forall(vector, x -> "
                    "x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = on_arrow(vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"),
                                                 F.col("label").cast("string").alias("label"), "vector"), to_rows, ROWS)
    first = [np.frombuffer(r.components, np.int32) for r in
             rows.orderBy("vec_id", "components").limit(ENTRIES).select("components").collect()]
    if not first:
        return rows, np.zeros((PARTS, 0, 0), np.int64)
    books = np.stack(first).astype(np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    radii = np.full(books.shape[:2], 1 << 60)  # unknown before the first assignment
    for _ in range(rounds):
        rows = stored(on_arrow(rows, partial(assign, books=books, radii=radii), ROWS))
        books, radii = move_centres(rows, books)
    return on_arrow(rows, partial(assign, books=books, radii=radii), ROWS), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """The rows with ``label_error``: the errors summed over all rows of their label, null being one.

    The sums of the most frequent labels are sent to the rows, so no task gets all rows of such a label.
    """
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("_sum"), F.count("*").alias("_n"))
    frequent = sums.orderBy(F.desc("_n"), "_label").limit(FREQUENT).select("_label", F.col("_sum").alias("label_error"))
    same = F.col("label").eqNullSafe(F.col("_label"))
    near = codes.join(F.broadcast(frequent), same, "left").drop("_label")
    rest = near.where("label_error is null").drop("label_error").join(sums.drop("_n"), same) \
        .withColumnRenamed("_sum", "label_error").drop("_label")
    return near.where("label_error is not null").unionByName(rest)


def encode_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code, error and label error of every usable vector, with a digest of the codebooks."""
    vectors = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codes, books = encode(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_error(stored(codes.drop("components"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
