"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within ``distance`` bits are linked, and linked documents form a component. To
find the links without comparing everything, a fingerprint is cut into so few segments that two
linked ones differ by at most one bit in some segment. Each segment is indexed once per bit
position with that bit left out: linked fingerprints then share an index entry, and an equality
grouping brings them together, where the bit distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected
from eventflow.llm.frames import on_arrow, per_text, read, stored

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
DISTANCE = 3


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """Bit i is 1 if it is set in more than half of the shingles' XXH64 hashes."""
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    digest = xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    ones = np.zeros(BITS, np.int64)
    hashes = np.fromiter((digest(s, SEED) for s in shingles), "<u8", n)
    for i in range(0, n, 1 << 15):
        block = np.unpackbits(hashes[i:i + (1 << 15)].view(np.uint8), bitorder="little")
        ones += block.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(spark: SparkSession, shingle_words: int = SHINGLE_WORDS,
                 text: str = "text") -> Column:
    """The fingerprint of each whole text as a signed 64-bit number.

    A-Z are lower-cased, words are runs of characters other than ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words (or null) has fingerprint 0.
    """
    def run(texts: list[bytes | None]) -> dict[str, list]:
        found = [fingerprint((t or b"").lower().split(), shingle_words) for t in texts]
        return {"bits": np.array(found, np.uint64).view(np.int64)}

    return per_text(spark, run, "bits long")(text)["bits"]


def index_keys(bits: np.ndarray, distance: int) -> np.ndarray:
    """A row of index keys for each fingerprint: every segment with each bit left out once.

    The place of the missing bit is mixed into the key. Two places may meet in one key; the bit
    distance is checked for all that meet, so this costs a comparison and changes no link.
    """
    edges = np.linspace(0, BITS, distance // 2 + 2).astype(int).tolist()
    keys = []
    for low, high in zip(edges[:-1], edges[1:]):
        segment = (bits << np.uint64(BITS - high)) >> np.uint64(BITS - high + low)
        for place in range(high - low):
            left_out = segment & ~np.uint64(1 << place)
            keys.append(left_out * np.uint64(0x9E3779B97F4A7C15)
                        + np.uint64((low + place) * 0x632BE59BD9B4E019 % 2 ** 64))
    return np.stack(keys, axis=1)


def forest(group: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the links within one group of different fingerprints.

    Visits the group breadth first and compares each fingerprint only with those not reached
    yet, so that a dense group takes few comparisons and gives one row per fingerprint.
    """
    edges = []
    rest = np.sort(group)
    while len(rest) > 1:
        root, rest, queue = rest[0], rest[1:], [rest[0]]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= distance
            if near.any():
                found = rest[near]
                rest = rest[~near]
                queue.extend(found)
                edges.extend((int(x), int(root)) for x in found)
    return edges


def links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links between different fingerprints (column ``bits``, each once): ``a``, ``b``.

    Of the links in one index entry, a spanning forest is returned: it joins the same
    fingerprints into the same components.
    """
    if not 0 <= distance < BITS:
        raise ValueError("the distance must lie between 0 and 63 bits")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for i in range(0, len(bits), 4096):
                keys = index_keys(bits[i:i + 4096], distance)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)),
                     pa.array(np.repeat(bits[i:i + 4096], keys.shape[1]).view(np.int64))],
                    names=["key", "bits"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries arrive sorted by key; a group may go on in the next batch."""
        keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in chain(batches, [None]):
            if batch is not None:
                new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                keys, bits = np.r_[keys, new[0]], np.r_[bits, new[1].view(np.uint64)]
            bounds = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            done = len(bounds) - (1 if batch is None else 2)
            edges = [e for i in np.flatnonzero(np.diff(bounds[:done + 1]) > 1)
                     for e in forest(bits[bounds[i]:bounds[i + 1]], distance)]
            keys, bits = keys[bounds[done]:], bits[bounds[done]:]
            if edges:
                pairs = np.array(edges, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                                 names=["a", "b"])

    entries = on_arrow(prints.select("bits"), index, "key long, bits long")
    return on_arrow(entries.repartition("key").sortWithinPartitions("key"), verify,
                    "a long, b long").distinct()


def components(prints: DataFrame, distance: int) -> DataFrame:
    """Each fingerprint in ``prints`` (``doc_id``, ``bits``) with its component: a ``root`` fingerprint,
    and ``component_id``, the smallest ``doc_id``."""
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected(links(first, distance))
    of_print = first.join(roots, first.bits == roots.node, "left") \
        .select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = of_print.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return of_print.join(smallest, "root").select("bits", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """Each document's fingerprint and component: ``doc_id``, ``bits``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links lead to. Equal fingerprints are one
    entry of the index, so that exact copies cost nothing more. Texts without words share
    fingerprint 0 and so a component. Rows with a null ``doc_id`` are grouped like others.
    """
    prints = stored(docs.select("doc_id", fingerprints(docs.sparkSession, shingle_words).alias("bits")))
    return prints.join(components(prints, distance), "bits").select("doc_id", "bits", "component_id")


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
               distance: int = DISTANCE) -> DataFrame:
    """One document of each component, with all columns: the one with the smallest ``doc_id``.

    Where that id is null or on several rows, any one of the component's rows with it stays.
    """
    bits = fingerprints(docs.sparkSession, shingle_words).alias("bits")
    prints = stored(docs.select("doc_id", bits))
    named = stored(components(prints, distance))
    first = prints.join(named, "bits").where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .groupBy("doc_id").count()
    kept = docs.join(first.where("count = 1 and doc_id is not null"), "doc_id", "left_semi")
    unclear = first.where("count > 1 or doc_id is null").select(F.col("doc_id").alias("_id"))
    if unclear.isEmpty():
        return kept
    # Only these rows need their fingerprint again, to tell the components of equal ids apart.
    rows = docs.join(unclear, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    rows = rows.select(F.struct(*docs.columns).alias("row"), bits).join(named, "bits") \
        .where(F.col("row.doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["root"])
    return kept.unionByName(rows.select("row.*"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint as 16 hex digits, and its component of near copies."""
    found = near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        "component_id")
