"""Quality by nearest neighbours: labelled documents vote on every other, weighted by similarity.

What makes text poor shows in its form in any language: symbols stuck to words, capitals, tables,
words said again and again. The terms are therefore runs of three character kinds, and repeated
words and lines. A truncated singular value decomposition of the labelled documents' weighted terms
gives the latent space. The labelled vectors are few enough to broadcast, and each document is
compared with all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import crc_modulo, per_text, read

#: Labelled documents that vote, at most.
SAMPLE_DOCUMENTS = 8192
#: Dimensions of the latent space, and how many of the nearest labelled documents have a vote.
DIMENSIONS = 32
VOTERS = 9

#: Characters of one kind, most telling ones apart. All others of ASCII are kind 0, all letters
#: beyond ASCII kind 1.
KINDS = (b"", b"", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f",
         b"\n", b".,", b";:?'\"()-", b"!", b"|", b"#", b"*", b"$%&", b"<>{}[]/\\", b"=+_~^@`")
KIND_OF = bytes(next((k for k, chars in enumerate(KINDS) if byte in chars), int(byte >= 0x80)) for byte in range(256))
RUNS = len(KINDS) ** 3
REPEATED_WORD, REPEATED_LINE, TERMS = RUNS, RUNS + 1, RUNS + 2

#: Texts are read in blocks of about this many bytes, so a very long one needs no more memory.
BLOCK_BYTES = 1 << 20

SCHEMA = "score double, predicted int"


def blocks(text: bytes) -> Iterator[bytes]:
    """The text in order, cut before white space."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def count_terms(text: bytes | None) -> np.ndarray:
    """How often each term occurs in a whole text."""
    counts = np.zeros(TERMS, np.float32)
    last_word, last_kinds, lines = None, b"", set()
    for block in blocks(text or b""):
        kinds = last_kinds + block.translate(KIND_OF)
        codes = np.frombuffer(kinds, np.uint8).astype(np.int32)
        runs = (codes[:-2] * len(KINDS) + codes[1:-1]) * len(KINDS) + codes[2:]
        counts[:RUNS] += np.bincount(runs, minlength=RUNS)
        last_kinds = kinds[-2:]
        words = block.split()
        if words:
            counts[REPEATED_WORD] += sum(map(eq, words, words[1:])) + (words[0] == last_word)
            last_word = words[-1]
        for line in block.split(b"\n"):
            if len(line) > 1:
                counts[REPEATED_LINE] += hash(line) in lines
                lines.add(hash(line))
    return counts


def tempered(counts: np.ndarray) -> np.ndarray:
    """Roots of the terms' shares, so that common terms do not drown the rest."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; rows of zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class Voters:
    """The latent space (terms by dimensions), the labelled vectors in it and their labels."""

    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The similarity-weighted share of label 1 among each text's nearest labelled documents.

        All documents as near as the last voter vote too. A text without terms, or with no voter
        on its side, gets the share of label 1 among all labelled documents.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        vectors = unit(np.array([tempered(count_terms(t)) for t in texts], np.float32) @ self.space)
        near = vectors @ self.vectors.T
        voters = min(VOTERS, len(self.labels))
        last = np.partition(near, -voters, axis=1)[:, -voters, None]
        weights = np.where(near >= last, np.maximum(near, 0), 0).astype(float)
        total = weights.sum(axis=1)
        return np.where(total > 0, weights @ self.labels / np.where(total > 0, total, 1), self.labels.mean())


def fit(counts: np.ndarray, labels: np.ndarray) -> Voters:
    """The latent space of the labelled documents, by subspace iteration from a fixed start.

    Documents with equal terms become one voter with their mean label, so copies don't outvote
    the rest.
    """
    distinct, which = np.unique(counts, axis=0, return_inverse=True)
    which = which.reshape(-1)
    labels = np.bincount(which, labels, len(distinct)) / np.maximum(np.bincount(which, minlength=len(distinct)), 1)
    rarity = np.log((1 + len(distinct)) / (1 + (distinct > 0).sum(axis=0))).astype(np.float32) + 1
    terms = tempered(distinct) * rarity
    used = np.flatnonzero(terms.any(axis=0))
    terms = terms[:, used]
    basis = np.random.default_rng(0).standard_normal((len(used), min(DIMENSIONS + 8, len(used)))).astype(np.float32)
    for _ in range(6):
        basis = np.linalg.qr(terms.T @ (terms @ basis))[0]
    axes = np.linalg.svd(terms @ basis, full_matrices=False)[2][:DIMENSIONS].T
    space = np.zeros((TERMS, axes.shape[1]), np.float32)
    space[used] = rarity[used, None] * (basis @ axes)
    return Voters(space, unit(tempered(distinct) @ space), labels)


def learn_quality(docs: DataFrame, labels: DataFrame) -> Voters:
    """Voters from at most ``SAMPLE_DOCUMENTS`` labelled documents, chosen by hash.

    ``labels`` has ``doc_id`` and ``quality``; rows with a null are left out, and a document with
    several labels is poor if one says so. Only term counts reach the driver, not the texts.
    """
    def count(texts: list[bytes | None]) -> dict[str, list]:
        found = [count_terms(text) for text in texts]
        places = [np.flatnonzero(c).astype(np.int32) for c in found]
        return {"terms": places, "counts": [c[p] for c, p in zip(found, places)]}

    chosen = labels.where("doc_id is not null and quality is not null") \
        .groupBy("doc_id").agg(F.min("quality").alias("quality")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    terms = per_text(docs.sparkSession, count, "terms array<int>, counts array<float>")
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .select("quality", F.xxhash64("doc_id", "text").alias("place"), terms("text").alias("t")) \
        .orderBy("place").limit(SAMPLE_DOCUMENTS).select("quality", "t.*").toArrow()
    counts = np.zeros((len(rows), TERMS), np.float32)
    for row, places, values in zip(counts, rows["terms"], rows["counts"]):
        row[places.values.to_numpy()] = values.values.to_numpy()
    return fit(counts, rows["quality"].to_numpy().astype(float))


def vote(spark: SparkSession, voters: Voters, text: str = "text", block: int = 256) -> Column:
    """The struct of ``SCHEMA`` for each whole text of a column, null and empty ones included."""
    shared = spark.sparkContext.broadcast(voters)

    def run(texts: list[bytes | None]) -> dict[str, list]:
        parts = [shared.value.scores(texts[i:i + block]) for i in range(0, len(texts), block)]
        scores = np.clip(np.concatenate(parts), 0, 1) if parts else np.zeros(0)
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return per_text(spark, run, SCHEMA)(text)


def rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from two thirds of the labelled documents."""
    docs = read(spark, folder, "documents")
    held_out = crc_modulo("doc_id", 3) == 1
    voters = learn_quality(docs, read(spark, folder, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), vote(spark, voters).alias("v")) \
        .select("doc_id", "held_out", "v.*")
