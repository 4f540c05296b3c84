"""Unigram tokenization with a SentencePiece vocabulary, and decoding.

The pieces lie in a double-array trie over UTF-8 bytes. A Viterbi pass finds the segmentation
with the highest sum of log scores. White space is written as a marker character, and what no
piece covers falls back to single bytes, so that decoding returns the text.
"""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import per_text, read

MARKER = "▁".encode()
#: A character without a piece scores so much less than the worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_CHUNKS = 500_000
#: Gaps of the trie that are tried for a node before it goes to the end.
TRIES = 100

SCHEMA = "ids array<int>, n_ids int, n_bytes int, restored boolean"


@dataclass
class Trie:
    """Child of node ``n`` by byte ``b`` is ``base[n] + b + 1``, if ``check`` there says ``n``."""

    base: list[int]
    check: list[int]
    piece: list[int]

    @classmethod
    def of(cls, pieces: dict[bytes, int]) -> Trie:
        """Places each node in an early gap that fits; ``piece`` is -1 where no piece ends."""
        children: list[dict[int, int]] = [{}]
        ends = [-1]
        for text, number in pieces.items():
            node = 0
            for byte in text:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(-1)
                node = children[node][byte]
            ends[node] = number
        size = 1000 + TRIES
        base, check, piece = [0] * size, [-1] * size, [-1] * size
        check[0] = 0
        free, top, places = 1, 1, {0: 0}
        for node, below in enumerate(children):  # parents come before their children
            at = places.pop(node)
            piece[at] = ends[node]
            if not below:
                continue
            while check[free] >= 0:
                free += 1
            first = min(below)
            starts = range(max(0, free - first - 1), free - first - 1 + TRIES)
            start = next((s for s in starts if all(check[s + b + 1] < 0 for b in below)), max(0, top - first - 1))
            base[at] = start
            for byte, child in below.items():
                check[start + byte + 1] = at
                places[child] = start + byte + 1
            top = max(top, start + max(below) + 2)  # nothing lies there or after it
            more = top + TRIES + 600 - len(base)
            if more > 0:
                base += [0] * more
                check += [-1] * more
                piece += [-1] * more
        return cls(base, check, piece)


@dataclass
class Vocabulary:
    """Pieces by id with their log scores, and the ids of the 256 byte pieces."""

    texts: list[bytes]
    scores: list[float]
    byte_ids: list[int]
    trie: Trie
    #: Whether no piece goes on past a word's end, so that words can be encoded one by one.
    by_word: bool
    unknown: float
    known: dict[bytes, bytes] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a SentencePiece model file with byte pieces.

        A file of merge ranks has no log scores; its pieces then get those of Zipf's law, by which
        the probability falls with the rank.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        texts, scores = [b""] * count, [model.get_score(i) for i in range(count)]
        byte_ids, pieces = [0] * 256, {}
        for i in range(count):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                byte_ids[value], texts[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                texts[i] = model.id_to_piece(i).encode()
                pieces[texts[i]] = i
        if all(scores[i].is_integer() for i in pieces.values()):
            scores = [-float(np.log(2.0 - s)) for s in scores]
        return cls.build(texts, scores, byte_ids, pieces)

    @classmethod
    def build(cls, texts: list[bytes], scores: list[float], byte_ids: list[int],
              pieces: dict[bytes, int]) -> Vocabulary:
        by_word = not any(MARKER in p.lstrip(MARKER) for p in pieces)
        return cls(texts, scores, byte_ids, Trie.of(pieces), by_word, min(scores) - UNKNOWN_PENALTY)

    def best_path(self, text: bytes) -> list[int]:
        """The pieces with the highest sum of scores; of equal ones, the first found."""
        base, check, piece = self.trie.base, self.trie.check, self.trie.piece
        scores, n = self.scores, len(text)
        unknown = self.unknown
        worst = -np.inf
        best = [worst] * (n + 1)
        best[0] = 0.0
        starts, ends = [0] * (n + 1), [-1] * (n + 1)  # of the last piece on the best path to each place, and its id
        for start in range(n):
            here = best[start]
            if here == worst:
                continue
            node = 0
            for end in range(start, n):
                child = base[node] + text[end] + 1
                if check[child] != node:
                    break
                node = child
                found = piece[child]
                if found >= 0:
                    score = here + scores[found]
                    if score > best[end + 1]:
                        best[end + 1] = score
                        starts[end + 1] = start
                        ends[end + 1] = found
            lead = text[start]
            character = start + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            # Never so where a piece covers the character, since every piece scores more.
            if here + unknown > best[character]:
                best[character] = here + unknown
                starts[character] = start
                ends[character] = -1
        ids: list[int] = []
        while n:
            start, found = starts[n], ends[n]
            if found >= 0:
                ids.append(found)
            else:
                ids += [self.byte_ids[b] for b in reversed(text[start:n])]
            n = start
        return ids[::-1]

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a text. A marker goes before it and stands for each space."""
        if not text:
            return np.empty(0, np.int32)
        marked = b" " + text.replace(MARKER, b" ")
        chunks = re.findall(rb" +[^ ]*", marked) if self.by_word else [marked]
        parts = list(map(self.known.get, chunks))
        if None in parts:
            if len(self.known) > CACHED_CHUNKS:
                self.known.clear()
            for i, chunk in enumerate(chunks):
                if parts[i] is None:
                    if (ids := self.known.get(chunk)) is None:
                        ids = array("i", self.best_path(chunk.replace(b" ", MARKER))).tobytes()
                        self.known[chunk] = ids
                    parts[i] = ids
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int] | np.ndarray) -> bytes:
        """The text of some ids: markers become spaces, the one in front goes."""
        text = b"".join(map(self.texts.__getitem__, ids)).replace(MARKER, b" ")
        return text.removeprefix(b" ")


def encode(spark: SparkSession, vocabulary: Vocabulary, text: str = "text") -> Column:
    """The struct of ``SCHEMA`` for each whole text of a column.

    ``n_bytes`` counts the ids that stand for single bytes. ``restored`` tells whether decoding
    gives the text back, which fails only for texts that hold the marker character. A null text
    has no ids, like an empty one.
    """
    shared = spark.sparkContext.broadcast(vocabulary)
    single = np.zeros(len(vocabulary.texts), bool)
    single[vocabulary.byte_ids] = True

    def run(texts: list[bytes | None]) -> dict[str, list]:
        found = [shared.value.encode(t or b"") for t in texts]
        ends = np.cumsum([0, *map(len, found)])
        ids = np.concatenate([np.empty(0, np.int32), *found])
        return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())),
                "n_ids": np.diff(ends).astype(np.int32),
                "n_bytes": np.array([single[i].sum() for i in found], np.int32),
                "restored": [shared.value.decode(i.tolist()) == (t or b"") for i, t in zip(found, texts)]}

    return per_text(spark, run, SCHEMA)(text)


def encode_documents(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The piece ids of every document. ``model`` is a SentencePiece file on the submitting
    machine; the default is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", encode(spark, Vocabulary.load(path)).alias("p")).select("doc_id", "p.*")
