"""Best-fit packing of tokenized documents into training sequences, with certified bin counts.

Each partition packs its pieces by best-fit decreasing and compares the number of sequences
with a lower bound from dual feasible functions. Partitions that miss their bound, and the
emptiest sequence of every other one, hand their documents on: these are dealt anew over fewer
partitions and packed again, until one partition is left.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import on_arrow, read, stored

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
#: Pieces that one task packs, and how often partitions that miss their bound try again.
TASK_PIECES = 50_000
EXCHANGES = 4
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 800_000

#: The printable character that stands for each byte in the vocabulary.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARACTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(0x100)).difference(PRINTABLE)))} | {0x20: 0x20}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds:
    """Token ids of white-space separated words, as little-endian unsigned 32-bit numbers.

    The vocabulary never joins text across white space, so a text's ids are its words' ids in a
    row, and each word is tokenized once. New words go to the tokenizer together. Words of letters
    alone are normalized here and end with their first word-end token; a full stop or comma after
    them is a token of its own. All others are divided by a control character that has an id too.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.known: dict[bytes, bytes] = {}
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.divider_id, = self.ids("\x01")
        self.marks = {mark: self.ids(mark.decode()).tobytes() for mark in (b".", b",")}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: list[bytes]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        letters, marked, others = [], [], []
        for word, text in zip(words, b" ".join(words).decode().split(" ")):
            if text.isalpha():
                letters.append(word)
            elif word[-1:] in self.marks and text[:-1].isalpha():
                marked.append(word)
            else:
                others.append(word)
        letters = list(set(letters).union(w[:-1] for w in marked if w[:-1] not in self.known))
        text = unicodedata.normalize("NFC", b" ".join(letters).decode())
        ids = np.array(self.plain.encode(text.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS),
                                         add_special_tokens=False).ids, "<u4")
        ends = self.ends_word[ids]
        # The tokenizer has one lower-case sigma, and may make a mark of a letter.
        if "\u03a3" in text or not text.lower().replace(" ", "a").isalpha():
            others += letters
        elif letters:
            self.remember(letters, ids, ends)
        odd = [w for w in others if b"\x01" in w]
        self.known.update((w, self.ids(w.decode()).tobytes()) for w in odd)
        if plain := list(set(others).difference(odd)):
            ids = self.ids(b" \x01 ".join([*plain, b""]).decode())
            self.remember(plain, ids, ids == self.divider_id, divider=4)
        self.known.update((w, self.known[w[:-1]] + self.marks[w[-1:]]) for w in marked)

    def remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, divider: int = 0) -> None:
        """Cuts the ids after each end; ``divider`` bytes before the cut are no part of the word."""
        data, start = ids.tobytes(), 0
        for word, end in zip(words, (4 * np.flatnonzero(ends) + 4).tolist(), strict=True):
            self.known[word] = data[start:end - divider]
            start = end

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        parts = list(map(self.known.get, words))
        if None in parts:
            self.learn(list({w for w, p in zip(words, parts) if p is None}))
            parts = [self.known[w] if p is None else p for w, p in zip(words, parts)]
        return b"".join(parts)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The vocabulary of a file, once per worker."""
    return WordIds(path)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Documents as token pieces of at most ``capacity`` ids, a separator ending each document.

    Only longer documents are cut. A null text is empty and gives the separator alone. Columns:
    ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length`` and the
    CRC-32 of the ids.
    """
    end = np.array([SEPARATOR_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or b"") + end
                for piece, i in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[i:i + 4 * capacity]
                    rows.append((doc_id, piece, i // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows), kinds)],
                    names=[f.split()[0] for f in PIECES.split(", ")])

    return on_arrow(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), run, PIECES)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can go below, from two dual feasible functions.

    A function is dual feasible if the lengths of any full bin map to at most one; the mapped
    lengths then add up to at most the number of bins.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    total, weight = np.cumsum(counts), np.cumsum(counts * sizes)
    # Lengths over capacity - p count as a whole bin, those under p as nothing.
    p = np.arange(capacity // 2 + 1)
    whole = total[-1] - total[capacity - p]
    middle = weight[capacity - p] - np.where(p > 0, weight[p - 1], 0)
    best = int(np.max(whole + -(-middle // capacity)))
    # Lengths round down to multiples of 1/k unless (k + 1) times the length is whole.
    for k in range(1, 33):
        scaled = (k + 1) * sizes
        mapped = np.where(scaled % capacity == 0, scaled * k, scaled // capacity * capacity * (k + 1))
        best = max(best, -(-int((mapped * counts).sum()) // (capacity * k * (k + 1))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Best-fit decreasing. Returns each length's bin and offset, and the bins' free space."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s: a bin with s free places is there
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            found = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, found = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = found, capacity - space
        free[found] = left = space - size
        if left:
            by_space[left].append(found)
            spaces |= 1 << left
    return bins, offsets, free


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, task_pieces: int = TASK_PIECES,
         exchanges: int = EXCHANGES) -> DataFrame:
    """Places pieces (``doc_id``, ``piece``, ``length``, ...) in sequences of ``capacity`` ids.

    Adds ``sequence_id``, the ``offset`` in the sequence, without gaps from 0, and ``certified``:
    whether the sequence comes from a partition that used as few sequences as its lower bound.
    """
    pieces = stored(pieces)
    fields = [f"{n} {t}" for n, t in pieces.dtypes]
    schema = ", ".join([*fields, "sequence_id long", "offset long", "certified boolean", "open boolean"])

    def one_round(number: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            held = list(batches)
            if not held:
                return
            table = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("piece", "ascending")])
            lengths = table["length"].to_numpy()
            bins, offsets, free = best_fit(lengths, capacity)
            spare = np.array(free)
            certified = len(free) == least_bins(lengths, capacity)
            if last:
                open_bins = np.zeros(len(free), bool)
            elif certified or number >= exchanges:
                open_bins = (np.arange(len(free)) == spare.argmax()) & (spare > 0)
            else:
                open_bins = spare > 0
            first = (number << 56) + (TaskContext.get().partitionId() << 32)
            for column, values in (("sequence_id", bins + first), ("offset", offsets),
                                   ("certified", np.full(len(bins), certified)), ("open", open_bins[bins])):
                table = table.append_column(column, pa.array(values))
            yield from table.to_batches(max_chunksize=50_000)
        return run

    left, count, done = pieces, pieces.count(), []
    tasks = -(-count // task_pieces)
    for number in range(64):
        last = tasks <= 1
        dealt = left.repartition(max(tasks, 1), "doc_id", "piece")
        packed = stored(on_arrow(dealt, one_round(number, last), schema))
        done.append(packed.where("not open").drop("open"))
        if last:
            break
        left = packed.where("open").select(*pieces.columns)
        tasks = min(tasks // 2, -(-left.count() // task_pieces))
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 ids, one row for each piece of a document."""
    return pack_texts(read(spark, folder, "documents"), tokenizer)


def pack_texts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``docs`` cut into pieces and packed. ``tokenizer`` is a vocabulary file that all executors
    can read; the default is ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(cut_pieces(docs, path))
