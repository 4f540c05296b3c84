"""Quality rules: word counts and repeats, and zstandard compression bands.

Text that repeats itself compresses far better than prose, and encoded or random data far
worse. Both are measured over the whole document and over fixed chunks, against limits that
depend on the length, since short texts compress worse.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import per_text, read

#: Lowest and highest accepted compressed share of a text, by its length in bytes (upper end of
#: the band). English, French, German and Spanish prose with 50 words and more lies above the lowest
#: share. Prose reaches 0.86, 0.77, 0.69, 0.63, 0.58, 0.52 and 0.46 in the bands from 128
#: bytes on, base64 text never falls below 0.83, 0.79, 0.79, 0.77, 0.75, 0.75 and 0.75. Texts with symbols
#: after every word or cell borders between them fall below prose from 1 KB on. Texts under 128 bytes say
#: too little to judge.
BANDS = (
    (128, 0.0, float("inf")),
    (256, 0.30, 0.90),
    (512, 0.50, 0.78),
    (1024, 0.49, 0.75),
    (2048, 0.47, 0.70),
    (4096, 0.447, 0.65),
    (8192, 0.43, 0.65),
    (float("inf"), 0.412, 0.60),
)
CHUNK_BYTES = 4096
#: A document fails if more than this share of its chunks lies outside the band of their length.
MAX_BAD_CHUNKS = 0.3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

WHITE_SPACE = b" \t\n\v\f\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, compressed_share double, bad_chunk_share double")


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    keys = ids[:n]
    for i in range(1, width):
        if len(codes) ** (i + 1) >= 2 ** 62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(codes) + ids[i:i + n]
    ordered = np.sort(keys)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(keys, again)
    inside = np.zeros(len(words), bool)
    for i in range(width):
        inside[i:i + n] |= starts
    return int(inside.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines that hold a word equal an earlier line."""
    if b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def outside_band(size: int, compressed: int) -> bool:
    low, high = next((low, high) for upper, low, high in BANDS if size < upper)
    return not low <= compressed / size <= high if size else False


def assess(texts: list[bytes | None]) -> dict[str, list]:
    """The measures and the verdict for each text."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for text in texts:
        text = text or b""
        words = text.split()
        repeats = repeated_words(words)
        size = len(compressor.compress(text)) if text else 0
        if len(text) > CHUNK_BYTES:
            chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
            bad = sum(outside_band(len(c), len(compressor.compress(c))) for c in chunks) / len(chunks)
        else:
            bad = float(outside_band(len(text), size))
        failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)
        rows.append((
            len(words),
            len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)),
            repeated_lines(text),
            repeats,
            failed,
            not (failed or outside_band(len(text), size) or bad > MAX_BAD_CHUNKS),
            size / len(text) if text else 0.0,
            bad,
        ))
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return dict(zip(names, map(list, zip(*rows)) if rows else [[] for _ in names]))


def quality(spark: SparkSession, text: str = "text") -> Column:
    """The struct of ``SCHEMA`` for each text of a column.

    Null and empty texts have no words and fail the base rules. Words are runs of characters
    other than ASCII white space.
    """
    return per_text(spark, assess, SCHEMA)(text)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return docs.where(quality(docs.sparkSession)["kept"])


def assess_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict."""
    docs = read(spark, folder, "documents")
    return docs.select("doc_id", quality(spark).alias("q")).select("doc_id", "q.*")
