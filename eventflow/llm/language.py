"""Language identification by compression: the best-fitting dictionary names the language.

Each language gets a raw-content zstandard dictionary of sample text. A text is compressed with
every dictionary, in chunks short enough for the dictionary to matter, and belongs to the
language that makes it smallest. Narrow margins mark the prediction as unreliable.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.frames import crc_modulo, per_text, read

#: Sample of a language: so many documents, a passage of so many characters from each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARACTERS = 400
#: Documents sampled of all languages together. Where there are very many, each has fewer, but at least one.
ALL_DOCUMENTS = 80_000
#: A language's documents are ranked in so many parts first, so that no task ranks all of one language.
PARTS = 64
CHUNK_BYTES = 2048
#: Short matches count: languages share long ones less than they share letters.
PARAMETERS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 3, "search_log": 4, "hash_log": 16,
              "chain_log": 16, "window_log": 19, "write_content_size": False}
#: Least lead of the best language over the next, as a share of the compressed size.
LEAST_MARGIN = 0.01
UNKNOWN = "und"

SCHEMA = "lang_pred string, score double, reliable boolean"


def learn_samples(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A bounded sample of each language's text, chosen by hash and alike on every run.

    Rows without text or language are left out, and copies of a passage count once.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")) \
        .where("lang is not null and length(text) > 0")
    most = max(1, min(SAMPLE_DOCUMENTS, ALL_DOCUMENTS // max(1, known.select("lang").distinct().count())))
    # A passage from the middle, so that openings that many documents share don't dominate.
    passage = F.expr(f"substring(text, greatest(1, cast(length(text) / 2 as int) - {SAMPLE_CHARACTERS // 2}), {SAMPLE_CHARACTERS})")
    best = Window.partitionBy("lang").orderBy("chance", "passage")
    best_of_part = Window.partitionBy("lang", F.pmod(F.xxhash64("passage"), F.lit(PARTS))).orderBy("chance", "passage")
    rows = known.select("lang", passage.alias("passage"), F.xxhash64("text").alias("chance")) \
        .groupBy("lang", "passage").agg(F.min("chance").alias("chance")) \
        .withColumn("place", F.row_number().over(best_of_part)).where(F.col("place") <= most) \
        .withColumn("place", F.row_number().over(best)).where(F.col("place") <= most) \
        .orderBy("lang", "place").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.passage)
    return {language: "\n".join(parts).lower().encode() for language, parts in samples.items()}


def language_of(spark: SparkSession, samples: Mapping[str, bytes], text: str = "text") -> Column:
    """The struct of ``SCHEMA`` for each whole text of a column.

    ``lang_pred`` is ``und`` for null texts and texts without a letter, or if there are no
    samples. ``score`` is the share of probability that the compressed sizes, read as code
    lengths, give to the language. ``reliable`` is false if another language comes close.
    """
    shared = spark.sparkContext.broadcast(dict(samples))

    def run(texts: list[bytes | None]) -> dict[str, list]:
        names = sorted(shared.value)
        parameters = zstandard.ZstdCompressionParameters(**PARAMETERS)
        compressors = []
        for name in names:
            dictionary = zstandard.ZstdCompressionDict(shared.value[name],
                                                       dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
        found: list[tuple[str, float, bool]] = []
        for text in texts:
            folded = (text or b"").decode().lower()
            if not names or not any(map(str.isalpha, folded)):
                found.append((UNKNOWN, 0.0, False))
                continue
            text = folded.encode()
            chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
            sizes = np.array([sum(len(c.compress(chunk)) for chunk in chunks) for c in compressors])
            order = np.argsort(sizes, kind="stable")
            best = sizes[order[0]]
            margin = (sizes[order[1]] - best) / best if len(names) > 1 else 1.0
            found.append((names[order[0]], float(1 / np.exp2(np.maximum(best - sizes, -1000.0)).sum()),
                          bool(margin >= LEAST_MARGIN)))
        return dict(zip(("lang_pred", "score", "reliable"), map(list, zip(*found)) if found else ([], [], [])))

    return per_text(spark, run, SCHEMA)(text)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").withColumn("held_out", crc_modulo("doc_id", 4) == 2)
    samples = learn_samples(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_of(spark, samples).alias("p")) \
        .select("doc_id", "held_out", "p.*")
