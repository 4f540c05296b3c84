"""Toxicity classifier: a small convolutional network over hashed word embeddings.

Filters of several widths run over the words of a whole text, and the strongest response of
each filter decides. The network is trained in numpy on a bounded sample of labelled documents;
the threshold is set for each language, told from the words of the text itself.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import crc_modulo, per_text, read

#: Labelled documents to learn from, and the longest text among them in characters.
SAMPLE_DOCUMENTS = 12_000
SAMPLE_CHARACTERS = 50_000
#: A hashed word gets an embedding if so many sample documents hold it; all others share one.
LEAST_DOCUMENTS = 4

#: A word's embedding is the sum of its own and those of its first so many characters.
BEGINNINGS = (5,)
EMBEDDING = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
STEPS = 1000
BATCH = 32
RATE = 0.01
#: Share of words blanked in each step, so that no single word carries a document.
DROPPED = 0.3
#: Share of the sample kept for the thresholds, and the toxic texts in it that a language needs
#: for a threshold of its own.
CALIBRATION = 0.25
LEAST_TOXIC = 10

#: Letter case and ASCII punctuation do not matter.
FOLD = bytes(ord(chr(i).lower()) if chr(i).isalnum() or i >= 0x80 else 0x20 for i in range(128)) \
    + bytes(range(128, 256))

SCHEMA = "score double, predicted int"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def forms(word: bytes) -> list[int]:
    """Hashes of a word and of its beginnings, which inflected and compound words share."""
    text = word.decode(errors="replace")
    return [zlib.crc32(word), *(zlib.crc32(b"%d:%s" % (n, text[:n].encode())) for n in BEGINNINGS)]


def pad(ids: np.ndarray) -> np.ndarray:
    """Room for the widest filter at the last word."""
    return np.concatenate([ids, np.zeros((max(WIDTHS) - 1, ids.shape[1]), np.int32)])


@dataclass
class Network:
    """Embedding rows by word hash, filters, output weights, and thresholds by language."""

    rows: dict[int, int]
    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float
    language_words: np.ndarray
    thresholds: np.ndarray
    seen: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Embedding rows of each word's forms; row 0 stands for all forms without one."""
        found = list(map(self.seen.get, words))
        if None in found:
            if len(self.seen) > 500_000:
                self.seen.clear()
            for i, row in enumerate(found):
                if row is None:
                    found[i] = self.seen[words[i]] = tuple(self.rows.get(h, 0) for h in forms(words[i]))
        return np.fromiter(chain.from_iterable(found), np.int32).reshape(-1, 1 + len(BEGINNINGS))

    def responses(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in the text and where it is."""
        padded = pad(ids)
        words = self.embeddings[padded].sum(axis=1)
        best, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            parts = words @ weights.reshape(EMBEDDING, width * FILTERS)
            total = parts[:len(ids), :FILTERS].copy()
            for k in range(1, width):
                total += parts[k:k + len(ids), k * FILTERS:(k + 1) * FILTERS]
            at = total.argmax(axis=0)
            places.append(at)
            best.append(total[at, np.arange(FILTERS)])
        return np.concatenate(best), np.concatenate(places)

    def raw(self, ids: np.ndarray) -> float:
        if not len(ids):
            return self.bias
        return float(np.maximum(self.responses(ids)[0], 0) @ self.output + self.bias)

    def language(self, ids: np.ndarray) -> int:
        """The language whose documents used such words most, as a column of ``thresholds``."""
        return int(self.language_words[ids[:, 0]].sum(axis=0).argmax())

    def score(self, text: bytes | None) -> float:
        """Between 0 and 1; 0.5 is the threshold of the text's language."""
        ids = self.encode(words_of(text))
        value = self.raw(ids) - self.thresholds[self.language(ids)]
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def train(texts: list[bytes | None], toxic: list[int], languages: list[str | None]) -> Network:
    """Fits a network to labelled texts. Without both labels it always predicts the one there is."""
    random = np.random.default_rng(7)
    held = random.random(len(texts)) < CALIBRATION
    counts: dict[int, int] = {}
    for text, out in zip(texts, held):
        if not out:
            for word in {h for w in set(words_of(text)) for h in forms(w)}:
                counts[word] = counts.get(word, 0) + 1
    rows = {w: i + 1 for i, w in enumerate(sorted(w for w, n in counts.items() if n >= LEAST_DOCUMENTS))}
    names = sorted({x for x in languages if x is not None}) or [""]
    embeddings = random.normal(0, 0.3, (len(rows) + 1, EMBEDDING)).astype(np.float32)
    embeddings[0] = 0
    filters = [random.normal(0, 0.3, (EMBEDDING, w, FILTERS)).astype(np.float32) for w in WIDTHS]
    output = np.tile(np.array([1, 1, 1, -1], np.float32), FILTERS * len(WIDTHS) // 4) * 0.5
    network = Network(rows, embeddings, filters, output, -2.0,
                      np.zeros((len(rows) + 1, len(names)), np.float32), np.zeros(len(names)))
    coded = [network.encode(words_of(text)) for text in texts]
    learn_language_words(network, coded, languages, names)

    y = np.array(toxic, np.float32)
    fit = np.flatnonzero(~held)
    pools = [fit[y[fit] == label] for label in (0, 1)]
    if not all(map(len, pools)):
        network.bias = 30.0 if len(y) and y.all() else -30.0
        network.output[:] = 0
        return network
    descend(network, coded, pools, random)
    set_thresholds(network, coded, y, np.flatnonzero(held))
    return network


def learn_language_words(network: Network, coded: list[np.ndarray], languages: list[str | None],
                         names: list[str]) -> None:
    """Log frequency of each word in each language; words without an embedding count for none."""
    uses = np.full(network.language_words.shape, 0.1)
    for ids, language in zip(coded, languages):
        if language is not None:
            np.add.at(uses[:, names.index(language)], ids[:, 0], 1)
    network.language_words[:] = np.log(uses / uses.sum(axis=0))
    network.language_words[0] = 0


def descend(network: Network, coded: list[np.ndarray], pools: list[np.ndarray],
            random: np.random.Generator) -> None:
    """Adam on the logistic loss, with as many toxic texts as others in each batch."""
    bias = np.array([network.bias], np.float32)
    weights = [network.embeddings, *network.filters, network.output, bias]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        slopes = [np.zeros_like(w) for w in weights]
        for i in range(BATCH):
            label = i % 2
            ids = coded[random.choice(pools[label])]
            if not len(ids):
                continue
            ids = np.where(random.random(ids.shape) < DROPPED, 0, ids)
            response, places = network.responses(ids)
            active = np.maximum(response, 0)
            value = np.clip(active @ network.output + bias[0], -30, 30)
            slope = (1 / (1 + np.exp(-value)) - label) / BATCH
            slopes[-1] += slope
            slopes[-2] += slope * active
            back = slope * network.output * (response > 0)
            padded = pad(ids)
            for k, width in enumerate(WIDTHS):
                part = slice(k * FILTERS, (k + 1) * FILTERS)
                under = padded[places[part, None] + np.arange(width)]
                slopes[1 + k] += np.einsum("f,fwe->ewf", back[part], network.embeddings[under].sum(axis=2))
                to_words = np.einsum("f,ewf->fwe", back[part], network.filters[k])
                np.add.at(slopes[0], under, to_words[:, :, None])
        slopes[0][0] = 0
        for w, g, m, v in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    network.bias = float(bias[0])


def best_threshold(values: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with fewest errors; of several, the middle of the widest range."""
    order = np.argsort(values)
    values, toxic = values[order], toxic[order]
    errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum((1 - toxic)[::-1])[::-1], 0]
    edges = np.r_[values[0] - 2, values, values[-1] + 2]
    width = np.where(errors == errors.min(), edges[1:] - edges[:-1], -1)
    cut = int(width.argmax())
    return float(edges[cut] + edges[cut + 1]) / 2


def set_thresholds(network: Network, coded: list[np.ndarray], toxic: np.ndarray,
                   held: np.ndarray) -> None:
    """A threshold for each language with enough toxic texts, and a common one for the rest."""
    if toxic[held].sum() < LEAST_TOXIC:
        return
    values = np.array([network.raw(coded[i]) for i in held])
    spoken = np.array([network.language(coded[i]) for i in held])
    network.thresholds[:] = best_threshold(values, toxic[held])
    for language in range(len(network.thresholds)):
        own = spoken == language
        if toxic[held][own].sum() >= LEAST_TOXIC:
            network.thresholds[language] = best_threshold(values[own], toxic[held][own])


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Network:
    """Trains on a bounded sample of the labelled documents, chosen by hash.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null are left out, and a document with
    several labels is toxic if one says so.
    """
    chosen = labels.where("doc_id is not null and toxic is not null") \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "lang") \
        .where(F.length("text") <= SAMPLE_CHARACTERS) \
        .join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").collect()
    return train([bytes(r.text) for r in rows], [int(r.toxic) for r in rows], [r.lang for r in rows])


def toxicity(spark: SparkSession, network: Network, text: str = "text") -> Column:
    """The struct of ``SCHEMA`` for each whole text of a column; null and empty texts get the
    score of a text in which no filter responds."""
    network.seen.clear()
    shared = spark.sparkContext.broadcast(network)

    def run(texts: list[bytes | None]) -> dict[str, list]:
        scores = [shared.value.score(text) for text in texts]
        return {"score": scores, "predicted": np.array([s >= 0.5 for s in scores], np.int32)}

    return per_text(spark, run, SCHEMA)(text)


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not predicted toxic, with all their columns, by a network trained on the
    labelled ones among them."""
    spark = docs.sparkSession
    return docs.where(toxicity(spark, learn_toxicity(docs, labels))["predicted"] == 0)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    docs = read(spark, folder, "documents")
    labels = read(spark, folder, "labels").where(crc_modulo("doc_id", 5) != 0)
    network = learn_toxicity(docs, labels)
    return docs.select("doc_id", (crc_modulo("doc_id", 5) == 0).alias("held_out"),
                       toxicity(spark, network).alias("p")).select("doc_id", "held_out", "p.*")
