"""Language-model scores from a hierarchical Pitman-Yor process over words.

Every context is a restaurant of a Chinese-restaurant process: words are dishes, tokens are
customers, and each table sends one customer to the parent restaurant, which is a shorter
context. Every previous word is a context of its own; those that end in the same two bytes share a
parent, and all parents share the root over single words. Seatings are drawn by Gibbs sampling and the predictive probabilities of
several draws are averaged.

The work is spread by word, but tokens stay with their documents: a block of documents sends each
(word, context) once, with its count, and gets its averaged probability back. A partition adds up the
counts as they arrive, so a frequent word takes no more memory than the contexts it occurs in. The
restaurants' totals are a table spread by restaurant: partitions ask for those they need.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.frames import crc_modulo, on_arrow, read, stored

#: Restaurant of the root. The upper 16 bits of the others are the ending, the lower 48 the word's hash, or
#: zeros for the ending's own restaurant.
ROOT = np.uint64(2 ** 64 - 1)
#: Concentration of the contexts, the endings and the root.
STRENGTHS = (5.0, 5.0, 1.0)
BURN_IN = 2
DRAWS = 4

BLOCK_TOKENS = 2_000_000
BLOCK_DOCUMENTS = 30_000
#: Text whose words one partition seats.
PARTITION_BYTES = 40_000_000
LEAST_PARTITIONS = 12
ADD_UP_FROM = 1_000_000

#: No word contains white space.
END = b" "
START = b"  "

#: Counts for a bucket, or (without a bucket) a block's documents and their tokens.
PAYLOAD = ("bucket int, block long, words binary, uses binary, contexts binary, places binary, counts binary, "
           "doc_ids array<long>, lengths binary, tokens binary")
#: A partition's part of the totals of an owner's restaurants. It asks for their sums.
SHARE = "owner int, asker long, contexts binary, customers binary, tables binary"
SUMS = "asker long, owner int, customers binary, tables binary"
#: Answer of a bucket to a block: training tokens of each word, and the probability of each (word, context)
#: as the number of steps that its log10 lies below 0.
ANSWER = "bucket int, block long, seen binary, steps binary"
STEPS = 500
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """Compressed with all first bytes together, all second bytes, and so on: high bytes are alike."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def packed_rising(values: np.ndarray) -> bytes:
    """``packed`` for whole numbers that mostly rise: the steps between them are smaller."""
    return packed(np.diff(values, prepend=values.dtype.type(0)))


def unpacked_rising(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpacked(data, kind), dtype=kind)


def context_of(word: bytes, digest: int) -> int:
    """The restaurant of the tokens after a word. 32 bits of its hash tell it from words of the same ending."""
    return int.from_bytes(word[-2:], "big") << 48 | (digest >> 32 or 1) << 16


def owners_of(restaurants: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """The restaurants' places in order of their owners, and where each owner's begin and end."""
    owner = ((restaurants * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(owners)
    order = np.argsort(owner, kind="stable")
    return order, np.searchsorted(owner[order], np.arange(owners + 1))


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)


def arrow(schema: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))])


class Block:
    """Documents read so far, as numbered words."""

    def __init__(self) -> None:
        self.number = {END: 0, START: 1}
        self.words = []
        self.doc_ids: list[int | None] = []
        self.training: list[bool] = []
        self.tokens = 0

    def add(self, doc_id: int | None, training: bool, text: bytes) -> None:
        number = self.number
        found = [number.setdefault(w, len(number)) for w in text.lower().split()]
        self.words.append(np.array([1, *found, 0], np.int32))
        self.doc_ids.append(doc_id)
        self.training.append(training)
        self.tokens += len(found) + 1

    def full(self) -> bool:
        return self.tokens >= BLOCK_TOKENS or len(self.words) >= BLOCK_DOCUMENTS

    def payloads(self, block: int, buckets: int) -> pa.RecordBatch:
        """Each bucket's words with their contexts and training counts, and the block's tokens.

        A token is the place of its (word, context) in the order of bucket, word and context.
        """
        digests = np.fromiter((xxhash.xxh64_intdigest(w) for w in self.number), np.uint64, len(self.number))
        contexts = np.fromiter((context_of(w, int(h)) for w, h in zip(self.number, digests)),
                               np.uint64, len(self.number))
        digests >>= np.uint64(16)
        lengths = np.array([len(p) - 1 for p in self.words], np.uint32)
        word = np.concatenate([p[1:] for p in self.words])
        contexts, place = np.unique(contexts, return_inverse=True)
        before = np.concatenate([place[p[:-1]] for p in self.words])

        bucket = (digests % np.uint64(buckets)).astype(np.int64)
        by_bucket = np.lexsort((digests, bucket))
        rank = np.empty(len(digests), np.int64)
        rank[by_bucket] = np.arange(len(digests))
        pairs, tokens = np.unique((rank[word] << 32) | before, return_inverse=True)
        counts = np.bincount(tokens, np.repeat(self.training, lengths), len(pairs)).astype(np.uint32)
        uses = np.bincount(pairs >> 32, minlength=len(digests)).astype(np.uint32)
        before = (pairs & 0xFFFFFFFF).astype(np.uint32)
        # The start of a document is a context and never a token.
        by_bucket, uses = by_bucket[uses > 0], uses[uses > 0]
        word_ends = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
        pair_ends = np.r_[0, np.cumsum(uses, dtype=np.int64)][word_ends]
        # A score is a sum over a document's tokens, so their order is free, and in ascending order they pack best.
        documents = np.repeat(np.arange(len(lengths)) << 32, lengths)
        tokens = (np.sort(documents | tokens) & 0xFFFFFFFF).astype(np.uint32)
        rows = [(None, block, None, packed(uses), None, None, None, self.doc_ids, packed(lengths), packed_rising(tokens))]
        for b in range(buckets):
            w, t = (slice(*ends[b:b + 2]) for ends in (word_ends, pair_ends))
            if w.start < w.stop:
                own, places = np.unique(before[t], return_inverse=True)
                rows.append((b, block, packed_rising(digests[by_bucket[w]]), packed(uses[w]), packed_rising(contexts[own]),
                             packed(places.astype(np.uint32)), packed(counts[t]), None, None, None))
        return batch_of(rows, arrow(PAYLOAD))


def spread(docs: DataFrame, training: Column, buckets: int) -> DataFrame:
    """The payloads of all documents, with counts for ``buckets`` partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        numbers = itertools.count(TaskContext.get().partitionId() << 24)
        block = Block()
        for batch in batches:
            for doc_id, learn, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                block.add(doc_id, learn, text.as_py() or b"")
                if block.full():
                    yield block.payloads(next(numbers), buckets)
                    block = Block()
        if block.words:
            yield block.payloads(next(numbers), buckets)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(training, F.lit(False)),
                       F.col("text").cast("binary"))
    return stored(on_arrow(rows, run, PAYLOAD))


@dataclass
class Totals:
    """Customers and tables of a partition's restaurants, training tokens and words, and discounts."""

    customers: np.ndarray
    tables: np.ndarray
    tokens: int
    words: int
    discounts: tuple[float, float, float]


def seat(customers: np.ndarray, new: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Draws the number of tables for each dish by seating its customers anew, one after the other.

    ``new`` weighs a new table. From the 16th customer on, they come in groups of an eighth of
    those seated.
    """
    tables = (customers > 0).astype(np.int64)
    at, seated = np.flatnonzero(customers > 1), 1
    while len(at):
        group = np.minimum(max(1, seated // 8), customers[at] - seated)
        weight = new[at]
        chance = weight / (weight + seated - discount * tables[at])
        tables[at] += random.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 8)
        at = at[customers[at] > seated]
    return tables


def rare(counts: np.ndarray) -> tuple[int, int]:
    """The numbers of dishes with one and with two customers."""
    return np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)


def discount(once: int, twice: int) -> float:
    return float(np.clip((once + 0.5) / (once + 2 * twice + 1), 0.05, 0.95))


def keys_of(payload: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of word and context for each count, the word and the context."""
    words = np.repeat(unpacked_rising(payload["words"], np.uint64), unpacked(payload["uses"], np.uint32))
    contexts = unpacked_rising(payload["contexts"], np.uint64)[unpacked(payload["places"], np.uint32)]
    return words * np.uint64(0x9E3779B97F4A7C15) + contexts, words, contexts


def add_up(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Each key once, in ascending order, with its word and context and the sum of its counts."""
    keys, words, contexts, counts = (np.concatenate(p) for p in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    first = order[starts]
    return keys[starts], words[first], contexts[first], np.add.reduceat(counts[order], starts, dtype=np.int64)


class Words:
    """The counts of a partition's words and the seating of their customers."""

    def __init__(self, payloads: Iterable[dict]) -> None:
        parts: list[tuple[np.ndarray, ...]] = []
        for p in payloads:
            parts.append((*keys_of(p), unpacked(p["counts"], np.uint32)))
            # Adding up whenever the new counts outnumber the sums bounds memory by the sums.
            if sum(len(part[0]) for part in parts[1:]) > max(len(parts[0][0]), ADD_UP_FROM):
                parts = [add_up(parts)]
        self.keys, words, contexts, counts = add_up(parts)
        # An entry of an ending covers the entries of its contexts, one of the root those of a word.
        endings = (words << np.uint64(16)) | (contexts >> np.uint64(48))
        order = np.argsort(endings)
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.counts, contexts, endings = counts[order], contexts[order], endings[order]
        self.ending_starts = np.flatnonzero(np.r_[True, endings[1:] != endings[:-1]])
        self.to_ending = np.cumsum(np.r_[False, endings[1:] != endings[:-1]])
        words = endings[self.ending_starts] >> np.uint64(16)
        self.word_starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        self.to_word = np.cumsum(np.r_[False, words[1:] != words[:-1]])
        contexts, self.context = np.unique(contexts, return_inverse=True)
        above, self.ending = np.unique(endings[self.ending_starts] << np.uint64(48), return_inverse=True)
        self.ending += len(contexts)
        #: The contexts, then the endings, then the root.
        self.restaurants = np.r_[contexts, above, ROOT]
        self.levels = np.repeat([0, 1, 2], [len(contexts), len(above), 1])
        self.uses = np.add.reduceat(np.add.reduceat(self.counts, self.ending_starts), self.word_starts)
        self.tables = [(self.counts > 0).astype(np.int64), None, None]
        self.tables[1] = (np.add.reduceat(self.tables[0], self.ending_starts) > 0).astype(np.int64)
        self.tables[2] = (self.uses > 0).astype(np.int64)

    def customers(self) -> list[np.ndarray]:
        return [self.counts, np.add.reduceat(self.tables[0], self.ending_starts),
                np.add.reduceat(self.tables[1], self.word_starts)]

    def find(self, payload: dict) -> np.ndarray:
        """The entry of each count of a payload."""
        return self.place[np.searchsorted(self.keys, keys_of(payload)[0])]

    def places(self) -> tuple[np.ndarray, np.ndarray, int]:
        """The restaurant of every entry, by level."""
        return self.context, self.ending, len(self.restaurants) - 1

    def totals(self) -> Totals:
        """This partition's part of the totals."""
        n, own = len(self.restaurants), self.customers()
        places = [np.broadcast_to(p, len(c)) for p, c in zip(self.places(), own)]
        customers, tables = (sum(np.bincount(p, v, n) for p, v in zip(places, values)) for values in (own, self.tables))
        return Totals(customers, tables, int(self.uses.sum()), np.count_nonzero(self.uses),
                      tuple(discount(*rare(c)) for c in own))

    def grown(self, start: Totals, own: Totals) -> Totals:
        """The totals of all partitions, which were ``start`` when this partition's were ``own``.

        A partition holds a random part of the words, so the others' seating grows as its own does in
        restaurants of the same level and about the same size.
        """
        now = self.totals()
        sizes = self.levels * 64 + np.frexp(start.customers)[1]

        def growth(after: np.ndarray, before: np.ndarray) -> np.ndarray:
            after, before = np.bincount(sizes, after), np.bincount(sizes, before)
            return np.divide(after, before, out=np.ones(len(after)), where=before > 0)[sizes]

        return Totals(start.customers * growth(now.customers, own.customers),
                      start.tables * growth(now.tables, own.tables), start.tokens, start.words, start.discounts)

    def predict(self, totals: Totals) -> list[np.ndarray]:
        """Probability of every entry's word in its context, its ending, and the root."""
        above = np.full(len(self.uses), 1 / (totals.words + 1))
        found: list[np.ndarray] = []
        levels = zip(self.places(), self.customers(), self.tables, totals.discounts, STRENGTHS)
        for spread_from, (place, customers, tables, d, strength) in zip((None, self.to_word, self.to_ending),
                                                                        reversed(list(levels))):
            if spread_from is not None:
                above = above[spread_from]
            size = strength + totals.customers[place]
            above = (np.maximum(customers - d * tables, 0) + (strength + d * totals.tables[place]) * above) / size
            found.append(above)
        return found[::-1]

    def sweep(self, totals: Totals, random: np.random.Generator) -> None:
        """Seats the customers of every dish anew, given the totals of all restaurants."""
        _, in_ending, in_root = self.predict(totals)
        parents = (in_ending[self.to_ending], in_root[self.to_word], np.full(len(self.uses), 1 / (totals.words + 1)))
        for level, (place, parent) in enumerate(zip(self.places(), parents)):
            d = totals.discounts[level]
            weight = (STRENGTHS[level] + d * totals.tables[place]) * parent
            self.tables[level] = seat(self.customers()[level], weight, d, random)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def counts_of(blocks: DataFrame) -> DataFrame:
    return blocks.where("bucket is not null").select("bucket", "block", "words", "uses", "contexts", "places", "counts")


def shares(asker: int | None, restaurants: np.ndarray, customers: np.ndarray, tables: np.ndarray,
           owners: int) -> Iterator[tuple]:
    """A row of ``SHARE`` for each owner of some of the restaurants."""
    order, ends = owners_of(restaurants, owners)
    for owner, (start, end) in enumerate(itertools.pairwise(ends)):
        if start < end:
            own = order[start:end]
            yield owner, asker, packed_rising(restaurants[own]), packed(customers[own]), packed(tables[own])


def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums over all shares of an owner's restaurants, for each partition in the order of its share."""
    rows = list(rows_of(batches))
    if not rows:
        return
    asked = [unpacked_rising(r["contexts"], np.uint64) for r in rows]
    restaurants, at = np.unique(np.concatenate(asked), return_inverse=True)
    sums = [np.bincount(at, np.concatenate([unpacked(r[k], float) for r in rows])) for k in ("customers", "tables")]
    ends = np.cumsum([len(a) for a in asked])
    for row, own, end in zip(rows, asked, ends):
        yield batch_of([(row["asker"], row["owner"], *(packed(s[at[end - len(own):end]]) for s in sums))], arrow(SUMS))


def received(sums: list[dict], restaurants: np.ndarray, owners: int) -> list[np.ndarray]:
    """Customers and tables of the restaurants from the owners' answers."""
    order, found = owners_of(restaurants, owners)[0], []
    for name in ("customers", "tables"):
        values = np.empty(len(restaurants))
        values[order] = np.concatenate([unpacked(r[name], float) for r in sorted(sums, key=lambda r: r["owner"])])
        found.append(values)
    return found


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Scores every document with a model of those for which ``training`` is true.

    Words are runs of characters other than ASCII white space, with A-Z in lower case; a
    document's end counts as a token, so an empty or null text has one. Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the log10
    probability under additively smoothed word counts) and ``score`` (under the model). All words
    never seen in training share one outcome. Rows with equal ``doc_id`` are scored apart.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(LEAST_PARTITIONS, -(-size // PARTITION_BYTES))
    blocks = spread(docs, training, buckets)
    counts = counts_of(blocks).repartitionById(buckets, F.col("bucket"))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each partition's part of the totals, with one table for each dish."""
        payloads = rows_of(batches)
        first = next(payloads, None)
        if first is None:
            return
        words = Words(itertools.chain([first], payloads))
        own = words.totals()
        numbers = [own.tokens, own.words, *itertools.chain(*map(rare, words.customers()))]
        yield batch_of([(None, first["bucket"], None, None, None, numbers),
                        *((*row, None) for row in shares(first["bucket"], words.restaurants, own.customers,
                                                         own.tables, buckets))], arrow(SHARE + ", numbers array<long>"))

    started = stored(on_arrow(counts, begin, SHARE + ", numbers array<long>"))
    numbers = [r.numbers for r in started.where("owner is null").select("numbers").collect()]
    if not numbers:
        return docs.sparkSession.createDataFrame([], SCORES).withColumn("train_tokens", F.lit(0))
    known, n_words, *rares = map(sum, zip(*numbers))
    discounts = tuple(discount(*rares[i:i + 2]) for i in (0, 2, 4))
    started = started.where("owner is not null").drop("numbers")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answers every block. Its packed question is kept until all counts are added up: that is a few
        bytes for each (word, context), and a partition has the words of ``PARTITION_BYTES``."""
        sums: list[dict] = []
        questions: list[dict] = []

        def noted() -> Iterator[dict]:
            for row in rows_of(batches):
                if row["owner"] is not None:
                    sums.append(row)
                    continue
                questions.append({k: row[k] for k in ("bucket", "block", "words", "uses", "contexts", "places")})
                yield row

        payloads = noted()
        first = next(payloads, None)
        if first is None:
            return
        words, random = Words(itertools.chain([first], payloads)), np.random.default_rng(first["bucket"])
        own, (customers, tables) = words.totals(), received(sums, words.restaurants, buckets)
        start = Totals(customers, tables, known, n_words, discounts)
        chance = np.zeros(len(words.counts))
        for draw in range(BURN_IN + DRAWS):
            words.sweep(words.grown(start, own), random)
            if draw >= BURN_IN:
                chance += words.predict(words.grown(start, own))[0] / DRAWS
        steps = np.clip(np.rint(-STEPS * np.log10(chance)), 0, 65535).astype(np.uint16)
        seen = words.uses[words.to_word][words.to_ending]
        for p in questions:
            at, uses = words.find(p), unpacked(p["uses"], np.uint32)
            yield batch_of([(p["bucket"], p["block"], packed(seen[at[np.cumsum(uses) - uses]]), packed(steps[at]))],
                           arrow(ANSWER))

    def add(block: pa.Table) -> pa.Table:
        """Sums over the tokens of each document of a block."""
        rows = block.to_pylist()
        own = next(r for r in rows if r["tokens"] is not None)
        answers = sorted((r for r in rows if r["bucket"] is not None), key=lambda r: r["bucket"])
        seen = np.repeat(np.concatenate([unpacked(a["seen"], np.int64) for a in answers]),
                         unpacked(own["uses"], np.uint32))
        modelled = np.concatenate([unpacked(a["steps"], np.uint16) for a in answers]) / -STEPS
        base = np.log10((seen + 0.5) / (known + 0.5 * (n_words + 1)))
        tokens, lengths = unpacked_rising(own["tokens"], np.uint32), unpacked(own["lengths"], np.uint32)
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        sums = [np.add.reduceat(v[tokens], starts) for v in ((seen > 0).astype(np.int64), base, modelled)]
        return pa.table([pa.array(own["doc_ids"], pa.int64()), pa.array(lengths.astype(np.int64)), *map(pa.array, sums)],
                        names=[f.split()[0] for f in SCORES.split(", ")])

    totals = on_arrow(started.repartitionById(buckets, F.col("owner")), sum_up, SUMS) \
        .withColumn("bucket", F.col("asker").cast("int")).drop("asker")
    answers = stored(on_arrow(counts_of(blocks).unionByName(totals, allowMissingColumns=True)
                              .repartitionById(buckets, F.col("bucket")), finish, ANSWER))
    own = blocks.where("tokens is not null").select("block", "uses", "doc_ids", "lengths", "tokens")
    return own.unionByName(answers, allowMissingColumns=True).groupBy("block").applyInArrow(add, SCORES) \
        .select("doc_id", "n_tokens", "n_known", F.lit(known).cast("long").alias("train_tokens"), "base_score", "score")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score and perplexity, learned from four fifths of the documents."""
    held_out = crc_modulo("doc_id", 5) == 1
    scores = score(read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", F.expr("pow(10, -score / n_tokens)").alias("perplexity"))
