"""The corpus operators on small made-up rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import base64
import gzip
import glob
import os
import struct
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventflow.llm import language, neighbours, packing, pieces, preferences, quality_rules, simhash, toxicity
from eventflow.llm import web_archive, word_model
from tests.conftest import spark

DOCS = "doc_id long, text string, lang string, source string, length int, bits int"
#: Made-up texts with the odd cases: null, empty, white space, repeated rows, special strings.
ODD = [None, "", " \n\t", "a", "a b", "Straße ΣΑΣ, İx é.", "x" * 5000, "\x01 q\x01z . ,", "it's <|endoftext|> 'll",
       "one two three " * 3000, "one two three " * 3000, "😀 👍🏽 ▁ 12"]


def docs(spark, texts, first=0, lang=None):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(first + i, t, lang, "s", 1, 2) for i, t in enumerate(texts)], DOCS)


def words(seed, count, stems=("ba", "do", "ki", "lu", "me", "no", "ra", "si", "tu", "ve")):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(stems, 3)) for _ in range(count))


def prose(seed, count):
    """Made-up words as varied as those of real prose, which a compressor can tell from repetitive text."""
    random = np.random.default_rng(seed)
    stems = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()
    return " ".join("".join(random.choice(stems, random.integers(1, 5))) for _ in range(count))


@pytest.fixture(scope="module")
def tokenizer_folder():
    return os.environ["TOKENIZER_DIR"]


def test_packing_places_every_token_once(spark, tokenizer_folder):
    from tokenizers import Tokenizer

    path = f"{tokenizer_folder}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + [words(i, 40 * i) for i in range(40)]
    rows = packing.pack(packing.cut_pieces(docs(spark, texts), path), task_pieces=12).toPandas()
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert own.length.sum() == len(ids) and list(own.start) == list(range(0, len(ids), 4096))
        assert list(own.ids_crc32) == [zlib.crc32(ids[i:i + 4096].tobytes()) for i in own.start]
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    sequences = rows.groupby("sequence_id").length.sum()
    assert sequences.max() <= 4096 and len(sequences) <= -(-rows.length.sum() // 4096) + 1


def test_lower_bound_never_exceeds_a_packing():
    random = np.random.default_rng(1)
    assert packing.least_bins(np.array([51, 51, 51]), 100) == 3
    assert packing.least_bins(np.array([34] * 6), 100) == 3
    for _ in range(300):
        lengths = random.integers(1, 101, random.integers(1, 40))
        bins, offsets, free = packing.best_fit(lengths, 100)
        assert packing.least_bins(lengths, 100) <= len(free)
        assert (np.bincount(bins, lengths) + free == 100).all()


def test_nearest_neighbours_match_brute_force(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(900, 16))
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [1.0]), (1080, [None] * 16), (1100, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.search(table, F.col("vec_id") % 20 == 0).toPandas()
    assert set(found.query_id) == set(range(0, 900, 20)) and (found.groupby("query_id").size() == 20).all()
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        np.testing.assert_allclose(own.sort_values("rank").score, scores[own.sort_values("rank").vec_id])
        scores[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(900), -scores.round(9)))[:20]))
    assert hits >= 0.9 * 20 * found.query_id.nunique()
    few = neighbours.search(table.where("vec_id < 3"), F.col("vec_id") == 0).toPandas()
    assert set(few.vec_id) == {1, 2}
    assert neighbours.search(table.where("vec_id > 5000"), F.lit(True)).count() == 0


def test_language_is_told_on_new_texts(spark):
    stems = {"aa": ("the", "ing", "th", "er", "and"), "bb": ("der", "ung", "sch", "ein", "zu"), "cc": ("el", "ción", "os", "que")}
    table = None
    for k, (lang, own) in enumerate(stems.items()):
        part = docs(spark, [words(i + 100 * k, 60, own) for i in range(30)], 1000 * k, lang)
        table = part if table is None else table.union(part)
    held = F.col("doc_id") % 3 == 0
    column = language.language_of(spark, language.learn_samples(table.where(~held)))
    rows = table.where(held).select("lang", column.alias("p")).select("lang", "p.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in rows)
    odd = docs(spark, [None, "", "123 !", "😀"]).select(column["lang_pred"]).collect()
    assert [r[0] for r in odd] == ["und"] * 4
    nothing = language.language_of(spark, language.learn_samples(table.where("false")))
    assert docs(spark, ["text"]).select(nothing["lang_pred"]).first()[0] == "und"


def test_near_duplicates_match_all_pairs(spark):
    texts = ODD + [words(i, 60) for i in range(20)]
    long_text = words(50, 400).split()
    texts += [" ".join(long_text[:i] + ["changed"] + long_text[i + 1:]) for i in range(0, 400, 9)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    prints = []
    for i, text in enumerate(texts):
        own = (text or "").encode().lower().split()
        shingles = [b" ".join(own[j:j + 3]) for j in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
        assert rows[i].bits % 2 ** 64 == prints[i]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                     for i in range(len(texts))]
    assert [rows[i].component_id for i in range(len(texts))] == component
    kept = simhash.keep_first(docs(spark, texts))
    assert kept.dtypes == docs(spark, []).dtypes and {r.doc_id for r in kept.collect()} == set(component)


def test_every_link_within_the_distance_is_found(spark):
    random = np.random.default_rng(3)
    for distance in (0, 1, 2, 3, 5):
        for _ in range(50):
            a = random.integers(0, 2 ** 63, dtype=np.uint64)
            flips = random.choice(64, distance, replace=False)
            b = a ^ np.uint64(sum(1 << int(f) for f in flips))
            keys = simhash.index_keys(np.array([a, b], np.uint64), distance)
            assert (keys[0] == keys[1]).any()


def test_word_model_counts_and_beats_single_words(spark):
    # Made-up sentences in which each word leads to one of two others.
    random = np.random.default_rng(4)
    texts = []
    for _ in range(150):
        word, text = 0, []
        for _ in range(40):
            word = (2 * word + int(random.integers(2)) + 1) % 60
            text.append(f"w{word}")
        texts.append(" ".join(text))
    texts += ODD
    training = F.col("doc_id") % 4 != 0
    rows = {r.doc_id: r for r in word_model.score(docs(spark, texts), training).collect()}
    tokens = [(t or "").encode().lower().split() + [b" "] for t in texts]
    counts: dict[bytes, int] = {}
    for i, own in enumerate(tokens):
        for t in own if i % 4 else ():
            counts[t] = counts.get(t, 0) + 1
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(np.log10((counts.get(t, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert rows[i].base_score == pytest.approx(base)
    held = range(0, 148, 4)
    assert sum(rows[i].score for i in held) > 0.7 * sum(rows[i].base_score for i in held)
    assert word_model.score(docs(spark, []), training).count() == 0


def plain_word_model(training, texts, sweeps=40):
    """Log10 probabilities of texts, all (lists of words) by the same process: customers are seated one by
    one in dictionaries, and the draws' probabilities are averaged."""
    random = np.random.default_rng(9)
    counts: list[dict] = [{}, {}, {}]
    for text in training:
        for before, word in zip([word_model.START, *text], [*text, word_model.END]):
            key = (before, word)
            counts[0][key] = counts[0].get(key, 0) + 1
    n_words = len({w for _, w in counts[0]})
    above = [lambda k: (k[0][-2:], k[1]), lambda k: ("", k[1])]
    tables = [dict.fromkeys(counts[0], 1), {}, {}]

    def recount():
        for level in (0, 1):
            counts[level + 1] = {}
            for key, n in tables[level].items():
                up = above[level](key)
                counts[level + 1][up] = counts[level + 1].get(up, 0) + n
            tables[level + 1] = {k: min(tables[level + 1].get(k, 1), n) for k, n in counts[level + 1].items()}

    recount()
    discounts = [word_model.discount(*word_model.rare(np.array(list(c.values())))) for c in counts]

    def totals():
        found = []
        for level in range(3):
            own: dict = {}
            for (context, word), n in counts[level].items():
                c, t = own.get(context, (0, 0))
                own[context] = c + n, t + tables[level][context, word]
            found.append(own)
        return found

    def chance(key, level, sums):
        if level == 3:
            return 1 / (n_words + 1)
        up = above[level](key) if level < 2 else key
        c, t = sums[level].get(key[0], (0, 0))
        d, strength = discounts[level], word_model.STRENGTHS[level]
        left = counts[level].get(key, 0) - d * tables[level].get(key, 0)
        return (max(left, 0) + (strength + d * t) * chance(up, level + 1, sums)) / (strength + c)

    wanted = [list(zip([word_model.START, *t], [*t, word_model.END])) for t in texts]
    average: dict = {}
    for sweep in range(sweeps):
        for level in range(3):
            sums = totals()
            for key, n in counts[level].items():
                up = above[level](key) if level < 2 else key
                weight = (word_model.STRENGTHS[level] + discounts[level] * sums[level][key[0]][1]) * chance(up, level + 1, sums)
                seated = 1
                for customer in range(1, n):
                    seated += random.random() < weight / (weight + customer - discounts[level] * seated)
                tables[level][key] = seated
            recount()
        if sweep >= sweeps // 2:
            sums = totals()
            for key in {k for text in wanted for k in text}:
                average[key] = average.get(key, 0) + chance(key, 0, sums) / (sweeps - sweeps // 2)
    return [sum(np.log10(average[k]) for k in text) for text in wanted]


def test_scores_agree_with_a_plain_model(spark):
    """On made-up texts; the draws differ, so the scores agree to about a hundredth a token."""
    texts = [words(i, 60, ("ba", "do", "ki")) for i in range(40)]
    rows = word_model.score(docs(spark, texts), F.col("doc_id") % 4 != 0).orderBy("doc_id").collect()
    split = [t.encode().split() for t in texts]
    expected = plain_word_model([t for i, t in enumerate(split) if i % 4], split)
    assert max(abs(r.score - e) / r.n_tokens for r, e in zip(rows, expected)) < 0.03


def test_word_probabilities_add_up_to_one():
    """Over all words of a context and the one outcome for unseen words."""
    block = word_model.Block()
    for i in range(20):
        block.add(i, True, words(i, 30).encode())
    payloads = [p for p in block.payloads(0, 1).to_pylist() if p["bucket"] is not None]
    seated = word_model.Words(payloads)
    random = np.random.default_rng(5)
    for _ in range(3):
        seated.sweep(seated.totals(), random)
    totals = seated.totals()
    root = seated.predict(totals)[2]
    d, strength = totals.discounts[2], word_model.STRENGTHS[2]
    unseen = (strength + d * totals.tables[-1]) / (strength + totals.customers[-1]) / (totals.words + 1)
    assert root.sum() + unseen == pytest.approx(1)


def test_a_frequent_word_reaches_its_partition_as_counts():
    """Neither its tokens nor the documents' ids travel to the partitions of the words."""
    sizes = []
    for documents in (10, 1000):
        block = word_model.Block()
        for i in range(documents):
            block.add(i, True, b"the cat the dog " * 20)
        rows = [p for p in block.payloads(0, 4).to_pylist() if p["bucket"] is not None]
        assert not any(p["doc_ids"] for p in rows)
        sizes.append(sum(len(word_model.unpacked(p["places"], np.uint32)) for p in rows))
    assert sizes[0] == sizes[1]


def test_every_previous_word_is_a_context_of_its_own():
    block = word_model.Block()
    block.add(1, True, " ".join(f"w{i}" for i in range(70_000)).encode())
    seated = word_model.Words([p for p in block.payloads(0, 1).to_pylist() if p["bucket"] is not None])
    # The start of the document is one more.
    assert len(np.unique(seated.context)) == 70_001


def test_quality_rejects_base64_text_of_any_length():
    # Made-up random bytes and sentences.
    def encoded(size):
        text, width = base64.b64encode(np.random.default_rng(size).bytes(size)), min(76, size // 60)
        return b"\n".join(text[i:i + width] for i in range(0, size, width))[:size]

    plain = prose(3, 4000).encode()
    texts = [encoded(1000), encoded(4000), encoded(16_000), plain[:10_000] + b"\n" + encoded(10_000)]
    found = quality_rules.assess([*texts, plain[:10_000]])
    assert not any(found["base_failed"])
    assert found["kept"] == [False] * 4 + [True]


def test_copies_take_one_place_in_a_language_sample(spark):
    # Made-up texts: five of them 500 times each.
    texts = [words(i, 20) for i in range(5)] * 500 + [words(i, 20) for i in range(5, 100)]
    sample = language.learn_samples(docs(spark, texts, lang="xx"))["xx"].decode().split("\n")
    assert sorted(sample) == sorted(set(texts))


def test_preferences_share_the_prompt_and_mask_it(spark, tokenizer_folder):
    # Made-up chat turns.
    left = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "Four"),
            (1, 3, "assistant", "Four"), (2, 0, "user", "Same"), (3, 0, "user", "Alone"), (None, 0, "user", "x"), (4, 0, None, None)]
    right = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "Five"),
             (2, 0, "user", "Same"), (4, 0, "assistant", "y")]
    kind = "conv_id long, turn int, role string, text string"
    found = {r.conv_id: r for r in preferences.format_preferences(
        spark.createDataFrame(left, kind), spark.createDataFrame(right, kind)).collect()}
    assert set(found) == {1, 2, 4}
    row = found[1]
    assert row.prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nSum?\n" and row.shared_turns == 3
    assert (row.chosen, row.rejected) == ("<|assistant|>\nFour\n", "<|assistant|>\nFive\n")
    tokenizer = preferences.tokenizer_of(f"{tokenizer_folder}/byte_bpe_50k.json")
    assert tokenizer.decode(row.prompt_ids + row.chosen_ids) == row.prompt + row.chosen
    assert tokenizer.decode([i for i in row.rejected_labels if i != preferences.MASKED]) == "Five\n"
    assert found[2].shared_turns == 0 and found[2].chosen == found[2].rejected


def unigram_model(vocabulary, path):
    """The same pieces as a serialized unigram model, for the library to load."""
    from sentencepiece import SentencePieceProcessor

    def number(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + number(n >> 7)

    def entry(key, kind, data):
        return number(key << 3 | kind) + (number(len(data)) + data if kind == 2 else data)

    model, out = SentencePieceProcessor(model_file=path), b""
    for i in range(model.get_piece_size()):
        kind = 6 if model.is_byte(i) else 2 if model.is_unknown(i) else 3 if model.is_control(i) else 1
        score = struct.pack("<f", vocabulary.scores[i] if kind == 1 else 0)
        out += entry(1, 2, entry(1, 2, model.id_to_piece(i).encode()) + entry(2, 5, score) + entry(3, 0, number(kind)))
    out += entry(2, 2, entry(3, 0, number(1)) + entry(35, 0, number(1)))
    out += entry(3, 2, entry(1, 2, b"identity") + entry(3, 0, number(1)) + entry(4, 0, number(0)) + entry(5, 0, number(1)))
    return SentencePieceProcessor(model_proto=out)


def test_pieces_match_the_library_and_decode(spark, tokenizer_folder):
    path = f"{tokenizer_folder}/piece_bpe_32k.model"
    vocabulary = pieces.Vocabulary.load(path)
    library = unigram_model(vocabulary, path)
    texts = ODD + [words(i, 50) for i in range(20)] + ["The quick brown fox, jumped  over\nÅngström 漢字 ꙮ"]
    rows = docs(spark, texts).select("text", pieces.encode(spark, vocabulary).alias("p")).select("text", "p.*").collect()
    score = lambda ids: sum(vocabulary.scores[i] for i in ids if i not in vocabulary.byte_ids)
    for row in rows:
        expected = library.encode(row.text or "")
        assert len(row.ids) == row.n_ids and score(row.ids) == pytest.approx(score(expected), rel=1e-5)
        assert row.restored == ("▁" not in (row.text or ""))


def test_archive_records_refer_to_their_response(spark, tmp_path):
    # A made-up response in two chunks, and odd ones.
    page = "<html><head><title>A &amp; B</title><script>x<p></script></head><body><p>One<br>two <b>three</b><a href='/l'>l</a>"
    body = b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in (page[:50].encode(), page[50:].encode())) + b"0\r\n\r\n"
    response = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + body
    rows = [("<urn:uuid:1>", "http://a.example/x", "2024-03-04T00:00:00Z", bytearray(response)),
            ("<urn:uuid:2>", None, None, None), (None, "http://[", "", bytearray(b"\xff\r\n\r\n<a href='http://['>"))]
    table = spark.createDataFrame(rows, "record_id string, target_uri string, date string, response binary")
    records = web_archive.derive(table)
    found = {(r.refers_to, r.type): r for r in records.collect()}
    assert len(found) == 6
    text, metadata = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert text.content == "One\ntwo three l" and text.source_digest == web_archive.digest(page.encode())
    assert '"title": "A & B"' in metadata.content and "http://a.example/l" in metadata.content
    web_archive.write_archive(records, f"{tmp_path}/out")
    data = b"".join(gzip.open(p).read() for p in glob.glob(f"{tmp_path}/out/*.gz"))
    count = 0
    while data:  # an archive reader goes by the stated lengths
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert head.startswith(b"WARC/1.1") and rest[length:length + 4] == b"\r\n\r\n"
        data, count = rest[length + 4:], count + 1
    assert count == 6


def test_toxicity_is_told_on_new_texts(spark, monkeypatch):
    # Made-up words stand for abuse.
    monkeypatch.setattr(toxicity, "STEPS", 200)
    texts = [words(i, 80) + (" zorgu, " + words(i + 500, 20) + " zorguna" if i % 4 == 0 else "") for i in range(400)]
    table = docs(spark, texts, lang="xx")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    network = toxicity.learn_toxicity(table, labels)
    rows = table.where("doc_id >= 300").select("doc_id", toxicity.toxicity(spark, network)["predicted"].alias("p")).collect()
    assert np.mean([r.p == int(r.doc_id % 4 == 0) for r in rows]) >= 0.95
    odd = docs(spark, ODD).select(toxicity.toxicity(spark, network)["score"].alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)
    assert toxicity.keep_civil(table, labels.where("false")).count() == len(texts)


def test_quality_counts_match_plain_counting(spark):
    import re

    texts = ODD + [prose(1, 200), "a b c\na b c\n \n a b c\r\n" * 3, "x #$ | y\n" * 40, words(2, 60) + " " + words(2, 60)]
    rows = docs(spark, texts).select("doc_id", quality_rules.quality(spark).alias("q")).select("doc_id", "q.*").collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
        assert r.base_failed == (len(own) < 50 or 100 * len(inside) > 50 * len(own))
    assert {r.doc_id for r in rows if r.kept} == {len(ODD)}
    assert quality_rules.keep_good(docs(spark, texts)).dtypes == docs(spark, []).dtypes


def test_empty_tables_and_stages(spark, tokenizer_folder):
    empty = docs(spark, [])
    assert simhash.near_duplicates(empty).count() == 0
    assert packing.pack_texts(empty).count() == 0
    assert quality_rules.keep_good(empty).count() == 0


def text_with_share(size, share, random):
    """A made-up text of ``size`` bytes whose compressed share is close to ``share``: part of it is random
    letters, the rest repeats one phrase."""
    compressor = quality_rules.zstandard.ZstdCompressor(level=1)
    noise = base64.b85encode(random.bytes(size))
    low, high = 0, size
    while high - low > 1:
        middle = (low + high) // 2
        text = (noise[:middle] + b"all of this again and " * size)[:size]
        low, high = (middle, high) if len(compressor.compress(text)) < share * size else (low, middle)
    return text, len(compressor.compress(text))


@pytest.mark.parametrize("band", range(1, len(quality_rules.BANDS)))
def test_each_compression_limit_has_texts_on_both_sides(band):
    upper, lowest, highest = quality_rules.BANDS[band]
    size = int(min(upper, 40_000)) - 1
    for limit, inside in ((lowest, 1), (highest, -1)):
        for side in (-1, 1):
            text, compressed = text_with_share(size, limit + side * 0.04, np.random.default_rng(band))
            assert quality_rules.outside_band(len(text), compressed) == (side != inside)


def test_poor_texts_that_only_their_compression_betrays():
    # Made-up words, plain and with cell borders between them.
    plain = prose(5, 900)
    found = quality_rules.assess([plain.encode(), " | ".join(plain.split()).encode(), "### ".join(plain.split()).encode()])
    assert found["base_failed"] == [False] * 3 and found["kept"] == [True, False, False]


def test_one_document_of_each_component_stays_whatever_its_id(spark):
    """Null ids and ids on several rows; texts are made up."""
    a, b, c, d = (words(i, 60) for i in range(4))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (1, d), (2, d), (3, a)]
    table = spark.createDataFrame([(i, t, "x", "s", 1, 2) for i, t in rows], DOCS)
    kept = sorted((r.text, r.doc_id) for r in simhash.keep_first(table).collect())
    assert kept == sorted([(a, 3), (b, None), (c, 1), (d, 1)], key=lambda r: r[0])


def test_every_language_has_a_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "ALL_DOCUMENTS", 10)
    table = docs(spark, [words(i, 20) for i in range(90)]).withColumn("lang", (F.col("doc_id") % 30).cast("string"))
    assert len(language.learn_samples(table)) == 30
