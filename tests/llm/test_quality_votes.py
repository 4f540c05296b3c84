"""Quality votes on texts made up for the test."""

import numpy as np

from eventflow.llm import quality_votes as qv
from tests.conftest import spark
from tests.llm.test_corpus_operators import ODD, docs, words

POOR = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "### "),
        lambda t: " ".join(w + " " + w + " " + w for w in t.split())]


def texts(first, count):
    """Prose, every fourth text spoilt in one of several ways, with labels."""
    made = [words(first + i, 30 + 9 * (i % 40)) for i in range(count)]
    return [POOR[i // 4 % 4](t) if i % 4 == 0 else t for i, t in enumerate(made)], [int(i % 4 > 0) for i in range(count)]


def test_votes_tell_poor_texts_that_were_not_learned(spark):
    known, labels = texts(0, 240)
    voters = qv.learn_quality(docs(spark, known), spark.createDataFrame(list(enumerate(labels)), "doc_id long, quality int"))
    fresh, expected = texts(1000, 160)
    found = docs(spark, fresh).select("doc_id", qv.vote(spark, voters).alias("v")).orderBy("doc_id").collect()
    assert np.mean([r.v.predicted == e for r, e in zip(found, expected)]) > 0.97
    odd = docs(spark, ODD).select(qv.vote(spark, voters).alias("v")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.v.score <= 1 for r in odd)


def test_scores_equal_a_plain_vote_over_all_neighbours():
    known, labels = texts(0, 80)
    counts = np.array([qv.count_terms(t.encode()) for t in known])
    voters = qv.fit(counts, np.array(labels, float))
    for text in texts(500, 12)[0]:
        vector = qv.tempered(qv.count_terms(text.encode())) @ voters.space
        near = sorted(((vector @ v / np.linalg.norm(vector), l) for v, l in zip(voters.vectors, voters.labels)),
                      reverse=True)[:qv.VOTERS]
        expected = sum(s * l for s, l in near if s > 0) / sum(s for s, _ in near if s > 0)
        assert abs(voters.scores([text.encode()])[0] - expected) < 1e-4


def test_terms_of_a_long_text_do_not_depend_on_blocks(monkeypatch):
    text = (words(1, 300) + " again again\nsame line\nsame line\n").encode()
    whole = qv.count_terms(text)
    monkeypatch.setattr(qv, "BLOCK_BYTES", 64)
    parts = qv.count_terms(text)
    assert (whole[:qv.REPEATED_LINE] == parts[:qv.REPEATED_LINE]).all()
    assert whole[qv.REPEATED_WORD] == 1 and whole[qv.REPEATED_LINE] == 1


def test_copies_have_one_vote_and_odd_labels_none(spark):
    known, labels = texts(0, 60)
    table = docs(spark, known + [known[1]] * 200 + [None])
    rows = [*enumerate(labels), *((60 + i, 1) for i in range(200)), (0, None), (None, 1), (260, 1), (3, 0)]
    voters = qv.learn_quality(table, spark.createDataFrame(rows, "doc_id long, quality int"))
    assert len(voters.labels) == len({qv.count_terms(t.encode()).tobytes() for t in [*known, ""]})


def test_without_labelled_documents(spark):
    voters = qv.learn_quality(docs(spark, ["a"]).where("false"), spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.v.score for r in docs(spark, ["a", None]).select(qv.vote(spark, voters).alias("v")).collect()] == [0.5, 0.5]
