"""The conversation trie against one built from a dictionary. All turns are made up for the test."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from eventflow.llm.prefix_trie import prefix_nodes
from tests.conftest import spark

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, block int"


def plain_nodes(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = [(role or "", text or "") for role, text in turns or []]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv_id, depth == len(turns)))
            if depth:
                children[tuple(turns[:depth - 1])].add(turns[depth - 1])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, own in members.items():
        ends = ",".join(str(c) for c, ending in sorted(own) if ending)
        yield (min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), len(children[node]),
               leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())


def check(spark, conversations, **options):
    table = spark.createDataFrame([(c, t, "own", 1) for c, t in conversations], SCHEMA)
    key = lambda row: (row[1], row[0], str(row))
    assert sorted(map(tuple, prefix_nodes(table, **options).collect()), key=key) == \
        sorted(plain_nodes(conversations), key=key)


@pytest.fixture
def small_batches(spark):
    """Batches of four rows, so that blocks of four conversations are possible."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "4")
    yield
    spark.conf.set(name, before)


def random_conversations(seed, count, longest):
    random = np.random.default_rng(seed)
    return [(int(i), [(("user", "assistant")[d % 2], "aé😀"[:random.integers(0, 3)])
                      for d in range(random.integers(0, longest))]) for i in random.permutation(count)]


@pytest.mark.parametrize("seed,count,longest", [(0, 400, 6), (1, 60, 12), (2, 300, 2)])
def test_nodes_over_many_small_blocks(spark, small_batches, seed, count, longest):
    conversations = random_conversations(seed, count, longest)
    conversations += [(10_000 + i, [("user", "a"), ("assistant", "")]) for i in range(150)]
    check(spark, conversations, block=1)


def test_nodes_in_one_block(spark):
    check(spark, random_conversations(3, 500, 7))


def test_odd_conversations(spark):
    check(spark, [(5, None), (4, []), (3, [(None, None)]), (2, [("", "")]), (2, [("", "")]), (1, [("1:", "a")]),
                  (0, [("1", ":a")]), (-7, [("user", "x" * 100_000)] * 300)])


def test_no_conversations(spark):
    assert prefix_nodes(spark.createDataFrame([(None, [("user", "left out")], "", 1)], SCHEMA)).count() == 0
