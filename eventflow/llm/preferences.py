"""Preference pairs for training: a shared prompt and two masked completions.

A chosen and a rejected conversation usually start alike. Their longest common run of turns is
rendered once as the prompt; what follows is rendered for each side, with labels only where the
assistant speaks.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import ship_package

#: A turn is rendered as head, text and tail; the assistant learns the text and the tail.
TURN_HEAD = "<|{role}|>\n"
TURN_TAIL = "\n"
ASSISTANT = "assistant"
MASKED = -100
#: Pairs that are tokenized together.
BLOCK = 100

SCHEMA = ("prompt string, chosen string, rejected string, shared_turns int, prompt_ids array<int>, "
          "chosen_ids array<int>, chosen_labels array<int>, rejected_ids array<int>, rejected_labels array<int>")


@lru_cache(maxsize=2)
def tokenizer_of(path: str):
    """The vocabulary of a file, once per worker; markers in a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def shared_turns(chosen: list[tuple], rejected: list[tuple]) -> int:
    """Length of the longest common run of turns from the start.

    If one side has no turn of its own, its last one is left out, so that both sides keep a
    completion.
    """
    count = 0
    for a, b in zip(chosen, rejected):
        if a != b:
            break
        count += 1
    return max(0, min(count, len(chosen) - 1, len(rejected) - 1))


def segments(turns: list[tuple]) -> list[tuple[str, bool]]:
    """Pieces of rendered text, each with whether the model learns it."""
    return [part for role, text in turns
            for part in ((TURN_HEAD.format(role=role or ""), False), ((text or "") + TURN_TAIL, role == ASSISTANT))]


def format_pairs(tokenizer, pairs: list[tuple[list[tuple], list[tuple]]]) -> list[tuple]:
    """The fields of ``SCHEMA`` for each pair of conversations. All their segments are tokenized
    together, equal ones once."""
    shared = [shared_turns(chosen, rejected) for chosen, rejected in pairs]
    rows = [[segments(turns) for turns in (chosen[:n], chosen[n:], rejected[n:])]
            for n, (chosen, rejected) in zip(shared, pairs)]
    texts = list(dict.fromkeys(text for sides in rows for side in sides for text, _ in side))
    ids_of = dict(zip(texts, (c.ids for c in tokenizer.encode_batch_fast(texts, add_special_tokens=False))))
    found = []
    for n, sides in zip(shared, rows):
        ids = [[i for text, _ in side for i in ids_of[text]] for side in sides]
        labels = [[i if learned else MASKED for text, learned in side for i in ids_of[text]] for side in sides]
        found.append((*("".join(text for text, _ in side) for side in sides), n,
                      ids[0], ids[1], labels[1], ids[2], labels[2]))
    return found


def format_preferences(chosen: DataFrame, rejected: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row for each conversation found on both sides: ``conv_id`` and the fields of ``SCHEMA``.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by ``turn``, then role and
    text; repeated rows count once. A conversation without a partner or with a null id has no
    pair. Null roles and texts are empty. ``tokenizer`` is a vocabulary file that all executors can
    read; the default is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    """
    ship_package(chosen.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def whole(turns: DataFrame, name: str) -> DataFrame:
        return turns.select("conv_id", F.struct("turn", "role", "text").alias("t")).distinct() \
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias(name))

    @F.arrow_udf(SCHEMA)
    def render(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = []
        for i in range(0, len(left), BLOCK):
            pairs = zip(left.slice(i, BLOCK).to_pylist(), right.slice(i, BLOCK).to_pylist())
            rows += format_pairs(tokenizer_of(path), [
                tuple([(t["role"], t["text"]) for t in side] for side in pair) for pair in pairs])
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        kinds = [pa.string()] * 3 + [pa.int32()] + [pa.list_(pa.int32())] * 5
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    return whole(chosen, "chosen").join(whole(rejected, "rejected"), "conv_id") \
        .select("conv_id", render("chosen", "rejected").alias("p")).select("conv_id", "p.*")
