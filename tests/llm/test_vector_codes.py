"""Vector codes against plain k-means that compares every part with every entry."""

import numpy as np

from eventflow.llm import vector_codes as vc
from tests.conftest import spark

SCHEMA = "vec_id long, vector array<float>, label int, code string, part int"


def plain_codes(vectors, rounds=vc.ROUNDS):
    """Codes, errors and codebooks; ``vectors`` by id."""
    whole = np.floor(np.array(vectors, np.float32).astype(float) * vc.SCALE).astype(np.int64)
    parts = whole.reshape(len(whole), vc.PARTS, -1)
    books = parts[:vc.ENTRIES].transpose(1, 0, 2).copy()

    def assign():
        gaps = np.square(parts[:, :, None] - books[None]).sum(axis=-1)
        return gaps.argmin(axis=-1), gaps.min(axis=-1).sum(axis=-1)

    for _ in range(rounds):
        code, _ = assign()
        for part in range(vc.PARTS):
            for entry in np.unique(code[:, part]):
                members = parts[code[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    return (*assign(), books)


def check(spark, vectors, extra=(), **options):
    rows = [(i, [float(x) for x in v], i % 3 or None, "own", 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*extra, *rows], SCHEMA)
    codes, books = vc.encode(table, **options)
    found = vc.with_label_error(codes).orderBy("vec_id").collect()
    code, error, expected_books = plain_codes(vectors, **options)
    assert (books == expected_books).all()
    assert [list(r.code) for r in found] == code.tolist()
    assert [r.error for r in found] == error.tolist()
    labels = np.arange(len(vectors)) % 3
    assert [r.label_error for r in found] == [error[labels == k].sum() for k in labels]


def test_codes_equal_plain_k_means(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(9, 32))
    check(spark, centres[random.integers(0, 9, 700)] + random.normal(size=(700, 32)) * 0.05)
    check(spark, random.normal(size=(300, 48)), rounds=4)


def test_ties_repeated_vectors_and_unusable_rows(spark):
    random = np.random.default_rng(1)
    vectors = random.integers(-2, 3, size=(200, 16)) / 4
    vectors[50:150] = vectors[0]
    unusable = [(-1, None, 1, None, None), (-2, [], 1, None, None), (-3, [None] * 16, 1, None, None),
                (-4, [float("nan")] * 16, 1, None, None), (-5, [float("inf")] * 16, 1, None, None)]
    check(spark, vectors, unusable)


def test_fewer_vectors_than_entries_and_none(spark):
    check(spark, np.arange(48).reshape(3, 16) / 7)
    codes, books = vc.encode(spark.createDataFrame([], SCHEMA))
    assert vc.with_label_error(codes).count() == 0 and books.size == 0


def test_huge_components_count_as_the_largest(spark):
    table = spark.createDataFrame([(0, [3e38] * 16, 1, "", 1), (1, [-3e38] * 16, 1, "", 1)], SCHEMA)
    codes, books = vc.encode(table)
    assert {r.error for r in codes.collect()} == {0} and np.abs(books).max() == vc.LARGEST
