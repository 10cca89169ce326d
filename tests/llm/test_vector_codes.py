"""Vector codes against assignments found by comparing every entry."""

import numpy as np
import pytest

from tripframe.llm import vector_codes
from tripframe.llm.vector_codes import build_tree, learn_codebooks, nearest_entries, with_codes, with_sum_of_equals


@pytest.mark.parametrize("spread", [2, 50, 100_000])
def test_tree_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    entries = rng.integers(-spread, spread + 1, (64, 4))  # a small spread gives repeats and ties
    parts = np.concatenate([rng.integers(-2 * spread, 2 * spread, (3000, 4)), entries])
    squares = ((parts[:, None] - entries) ** 2).sum(2)
    best, distance = nearest_entries(parts, entries, build_tree(entries))
    assert (best == squares.argmin(1)).all() and (distance == squares.min(1)).all()


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks and codes by the definition, part by part."""
    books, codes, error = [], [], 0
    for own in np.split(vectors, parts, axis=1):
        book = own[:entries].copy()
        for step in range(rounds + 1):
            squares = ((own[:, None] - book) ** 2).sum(2)
            code = squares.argmin(1)
            if step < rounds:
                for e in set(code.tolist()):
                    book[e] = own[code == e].sum(0) // (code == e).sum()
        books.append(book)
        codes.append(code)
        error = error + squares.min(1)
    return np.stack(books), np.stack(codes, axis=1), error


def test_codes_equal_those_of_the_definition(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.normal(size=(700, 12)), 2)
    values[50:90] = values[0]
    odd = [(-5, None, 0), (-4, [None] * 12, 0), (-3, [float("nan")] * 12, 0), (-2, [float("inf")] * 12, 0)]
    rows = [(i, v.tolist(), i) for i, v in enumerate(values)] + odd
    frame = spark.createDataFrame(rows, "id long, vector array<double>, codes long").repartition(5)
    codebooks = learn_codebooks(frame, parts=4, entries=10, rounds=2)
    books, codes, error = plain_codes(np.floor(values * 256).astype(int), 4, 10, 2)
    assert (codebooks == books).all()
    found = sorted((r["id"], r["codes"], r["error"]) for r in with_codes(frame, codebooks).collect())
    assert found == [(i, codes[i].tolist(), error[i]) for i in range(700)]


def test_few_vectors_and_none(spark):
    frame = spark.createDataFrame([(2, [1.0, 0.5]), (1, [0.0, 0.0])], "id long, vector array<float>")
    codebooks = learn_codebooks(frame, parts=2)
    assert codebooks.tolist() == [[[0], [256]], [[0], [128]]]
    assert learn_codebooks(frame.limit(0)) is None
    assert with_codes(frame, None).count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        learn_codebooks(frame, parts=3)


def test_sums_of_common_and_rare_keys(spark):
    rows = [(None if i % 3 == 0 else i % 7 if i % 2 else i, i) for i in range(4000)]
    frame = spark.createDataFrame(rows, "k long, v long")
    wanted: dict = {}
    for k, v in rows:
        wanted[k] = wanted.get(k, 0) + v
    found = with_sum_of_equals(frame, "k", "v", "s").collect()
    assert sorted(map(tuple, found), key=str) == sorted(((k, v, wanted[k]) for k, v in rows), key=str)


def test_embeddings_of_a_folder(spark, small_dir):
    found = vector_codes.embedding_codes(spark, small_dir)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    rows = found.collect()
    assert all(len(r["code"]) == 32 for r in rows) and len({r["codebooks_sha256"] for r in rows}) == 1
