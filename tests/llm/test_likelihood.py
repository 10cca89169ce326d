"""Lattice likelihoods against the sum over all segmentations, written out."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa

from tripframe.llm import likelihood
from tripframe.llm.likelihood import Lattice, compiled, score_texts
from tripframe.llm.tokens import tokenizer_file


def segmentations(word, pieces):
    if not word:
        yield []
    for size in range(1, len(word) + 1):
        if word[:size] in pieces:
            yield from ([word[:size], *rest] for rest in segmentations(word[size:], pieces))


def test_lattice_sums_all_segmentations():
    pieces = {b" ": 2, b"a": 3, b"b": 1, b" a": 4, b"ab": 5, b"ba": 1, b"aba": 2, b" ab": 1, b"\xc3": 1, b"\xa9": 1}
    known = compiled(pieces)
    chance = dict(zip(known.pieces, known.weights[:-1].tolist(), strict=True))
    cases = ["a", "abab", "baab", "aé", "b", "ababababa"]
    lattice = Lattice(pa.array(cases), known)
    found = np.exp(lattice.likelihood(np.log(known.weights)))
    times, expected = np.arange(1, len(cases) + 1), Counter()
    for word, n, value in zip(cases, times.tolist(), found.tolist(), strict=True):
        ways = list(segmentations(b" " + word.encode(), chance))
        weights = [math.prod(chance[p] for p in way) for way in ways]
        assert math.isclose(value, sum(weights), rel_tol=1e-9)
        for way, weight in zip(ways, weights, strict=True):
            for piece in way:
                expected[piece] += n * weight / sum(weights)
    counts = lattice.expected(np.log(known.weights), times)
    assert np.allclose(counts[:-1], [expected[p] for p in known.pieces]) and counts[-1] == 0


def test_scores_equal_those_of_the_definition(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", 3)
    long = "x" * 70
    texts = ["the cat and The dog", f"the {long} {long} end", "a a a a b\tc\n\x0bd", None, "", " \n ", "nueva canción é", "the the the"]
    rows = [(i, t, "noise", 1) for i, t in enumerate([*texts, f"unseen {long} words▁here the", "the cat and The dog"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int").repartition(3)
    found = {r["doc_id"]: r for r in score_texts(docs, docs.filter("doc_id < 8"), tokenizer_file("piece_bpe_32k.model")).collect()}
    split = [(t or "").lower().split() for _, t, _, _ in rows]
    counts = Counter(w for t in split[:8] for w in [*t, None])
    total = sum(counts.values())
    for i, own in enumerate(split):
        chances = [math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in [*own, None]]
        assert math.isclose(found[i]["base_score"], sum(chances), rel_tol=1e-9)
        assert found[i]["n_tokens"] == len(own) + 1 and found[i]["train_tokens"] == total
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in [*own, None])
        assert found[i]["score"] < 0
    assert found[0]["score"] == found[9]["score"] and found[3]["score"] == found[4]["score"] == found[5]["score"]
    assert found[8]["score"] < found[7]["score"]


def test_without_rows_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id int, text string")
    path = tokenizer_file("piece_bpe_32k.model")
    found = score_texts(docs, docs.limit(0), path).orderBy("doc_id").collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in found] == [(3, 0, 0), (1, 0, 0)]
    assert score_texts(docs.limit(0), docs, path).count() == 0


def test_scores_tell_written_text_from_shuffled_letters(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").filter("length(text) > 200")
    mixed = docs.selectExpr("-1 - doc_id as doc_id", "translate(text, 'etaoinshr', 'qzxjvkwyp') as text")
    both = docs.filter("doc_id % 10 = 0").union(mixed.filter("doc_id % 10 = -1"))
    found = score_texts(both, docs.filter("doc_id % 10 <> 0"), tokenizer_file("piece_bpe_32k.model")).collect()
    score = {r["doc_id"]: r["score"] / r["n_tokens"] for r in found}
    pairs = [(score[i], score[-1 - i]) for i in score if i >= 0]
    assert len(pairs) > 50 and sum(a > b for a, b in pairs) > 0.95 * len(pairs)
