"""Exact search against brute force, and the corpus pipeline on odd rows."""

import numpy as np
import pytest

import corpus_pipeline
from tripframe.llm import nearest
from tripframe.llm.stored import stored


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (900, 5)).astype(float)  # many equal scores
    odd = [(2000, None), (2001, []), (2002, [1.0]), (2003, [float("nan")] * 5), (2004, [None, 1.0, 1.0, 1.0, 1.0]), (2005, [float("inf")] * 5), (None, [9.0] * 5)]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "id long, vector array<double>")
    found = nearest.top_k(frame, frame.filter("id % 50 = 0"), 4).collect()
    wanted = []
    for q in range(0, 900, 50):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:4]
        wanted += [(q, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert sorted(map(tuple, found)) == wanted
    assert nearest.top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_one_longer_vector_does_not_exclude_the_others(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, [9.0, 9.0, 9.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    assert [tuple(r) for r in nearest.top_k(frame, frame.filter("id in (1, 4)"), 1).collect()] == [(1, 1, 2, 2.0)]
    more = frame.union(spark.createDataFrame([(5, [1.0, 0.0, 0.0])], frame.schema))
    assert sorted(tuple(r) for r in nearest.top_k(more, more.filter("id in (1, 4)"), 1).collect()) == [(1, 1, 2, 2.0), (4, 1, 5, 9.0)]


def test_boxes_hold_their_vectors():
    vectors = np.random.default_rng(1).normal(size=(1500, 4))
    order, boxes = nearest.build_tree(vectors)
    assert sorted(order.tolist()) == list(range(1500))
    for (a, b), low, high in zip(nearest.node_rows(1500), *boxes, strict=True):
        own = vectors[order[a:b]]
        assert (own.min(0) == low).all() and (own.max(0) == high).all()


def test_stages_keep_columns_and_take_odd_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", "en", "a", 0), (1, "", "en", "a", 0)], docs.schema)
    docs = docs.union(odd).selectExpr("*", "1 as length", "'x' as kept")
    for table in (docs, docs.limit(0)):
        rows = table.count()
        for name, stage in corpus_pipeline.STAGES:
            before, table = table, stored(stage(spark, table, small_dir), "test")
            if name != "packing":
                assert table.columns == before.columns and table.count() <= rows
                rows = table.count()
        assert table.select("doc_id").distinct().count() == rows


def test_a_stopped_run_goes_on_from_its_last_stage(spark, small_dir, scratch_dir, monkeypatch):
    ran, stop = [], ["toxicity"]

    def watched(name, stage):
        def run(spark, docs, data_dir):
            ran.append(name)
            if name in stop:
                raise RuntimeError("stopped")
            return stage(spark, docs, data_dir)

        return name, run

    whole = sorted(map(str, corpus_pipeline.run(spark, small_dir).collect()))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    names = [name for name, _ in corpus_pipeline.STAGES]
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, small_dir, scratch_dir)
    stop.clear()
    assert sorted(map(str, corpus_pipeline.run(spark, small_dir, scratch_dir).collect())) == whole
    assert ran == [*names[:2], *names[1:]]
