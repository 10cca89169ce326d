"""Exact search for the vectors with the highest inner products, by KD-trees per shard.

Shards of vectors are split at the median of their widest component, again and again, and
every node keeps the tight box around its vectors. The largest inner product that a query can
have in a box bounds all below it. A search opens the node with the highest bound first and
ends where no bound reaches the query's k-th best score, which goes along from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.llm.stored import stored
from tripframe.session import new_work_dir
from tripframe.sources.tables import read_table

SHARD_ROWS = 20_000
LEAF_ROWS = 256
QUERY_BLOCK = 5_000  # queries sent to all shards at once


def depth(n: int) -> int:
    """Levels of splits that leave at most LEAF_ROWS vectors in a leaf."""
    return max(0, int(np.ceil(np.log2(max(n, 1) / LEAF_ROWS))))


def node_rows(n: int) -> np.ndarray:
    """Begin and end of each node's vectors; node i has the halves 2i + 1 and 2i + 2."""
    rows = np.zeros((2 ** (depth(n) + 1) - 1, 2), np.int64)
    rows[0] = 0, n
    for i in range(len(rows) // 2):
        a, b = rows[i]
        rows[2 * i + 1], rows[2 * i + 2] = (a, (a + b) // 2), ((a + b) // 2, b)
    return rows


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the vectors in the tree, and the lowest and highest corner of each node's box."""
    order, rows = np.arange(len(vectors)), node_rows(len(vectors))
    boxes = np.zeros((2, len(rows), vectors.shape[1]))
    for i, (a, b) in enumerate(rows.tolist()):
        own = vectors[order[a:b]]
        boxes[:, i] = own.min(0), own.max(0)
        if 2 * i + 1 < len(rows):
            widest = int(np.argmax(boxes[1, i] - boxes[0, i]))
            order[a:b] = order[a:b][np.argpartition(own[:, widest], (a + b) // 2 - a)]
    return order, boxes


class Best:
    """The k best (score, id) of each query so far; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.own, self.k = queries, own, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def add(self, which: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Offer vectors to some queries; a query's own id is not its neighbour."""
        scores = self.queries[which] @ vectors.T
        scores[self.own[which, None] == ids] = -np.inf
        scores = np.concatenate([self.scores[which], scores], axis=1)
        ids = np.concatenate([self.ids[which], np.broadcast_to(ids, (len(which), len(ids)))], axis=1)
        first = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[which], self.ids[which] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)

    def search(self, ids: np.ndarray, vectors: np.ndarray, boxes: np.ndarray) -> None:
        """Best-first search of one shard, all queries a node at a time side by side."""
        rows = node_rows(len(ids))
        up, down = np.maximum(self.queries, 0), np.minimum(self.queries, 0)
        bounds = np.full((len(self.queries), len(rows)), -np.inf)  # of nodes that are open
        bounds[:, 0] = up @ boxes[1, 0] + down @ boxes[0, 0]
        active = np.arange(len(self.queries))
        while True:
            node = bounds[active].argmax(1)
            bound = bounds[active, node]
            # An equal bound may hold an equal score with a smaller id.
            go_on = (bound >= self.scores[active, -1]) & (bound > -np.inf)
            active, node = active[go_on], node[go_on]
            if not len(active):
                return
            bounds[active, node] = -np.inf
            for i in np.unique(node).tolist():
                which = active[node == i]
                if 2 * i + 1 < len(rows):
                    for half in (2 * i + 1, 2 * i + 2):
                        bounds[which, half] = up[which] @ boxes[1, half] + down[which] @ boxes[0, half]
                else:
                    a, b = rows[i]
                    self.add(which, ids[a:b], vectors[a:b])


def shards(vectors: DataFrame, size: int) -> DataFrame:
    """KD-trees over ``vectors`` (id, vector of ``size`` doubles): ids, vectors and boxes as blobs."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= SHARD_ROWS:
                yield tree(held)
                held = []
        if sum(b.num_rows for b in held):
            yield tree(held)

    def tree(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = np.concatenate([b["id"].to_numpy() for b in held])
        values = np.concatenate([b["vector"].flatten().to_numpy() for b in held]).reshape(-1, size)
        order, boxes = build_tree(values)
        blobs = [pa.array([x.tobytes()], pa.binary()) for x in (ids[order], values[order], boxes)]
        return pa.RecordBatch.from_arrays(blobs, ["ids", "vectors", "boxes"])

    return vectors.mapInArrow(build, "ids binary, vectors binary, boxes binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query, exactly.

    Both tables have id and vector (array of double). Vectors that are null, empty or with a
    null or non-finite component take no part, nor does a query's own id. Vectors are compared
    with those of their own length. Scores are exact for whole components while they stay
    under 2^53. Returns query_id, rank (from 1), id and score; ties go to the smaller id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fine = F.col("id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False))
    vectors, queries = (frame.select("id", "vector").filter(fine) for frame in (vectors, queries))
    sizes = sorted(r["size"] for r in queries.select(F.size("vector").alias("size")).distinct().collect())
    of_size = [[f.filter(F.size("vector") == size) for f in (vectors, queries)] for size in sizes or [1]]
    return reduce(DataFrame.union, [top_k_of_length(*frames, size, k) for frames, size in zip(of_size, sizes or [1], strict=True)])


def top_k_of_length(vectors: DataFrame, queries: DataFrame, size: int, k: int) -> DataFrame:
    """``top_k`` of vectors that all have ``size`` finite components.

    Queries go to the shards in blocks of QUERY_BLOCK, and each block's result is kept in the
    shared folder.
    """
    spark = vectors.sparkSession
    trees = stored(shards(vectors, size), "trees")
    asked = stored(queries.distinct(), "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    path = new_work_dir(spark, "neighbours")
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect()
        ids = np.array([r["id"] for r in own], np.int64)
        values = np.array([r["vector"] for r in own], float).reshape(len(own), size)
        nearest_in(trees, ids, values, k).write.mode("append").parquet(path)
    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "id")
    found = spark.read.schema("query long, query_id long, id long, score double").parquet(path)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_in(trees: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """Each task's best of its shards, for a block of queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, size = Best(queries, ids, k), queries.shape[1]
        for batch in batches:
            for row in batch.to_pylist():
                boxes = np.frombuffer(row["boxes"]).reshape(2, -1, size)
                best.search(np.frombuffer(row["ids"], np.int64), np.frombuffer(row["vectors"]).reshape(-1, size), boxes)
        query, place = np.nonzero(best.scores > -np.inf)
        columns = [pa.array(query), pa.array(ids[query]), pa.array(best.ids[query, place]), pa.array(best.scores[query, place])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "query_id", "id", "score"])

    return trees.mapInArrow(search, "query long, query_id long, id long, score double")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all embeddings for every hundredth, on components in steps of 1/1024."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    valid = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").filter(valid).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_k(vectors, vectors.filter("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
