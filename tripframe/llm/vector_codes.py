"""Compression of vectors to short codes by learned codebooks.

A vector of whole numbers is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook. Entries are looked up in a geometric
near-neighbour access tree: each node has some of the entries as split points, gives every
other entry to its nearest one, and keeps how near and how far each group lies from each
split point. A part's distance to one split point then rules out whole groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.stored import stored
from tripframe.sources.tables import read_table

PARTS = 16
ENTRIES = 64  # of each codebook
ROUNDS = 2  # of assigning all parts and moving the entries to the middle of theirs
STEPS = 256  # whole steps of a component between 0 and 1
SPLITS = 8  # split points of a tree node

LARGEST = 1 << 24  # components in steps; squared distances of 8,000 of them fit in 63 bits
ROUNDING = 1e-9  # of square roots, relative; far more than theirs


class Node(NamedTuple):
    """``low[i, j]`` to ``high[i, j]``: distances from split point i to group j, point j included."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    groups: list[Node | None]


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Tree over the rows of ``entries`` that ``members`` lists, by default all."""
    members = np.arange(len(entries)) if members is None else members
    between = np.sqrt(((entries[members, None] - entries[members]) ** 2).sum(2))
    chosen = [0]
    while len(chosen) < min(SPLITS, len(members)):  # each next split point lies far from the others
        nearest = between[chosen].min(0)
        nearest[chosen] = -1
        chosen.append(int(nearest.argmax()))
    owner = between[chosen].argmin(0)
    owner[chosen] = np.arange(len(chosen))
    groups = [np.flatnonzero(owner == j) for j in range(len(chosen))]
    low = np.stack([between[chosen][:, g].min(1) for g in groups], axis=1)
    high = np.stack([between[chosen][:, g].max(1) for g in groups], axis=1)
    rest = [np.setdiff1d(g, chosen) for g in groups]
    return Node(members[chosen], low, high, [build_tree(entries, members[g]) if len(g) else None for g in rest])


def nearest_entries(parts: np.ndarray, entries: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance; equal distances go to the lower number.

    A group is passed over only if all of it is farther than the best entry so far, whatever
    the rounding. Distances themselves are compared as whole numbers.
    """
    best = np.full(len(parts), len(entries))
    distance = np.full(len(parts), np.iinfo(np.int64).max)

    def search(node: Node, rows: np.ndarray) -> None:
        open_groups = np.ones((len(rows), len(node.splits)), bool)
        for i, entry in enumerate(node.splits.tolist()):
            at = np.flatnonzero(open_groups[:, i])
            own = rows[at]
            squares = ((parts[own] - entries[entry]) ** 2).sum(1)
            nearer = (squares < distance[own]) | ((squares == distance[own]) & (entry < best[own]))
            best[own[nearer]], distance[own[nearer]] = entry, squares[nearer]
            here, reach = np.sqrt(squares)[:, None], np.sqrt(distance[own])[:, None]
            slack = ROUNDING * (here + reach + node.high[i])
            open_groups[at] &= (node.low[i] - here <= reach + slack) & (here - node.high[i] <= reach + slack)
        for j, group in enumerate(node.groups):
            inside = rows[open_groups[:, j]]
            if group is not None and len(inside):
                search(group, inside)

    if len(parts):
        search(tree, np.arange(len(parts)))
    return best, distance


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold neither null nor a value that isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def in_steps(column: pa.Array, size: int, steps: int) -> np.ndarray:
    """Vectors as rows of whole numbers, floor(steps * x)."""
    if len(column) and set(np.unique(column.value_lengths()).tolist()) != {size}:
        raise ValueError(f"vectors must all have {size} components")
    values = np.floor(column.flatten().to_numpy().astype(float) * steps)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must lie under {LARGEST // steps} in size")
    return values.astype(np.int64).reshape(len(column), size)


def assign(vectors: np.ndarray, codebooks: np.ndarray, trees: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Entry of each part of each vector, and the squared distances."""
    parts = np.split(vectors, len(codebooks), axis=1)
    found = [nearest_entries(np.ascontiguousarray(p), c, t) for p, c, t in zip(parts, codebooks, trees, strict=True)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, steps: int = STEPS
) -> np.ndarray | None:
    """Codebooks [part, entry, component] of ``vectors`` (id, vector), learned from all of them.

    They start as the parts of the vectors with the smallest ids; equal ids are ordered by their
    vectors. In each round every part goes to its nearest entry, and every entry with parts
    moves to the floor of their mean. Each task sums its parts up, so that a round shuffles
    one row per entry and task. Vectors that aren't ``usable`` take no part; None without any.
    Vectors of different lengths, or of a length that ``parts`` doesn't divide, are an error.
    """
    vectors = vectors.select("id", "vector").filter(usable("vector"))
    first = vectors.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return None
    size = len(first[0])
    if not size or size % parts:
        raise ValueError(f"{size} components can't be cut into {parts} equal parts")
    codebooks = np.stack(np.split(in_steps(first, size, steps), parts, axis=1))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(c) for c in codebooks]
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            own = in_steps(batch["vector"], size, steps)
            codes, _ = assign(own, codebooks, trees)
            for part, (values, code) in enumerate(zip(np.split(own, parts, axis=1), codes.T, strict=True)):
                np.add.at(total[part], code, values)
                count[part] += np.bincount(code, minlength=count.shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    for _ in range(rounds):
        summed = vectors.mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry")
        places = [F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size // parts)]
        moved = codebooks.copy()
        for row in summed.agg(F.sum("n").alias("n"), *places).collect():
            moved[row["part"], row["entry"]] = [t // row["n"] for t in row[3:]]
        codebooks = moved
    return codebooks


def with_codes(vectors: DataFrame, codebooks: np.ndarray | None, steps: int = STEPS) -> DataFrame:
    """Add codes (an entry's number for each part) and error (the squared distance in steps).

    ``vectors`` has a column vector; rows whose vector isn't ``usable`` are dropped. Earlier
    columns of these names are replaced.
    """
    columns = [c for c in vectors.columns if c not in ("codes", "error")]
    fields = "".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}, " for c in columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(c) for c in codebooks]
        size = codebooks.shape[0] * codebooks.shape[2]
        for batch in batches:
            codes, squares = assign(in_steps(batch["vector"], size, steps), codebooks, trees)
            lists = pa.array(codes.tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), lists, pa.array(squares.sum(1))], [*columns, "codes", "error"])

    kept = vectors.select(*columns).filter(usable("vector") if codebooks is not None else F.lit(False))
    return kept.mapInArrow(encode, f"{fields}codes array<int>, error long")


def with_sum_of_equals(frame: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows with the same ``key`` (nulls together) as ``name``.

    Keys with more than a thousandth of the rows, of which there are under a thousand, have
    their sums broadcast; only rows with rarer keys are shuffled.
    """
    frame, rows = stored(frame, "valued"), F.sum("_rows")
    sums = stored(frame.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias("_sum"), F.count("*").alias("_rows")), "sums")
    total = sums.agg(rows).first()[0] or 0
    common = sums.filter(F.col("_rows") * 1000 > total).drop("_rows")
    rare = sums.filter(F.col("_rows") * 1000 <= total).drop("_rows")
    marked = frame.join(F.broadcast(common), F.col(key).eqNullSafe(F.col("_key")), "left")
    done = marked.filter("_sum is not null").select(*frame.columns, F.col("_sum").alias(name))
    others = marked.filter("_sum is null").select(*frame.columns)
    return done.union(others.join(rare, F.col(key).eqNullSafe(F.col("_key"))).select(*frame.columns, F.col("_sum").alias(name)))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all embeddings to 16 codes each, with their errors and a digest of the codebooks.

    Returns vec_id, code (two hex digits for each part), error, label_error (the errors of all
    vectors with the same label) and codebooks_sha256.
    """
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    codebooks = learn_codebooks(vectors)
    digits = F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))))
    coded = with_codes(vectors, codebooks).select(F.col("id").alias("vec_id"), digits.alias("code"), "error", "label")
    numbers = ",".join(map(str, codebooks.ravel().tolist())) if codebooks is not None else ""
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    return with_sum_of_equals(coded, "label", "error", "label_error").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
