"""Near-duplicates by SimHash: fingerprints linked through hierarchical Gray-order indexes.

A document's fingerprint has 64 majority bits over the hashes of its word shingles. Two
fingerprints at most two bits apart agree entirely on one of any three sets of bits, so the
distinct fingerprints are grouped three times by a third of their bits. In each group they
are sorted by Gray rank, which puts those with shared bit patterns side by side; runs of them
form nodes that hold the bits on which all agree, and the nodes form levels in turn. A search
adds up the differences on its way down and drops a node, with all below, beyond two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm.components import connected_components
from tripframe.llm.stored import set_aside, stored
from tripframe.llm.text import flat, ragged, slices
from tripframe.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
GROUP_LIMIT = 20_000  # fingerprints searched together; larger groups are split by more bits
FAN_OUT = 8  # children of a node
COMPARED = 4_000_000  # fingerprints that the queries of one turn may meet; bounds memory


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: A-Z in lower case, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The key and the fingerprint (a signed long with the same bits) of each document's text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat(batch["text"])
            data, ends = data.tobytes(), offsets.tolist()
            prints = [fingerprint(data[a:b], shingle_words) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(np.array(prints, np.uint64).view(np.int64))], [key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("string")).mapInArrow(sign, f"{key} {kind}, fingerprint long")


def thirds(mask: int) -> list[int]:
    """``mask`` with a third more of the other bits each, in three ways."""
    free = [i for i in range(64) if not mask >> i & 1]
    return [mask | sum(1 << i for i in free[part::3]) for part in range(3)]


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the order where neighbours differ in one bit."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(prints: np.ndarray, groups: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints at most ``max_bits`` apart within a group.

    ``groups`` holds the offsets of the groups; each group is in Gray order.
    """
    # Levels from the fingerprints up to one node per group: offsets of each node's children,
    # the bits on which all below agree, their values, and each group's first node.
    shared, values, children, first = [np.full(len(prints), ~np.uint64(0))], [prints], [], groups
    while (np.diff(first) > 1).any():
        sizes = -(-np.diff(first) // FAN_OUT)
        above = np.concatenate([[0], np.cumsum(sizes)])
        starts = np.repeat(first[:-1], sizes) + FAN_OUT * (np.arange(above[-1]) - np.repeat(above[:-1], sizes))
        every = np.bitwise_and.reduceat(values[-1] & shared[-1], starts)
        some = np.bitwise_or.reduceat(values[-1] | ~shared[-1], starts)
        agreed = np.bitwise_and.reduceat(shared[-1], starts) & ~(every ^ some)
        shared.append(agreed)
        values.append(every)
        children.append(np.append(starts, first[-1]))
        first = above
    group = np.repeat(np.arange(len(groups) - 1), np.diff(groups))
    # Queries go down together while the nodes that they could meet stay few.
    turn = np.cumsum(np.diff(groups)[group]) // COMPARED
    found = []
    for own in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(turn)) + 1):
        query, node, differ = own, group[own], np.zeros(len(own), np.int64)
        for level in range(len(children) - 1, -1, -1):
            index, ends = ragged(children[level], node)
            parent = np.repeat(np.arange(len(node)), np.diff(ends))
            query, fresh = query[parent], shared[level][index] & ~shared[level + 1][node[parent]]
            differ = differ[parent] + np.bitwise_count((prints[query] ^ values[level][index]) & fresh)
            keep = differ <= max_bits
            query, node, differ = query[keep], index[keep], differ[keep]
        found.append((query[query < node], node[query < node]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of ``n`` items reaches over the pairs (a, b)."""
    low = np.arange(n)
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        for side in (a, b):
            np.minimum.at(new, side, least)
            np.minimum.at(new, low[side], least)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def linked(groups: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join the close fingerprints of each (mask, pattern) group.

    Every fingerprint with a close partner is tied to one it reaches in the group, so links
    are as many as fingerprints at most, not as pairs.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            # Rows are sorted by group; the last group may go on in the next batch.
            ends = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
            if len(ends):
                yield from in_groups(held[:, : ends[-1]])
                held = held[:, ends[-1] :]
        yield from in_groups(held)

    def in_groups(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
        bounds = np.concatenate([[0], ends, [rows.shape[1]]])
        several = np.flatnonzero(np.diff(bounds) > 1)
        if not len(several):
            return
        index, groups = ragged(bounds, several)
        prints = rows[2, index].view(np.uint64)
        prints = prints[np.lexsort([gray_rank(prints), np.repeat(several, np.diff(groups))])]
        low = forest(*close_pairs(prints, groups, max_bits), len(prints))
        tied = np.flatnonzero(low != np.arange(len(low)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (tied, low[tied])], ["a", "b"])

    ordered = groups.select("mask", "pattern", "fingerprint").repartition("mask", "pattern")
    return ordered.sortWithinPartitions("mask", "pattern").mapInArrow(search, "a long, b long")


def links(distinct: DataFrame, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    ``max_bits`` is 2 or less. Groups over ``group_limit`` are split by a further third of
    their free bits, again in three ways, so that a third of all documents being near copies
    of one another fills no task; distinct fingerprints run out of free bits in the end.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("groups by thirds of the bits find pairs up to two bits apart")

    def grouped(rows: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
        """``masks``: for the number of each mask that the rows have, the longs of the next."""
        options = F.create_map(*(x for k, v in masks.items() for x in (F.lit(k), F.array(*map(F.lit, v)))))
        rows = rows.select("fingerprint", F.posexplode(options[F.col("mask")]).alias("at", "bits"), "mask")
        return rows.select("fingerprint", (F.col("mask") * 3 + F.col("at") + 1).alias("mask"), F.col("bits").bitwiseAND(F.col("fingerprint")).alias("pattern"))

    level, rows, found = {0: 0}, distinct.select("fingerprint", F.lit(0).alias("mask")), None
    while True:
        split = {number: thirds(mask) for number, mask in level.items()}
        level = {number * 3 + i + 1: mask for number, masks in split.items() for i, mask in enumerate(masks)}
        rows = grouped(rows, {n: [m - (1 << 64) if m >> 63 else m for m in masks] for n, masks in split.items()})
        large = stored(rows.groupBy("mask", "pattern").count().filter(F.col("count") > group_limit).drop("count"), "large-groups")
        if large.isEmpty():
            fits = rows
        else:
            fits = rows.join(large, ["mask", "pattern"], "left_anti")
        pairs = linked(fits, max_bits)
        found = pairs if found is None else found.union(pairs)
        if fits is rows:
            return found
        rows = rows.join(large, ["mask", "pattern"], "left_semi")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Group documents whose fingerprints chain together at ``max_bits`` or fewer differing bits.

    Returns one row per row of ``docs``: the key, fingerprint (16 hexadecimal digits) and
    component_id, the smallest key of its group. A text without words, or null, has
    fingerprint 0 and is linked like any other.
    """
    prints = stored(fingerprints(docs, key, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    roots = connected_components(links(distinct, max_bits, group_limit)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fingerprint").select(key, digits, "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest doc_id.

    Rows equal in doc_id and text are one document; rows that share a doc_id alone are not.
    """
    same = F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b")
    groups = near_duplicate_groups(docs.select(F.struct("doc_id", *same).alias("key"), "text"), "key", **options)
    kept = groups.filter("key <=> component_id").select("key.a", "key.b").distinct()
    aside, back = set_aside(docs.columns)
    return docs.select(*same, *aside).join(kept, ["a", "b"], "left_semi").dropDuplicates(["a", "b"]).select(*back)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
