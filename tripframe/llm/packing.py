"""Pack documents into sequences of a fixed number of tokens by exact complements, then best fit.

The plan is made on the histogram of lengths, at most ``capacity`` counts whatever the number
of documents: for each length, longest first, combinations of one, two or three other lengths
that fill the gap exactly are used as often as all their counts allow, and what has no exact
complement is filled best-fit. Spark then ranks the items of each length and looks their
places up in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripframe.llm.stored import set_aside, stored
from tripframe.llm.text import slices
from tripframe.llm.tokens import encoder, tokenizer_file, with_end
from tripframe.sources.tables import read_table

CAPACITY = 2048


class Complements:
    """Finds one, two or three available lengths that sum to a gap.

    ``pair[s]`` is the smaller length of a pair with sum s, or 0. Counts only fall, so an
    entry is searched anew only when its lengths have run out, and one that is 0 stays 0.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.pair = np.zeros(len(counts), np.int64)
        lengths = np.flatnonzero(counts)
        for a in lengths[lengths > 0]:
            sums = a + lengths[lengths >= a]
            self.pair[sums[sums < len(counts)]] = a

    def _fits(self, lengths: list[int]) -> bool:
        return all(self.counts[x] >= n for x, n in Counter(lengths).items())

    def _pair(self, total: int, beside: list[int]) -> list[int] | None:
        a = int(self.pair[total])
        if a and not self._fits([a, total - a]):
            small = np.arange(1, total // 2 + 1)
            free = small[(self.counts[small] > 0) & (self.counts[total - small] > (small * 2 == total))]
            a = self.pair[total] = int(free[-1]) if len(free) else 0
        return [a, total - a] if a and self._fits([a, total - a, *beside]) else None

    def find(self, length: int) -> list[int] | None:
        gap = len(self.counts) - 1 - length
        if gap == 0:
            return []
        if self._fits([length, gap]):
            return [gap]
        if found := self._pair(gap, [length]):
            return found
        third = np.arange(gap - 2, 0, -1)
        for c in third[(self.counts[third] > 0) & (self.pair[gap - third] > 0)].tolist():
            if found := self._pair(gap - c, [length, c]):
                return [c, *found]
        return None


def packing_plan(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Fill sequences of ``len(counts) - 1`` tokens from ``counts[length]`` items.

    Returns (number of sequences, their lengths). Every use of a combination exhausts one of
    its lengths, so there are at most as many entries as lengths.
    """
    counts = counts.copy()
    complements, plan = Complements(counts), []
    for length in range(len(counts) - 1, 0, -1):
        while counts[length]:
            parts = complements.find(length)
            if parts is None:
                parts, gap, left = [], len(counts) - 1 - length, counts.copy()
                left[length] -= 1
                while len(fit := np.flatnonzero(left[1 : gap + 1])):
                    parts.append(int(fit[-1]) + 1)
                    gap -= parts[-1]
                    left[parts[-1]] -= 1
            lengths = [length, *parts]
            times = min(int(counts[x]) // n for x, n in Counter(lengths).items())
            for x in lengths:
                counts[x] -= times
            plan.append((times, lengths))
    return plan


def pack(items: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Place items of ``length`` tokens in as few sequences of ``capacity`` as possible.

    ``key`` tells items apart. Adds sequence_id and offset (gapless from 0), in place of earlier
    columns of these names. Items of length 0 or null take no place: null in both. A longer item than ``capacity`` is an error.
    ``items`` is read three times; give a stored table.
    """
    spark = items.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = F.col("length")
    # A length may be that of most items, so its ranks are counted in parts.
    names = [c for c in items.columns if c.lower() not in ("sequence_id", "offset")]
    aside, back = set_aside(names)
    salted = items.select("length", F.struct(*key).alias("key"), F.pmod(F.xxhash64(*key), F.lit(salts)).alias("part"), *aside)
    sizes = salted.filter(length > 0).groupBy("length", "part").count()
    counts = np.zeros(capacity + 1, np.int64)
    # One row per length: at most ``capacity`` rows reach the driver.
    for row in sizes.groupBy("length").agg(F.sum("count")).collect():
        if row[0] > capacity:
            raise ValueError(f"an item of {row[0]} tokens exceeds the capacity of {capacity}")
        counts[row[0]] = row[1]

    slots, used, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for times, lengths in packing_plan(counts):
        offset = 0
        for x in lengths:
            slots.append((x, used[x], sequences, offset))
            used[x] += times
            offset += x
        sequences += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
    slot_keys = slots[:, 0] << 48 | slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch["length"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = batch["rank"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            empty = size <= 0
            at = np.maximum(np.searchsorted(slot_keys, size << 48 | rank, side="right") - 1, 0)
            slot = slots[at] if len(slots) else np.zeros((len(size), 4), np.int64)
            columns = [batch[c] for c in held.names]
            columns += [pa.array(slot[:, 2] + rank - slot[:, 1], mask=empty), pa.array(slot[:, 3], mask=empty)]
            yield pa.RecordBatch.from_arrays(columns, [*held.names, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.withColumn("first", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("key"))
    ranked = salted.withColumn("number", number).join(first, ["length", "part"], "left")
    held = items.select(*aside).schema
    ranked = ranked.select("length", (F.col("first") + F.col("number") - 1).alias("rank"), *held.names)
    placed = StructType([*held, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return ranked.mapInArrow(place, placed).select(*back, "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer: str, end: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), close each with the id ``end`` and cut long ones.

    Returns per piece: doc_id, piece (from 0), start, length and ids_crc32 of its ids as
    little-endian unsigned 32-bit integers. Only documents over ``capacity`` ids are cut; the
    first piece takes the remainder. A null text is an empty document: the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in slices(batches):
            ids, offsets = with_end(*encode(batch["text"]), end)
            sizes = np.diff(offsets)
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            first = sizes - (n - 1) * capacity
            stop = first[row] + piece * capacity
            length = np.where(piece == 0, first[row], capacity)
            data = memoryview(ids.astype("<u4")).cast("B")
            ends = (offsets[row] + stop) * 4
            crc = [zlib.crc32(data[e - 4 * k : e]) for e, k in zip(ends.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *(pa.array(x, pa.int64()) for x in (piece, stop - length, length, crc))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    wanted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = wanted.mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long")
    return pieces.withColumn("piece", F.col("piece").cast("int"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their sequence and place in it."""
    return pack(stored(token_pieces(docs, tokenizer, capacity=capacity), "pieces"), ["doc_id", "piece", "ids_crc32"], capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole documents table into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
