"""Remove passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over each text and closes a chunk at a word where the hash of the 16 bytes
before it has its two highest bits clear, about every fourth word. Boundaries depend on the
text around them alone, so a copied passage falls into the same chunks wherever it stands.
Single chunks are common phrases that recur anywhere, so windows of consecutive chunks that
together are long enough for a passage are compared by digest. Of those in several documents
the smallest doc_id keeps its own, and they are cut from the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tripframe.llm.stored import set_aside, stored
from tripframe.llm.text import flat, slices
from tripframe.sources.tables import read_table

# Consecutive words that count as a passage if one earlier document has them all. The chunks at both ends of a copy also
# hold words from around it and differ, so about ten words fewer than the copy has are found.
PASSAGE_WORDS = 16

WINDOW = 16  # bytes that a 16-bit gear hash depends on
GEAR = np.random.default_rng(42).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the chunks of texts that lie end to end, and of each text's words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolled = GEAR[data]
    for width in (1, 2, 4, 8):
        rolled[width:] += rolled[:-width] << np.uint16(width)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = offsets[:-1][np.diff(offsets) > 0]
    begins = ~blank
    begins[1:] &= blank[:-1]
    begins[first] = ~blank[first]
    words = np.flatnonzero(begins)
    since = words - first[np.searchsorted(first, words, side="right") - 1]
    inner = words[since >= WINDOW]
    return np.sort(np.concatenate([first, inner[rolled[inner - 1] < 1 << 14]])), words


def windows(starts: np.ndarray, words: np.ndarray, owner: np.ndarray, passage_words: int) -> np.ndarray:
    """First chunk and end of each shortest window of chunks with ``passage_words`` words.

    One window begins at each chunk and one ends with each, as far as the chunk's text (its
    ``owner``) reaches, so that they cover a copied passage up to both its ends.
    """
    chunk = np.arange(len(starts))
    before = np.append(np.searchsorted(words, starts), len(words))
    end = np.searchsorted(before, before[:-1] + passage_words)
    first = np.searchsorted(before, before[1:] - passage_words, side="right") - 1
    begins = np.column_stack([chunk, end])[end <= len(starts)]
    ends = np.column_stack([first, chunk + 1])[(first >= 0) & (end[first] != chunk + 1)]  # the others are among begins
    found = np.concatenate([begins, ends])
    return found[owner[found[:, 0]] == owner[found[:, 1] - 1]]


def digests(data: np.ndarray, starts: np.ndarray, found: np.ndarray) -> np.ndarray:
    """A 64-bit digest of the text of each window."""
    raw, (begins, ends) = data.tobytes(), np.append(starts, len(data))[found].T.tolist()
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(raw[a:b]) for a, b in zip(begins, ends, strict=True)), np.uint64, len(found)).view(np.int64)


def passages(docs: DataFrame, passage_words: int) -> DataFrame:
    """The digest of every window of each text of ``docs`` (doc, text): doc, digest."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = flat(batch["text"])
            starts, words = chunk_starts(data, offsets)
            owner = np.searchsorted(offsets, starts, side="right") - 1
            found = windows(starts, words, owner, passage_words)
            columns = [batch["doc"].take(pa.array(owner[found[:, 0]])), pa.array(digests(data, starts, found))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "digest"])

    return docs.select("doc", F.col("text").cast("string")).mapInArrow(split, "doc long, digest long")


def cut_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut from each text the passages that a document with a smaller doc_id also has.

    All columns of ``docs`` stay, with text shortened, and removed_words and removed (begin
    and end, in characters of the old text) are added. No document goes: one that only
    repeats others is left with little or no text. Null and empty texts stay as they are.
    Repeats within a document, and between rows of one doc_id, are left alone. Documents without
    a doc_id come after all others (ids under 2^62), and those of equal text count as one.
    """
    columns = [c for c in docs.columns if c.lower() not in ("removed_words", "removed")]
    aside, back = set_aside(columns)
    held = docs.select(*aside).schema
    text = held.names[columns.index("text")]
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc"), *aside)
    found = passages(keyed.select("doc", F.col(text).alias("text")), passage_words)
    # Counted before the shuffle: a passage in a third of all documents sends a row per task.
    # Stored, so that the join reads two plain shuffles and Spark can split the passage's rows.
    owners = found.groupBy("digest").agg(F.min("doc").alias("owner"), F.max("doc").alias("other"))
    owners = stored(owners.filter("owner <> other").drop("other"), "repeated-passages")
    repeated = found.join(owners, "digest").filter("doc <> owner")
    marks = repeated.groupBy("doc").agg(F.collect_set("digest").alias("marked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch[text].cast(pa.string()).to_pylist()
            spans, counts = [[] for _ in texts], [0] * len(texts)
            marked = np.flatnonzero(pc.and_(batch["marked"].is_valid(), batch[text].is_valid()))
            for row, runs in zip(marked.tolist(), repeated_runs(batch.take(pa.array(marked)), text, passage_words), strict=True):
                raw, kept, last = texts[row].encode(), [], 0
                for begin, end, _ in runs:
                    kept.append(raw[last:begin])
                    last = end
                texts[row] = b"".join([*kept, raw[last:]]).decode()
                spans[row] = [{"begin": len(raw[:a].decode()), "end": len(raw[:b].decode())} for a, b, _ in runs]
                counts[row] = sum(n for *_, n in runs)
            result = {c: batch[c] for c in held.names} | {
                text: pa.array(texts, pa.string()),
                "removed_words": pa.array(counts, pa.int64()),
                "removed": pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
            }
            yield pa.RecordBatch.from_pydict(result)

    span = StructType().add("begin", "long").add("end", "long")
    shortened = StructType([*held, StructField("removed_words", LongType()), StructField("removed", ArrayType(span))])
    found = keyed.join(marks, "doc", "left").select(*held.names, "marked").mapInArrow(cut, shortened)
    return found.select(*back, "removed_words", "removed")


def repeated_runs(batch: pa.RecordBatch, text: str, passage_words: int) -> list[list[tuple[int, int, int]]]:
    """Per row, the byte spans and word counts of what its marked windows cover together."""
    data, offsets = flat(batch[text])
    starts, words = chunk_starts(data, offsets)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    found = windows(starts, words, owner, passage_words)
    # A window must be marked in its own row, so the row's number is mixed into the digests on both sides.
    marked = batch["marked"].flatten().to_numpy() ^ np.repeat(np.arange(batch.num_rows), batch["marked"].value_lengths())
    first, end = found[np.isin(digests(data, starts, found) ^ owner[found[:, 0]], marked)].T
    n = len(starts) + 1
    hit = np.cumsum(np.bincount(first, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0
    opens = np.diff(owner, prepend=-1) > 0  # a row's first chunk, where no run goes on
    begins = np.flatnonzero(hit & (opens | ~np.append(False, hit)[:-1]))
    ends = np.flatnonzero(hit & np.append(opens | ~hit, True)[1:]) + 1
    begins, ends, rows = starts[begins], np.append(starts, len(data))[ends], owner[begins]
    sizes = np.searchsorted(words, ends) - np.searchsorted(words, begins)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
    for row, *run in np.column_stack([rows, begins - offsets[rows], ends - offsets[rows], sizes]).tolist():
        runs[row].append(tuple(run))
    return runs


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole documents table without passages that stand in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeated_passages(docs)
