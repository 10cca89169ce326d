"""Token-id files in ascending document order, coded in whole bytes by frequency.

Ids are replaced by their frequency rank in the corpus, so the commonest 256 take one byte
and the next 65,280 two. The byte lengths of four ids share one control byte, kept apart from
the data bytes; reading looks all control bytes up in a table and gathers the data with numpy.
A folder holds ``ids`` (the id of each rank) and ``blocks`` (shard, block, doc_ids, lengths,
control, data), both Parquet, so that any store Spark writes to can hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.llm.stored import stored
from tripframe.llm.text import slices
from tripframe.llm.tokens import encoder, tokenizer_file, with_end
from tripframe.session import new_work_dir
from tripframe.sources.tables import read_table

# Bytes of each of the four values of every control byte: two bits hold a length less one.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

BLOCK_SCHEMA = "shard long, block long, doc_ids array<long>, lengths array<long>, "


def encode_bytes(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    used = np.arange(4) <= extra[:, None]
    extra = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4)
    control = extra[:, 0] | extra[:, 1] << 2 | extra[:, 2] << 4 | extra[:, 3] << 6
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_bytes(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``encode_bytes`` coded."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    data = np.frombuffer(data, np.uint8)
    values = data[starts].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(lengths > byte)
        values[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


def narrow(ids: np.ndarray) -> np.ndarray:
    """The ids in two bytes each where they fit, else in four."""
    return ids.astype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4")


def widths_read(blob: pa.Scalar, lengths: pa.Scalar) -> np.ndarray:
    """Ids of a block that ``narrow`` stored; their number tells their width."""
    data, n = blob.as_buffer(), int(lengths.values.to_numpy().sum())
    return np.frombuffer(data, "<u4" if len(data) == 4 * n else "<u2")


def _block(shard, block, names, lengths, *blobs: bytes) -> pa.RecordBatch:
    lists = [pa.array([x], pa.list_(pa.int64())) for x in (names, lengths)]
    columns = [pa.array([shard]), pa.array([block]), *lists, *(pa.array([b], pa.binary()) for b in blobs)]
    return pa.RecordBatch.from_arrays(columns, ["shard", "block", "doc_ids", "lengths", *(["ids"] if len(blobs) == 1 else ["control", "data"])])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int) -> None:
    """Tokenize ``docs`` (doc_id, text), close each with ``end`` and write them to ``path``.

    Documents are in ascending doc_id order over shards and blocks (null first, equal ids in
    any order). Null texts are empty documents.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer).encode, TaskContext.get().partitionId()
        for block, batch in enumerate(slices(batches)):
            ids, offsets = with_end(*encode(batch["text"]), end)
            yield _block(shard, block, batch["doc_id"], np.diff(offsets), narrow(ids).tobytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                n = np.bincount(widths_read(batch["ids"][i], batch["lengths"][i]), minlength=len(total))
                n[: len(total)] += total
                total = n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                coded = encode_bytes(rank[widths_read(batch["ids"][i], batch["lengths"][i])])
                yield _block(*(batch[c][i].as_py() for c in ("shard", "block", "doc_ids", "lengths")), *coded)

    spark = docs.sparkSession
    # Texts move once, before tokenizing; equal doc_ids are told apart so that none fills a task.
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = ordered.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    blocks = stored(ordered.mapInArrow(tokenize, BLOCK_SCHEMA + "ids binary"), "token-ids")
    # At most one row per id of the vocabulary reaches the driver.
    counts = blocks.select("ids", "lengths").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    ids = [r["id"] for r in sorted(counts, key=lambda r: (-r["n"], r["id"]))]
    rank = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank[ids] = np.arange(len(ids))
    ranks = spark.createDataFrame(pa.table({"rank": pa.array(range(len(ids)), pa.int64()), "id": pa.array(ids, pa.int64())}))
    ranks.coalesce(1).write.parquet(f"{path}/ids")
    blocks.mapInArrow(code, BLOCK_SCHEMA + "control binary, data binary").write.option("compression", "zstd").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder of token files: doc_id, shard, block, n_tokens, start, ids_crc32, ids.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned
    32-bit integers and ``ids_crc32`` is their checksum. Without ``with_ids`` they stay in
    the Python workers and ``ids`` is null.
    """
    ranks = spark.read.parquet(f"{path}/ids").collect()
    ids = np.zeros(len(ranks), "<u4")
    ids[[r["rank"] for r in ranks]] = [r["id"] for r in ranks]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}  # one block at a time
                n = np.array(row["lengths"], np.int64)
                ends = np.append(0, np.cumsum(n)) * 4
                data = ids[decode_bytes(row["control"], row["data"], int(n.sum()))].tobytes()
                view, bounds = memoryview(data), ends.tolist()
                crc = [zlib.crc32(view[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
                blobs = pa.nulls(len(n), pa.binary())
                if with_ids:
                    blobs = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())
                numbers = [pa.array(x, pa.int64()) for x in ([row["shard"]] * len(n), [row["block"]] * len(n), n, ends[:-1] // 4, crc)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), *numbers, blobs], ["doc_id", "shard", "block", "n_tokens", "within", "ids_crc32", "ids"]
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    # Two sums in turn: over the shards, then over the blocks of each.
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size"))
    earlier = (Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(*earlier)), F.lit(0)).alias("_shard"))
    within = F.sum("size").over(Window.partitionBy("shard").orderBy("block").rowsBetween(*earlier))
    first = sizes.withColumn("_block", F.coalesce(within, F.lit(0))).join(shards, "shard")
    first = first.select("shard", "block", (F.col("_shard") + F.col("_block")).alias("_first"))
    docs = blocks.mapInArrow(decode, "doc_id long, shard long, block long, n_tokens long, within long, ids_crc32 long, ids binary")
    return docs.join(first, ["shard", "block"]).select("doc_id", "shard", "block", "n_tokens", (F.col("_first") + F.col("within")).alias("start"), "ids_crc32", "ids")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole documents table as token files and report what reading them gives."""
    path = new_work_dir(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end=2)
    return read_token_files(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")
