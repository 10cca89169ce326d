"""Token counts of documents in flat token files, found by scanning for the end-of-document id.

A flat file is a run of token ids without an index: documents follow each other, each closed
by a separator id, and the file is read in blocks that begin and end anywhere. Each block is
searched at once with numpy; a prefix scan over the blocks' sizes and last separators then
gives every document's place and length, also where it crosses blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.llm.stored import stored
from tripframe.llm.text import slices
from tripframe.llm.tokens import encoder, tokenizer_file, with_end
from tripframe.sources.tables import read_table

BLOCK_TOKENS = 1 << 20
BLOCKS_TOGETHER = 1000  # of a file, scanned in one window


def id_type(tokenizer: str, separator: int) -> str:
    """The narrowest type of unsigned integers that holds all ids of a tokenizer file."""
    highest = max(separator, encoder(tokenizer, ordinary=True).tokenizer.get_vocab_size() - 1)
    return "<u2" if highest < 1 << 16 else "<u4"


def flat_token_blocks(docs: DataFrame, tokenizer: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) into flat files cut in blocks of ``block_tokens`` ids.

    One row per block: file, block (from 0), tokens (ids as little-endian ``id_type``) and names, the doc_id of each document that ends in the block, in order. Null texts are
    empty documents. The string of a special token is encoded as ordinary text, so the
    separator stands only at the end of documents.
    """

    dtype = id_type(tokenizer, separator)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, ordinary=True).encode
        file, block = TaskContext.get().partitionId(), 0
        held, ends, names = np.zeros(0, dtype), np.zeros(0, np.int64), []

        def out(tokens: np.ndarray, closed: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([file]), pa.array([block]), pa.array([tokens.tobytes()], pa.binary()), pa.array([closed], pa.list_(pa.int64()))],
                ["file", "block", "tokens", "names"],
            )

        for batch in slices(batches):
            ids, offsets = with_end(*encode(batch["text"]), separator)
            ends = np.concatenate([ends, offsets[1:] + len(held)])
            names += batch["doc_id"].to_pylist()
            held = np.concatenate([held, ids.astype(dtype)])
            while len(held) >= block_tokens:
                n = int(np.searchsorted(ends, block_tokens, side="right"))
                yield out(held[:block_tokens], names[:n])
                held, ends, names, block = held[block_tokens:], ends[n:] - block_tokens, names[n:], block + 1
        if len(held):
            yield out(held, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        write, "file long, block long, tokens binary, names array<long>"
    )


def count_tokens(blocks: DataFrame, separator: int, dtype: str = "<u2") -> DataFrame:
    """Count the tokens of each document in flat token blocks.

    ``blocks`` has file, block (its order in the file) and tokens; with a names column, each
    separator takes the next name. Returns per document: file, document (from 0 in its file),
    start (ids before it in the file), n_tokens (without the separator), closed (false for
    ids after the file's last separator) and doc_id (its name or null). Empty documents
    count 0; null and empty blocks hold nothing.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                ids = np.frombuffer(one["tokens"][0].as_py() or b"", dtype)
                found = pa.array([np.flatnonzero(ids == separator)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [one["file"], one["block"], pa.array([len(ids)], pa.int64()), found, one["names"]],
                    ["file", "block", "size", "ends", "names"],
                )

    names = F.col("names") if "names" in blocks.columns else F.lit(None).cast("array<long>")
    file_type = blocks.schema["file"].dataType.simpleString()
    found = blocks.select("file", F.col("block").cast("long"), "tokens", names.alias("names")).mapInArrow(
        scan, f"file {file_type}, block long, size long, ends array<long>, names array<long>"
    )
    # Blocks are summed up within stretches of a file first, then from stretch to stretch.
    stretch = F.floor(F.col("block") / BLOCKS_TOGETHER).alias("stretch")
    here = Window.partitionBy("file", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        found.select("*", stretch)
        .withColumn("base", F.coalesce(F.sum("size").over(here), F.lit(0)))
        .withColumn("closed_before", F.coalesce(F.sum(F.size("ends")).over(here), F.lit(0)))
        .withColumn("last_end", F.col("base") + F.try_element_at("ends", F.lit(-1)))
        .withColumn("begin", F.max("last_end").over(here) + 1)
    )
    placed = stored(placed, "scanned-blocks")
    stretches = placed.groupBy("file", "stretch").agg(
        F.sum("size").alias("size"), F.sum(F.size("ends")).alias("closed"), F.max("last_end").alias("last_end"), F.max("block").alias("last_block")
    )
    earlier = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (
        stretches.withColumn("stretch_base", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .withColumn("stretch_closed", F.coalesce(F.sum("closed").over(earlier), F.lit(0)))
        .withColumn("stretch_begin", F.coalesce(F.max(F.col("stretch_base") + F.col("last_end")).over(earlier) + 1, F.lit(0)))
        .withColumn("final", F.lead("stretch").over(Window.partitionBy("file").orderBy("stretch")).isNull())
        .drop("size", "closed", "last_end")
    )
    placed = placed.withColumnRenamed("file", "of").withColumnRenamed("stretch", "in_stretch").join(
        stretches, F.col("of").eqNullSafe(F.col("file")) & (F.col("in_stretch") == F.col("stretch"))
    )
    placed = placed.withColumns({
        "base": F.col("stretch_base") + F.col("base"),
        "closed_before": F.col("stretch_closed") + F.col("closed_before"),
        "last_end": F.col("stretch_base") + F.col("last_end"),
        "begin": F.coalesce(F.col("stretch_base") + F.col("begin"), "stretch_begin"),
        "is_last": F.col("final") & (F.col("block") == F.col("last_block")),
    })
    end = F.col("base") + F.col("size")
    open_tail = F.col("is_last") & (end > F.coalesce(F.col("last_end") + 1, F.col("begin")))
    ends = F.transform("ends", lambda e: e + F.col("base"))
    ends = F.when(open_tail, F.concat(ends, F.array(end))).otherwise(ends)
    spans = placed.withColumn("spans", F.arrays_zip(ends.alias("end"), F.concat(F.array(F.col("begin") - 1), ends).alias("previous"), F.coalesce("names", F.array()).alias("name")))
    return (
        spans.select("file", "closed_before", F.size("ends").alias("n_closed"), F.posexplode("spans").alias("at", "span"))
        .filter(F.col("span.end").isNotNull())
        .select(
            "file",
            (F.col("closed_before") + F.col("at")).alias("document"),
            (F.col("span.previous") + 1).alias("start"),
            (F.col("span.end") - F.col("span.previous") - 1).alias("n_tokens"),
            (F.col("at") < F.col("n_closed")).alias("closed"),
            F.col("span.name").alias("doc_id"),
        )
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens from the files."""
    tokenizer, separator = tokenizer_file("byte_bpe_50k.json", tokenizer_dir), 50256
    blocks = stored(flat_token_blocks(read_table(spark, data_dir, "documents"), tokenizer, separator), "flat-tokens")
    return count_tokens(blocks, separator, id_type(tokenizer, separator))
