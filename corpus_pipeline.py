"""Prepare a document corpus for training: filter, deduplicate and pack it, stage by stage.

Each stage is a function (spark, docs, data_dir) -> DataFrame. Its result is written as
Parquet and read again as the next stage's ``docs``, so no stage is computed twice, and a run
that is given the folder of one that failed goes on from the last stage written. All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripframe.llm import packing, passages, quality_rules, simhash, toxicity
from tripframe.llm.tokens import tokenizer_file
from tripframe.session import complete_folder, new_work_dir
from tripframe.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the fixed or the learned quality rules reject."""
    return quality_rules.keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    return toxicity.drop_toxic_documents(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document also has."""
    return passages.cut_repeated_passages(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxic),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces.

    Each stage's result is kept in ``work_dir``, by default a new folder. Stages that an earlier
    run completed there are read, not computed again; what a stage left unfinished is ignored.
    """
    docs = read_table(spark, data_dir, "documents")
    work_dir = work_dir or new_work_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES, 1):
        prefix = f"{work_dir}/{place}-{name.replace(' ', '-')}-"
        done = complete_folder(spark, prefix)
        if not done:
            done = prefix + uuid.uuid4().hex[:12]
            stage(spark, docs, data_dir).write.option("compression", "zstd").parquet(done)
        docs = spark.read.parquet(done)
    return docs
