"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept. Each result is stored as Parquet under
``spark.checkpoint.dir`` before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.line_dedup import deduplicate_lines
from sluice.llm.mixing import mixed_documents
from sluice.llm.near_dedup import without_near_duplicates
from sluice.llm.packing import pack_documents
from sluice.llm.quality import without_low_quality
from sluice.session import new_run_dir
from sluice.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that a classifier trained on the ``labels`` table finds good enough."""
    return without_low_quality(docs, read_table(spark, base, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, each without lines that an earlier one has."""
    return deduplicate_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences for training, by piece."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base``."""
    folder, docs = new_run_dir(spark, "corpus"), read_table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
