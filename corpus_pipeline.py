"""From raw documents to token ids: good, unique, benchmark-free texts, encoded for training.

Each stage takes (spark, docs, source_dir) and returns a DataFrame that is
written before the next one reads it, so a lost executor or a restart costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitlane.llm import byte_bpe, decontamination, exact_dedup, quality, simhash
from pitlane.llm.storage import written


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    return quality.keep_good(docs, quality.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of each group of texts with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document, by the multilingual vocabulary in the folder TOKENIZER_DIR."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality", good_quality),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
