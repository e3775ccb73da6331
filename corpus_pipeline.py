"""From raw documents to token ids, in stages that can be run one by one.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
their columns; the last returns token ids.  ``root`` is the folder of the tables
that a stage needs besides the documents: labels and benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rotolink.llm import bpe, decontamination, quality, simhash_dedup, toxicity
from rotolink.llm.tables import stored, table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.without_toxic(docs, table(spark, root, "labels"))


def remove_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.without_low_quality(docs, table(spark, root, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash_dedup.one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_leaks(docs, table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, with digests of them and of the text they decode to."""
    return bpe.round_trips(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", remove_low_quality),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is stored before the next begins."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
