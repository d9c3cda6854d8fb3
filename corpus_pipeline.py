"""From raw documents to training data: classify, remove near duplicates and leaks, mix sources, write token shards."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import decontamination, mixing, quality, simhash, token_shards
from ledgerline.llm.storage import materialised, read_table
from ledgerline.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.resampled(docs, read_table(spark, sf_dir, "labels")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed to their target weights; a document comes as often as the mix repeats it."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards in training order; returns the index of their sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_shards.VOCABULARY)
    return token_shards.write_token_shards(docs, vocabulary, new_work_dir(spark, "tokens"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    return reduce(lambda docs, stage: materialised(stage[1](spark, docs, sf_dir), "stage"), STAGES, read_table(spark, sf_dir, "documents"))
