"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept.  Its result is
written and read again, so a stage never recomputes its predecessors and a lost
executor costs only the stage's own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigilog.llm import bpe, decontamination, language, packing, repeated_passages, similar_texts
from vigilog.llm.tables import read_table
from vigilog.session import fresh_dir


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in some language."""
    return language.identified(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similar_texts.one_of_each(spark, docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of more than 50 words that they share."""
    return repeated_passages.deduplicated(spark, docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    return decontamination.clean_documents(spark, docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in windows of 1,024."""
    return packing.packed(spark, docs, bpe.vocabulary_path(packing.VOCABULARY))


STAGES = [
    ("language", keep_language),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("benchmark", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the written stages lie in the work folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        target = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
