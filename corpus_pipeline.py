"""Cleans and encodes a text corpus in five stages, each written out before the next one reads it."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from provender.llm.decontaminate import clean_documents
from provender.llm.encode import encode_documents
from provender.llm.language_id import documents_with_language, fit
from provender.llm.ngram_join import one_of_each
from provender.llm.quality import good_documents
from provender.llm.queries import table, vocabulary_file
from provender.sources.storage import shared_dir


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is recognised."""
    return documents_with_language(docs, fit(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of sound length, repetition and compression."""
    return good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return clean_documents(docs, table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of what is left."""
    return encode_documents(docs, vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", identify_languages),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is kept under the shared folder."""
    docs, folder = table(spark, root, "documents"), f"{shared_dir(spark)}/provender/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
