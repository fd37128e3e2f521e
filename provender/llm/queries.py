"""Each operator with its production settings over the corpus tables under one folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.llm.collocations import collocations
from provender.llm.decontaminate import find_leaks
from provender.llm.embedding_dedup import near_duplicates as near_vectors
from provender.llm.encode import encode_documents
from provender.llm.interpolated_lm import score_documents
from provender.llm.language_id import detect_languages, fit
from provender.llm.ngram_join import similar_documents
from provender.llm.quality import quality_verdicts
from provender.llm.sharding import shard_documents
from provender.llm.token_counts import count_tokens
from provender.llm.url_filter import Rule, judge_pages
from provender.llm.warc import read_archives, write_archives
from provender.sources.storage import shared_dir

N_SHARDS = 16
URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(key: str, folds: int) -> Column:
    """A row's fold by the CRC-32 of its key as text; a null key counts as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's piece ids, and whether decoding gives the text back."""
    return encode_documents(table(spark, root, "documents"), vocabulary_file())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance and place."""
    return find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives in the shared folder and list the records read back."""
    folder = f"{shared_dir(spark)}/provender/warc/{uuid.uuid4().hex}"
    write_archives(table(spark, root, "pages"), folder)
    return read_archives(spark, folder)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of similar documents and its number of links."""
    return similar_documents(table(spark, root, "documents"))


def compression_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's base counts, compression ratio and verdict."""
    return quality_verdicts(table(spark, root, "documents"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, with shards of near equal size."""
    shards = shard_documents(table(spark, root, "documents"), N_SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return judge_pages(table(spark, root, "pages"), URL_RULES)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of pieces."""
    return count_tokens(table(spark, root, "documents"), vocabulary_file())


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's score under a model learned from four of five folds."""
    return score_documents(table(spark, root, "documents"), fold("doc_id", 5) == 1)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from three of four folds."""
    docs = table(spark, root, "documents")
    held_out = fold("doc_id", 4) == 2
    found = detect_languages(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's number of near copies and the group that it belongs to."""
    return near_vectors(table(spark, root, "embeddings"))
