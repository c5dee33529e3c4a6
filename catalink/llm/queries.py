"""The corpus operators over the tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.llm.decontamination import leaked_items
from catalink.llm.language_model import held_out_likelihoods
from catalink.llm.licences import licence_notices
from catalink.llm.near_duplicates import near_duplicates
from catalink.llm.neighbours import nearest
from catalink.llm.packing import packed
from catalink.llm.piece_codec import piece_digests, read_model
from catalink.llm.quality import held_out_quality
from catalink.llm.sharding import sharded
from catalink.llm.token_store import stored_tokens
from catalink.llm.tokens import read_tokenizer
from catalink.llm.toxicity import held_out_toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def toxic_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity and name their toxic passages."""
    return held_out_toxicity(documents(spark, folder), labels(spark, folder))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for text quality."""
    return held_out_quality(documents(spark, folder), labels(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token files and list what the files hold."""
    return stored_tokens(documents(spark, folder), read_tokenizer(None, "byte_bpe_50k.json"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 24 shards of near equal bytes."""
    return sharded(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed(documents(spark, folder), read_tokenizer(None, "word_bpe_49k.json"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-duplicate text."""
    return near_duplicates(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Name the benchmark items that documents hold."""
    return leaked_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of all documents under a hidden Markov language model."""
    return held_out_likelihoods(documents(spark, folder))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Name the licence notices in all documents."""
    return licence_notices(documents(spark, folder))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents by a SentencePiece model and decode them again."""
    return piece_digests(documents(spark, folder), read_model(None, "piece_bpe_32k.model"))
