"""From raw documents to packed training sequences.

Each stage works on what the one before kept, read back from Parquet. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm.decontamination import without_leaks
from catalink.llm.near_duplicates import near_duplicates
from catalink.llm.packing import packed
from catalink.llm.quality import fit_quality, score_quality
from catalink.llm.tokens import read_tokenizer
from catalink.llm.toxicity import fit_toxicity, score_toxicity
from catalink.sinks.scratch import saved


def unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier does not reject.

    Null and empty texts are scored as texts without words. Repeated rows fare alike. Columns of
    any name stay as they are; no document gives none.
    """
    score = unused(docs, "quality")
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, score).where(F.col(score) >= 0.5).select(docs.columns)


def civil_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without significant toxic passages.

    Null and empty texts have none and stay, each repeated row too. Columns of any name stay as
    they are; no document gives none.
    """
    score, passages = unused(docs, "toxicity"), unused(docs, "passages")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, score, passages).where(F.col(score) < 0.5).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that of the least doc_id.

    Rows have a key of their own here, since a doc_id can be null or occur twice. It is written
    down with them, so that it stays the same whenever they are read.
    """
    row = unused(docs, "row")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "zstd")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))).alias("first")
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(first).select(F.col("first.row").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def unseen_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item.

    Null and empty texts hold none and stay, each repeated row too. Columns of any name stay as
    they are; no document gives none.
    """
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens.

    Null and empty texts are an end token alone; repeated rows are packed each. Columns other
    than doc_id and text are dropped; no document gives no sequence.
    """
    return packed(docs, read_tokenizer(None, "word_bpe_49k.json"))


STAGES = [
    ("quality", good_text),
    ("toxicity", civil_text),
    ("near duplicates", one_of_each),
    ("benchmark leaks", unseen_text),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
