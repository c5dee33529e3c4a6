"""Labelled training rows, bounded in number, without a shuffle of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(modulus: int) -> Column:
    """crc32 of the doc_id's decimal text, modulo `modulus`: which fold a document is in."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % modulus


def thinned(df: DataFrame, at_most: int) -> DataFrame:
    """The rows themselves, or about `at_most` of them chosen by a hash of doc_id."""
    share = min(1.0, at_most / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """(text, label) of at most about `at_most` labelled documents; null labels are left out."""
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(thinned(known, at_most)), "doc_id").select("text", "label")
