"""Intermediate tables in the folder that the session's executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under `spark.checkpoint.dir`; the warehouse serves where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/intermediate-{uuid.uuid4().hex}"


def saved(df: DataFrame, codec: str = "snappy") -> DataFrame:
    """Write the rows once and continue from the files, so that a lost executor costs no
    earlier work. The files stay: the caller's result may still read them."""
    path = shared_folder(df.sparkSession)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
