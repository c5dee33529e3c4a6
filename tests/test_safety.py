"""Global positions on wide rows, whole-text JSON objects, and tables the lake does not own."""

import os

import pytest
from pyspark.sql import functions as F


def test_positions_hold_with_columns_outside_the_order(spark):
    from catalink.functions.positions import with_position

    df = spark.range(60_000).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 40).alias("pad"), "id")
    got = with_position(df.repartition(7), [F.asc("k")]).orderBy("k").select("pos").toPandas()["pos"]
    assert got.tolist() == list(range(1, 60_001))


def test_deep_pages_are_exact(spark):
    from catalink.operators.explore import page_entities

    df = spark.range(50_000).select(F.col("id").alias("entity_id"), F.lit("x").alias("name")).repartition(5)
    for offset in (0, 9_990, 40_000):
        rows = page_entities(df, limit=20, offset=offset).orderBy("pos").collect()
        assert [(r["pos"], r["entity_id"]) for r in rows] == [(offset + i + 1, offset + i) for i in range(20)]


def test_only_a_whole_object_is_an_object(spark):
    from catalink.functions.json import body_id, is_json_object

    cases = {'{"id": 1}': True, ' {"id": 1}\n': True, "{}": True, '{"id": 1} <html>': False, '{"id": 1} {"id": 2}': False}
    cases |= {"{'id': 1}": False, "[]": False, '{"id": 1}, {"id": 2}': False, "": False, "null": False, '{"id": ': False}
    df = spark.createDataFrame([*cases.items(), (None, False)], "body string, want boolean")
    assert df.where(is_json_object(F.col("body")) != F.col("want")).collect() == []
    late = spark.createDataFrame([('{"id": "12\\n"}',)], "body string")
    assert late.select(body_id(F.col("body"))).first()[0] is None


def test_a_table_of_someone_else_is_left_alone(spark, scratch):
    from catalink.sinks.lake import Lake

    spark.sql("CREATE DATABASE IF NOT EXISTS `silver`")
    spark.range(3).write.saveAsTable("silver.someones_table")
    lake = Lake(spark, os.path.join(scratch, "other-lake"))
    with pytest.raises(ValueError, match="left as it is"):
        lake.write_table(spark.range(5), "silver", "someones_table")
    assert spark.table("silver.someones_table").count() == 3


def test_a_table_can_be_replaced_again_and_again(spark, scratch):
    from catalink.sinks.lake import Lake

    lake = Lake(spark, os.path.join(scratch, "own-lake"))
    for n in (2, 4, 6):
        lake.write_table(spark.range(n), "silver", "own_table")
        assert lake.read_by_name("silver", "own_table").count() == n
