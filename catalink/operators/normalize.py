"""Raw payloads to the normalised tables: dimensions, bridges and the edge table.

One ``parse_payload`` feeds every table; callers that build several tables
from it should persist it once, so the JSON is parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catalink.functions.json import is_json_object, payload
from catalink.schema import PAYLOAD_SCHEMA, TagFamily


def whole_objects(raw: DataFrame, json_col: str = "raw_json") -> DataFrame:
    """``raw`` with NULL for every text that is not one whole JSON object. A refresh gates on
    such texts instead, so that its tables need no second parse."""
    return raw.withColumn(json_col, F.when(is_json_object(F.col(json_col)), F.col(json_col)))


def parse_payload(raw: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA, json_col: str = "raw_json") -> DataFrame:
    """Typed nested columns, one per top-level key of ``schema``.

    A missing key, JSON null or mistyped value gives NULL for that field only;
    text that is not a JSON object (truncated, an array, HTML) gives NULL in
    every column. The bare ``from_json`` is kept so Catalyst can prune the
    parse down to the fields a downstream query actually reads.
    """
    return raw.select(payload(F.col(json_col), schema).alias("rec")).select("rec.*")


def dim_entity(parsed: DataFrame, *others: str, entity_id: Column | None = None) -> DataFrame:
    """Entity dimension: scalars kept exactly, plus the first image's URL, and any `others`.
    The payload's own id names the entity unless `entity_id` does.

    ``get`` rather than a subscript, so an empty or absent image list gives
    NULL instead of an index error under ANSI mode.
    """
    return parsed.select(
        (F.col("id") if entity_id is None else entity_id).alias("entity_id"),
        "name",
        F.col("xAntibody").alias("flag"),
        F.col("releaseDate").alias("release_date"),
        F.get(F.col("images"), 0)["href"].alias("image_url"),
        *others,
    )


def dimension(parsed: DataFrame, family: TagFamily) -> DataFrame:
    """Distinct tuples over every column of the family's elements.

    Distinct over all columns, not the id: an id carrying two spellings
    yields two rows. The distinct is a hash aggregate with map-side
    combining, so a hot label costs one partial row per task.
    """
    cols = [F.col(f"e.{src}").alias(dst) for src, dst in family.fields]
    return parsed.select(F.explode(family.array_col).alias("e")).select(*cols).distinct()


def bridge(parsed: DataFrame, family: TagFamily) -> DataFrame:
    """One (entity_id, tag id) row per list element; NULL or empty lists give none."""
    return parsed.select(F.col("id").alias("entity_id"), F.explode(family.array_col).alias("e")).select(
        "entity_id", F.col("e.id").alias(family.id_col)
    )


def fact_edge(parsed: DataFrame) -> DataFrame:
    """Edges from each entity's forward list, every entry kept, with its position."""
    return parsed.select(F.col("id").alias("src_id"), F.posexplode("nextEvolutions").alias("edge_pos", "e")).select(
        "src_id",
        F.col("e.id").alias("dst_id"),
        F.col("e.name").alias("dst_name"),
        F.col("e.condition").alias("condition"),
        F.col("edge_pos").cast("int"),
    )


def prior_pairs(parsed: DataFrame) -> DataFrame:
    """(dst_id, src_id) for every entry of each entity's predecessor list."""
    return parsed.select(F.col("id").alias("dst_id"), F.explode("priorEvolutions").alias("e")).select(
        "dst_id", F.col("e.id").alias("src_id")
    )
