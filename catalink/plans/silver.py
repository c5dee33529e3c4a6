"""Normalised (silver) tables over the landed raw table, one function per table.

Each function takes a SparkSession and the folder holding the landed tables
and returns the table as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalink.operators import normalize, quality
from catalink.plans.catalogue import Catalogue
from catalink.plans.sql_parts import EDGES, EL_ID, PARSED, el_text, elements, typed_id


def parse_payload(spark: SparkSession, root: str) -> DataFrame:
    """Every raw payload as typed nested columns by the declared record schema."""
    return normalize.parse_payload(normalize.whole_objects(Catalogue(spark, root).raw))


def parse_gate(spark: SparkSession, root: str) -> DataFrame:
    """Unparsed-id and corrupt-row counts of the raw table, with both verdicts."""
    return quality.parse_gate(Catalogue(spark, root).raw)


def dim_entity(spark: SparkSession, root: str) -> DataFrame:
    """Entity dimension: scalars and the first image's URL."""
    return Catalogue(spark, root).dim_entity


def dim_level(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (level_id, level_name) pairs."""
    return Catalogue(spark, root).dim("level")


def dim_type(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (type_id, type_name) pairs."""
    return Catalogue(spark, root).dim("type")


def dim_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (attribute_id, attribute_name) pairs."""
    return Catalogue(spark, root).dim("attribute")


def dim_field(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (field_id, field_name, field_image_url) triples."""
    return Catalogue(spark, root).dim("field")


def dim_skill(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (skill_id, skill_name, translation, description) tuples."""
    return Catalogue(spark, root).dim("skill")


def bridge_level(spark: SparkSession, root: str) -> DataFrame:
    """(entity_id, level_id), one row per list element."""
    return Catalogue(spark, root).bridge("level")


def bridge_type(spark: SparkSession, root: str) -> DataFrame:
    """(entity_id, type_id), one row per list element."""
    return Catalogue(spark, root).bridge("type")


def bridge_attribute(spark: SparkSession, root: str) -> DataFrame:
    """(entity_id, attribute_id), one row per list element."""
    return Catalogue(spark, root).bridge("attribute")


def bridge_field(spark: SparkSession, root: str) -> DataFrame:
    """(entity_id, field_id), one row per list element."""
    return Catalogue(spark, root).bridge("field")


def bridge_skill(spark: SparkSession, root: str) -> DataFrame:
    """(entity_id, skill_id), one row per list element."""
    return Catalogue(spark, root).bridge("skill")


def fact_edge(spark: SparkSession, root: str) -> DataFrame:
    """Every forward-list entry as an edge with its list position."""
    return Catalogue(spark, root).fact_edge


def edge_reciprocity(spark: SparkSession, root: str) -> DataFrame:
    """Forward edges the target does not list back as a predecessor."""
    return Catalogue(spark, root).edge_reciprocity


# ---- DuckDB statements of the same results, used by the tests -------------


def _dimension_sql(key: str, cols: list[tuple[str, str]]) -> str:
    body = ", ".join(f"{expr} AS {name}" for name, expr in cols)
    return f"WITH {PARSED},{elements('x', key)}\nSELECT DISTINCT {body} FROM x"


def _bridge_sql(key: str, id_col: str) -> str:
    return f"WITH {PARSED},{elements('x', key)}\nSELECT entity_id, {EL_ID} AS {id_col} FROM x"


DIM_ENTITY_SQL = f"WITH {PARSED}\nSELECT id AS entity_id, name, flag, release_date, image_url FROM p"
DIM_LEVEL_SQL = _dimension_sql("levels", [("level_id", EL_ID), ("level_name", el_text("level"))])
DIM_TYPE_SQL = _dimension_sql("types", [("type_id", EL_ID), ("type_name", el_text("type"))])
DIM_ATTRIBUTE_SQL = _dimension_sql("attributes", [("attribute_id", EL_ID), ("attribute_name", el_text("attribute"))])
DIM_FIELD_SQL = _dimension_sql(
    "fields", [("field_id", EL_ID), ("field_name", el_text("field")), ("field_image_url", el_text("image"))]
)
DIM_SKILL_SQL = _dimension_sql(
    "skills",
    [("skill_id", EL_ID), ("skill_name", el_text("skill")), ("translation", el_text("translation")), ("description", el_text("description"))],
)
BRIDGE_LEVEL_SQL = _bridge_sql("levels", "level_id")
BRIDGE_TYPE_SQL = _bridge_sql("types", "type_id")
BRIDGE_ATTRIBUTE_SQL = _bridge_sql("attributes", "attribute_id")
BRIDGE_FIELD_SQL = _bridge_sql("fields", "field_id")
BRIDGE_SKILL_SQL = _bridge_sql("skills", "skill_id")
FACT_EDGE_SQL = f"WITH {PARSED},{EDGES}\nSELECT * FROM edges"
EDGE_RECIPROCITY_SQL = f"""WITH {PARSED},{EDGES},{elements('pr', 'priorEvolutions')}
SELECT e.src_id, e.dst_id, e.dst_name FROM edges e
WHERE NOT EXISTS (SELECT 1 FROM pr WHERE pr.entity_id = e.dst_id AND {typed_id('pr.el')} = e.src_id)"""
