"""Declared shapes of the catalogue's records and the default stage ladder.

Schemas are fixed and declared, never inferred from data: every reader in the
library applies one of these, so a mistyped value turns into NULL for that
field instead of silently changing a column's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, B = T.StringType(), T.LongType(), T.BooleanType()

#: One entity payload as the catalogue serves it (keys are case-sensitive).
PAYLOAD_SCHEMA = _struct(
    ("id", L),
    ("name", S),
    ("xAntibody", B),
    ("images", T.ArrayType(_struct(("href", S), ("transparent", B)))),
    ("levels", T.ArrayType(_struct(("id", L), ("level", S)))),
    ("types", T.ArrayType(_struct(("id", L), ("type", S)))),
    ("attributes", T.ArrayType(_struct(("id", L), ("attribute", S)))),
    ("fields", T.ArrayType(_struct(("id", L), ("field", S), ("image", S)))),
    ("releaseDate", S),
    ("descriptions", T.ArrayType(_struct(("origin", S), ("language", S), ("description", S)))),
    ("skills", T.ArrayType(_struct(("id", L), ("skill", S), ("translation", S), ("description", S)))),
    ("priorEvolutions", T.ArrayType(_struct(("id", L), ("name", S), ("condition", S), ("image", S), ("url", S)))),
    ("nextEvolutions", T.ArrayType(_struct(("id", L), ("name", S), ("condition", S), ("image", S), ("url", S)))),
)

#: The id of a payload alone.
ID_ONLY = _struct(("id", L))

#: One landed listing page: the items and the paging block.
LISTING_SCHEMA = _struct(
    ("content", T.ArrayType(_struct(("id", L), ("name", S), ("href", S)))),
    (
        "pageable",
        _struct(
            ("currentPage", T.IntegerType()),
            ("elementsOnPage", T.IntegerType()),
            ("totalElements", L),
            ("totalPages", T.IntegerType()),
        ),
    ),
)

#: Top-level keys a detail payload must carry to be accepted (presence only).
REQUIRED_KEYS = ("id", "name", "levels", "types", "attributes", "fields")

#: Default stage label to rank ladder used when no rank table is supplied.
DEFAULT_STAGE_RANKS = {
    "Unknown": 0,
    "Baby I": 1,
    "Baby II": 2,
    "Child": 3,
    "Adult": 4,
    "Armor": 4,
    "Perfect": 5,
    "Ultimate": 6,
    "Hybrid": 6,
}


@dataclass(frozen=True)
class TagFamily:
    """A multi-valued (id, label, ...) list on an entity and its normalised names."""

    name: str  # family name: level, type, ...
    array_col: str  # payload key holding the list
    fields: tuple[tuple[str, str], ...]  # (element field, dimension column)

    @property
    def id_col(self) -> str:
        return self.fields[0][1]

    @property
    def label_col(self) -> str:
        return self.fields[1][1]


LEVEL = TagFamily("level", "levels", (("id", "level_id"), ("level", "level_name")))
TYPE = TagFamily("type", "types", (("id", "type_id"), ("type", "type_name")))
ATTRIBUTE = TagFamily("attribute", "attributes", (("id", "attribute_id"), ("attribute", "attribute_name")))
FIELD = TagFamily(
    "field", "fields", (("id", "field_id"), ("field", "field_name"), ("image", "field_image_url"))
)
SKILL = TagFamily(
    "skill",
    "skills",
    (("id", "skill_id"), ("skill", "skill_name"), ("translation", "translation"), ("description", "description")),
)

FAMILIES = {f.name: f for f in (LEVEL, TYPE, ATTRIBUTE, FIELD, SKILL)}
