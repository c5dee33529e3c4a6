"""Shared pieces of the DuckDB statements that restate query results.

They read the raw payload text with DuckDB's JSON functions and apply the
catalogue's typing rules explicitly: an integer id must be a JSON integer,
text fields accept strings and numbers, a flag must be a JSON boolean.
"""

from __future__ import annotations

_NUM = "'BIGINT', 'UBIGINT'"
_TEXTLIKE = "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'"


def typed_id(doc: str, path: str = "$.id") -> str:
    """A JSON integer at ``path`` as BIGINT, else NULL."""
    return f"CASE WHEN json_type({doc}, '{path}') IN ({_NUM}) THEN TRY_CAST(json_extract_string({doc}, '{path}') AS BIGINT) END"


def typed_text(doc: str, path: str) -> str:
    """A JSON string or number at ``path`` as text, else NULL."""
    return f"CASE WHEN json_type({doc}, '{path}') IN ({_TEXTLIKE}) THEN json_extract_string({doc}, '{path}') END"


#: One row per raw payload with the scalar fields typed.
PARSED = f"""
p AS (
    SELECT
        {typed_id('raw_json')} AS id,
        {typed_text('raw_json', '$.name')} AS name,
        CASE WHEN json_type(raw_json, '$.xAntibody') = 'BOOLEAN'
             THEN CAST(json_extract_string(raw_json, '$.xAntibody') AS BOOLEAN) END AS flag,
        {typed_text('raw_json', '$.releaseDate')} AS release_date,
        CASE WHEN json_type(raw_json, '$.images[0].href') = 'VARCHAR'
             THEN json_extract_string(raw_json, '$.images[0].href') END AS image_url,
        raw_json AS j
    FROM raw_entities
)"""


def elements(name: str, key: str) -> str:
    """CTE ``name``: (entity_id, pos, el) for each element of the payload list ``key``."""
    return f"""
{name} AS (
    SELECT p.id AS entity_id, CAST(e.key AS BIGINT) AS pos, e.value AS el
    FROM p, json_each(p.j, '$.{key}') AS e
    WHERE json_type(p.j, '$.{key}') = 'ARRAY'
)"""


EL_ID = typed_id("el")


def el_text(field: str) -> str:
    return typed_text("el", f"$.{field}")


#: The edge table as (src_id, dst_id, dst_name, condition, edge_pos).
EDGES = (
    elements("nx", "nextEvolutions")
    + f""",
edges AS (
    SELECT entity_id AS src_id, {EL_ID} AS dst_id, {el_text('name')} AS dst_name,
           {el_text('condition')} AS condition, CAST(pos AS INTEGER) AS edge_pos
    FROM nx
)"""
)


def family(alias: str, key: str, label: str) -> str:
    """CTEs ``<alias>_b`` (entity_id, tag_id) and ``<alias>_d`` (tag_id, label) for one tag family."""
    return (
        elements(f"{alias}_e", key)
        + f""",
{alias}_b AS (SELECT entity_id, {EL_ID} AS tag_id FROM {alias}_e),
{alias}_d AS (SELECT DISTINCT {EL_ID} AS tag_id, {el_text(label)} AS label FROM {alias}_e),
{alias}_s AS (
    SELECT b.entity_id, list_sort(list_distinct(list(d.label) FILTER (WHERE d.label IS NOT NULL))) AS labels
    FROM (SELECT DISTINCT entity_id, tag_id FROM {alias}_b) b JOIN {alias}_d d ON b.tag_id = d.tag_id
    GROUP BY b.entity_id
)"""
    )


FAMILIES = (
    family("lv", "levels", "level")
    + ","
    + family("ty", "types", "type")
    + ","
    + family("at", "attributes", "attribute")
    + ","
    + family("fi", "fields", "field")
)

#: The entity summary as ``summary``.
SUMMARY = (
    PARSED
    + ","
    + EDGES
    + ","
    + FAMILIES
    + """,
summary AS (
    SELECT p.id AS entity_id, p.name, p.flag, p.release_date, p.image_url,
           coalesce(lv_s.labels, []::VARCHAR[]) AS levels,
           coalesce(ty_s.labels, []::VARCHAR[]) AS types,
           coalesce(at_s.labels, []::VARCHAR[]) AS attributes,
           coalesce(fi_s.labels, []::VARCHAR[]) AS fields,
           coalesce(nc.n, 0) AS next_count
    FROM p
    LEFT JOIN lv_s ON lv_s.entity_id = p.id
    LEFT JOIN ty_s ON ty_s.entity_id = p.id
    LEFT JOIN at_s ON at_s.entity_id = p.id
    LEFT JOIN fi_s ON fi_s.entity_id = p.id
    LEFT JOIN (SELECT src_id, count(DISTINCT dst_id) AS n FROM edges GROUP BY src_id) nc ON nc.src_id = p.id
)"""
)

#: Chain ranks (``ranks``) and the advancing DAG (``dag``) on top of SUMMARY.
DAG = (
    SUMMARY
    + """,
ranks AS (
    SELECT s.entity_id,
           CAST(coalesce((SELECT max(coalesce(r.stage_rank, 0)) FROM unnest(s.levels) AS u(l)
                          LEFT JOIN stage_ranks r ON r.level_name = u.l), 0) AS INTEGER) AS rank
    FROM summary s
),
dag AS (
    SELECT e.src_id, e.dst_id, CAST(min(e.edge_pos) AS INTEGER) AS edge_pos
    FROM edges e
    JOIN ranks rs ON rs.entity_id = e.src_id
    JOIN ranks rd ON rd.entity_id = e.dst_id
    WHERE e.dst_id IS NOT NULL AND rd.rank > rs.rank
    GROUP BY e.src_id, e.dst_id
),
walks AS (
    SELECT src_id AS start_id, [src_id, dst_id] AS path, [edge_pos] AS poss FROM dag
    UNION ALL
    SELECT w.start_id, list_append(w.path, d.dst_id), list_append(w.poss, d.edge_pos)
    FROM walks w JOIN dag d ON d.src_id = w.path[-1]
),
best AS (
    SELECT start_id, arg_min(path, poss) AS path
    FROM (SELECT *, max(len(path)) OVER (PARTITION BY start_id) AS longest FROM walks)
    WHERE len(path) = longest
    GROUP BY start_id
)"""
)


#: Both directions of every edge with the related entity's card, as ``nb``.
NEIGHBORS = (
    SUMMARY
    + """,
nb AS (
    SELECT e.src_id AS owner_id, 'next' AS direction, e.dst_id AS related_id, p.name AS related_name,
           p.image_url AS related_image, e.condition, coalesce(lv_s.labels, []::VARCHAR[]) AS related_levels
    FROM edges e JOIN p ON p.id = e.dst_id LEFT JOIN lv_s ON lv_s.entity_id = e.dst_id
    UNION ALL
    SELECT e.dst_id, 'prior', e.src_id, p.name, p.image_url, e.condition, coalesce(lv_s.labels, []::VARCHAR[])
    FROM edges e JOIN p ON p.id = e.src_id LEFT JOIN lv_s ON lv_s.entity_id = e.src_id
)"""
)


def display_stage_of(labels: str) -> tuple[str, str]:
    """(stage, stage_rank) expressions for a label list: lowest listed rank, ties to the earliest."""
    listed = (
        f"(SELECT u.l FROM (SELECT unnest({labels}) AS l, generate_subscripts({labels}, 1) AS i) u "
        "JOIN stage_ranks r ON r.level_name = u.l ORDER BY r.stage_rank, u.i LIMIT 1)"
    )
    rank = f"(SELECT min(r.stage_rank) FROM (SELECT unnest({labels}) AS l) u JOIN stage_ranks r ON r.level_name = u.l)"
    return f"coalesce({listed}, {labels}[1], '?')", f"CAST(coalesce({rank}, 99) AS INTEGER)"


_OWNER_STAGE, _OWNER_RANK = display_stage_of("s.levels")
_REL_STAGE, _REL_RANK = display_stage_of("n.related_levels")

#: Forward neighbours (``fw``) on top of NEIGHBORS.
FORWARD = (
    NEIGHBORS
    + f""",
ds AS (SELECT s.entity_id, {_OWNER_STAGE} AS stage, {_OWNER_RANK} AS stage_rank FROM summary s),
fw AS (
    SELECT * FROM (
        SELECT n.owner_id, n.related_id, n.related_name, n.condition, {_REL_STAGE} AS stage, {_REL_RANK} AS stage_rank
        FROM nb n WHERE n.direction = 'next') f
    JOIN (SELECT entity_id AS o_id, stage_rank AS owner_rank FROM ds) o ON o.o_id = f.owner_id
    WHERE f.stage_rank > o.owner_rank
)"""
)
