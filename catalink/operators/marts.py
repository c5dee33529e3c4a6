"""Gold marts: tag label sets, the entity summary, neighbours, statistics and
the named chains.

Every per-entity set is aggregated before it is joined, so the summary joins
one row per entity per family instead of fanning levels x types x attributes
x fields x edges out per entity.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalink.functions.positions import with_position
from catalink.operators.normalize import dim_entity
from catalink.schema import TagFamily

def empty_labels():
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def tag_sets(bridge: DataFrame, dim: DataFrame, family: TagFamily, out_col: str = "labels") -> DataFrame:
    """(entity_id, sorted distinct labels) through the bridge and the dimension.

    Labels are resolved through the dimension, so an id with two spellings
    anywhere in the catalogue gives its entities both. NULL labels drop out;
    ``sort_array`` on strings is byte order.
    """
    pairs = bridge.select("entity_id", family.id_col).distinct()
    labelled = pairs.join(dim.select(family.id_col, family.label_col), family.id_col)
    return labelled.groupBy("entity_id").agg(F.sort_array(F.collect_set(family.label_col)).alias(out_col))


def next_counts(edges: DataFrame) -> DataFrame:
    """(entity_id, next_count): distinct non-NULL targets per source."""
    return edges.where(F.col("dst_id").isNotNull()).groupBy(F.col("src_id").alias("entity_id")).agg(
        F.count_distinct("dst_id").alias("next_count")
    )


def entity_summary(dim: DataFrame, sets: dict[str, DataFrame], counts: DataFrame) -> DataFrame:
    """One row per dimension row: scalars, label sets ([] if none), next_count (0 if none).

    ``sets`` maps the output column (levels, types, attributes, fields) to a
    ``tag_sets`` frame. Each side is already one row per entity, so the left
    joins never multiply rows.
    """
    out = dim
    for col, frame in sets.items():
        out = out.join(frame.withColumnRenamed("labels", col), "entity_id", "left")
    out = out.join(counts, "entity_id", "left")
    return out.select(
        "entity_id",
        "name",
        "flag",
        "release_date",
        "image_url",
        *[F.coalesce(F.col(c), empty_labels()).alias(c) for c in sets],
        F.coalesce(F.col("next_count"), F.lit(0)).cast("long").alias("next_count"),
    )


def summary_of_payloads(parsed: DataFrame, families: Mapping[str, TagFamily]) -> DataFrame:
    """The entity summary straight from parsed payloads, one for each entity.

    All families' tags are unrolled together, so the payloads are read three times: for the
    entities, for their tags and for the labels that tag ids have anywhere in the catalogue.
    """

    def unrolled(out: str, f: TagFamily) -> Column:
        tag = lambda e: F.struct(F.lit(out).alias("family"), e["id"].alias("id"), e[f.fields[1][0]].alias("label"))
        return F.coalesce(F.transform(f.array_col, tag), F.array().cast("array<struct<family:string,id:bigint,label:string>>"))

    tags = parsed.select(F.col("id").alias("entity_id"), F.inline(F.concat(*(unrolled(out, f) for out, f in families.items()))))
    labels = tags.where("id is not null and label is not null").select("family", "id", "label").distinct()
    held = tags.select("entity_id", "family", "id").distinct().join(labels, ["family", "id"])
    sets = held.groupBy("entity_id").agg(
        *(F.sort_array(F.collect_set(F.when(F.col("family") == out, F.col("label")))).alias(out) for out in families)
    )
    following = F.array_distinct(F.filter(F.col("nextEvolutions.id"), lambda i: i.isNotNull()))
    entities = dim_entity(parsed.withColumn("next_count", F.coalesce(F.size(following), F.lit(0)).cast("long")), "next_count")
    return entities.join(sets, "entity_id", "left").select(
        *(c for c in entities.columns if c != "next_count"), *(F.coalesce(c, empty_labels()).alias(c) for c in families), "next_count"
    )


def edge_neighbors(edges: DataFrame, dim: DataFrame, level_sets: DataFrame) -> DataFrame:
    """Each edge from both ends: 'next' rows owned by the source, 'prior' rows
    owned by the target, with the other end's name, image and levels.

    Both directions look up the *related* end, so each edge is unrolled into
    its two views and joined to the entity cards once, not twice. The inner
    join drops 'next' rows to unknown targets and keeps 'prior' rows whose
    owner is unknown or NULL.
    """
    views = edges.select(
        F.explode(
            F.array(
                F.struct(
                    F.lit("next").alias("direction"),
                    F.col("src_id").alias("owner_id"),
                    F.col("dst_id").alias("related_id"),
                ),
                F.struct(
                    F.lit("prior").alias("direction"),
                    F.col("dst_id").alias("owner_id"),
                    F.col("src_id").alias("related_id"),
                ),
            )
        ).alias("v"),
        "condition",
    ).select("v.*", "condition")
    cards = dim.select(
        F.col("entity_id").alias("related_id"),
        F.col("name").alias("related_name"),
        F.col("image_url").alias("related_image"),
    ).join(level_sets.withColumnRenamed("entity_id", "related_id"), "related_id", "left")
    return views.join(cards, "related_id").select(
        "owner_id",
        "direction",
        "related_id",
        "related_name",
        "related_image",
        "condition",
        F.coalesce(F.col("labels"), empty_labels()).alias("related_levels"),
    )


def tag_stats(bridge: DataFrame, dim: DataFrame, family: TagFamily) -> DataFrame:
    """(label, entity_count, pos): distinct entities per label, largest first.

    Two ids sharing a label merge; an id with two spellings counts under both.
    Tags without a label count under NULL. Ties break on the label's bytes, NULL last.
    """
    pairs = bridge.select("entity_id", family.id_col).distinct()
    labels = dim.select(family.id_col, F.col(family.label_col).alias("label"))
    counts = pairs.join(labels, family.id_col).groupBy("label").agg(F.count_distinct("entity_id").alias("entity_count"))
    return with_position(counts, [F.desc("entity_count"), F.asc_nulls_last("label")]).select("label", "entity_count", F.col("pos").cast("int"))


def chains_named(chains: DataFrame, dim: DataFrame) -> DataFrame:
    """Chains whose root and leaf are known entities, with their names, deepest first."""
    names = dim.select("entity_id", "name")
    named = (
        chains.join(names.withColumnRenamed("entity_id", "root_id").withColumnRenamed("name", "root_name"), "root_id")
        .join(names.withColumnRenamed("entity_id", "leaf_id").withColumnRenamed("name", "leaf_name"), "leaf_id")
        .select("root_name", "leaf_name", "depth", "path")
    )
    return with_position(named, [F.desc("depth"), F.asc("path")]).withColumn("pos", F.col("pos").cast("int"))


def top_level_combinations(summary: DataFrame, k: int = 5, col: str = "levels") -> DataFrame:
    """The ``k`` commonest whole label arrays (the empty array is a group)."""
    counts = summary.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc(col)).limit(k)
    return _number_small(top, [F.desc("n"), F.asc(col)]).select(col, "n", "pos")


def flagged_by_type(dim: DataFrame, bridge: DataFrame, type_dim: DataFrame, family: TagFamily) -> DataFrame:
    """(label, n, pos): bridge rows of flagged entities per label, not distinct."""
    flagged = dim.where(F.col("flag")).select("entity_id")
    rows = flagged.join(bridge, "entity_id").join(
        type_dim.select(family.id_col, F.col(family.label_col).alias("label")), family.id_col
    )
    counts = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    return with_position(counts, [F.desc("n"), F.asc("label")]).select("label", "n", F.col("pos").cast("int"))


def variant_label(df: DataFrame, yes: str = "X-Antibody", no: str = "Normal", flag_col: str = "flag") -> DataFrame:
    """``df``'s id plus a two-way label from the flag; NULL takes the ``no`` branch."""
    return df.select("entity_id", F.when(F.col(flag_col), F.lit(yes)).otherwise(F.lit(no)).alias("variant"))


def out_degree_profile(edges: DataFrame) -> DataFrame:
    """Outgoing edge rows per source, repeats, self-loops and NULL targets included."""
    return edges.groupBy("src_id").agg(F.count(F.lit(1)).alias("out_degree"))


def _number_small(df: DataFrame, order) -> DataFrame:
    """1-based positions for a frame already cut to a small limit."""
    from pyspark.sql import Window

    return df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
