"""Listing, lookup and evolution-tree queries over the gold marts.

These are the serving questions (filter, search, page, look up, rank, tree)
as lazy DataFrame functions. Point filters reach the Parquet scan of a
published mart; positions that could span a hub's whole neighbourhood are
computed without a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalink.functions.positions import with_position
from catalink.functions.stage import display_stage as display_stage_expr
from catalink.functions.text import contains_ignore_case

TREE_CAP = 8
MAX_PAGE = 100
MAX_TOP_CHAINS = 50
MAX_SEARCH = 50


def _check_int(name: str, value, lo: int, hi: int | None = None) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"{name} must be an integer")
    if value < lo or (hi is not None and value > hi):
        raise ValueError(f"{name} must lie in {lo}..{hi if hi is not None else 'inf'}")
    return value


def filter_by_tags(summary: DataFrame, level: str | None = None, type: str | None = None, attribute: str | None = None) -> DataFrame:
    """Rows holding every given label, compared exactly; omitted labels do not filter."""
    for col, value in (("levels", level), ("types", type), ("attributes", attribute)):
        if value is not None:
            summary = summary.where(F.array_contains(col, F.lit(value)))
    return summary


def search_by_name(summary: DataFrame, text: str) -> DataFrame:
    """Rows whose name contains ``text`` ignoring case; ``_`` matches any one character."""
    if not isinstance(text, str) or not 1 <= len(text) <= MAX_SEARCH:
        raise ValueError(f"search text must have 1 to {MAX_SEARCH} characters")
    return summary.where(contains_ignore_case(F.col("name"), text))


def filter_by_flag(summary: DataFrame, value: bool | None = None) -> DataFrame:
    """Rows whose flag equals ``value``; NULL flags match neither; None keeps all."""
    if value is None:
        return summary
    return summary.where(F.col("flag") == F.lit(bool(value)))


def listing_filter(
    summary: DataFrame,
    level: str | None = None,
    type: str | None = None,
    attribute: str | None = None,
    flag: bool | None = None,
    name: str | None = None,
) -> DataFrame:
    """All listing filters joined by AND; only the ones supplied are applied."""
    out = filter_by_flag(filter_by_tags(summary, level, type, attribute), flag)
    return search_by_name(out, name) if name is not None else out


def filtered_total(filtered: DataFrame) -> DataFrame:
    """One row: the number of matches before paging."""
    return filtered.agg(F.count(F.lit(1)).cast("long").alias("total"))


def page_entities(filtered: DataFrame, limit: int = 20, offset: int = 0) -> DataFrame:
    """One page in id order with ``pos`` = offset + place on the page.

    Only the rows up to the end of the page are sorted, and only the page is numbered.
    """
    _check_int("limit", limit, 1, MAX_PAGE)
    _check_int("offset", offset, 0)
    cols = filtered.columns
    page = filtered.orderBy("entity_id").offset(offset).limit(limit)
    place = F.row_number().over(Window.orderBy("entity_id"))
    return page.select((place + offset).cast("long").alias("pos"), *cols)


def filtered_listing_page(summary: DataFrame, limit: int = 20, offset: int = 0, **filters) -> DataFrame:
    """The listing: filters, the total before paging on every row, and one page."""
    matches = listing_filter(summary, **filters)
    total = matches.select(F.count(F.lit(1)).cast("long")).scalar()
    page = page_entities(matches, limit, offset)
    return page.select(total.alias("total"), *page.columns)


def entity_by_id(summary: DataFrame, entity_id: int) -> DataFrame:
    """Zero or one summary row; the equality reaches the scan as a pushed filter."""
    return summary.where(F.col("entity_id") == F.lit(int(entity_id)))


def neighbors_of(neighbors: DataFrame, entity_id: int) -> DataFrame:
    """One entity's neighbours, 'next' first, then by name, id and condition (NULLs last)."""
    rows = neighbors.where(F.col("owner_id") == F.lit(int(entity_id))).drop("owner_id")
    order = [F.asc("direction"), F.asc("related_name"), F.asc("related_id"), F.asc_nulls_last("condition")]
    ranked = with_position(rows, order)
    return ranked.select(
        F.col("pos").cast("int"), "direction", "related_id", "related_name", "related_image", "condition", "related_levels"
    )


def ranked_labels(counts: DataFrame) -> DataFrame:
    """(label, entity_count) with ``pos``, largest first, ties by label."""
    return with_position(counts, [F.desc("entity_count"), F.asc("label")]).select("label", "entity_count", "pos")


def stat_listing(stats: dict[str, DataFrame], family: str) -> DataFrame:
    """The statistics of one family ('level', 'type' or 'attribute') as (label, entity_count, pos)."""
    if family not in stats:
        raise ValueError(f"family must be one of {sorted(stats)}")
    return stats[family].select("label", "entity_count", "pos")


def top_chains(chains: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` deepest named chains, ties by path; a top-k sort of at most 50 rows."""
    _check_int("k", k, 1, MAX_TOP_CHAINS)
    order = [F.desc("depth"), F.asc("path")]
    top = chains.select("root_name", "leaf_name", "depth", "path").orderBy(*order).limit(k)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def display_stage(summary: DataFrame, ranks: Column) -> DataFrame:
    """(entity_id, stage, stage_rank) by the lowest listed rank of the entity's levels."""
    return summary.select("entity_id", display_stage_expr(F.col("levels"), ranks).alias("s")).select(
        "entity_id", "s.stage", "s.stage_rank"
    )


def forward_neighbors(neighbors: DataFrame, summary: DataFrame, ranks: Column) -> DataFrame:
    """'next' neighbours whose display stage ranks strictly above their owner's."""
    owners = display_stage(summary, ranks).select(
        F.col("entity_id").alias("owner_id"), F.col("stage_rank").alias("owner_rank")
    )
    nxt = neighbors.where(F.col("direction") == "next").select(
        "owner_id",
        "related_id",
        "related_name",
        "condition",
        display_stage_expr(F.col("related_levels"), ranks).alias("s"),
    )
    return (
        nxt.join(owners, "owner_id")
        .where(F.col("s.stage_rank") > F.col("owner_rank"))
        .select("owner_id", "related_id", "related_name", "condition", "s.stage", "s.stage_rank")
    )


def stage_tree(forward: DataFrame, cap: int = TREE_CAP) -> DataFrame:
    """Forward neighbours grouped by stage, at most ``cap`` per stage, with group and slot numbers.

    The slot filter is a per-group limit, which Spark applies before the
    shuffle as well as after, so a hub's huge stage group is cut to ``cap``
    rows per task before it moves; the stage numbering then sees at most
    ``cap`` rows per stage.
    """
    slot_order = Window.partitionBy("owner_id", "stage").orderBy(
        F.asc("related_name"), F.asc("related_id"), F.asc_nulls_last("condition")
    )
    shown = forward.withColumn("slot", F.row_number().over(slot_order)).where(F.col("slot") <= cap)
    stage_order = Window.partitionBy("owner_id").orderBy("stage_rank", "stage")
    return shown.withColumn("stage_pos", F.dense_rank().over(stage_order)).select(
        "owner_id",
        "stage",
        "stage_rank",
        F.col("stage_pos").cast("int"),
        F.col("slot").cast("int"),
        "related_id",
        "related_name",
        "condition",
    )


def stage_tree_overflow(forward: DataFrame, cap: int = TREE_CAP) -> DataFrame:
    """(owner_id, hidden_total): rows the per-stage cap hides, summed over stages."""
    per_stage = forward.groupBy("owner_id", "stage").agg(F.count(F.lit(1)).alias("n"))
    return per_stage.groupBy("owner_id").agg(
        F.sum(F.greatest(F.col("n") - cap, F.lit(0))).cast("long").alias("hidden_total")
    )


def display_labels(summary: DataFrame, neighbors: DataFrame, empty: str = "—") -> DataFrame:
    """Comma-joined tag lists ('—' when empty) and the sorted names of all next neighbours."""

    def joined(col: str) -> Column:
        return F.when(F.size(col) > 0, F.array_join(col, ", ")).otherwise(F.lit(empty))

    names = (
        neighbors.where(F.col("direction") == "next")
        .groupBy(F.col("owner_id").alias("entity_id"))
        .agg(F.array_join(F.sort_array(F.collect_list("related_name")), ", ").alias("next_names"))
    )
    return summary.join(names, "entity_id", "left").select(
        "entity_id",
        joined("levels").alias("levels_text"),
        joined("types").alias("types_text"),
        joined("attributes").alias("attributes_text"),
        "next_names",
    )


def entity_detail_view(
    summary: DataFrame, neighbors: DataFrame, tree: DataFrame, overflow: DataFrame, entity_id: int
) -> DataFrame:
    """One entity's page: its summary row with its ordered neighbours, its capped
    stage tree and the hidden count, nested as arrays. No row for an unknown id.

    Each part is grouped by its owner and joined on the id column, so the
    joins stay equi-joins over at most one row per side.
    """
    eid = F.lit(int(entity_id))
    order = [F.asc("direction"), F.asc("related_name"), F.asc("related_id"), F.asc_nulls_last("condition")]
    nb = (
        with_position(neighbors.where(F.col("owner_id") == eid), order)
        .withColumn("pos", F.col("pos").cast("int"))
        .groupBy(F.col("owner_id").alias("entity_id"))
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("pos", "direction", "related_id", "related_name", "related_image", "condition", "related_levels")
                )
            ).alias("neighbors")
        )
    )
    tr = (
        tree.where(F.col("owner_id") == eid)
        .groupBy(F.col("owner_id").alias("entity_id"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("stage_pos", "slot", "stage", "stage_rank", "related_id", "related_name", "condition"))
            ).alias("tree")
        )
    )
    hidden = overflow.where(F.col("owner_id") == eid).select(F.col("owner_id").alias("entity_id"), "hidden_total")
    return (
        entity_by_id(summary, entity_id)
        .join(nb, "entity_id", "left")
        .join(tr, "entity_id", "left")
        .join(hidden, "entity_id", "left")
        .select(
            *summary.columns,
            F.coalesce("neighbors", F.array().cast(nb.schema["neighbors"].dataType)).alias("neighbors"),
            F.coalesce("tree", F.array().cast(tr.schema["tree"].dataType)).alias("tree"),
            F.coalesce("hidden_total", F.lit(0)).cast("long").alias("hidden_total"),
        )
    )
