"""Stage-rank expressions over label arrays, driven by a literal rank map.

The stage ladder is a parameter table of a few labels. It is collected once,
behind a size check, and inlined as a map literal, so ranking an entity is a
projection inside code generation rather than an explode and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rank given to an entity with no label on the ladder when picking its display stage.
UNLISTED_RANK = 99
#: Display stage of an entity without any label.
NO_STAGE = "?"
#: Largest ladder accepted; the ladder is a parameter, not data.
MAX_LADDER = 10_000


def collect_ladder(ranks: DataFrame) -> dict[str, int]:
    """(level_name, stage_rank) rows as a dict, refusing ladders beyond ``MAX_LADDER``."""
    rows = ranks.select("level_name", "stage_rank").limit(MAX_LADDER + 1).collect()
    if len(rows) > MAX_LADDER:
        raise ValueError(f"stage ladder has more than {MAX_LADDER} labels")
    return {r["level_name"]: int(r["stage_rank"]) for r in rows if r["level_name"] is not None}


def rank_map(ladder: dict[str, int]) -> Column:
    """The ladder as a map<string,int> literal."""
    if not ladder:
        return F.create_map().cast("map<string,int>")
    return F.create_map(*[x for k, v in sorted(ladder.items()) for x in (F.lit(k), F.lit(v))]).cast("map<string,int>")


def max_hops(ladder: dict[str, int]) -> int:
    """Most edges a strictly rank-rising path can have: distinct ranks, 0 included, minus one."""
    return len(set(ladder.values()) | {0}) - 1


def chain_rank(labels: Column, ranks: Column) -> Column:
    """Highest rank among ``labels``; unlisted labels and empty arrays give 0."""
    each = F.transform(labels, lambda l: F.coalesce(F.try_element_at(ranks, l), F.lit(0)))
    return F.coalesce(F.array_max(each), F.lit(0)).cast("int")


def display_stage(labels: Column, ranks: Column) -> Column:
    """struct(stage, stage_rank): the listed label of lowest rank, ties to the
    earliest in the array; else the first label at 99; else ('?', 99)."""
    listed = F.filter(
        F.transform(
            labels,
            lambda l, i: F.struct(F.try_element_at(ranks, l).alias("r"), i.alias("i"), l.alias("l")),
        ),
        lambda s: s["r"].isNotNull(),
    )
    best = F.array_min(listed)
    return F.struct(
        F.coalesce(best["l"], F.get(labels, 0), F.lit(NO_STAGE)).alias("stage"),
        F.coalesce(best["r"], F.lit(UNLISTED_RANK)).cast("int").alias("stage_rank"),
    )
