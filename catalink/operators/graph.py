"""The stage-advancing graph: ranks, the DAG of rank-rising edges, its roots and
the longest chain from every node, all as distributed joins.

Ranks rise strictly along every kept edge, so no path has more hops than the
number of distinct ranks minus one. The longest-path search therefore runs a
fixed number of rounds; each round joins the edges to one row per node and
keeps, per source, the best candidate. State never exceeds one row per node,
and nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalink.functions.stage import chain_rank
from catalink.sinks.scratch import saved


def stage_rank(entities: DataFrame, level_sets: DataFrame, ranks) -> DataFrame:
    """(entity_id, rank) per entity row: the highest ladder rank among its level
    labels, 0 for unlisted labels and for entities without levels."""
    labelled = entities.select("entity_id").join(level_sets, "entity_id", "left")
    return labelled.select("entity_id", chain_rank(F.coalesce("labels", F.array().cast("array<string>")), ranks).alias("rank"))


def advancing_edges(edges: DataFrame, entity_ranks: DataFrame) -> DataFrame:
    """Distinct (src_id, dst_id, lowest edge_pos) whose target outranks its source.

    Targets that are no entity rank 0 and never qualify, so inner joins to the
    rank table lose nothing. Pairs are reduced before the joins.
    """
    pairs = (
        edges.where(F.col("dst_id").isNotNull() & F.col("src_id").isNotNull())
        .groupBy("src_id", "dst_id")
        .agg(F.min("edge_pos").alias("edge_pos"))
    )
    src_rank = entity_ranks.select(F.col("entity_id").alias("src_id"), F.col("rank").alias("src_rank"))
    dst_rank = entity_ranks.select(F.col("entity_id").alias("dst_id"), F.col("rank").alias("dst_rank"))
    return (
        pairs.join(src_rank, "src_id")
        .join(dst_rank, "dst_id")
        .where(F.col("dst_rank") > F.col("src_rank"))
        .select("src_id", "dst_id", F.col("edge_pos").cast("int"))
    )


def graph_roots(dag: DataFrame) -> DataFrame:
    """Sources of the DAG that are never a target; isolated nodes are not roots."""
    targets = dag.select(F.col("dst_id").alias("root_id"))
    return dag.select(F.col("src_id").alias("root_id")).distinct().join(targets, "root_id", "left_anti")


def _best_paths(dag: DataFrame, rounds: int, checkpoint_every: int) -> DataFrame:
    """(node_id, hops, next_id, path) for every node with an outgoing edge.

    ``dag`` should be materialised (see ``materialize``): it is read once per round.

    Round r is exact for nodes whose longest path has at most r hops. Per
    source the best candidate is the greatest (hops, -edge_pos), so ties go to
    the successor listed first; that successor's path is final by then.
    """
    can_checkpoint = _checkpoint_ready(dag.sparkSession)
    state = None
    for r in range(1, rounds + 1):
        if state is None:
            cand = dag.select("src_id", "dst_id", "edge_pos", F.lit(0).alias("h"), F.array("dst_id").alias("p"))
        else:
            prev = state.select(F.col("node_id").alias("dst_id"), F.col("hops").alias("h"), F.col("path").alias("p"))
            cand = dag.join(prev, "dst_id", "left").select(
                "src_id",
                "dst_id",
                "edge_pos",
                F.coalesce("h", F.lit(0)).alias("h"),
                F.coalesce("p", F.array("dst_id")).alias("p"),
            )
        best = cand.groupBy("src_id").agg(
            F.max(F.struct((F.col("h") + 1).alias("hops"), (-F.col("edge_pos")).alias("neg_pos"), "dst_id", "p")).alias(
                "b"
            )
        )
        state = best.select(
            F.col("src_id").alias("node_id"),
            F.col("b.hops").cast("int").alias("hops"),
            F.col("b.dst_id").alias("next_id"),
            F.concat(F.array("src_id"), F.col("b.p")).alias("path"),
        )
        if can_checkpoint and checkpoint_every > 0 and r % checkpoint_every == 0 and r < rounds:
            state = state.checkpoint()
    if state is None:
        return dag.sparkSession.createDataFrame([], "node_id bigint, hops int, next_id bigint, path array<bigint>")
    return state


def _checkpoint_ready(spark) -> bool:
    """True when a reliable checkpoint folder is known: the context's, or the
    session's ``spark.checkpoint.dir``, which is then handed to the context."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        return bool(folder)  # sessions without a local context resolve the folder server-side
    if sc.getCheckpointDir():
        return True
    if folder:
        sc.setCheckpointDir(folder)
        return True
    return False


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder when one is configured,
    which also cuts its lineage; else persist it (recomputed after an executor loss)."""
    return df.checkpoint() if _checkpoint_ready(df.sparkSession) else df.persist()


def longest_from(dag: DataFrame, rounds: int, checkpoint_every: int = 3) -> DataFrame:
    """(node_id, hops, next_id) for every node of the DAG; sinks give (0, NULL)."""
    dag = materialize(dag)
    nodes = dag.select(F.col("src_id").alias("node_id")).union(dag.select(F.col("dst_id").alias("node_id"))).distinct()
    best = _best_paths(dag, rounds, checkpoint_every).select("node_id", "hops", "next_id")
    return nodes.join(best, "node_id", "left").select(
        "node_id", F.coalesce("hops", F.lit(0)).cast("int").alias("hops"), "next_id"
    )


def longest_chains(dag: DataFrame, rounds: int, checkpoint_every: int = 3) -> DataFrame:
    """(root_id, leaf_id, path, depth): one longest chain per root, depth in nodes."""
    dag = materialize(dag)
    best = _best_paths(dag, rounds, checkpoint_every)
    roots = graph_roots(dag)
    return roots.join(best.withColumnRenamed("node_id", "root_id"), "root_id").select(
        "root_id",
        F.element_at("path", -1).alias("leaf_id"),
        "path",
        F.size("path").cast("long").alias("depth"),
    )


def shortest_routes(edges: DataFrame, entities: DataFrame, entity_id: int) -> DataFrame:
    """(entity_id, hops, path, conditions) of every entity that links lead to from one entity.

    The search spreads one hop a round and ends when a round finds nobody new. Each entity
    keeps its first route; of several, the one with the smallest ids from the start. A step's
    condition is that of the pair's first link. An unknown id gives no rows.
    """
    known = entities.select("entity_id").where("entity_id is not null").distinct()
    pairs = edges.where("src_id != dst_id").groupBy("src_id", "dst_id").agg(F.min_by(F.struct("condition"), "edge_pos").alias("link"))
    links = saved(pairs.join(known.withColumnRenamed("entity_id", "dst_id"), "dst_id").select("src_id", "dst_id", "link.condition"))
    start = known.where(F.col("entity_id") == F.lit(int(entity_id)))
    newest = saved(start.select("entity_id", F.lit(0).cast("long").alias("hops"), F.array("entity_id").alias("path"), F.array().cast("array<string>").alias("conditions")))
    found = newest
    while not newest.isEmpty():
        on = newest.join(links, newest["entity_id"] == links["src_id"]).select(
            F.col("dst_id").alias("entity_id"),
            F.struct(F.concat("path", F.array("dst_id")).alias("path"), F.concat("conditions", F.array("condition")).alias("conditions")).alias("route"),
        )
        # Routes of one round are equally long, and no two to an entity have the same path.
        best = on.join(found.select("entity_id"), "entity_id", "left_anti").groupBy("entity_id").agg(F.min("route").alias("route"))
        newest = saved(best.select("entity_id", F.size("route.conditions").cast("long").alias("hops"), "route.*"))
        found = found.union(newest)
    return found
