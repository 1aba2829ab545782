"""Parent-pointer hierarchies: chain resolution and subtree rollups.

``resolve_chains`` walks every node up its parent pointers by pointer
doubling: each round joins the node table with itself so that a pointer
jumps twice as far, so the number of rounds grows with the logarithm of
the deepest chain, not with its length. Each round's state is checkpointed
to the shared checkpoint folder, which cuts lineage and lets a lost
executor recompute only the last round.

``subtree_rollup`` adds up whole subtrees in the same way: each round doubles
the number of levels that a node's totals cover. Rows are summed per ancestor
in each task first, so a manager with very many reports is no large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import saved, scratch_root

ROOT, BROKEN, CYCLE = "root", "broken", "cycle"


def resolve_chains(
    edges: DataFrame, node: str = "employee_id", parent: str = "manager_id", root_parent: int = 0
) -> DataFrame:
    """For each node: the top of its chain, the steps to it, and how it ends.

    ``edges`` has one row per node. A chain ends at a *root* (parent equals
    ``root_parent``), is *broken* by a parent that is null or not a node (its top
    is then the last node before the break), or is a *cycle* when it
    returns to a node already on it. Output columns: ``node``, ``parent``,
    ``top``, ``depth`` (steps to ``top``), ``ends`` (root, broken or
    cycle; top and depth are null for cycles) and ``cycle_at``.

    Unresolved nodes all double their reach in lockstep, so when a chain
    is found to loop, its pointer has gone more steps than there are nodes
    and sits on the cycle: ``cycle_at`` is that cycle member. Over all nodes
    that end in one cycle, these points cover the whole cycle.
    """
    scratch_root(edges.sparkSession)
    nodes = edges.select(F.col(node).alias("node"), F.col(parent).alias("parent"))
    ids = nodes.select(F.col("node").alias("known"))
    total = nodes.count()

    start = nodes.join(ids, nodes["parent"] == ids["known"], "left")
    is_root = F.col("parent").eqNullSafe(F.lit(root_parent))
    missing = F.col("known").isNull() & ~is_root
    state = start.select(
        "node",
        "parent",
        F.when(is_root | missing, F.lit(None)).otherwise(F.col("parent")).alias("ptr"),
        F.when(is_root | missing, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        F.when(is_root | missing, F.col("node")).alias("top"),
        F.when(is_root, F.lit(ROOT)).when(missing, F.lit(BROKEN)).alias("ends"),
    ).checkpoint()

    while len(state.where(F.col("ends").isNull()).take(1)) > 0:
        s = state.where(F.col("ends").isNull()).alias("s")
        p = state.select(
            F.col("node").alias("p_node"), F.col("ptr").alias("p_ptr"), F.col("dist").alias("p_dist"),
            F.col("top").alias("p_top"), F.col("ends").alias("p_ends"),
        )
        j = s.join(p, F.col("s.ptr") == F.col("p_node"), "left")
        hop_done = F.col("p_ends").isNotNull()
        dist = F.col("s.dist") + F.col("p_dist")
        too_far = ~hop_done & (dist > F.lit(total))
        state = state.where(F.col("ends").isNotNull()).unionByName(j.select(
            F.col("s.node").alias("node"),
            F.col("s.parent").alias("parent"),
            F.when(~hop_done & ~too_far, F.col("p_ptr")).alias("ptr"),
            F.when(too_far, F.lit(None)).otherwise(dist).cast("bigint").alias("dist"),
            F.when(hop_done, F.col("p_top")).when(too_far, F.col("p_ptr")).alias("top"),
            F.when(hop_done, F.col("p_ends")).when(too_far, F.lit(CYCLE)).alias("ends"),
        )).checkpoint()

    return state.select(
        F.col("node"), F.col("parent"),
        F.when(F.col("ends") != CYCLE, F.col("top")).alias("top"),
        F.when(F.col("ends") != CYCLE, F.col("dist")).alias("depth"),
        F.col("ends"),
        F.when(F.col("ends") == CYCLE, F.col("top")).alias("cycle_at"),
    )


def cycle_minimum(members: DataFrame) -> DataFrame:
    """(node, cycle): for nodes on parent-pointer cycles, the smallest node
    of their cycle, by doubling the window of nodes each pointer has seen."""
    total = members.count()
    state = members.select(
        "node", F.col("parent").alias("ptr"), F.least("node", "parent").alias("mn")
    ).checkpoint()
    seen = 2
    while seen < total:
        p = state.select(F.col("node").alias("p_node"), F.col("ptr").alias("p_ptr"), F.col("mn").alias("p_mn"))
        state = state.join(p, state["ptr"] == p["p_node"]).select(
            "node", F.col("p_ptr").alias("ptr"), F.least("mn", "p_mn").alias("mn")
        ).checkpoint()
        seen *= 2
    return state.select("node", F.col("mn").alias("cycle"))


def _subtree_totals(forest: DataFrame) -> DataFrame:
    """Totals over a forest given as (node, parent, depth, v): per node, its
    descendants and the sum and count of values over the node and them.

    After k rounds a node's totals cover fewer than 2**k levels below it. Each
    node then adds them to those of the ancestor 2**k levels up, which doubles
    what everyone covers, so a tree of a thousand levels takes ten rounds.
    """
    valued = F.col("v").isNotNull()
    state = saved(forest.select(
        "node", "parent", "depth", F.when(F.col("depth") > 0, F.col("parent")).alias("up"), F.lit(1).cast("bigint").alias("nodes"),
        F.coalesce(F.col("v").cast("double"), F.lit(0.0)).alias("team_sum"), F.when(valued, 1).otherwise(0).cast("bigint").alias("team_valued"),
    ), "subtrees")
    deepest = state.agg(F.max("depth")).first()[0] or 0
    totals = ["nodes", "team_sum", "team_valued"]
    covered = 1
    while covered <= deepest:
        # Nodes without an ancestor that far up are left out of both joins on it.
        open_ = state.where("up is not null")
        sent = open_.groupBy(F.col("up").alias("node")).agg(*[F.sum(c).alias(f"more_{c}") for c in totals])
        higher = open_.select("node", F.col("up").alias("at")).join(
            open_.select(F.col("node").alias("at"), F.col("up").alias("next")), "at"
        ).select("node", "next")
        state = saved(state.join(sent, "node", "left").join(higher, "node", "left").select(
            "node", "parent", F.col("next").alias("up"),
            *[(F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).alias(c) for c in totals],
        ), "subtrees")
        covered *= 2
    return state.select("node", "parent", (F.col("nodes") - 1).alias("all_reports"), "team_sum", "team_valued")


def subtree_rollup(resolved: DataFrame, values: DataFrame, value: str) -> DataFrame:
    """Per node: direct children, all descendants, and the sum of ``value``
    over the node and its descendants (null when all are null).

    ``resolved`` comes from ``resolve_chains``; ``values`` holds ``node``
    and ``value``. A node is below another when walking up parent pointers
    from it reaches the other before the walk would revisit a node. So a
    member of a cycle has the other members, and everything hanging below
    the cycle, below it, but not itself: the members act as roots of the
    trees hanging off them and then share one cycle-wide total.
    """
    base = resolved.join(values.select("node", F.col(value).alias("v")), "node", "left")
    direct = base.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports"))
    acyclic = base.where(F.col("ends") != CYCLE).select("node", "parent", "depth", "v")

    looped = base.where(F.col("ends") == CYCLE)
    if len(looped.take(1)) == 0:
        totals = _subtree_totals(acyclic)
    else:
        members = looped.select(F.col("cycle_at").alias("node")).distinct().withColumn("member", F.lit(True))
        hanging = looped.join(members, "node", "left").select(
            "node", F.when(F.col("member"), F.lit(0)).otherwise(F.col("parent")).alias("parent"), "v",
        )
        trees = resolve_chains(hanging.select("node", "parent"), "node", "parent").select("node", "depth")
        forest = hanging.join(trees, "node").select("node", "parent", "depth", "v")
        totals = _subtree_totals(acyclic.unionByName(forest))
        cycles = cycle_minimum(base.join(members, "node").select("node", "parent"))
        shared = totals.join(cycles, "node").groupBy("cycle").agg(
            (F.sum(F.col("all_reports") + 1) - 1).alias("c_reports"),
            F.sum("team_sum").alias("c_sum"), F.sum("team_valued").alias("c_valued"),
        )
        on_cycle = totals.join(cycles, "node").join(shared, "cycle").select(
            "node", "parent", F.col("c_reports").alias("all_reports"),
            F.col("c_sum").alias("team_sum"), F.col("c_valued").alias("team_valued"),
        )
        totals = totals.join(cycles, "node", "left_anti").unionByName(on_cycle)

    return totals.join(direct, "node", "left").select(
        "node",
        F.coalesce(F.col("direct_reports"), F.lit(0)).cast("bigint").alias("direct_reports"),
        "all_reports",
        F.when(F.col("team_valued") > 0, F.col("team_sum")).alias("team_sum"),
    )
