"""Iterative graph jobs over DataFrames: parent chains and connected components.

Each round is a few joins and aggregates over the whole node table; the
driver only counts how many rows changed to decide whether to go on. Every
round is checkpointed so the plan does not grow with the number of rounds
and a lost executor recomputes one round, not the whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibreline.session import cut_lineage

#: Parts that the rows of one key are dealt over when they look up its value.
_PARTS = 64


def root_ancestors(nodes: DataFrame) -> DataFrame:
    """id, root_id, depth: follow ``parent`` links to a node without a known parent.

    Pointer jumping: every round each unresolved node looks at the node its
    pointer names; if that one is resolved it inherits its root, else the
    pointer jumps to that node's pointer. Depth d resolves within about
    log2(d) rounds. A round that resolves nothing leaves only nodes on or
    leading into a loop; they get null root and depth.
    """
    ids = nodes.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    start = nodes.join(ids, "parent", "left").select(
        "id",
        F.when(F.col("known").isNotNull(), F.col("parent")).alias("ptr"),
    )
    state = start.select(
        "id",
        "ptr",
        F.when(F.col("ptr").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("hops"),
        F.when(F.col("ptr").isNull(), F.col("id")).alias("root_id"),
        F.when(F.col("ptr").isNull(), F.lit(0)).cast("bigint").alias("depth"),
    )
    state = cut_lineage(state)
    resolved = F.col("root_id").isNotNull()
    # Resolved rows leave the rounds: they are only looked up, and kept as they are.
    done, open_ = state.filter(resolved), state.filter(~resolved)
    count = open_.count()
    while count:
        target = done.unionByName(open_).select(
            F.col("id").alias("ptr"),
            F.col("ptr").alias("t_ptr"),
            F.col("hops").alias("t_hops"),
            F.col("root_id").alias("t_root"),
            F.col("depth").alias("t_depth"),
        )
        hit = F.col("t_root").isNotNull()
        moved = cut_lineage(
            open_.join(target, "ptr", "left").select(
                "id",
                F.when(~hit, F.col("t_ptr")).alias("ptr"),
                (F.col("hops") + F.when(hit, F.lit(0)).otherwise(F.col("t_hops"))).alias("hops"),
                F.col("t_root").alias("root_id"),
                F.when(hit, F.col("hops") + F.col("t_depth")).otherwise(F.lit(0)).alias("depth"),
            )
        )
        done, open_ = done.unionByName(moved.filter(resolved)), moved.filter(~resolved)
        left = open_.count()
        if left == count:
            break
        count = left
    return done.unionByName(open_.withColumns({"root_id": F.lit(None).cast("bigint"), "depth": F.lit(None).cast("bigint")})).select("id", "root_id", "depth")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component: the smallest node id connected through shared ``link`` values.

    ``edges`` holds (node, link) memberships; two nodes are adjacent when they
    share a link. No node pairs are ever built: each round takes the minimum
    component per link, then per node, then lets every node jump to its
    component's component. A round without change is the fixed point.
    """
    members = edges.join(nodes.select("node"), "node", "left_semi").select("node", "link").distinct()
    members = cut_lineage(members)
    comp = cut_lineage(nodes.select("node", F.col("node").alias("component")).distinct())
    while True:
        per_link = members.join(comp, "node").groupBy("link").agg(F.min("component").alias("m"))
        per_node = members.join(per_link, "link").groupBy("node").agg(F.min("m").alias("m"))
        step = cut_lineage(
            comp.join(per_node, "node", "left").select(
                "node", F.col("component").alias("old"), F.least("component", "m").alias("component")
            )
        )
        hop = step.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = cut_lineage(
            look_up(step, hop, "component", "node").select("node", "old", F.least("component", "next").alias("component"))
        )
        comp = jumped.drop("old")
        if jumped.filter(F.col("component") != F.col("old")).isEmpty():
            return comp


def look_up(rows: DataFrame, values: DataFrame, key: str, spread: str) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row per ``key``; null where it has none.

    One key may hold most of the rows. They are dealt over parts by the column ``spread``, and each part of a key
    gets its own copy of the value, so no task receives a whole key.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(spread), F.lit(_PARTS)))
    copies = dealt.select(key, "__part").distinct().join(values, key)
    columns = [*rows.columns, *(name for name in values.columns if name != key)]
    return dealt.join(copies, [key, "__part"], "left").select(*columns)
