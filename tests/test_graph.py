"""Graph iterations against a plain Python walk on made-up graphs with loops and long chains."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fibreline.operators import graph


def walk_roots(parents: dict[int, int | None]):
    out = {}
    for start in parents:
        seen, node, depth = set(), start, 0
        while True:
            if node in seen:
                out[start] = (None, None)
                break
            seen.add(node)
            parent = parents[node]
            if parent is None or parent not in parents:
                out[start] = (node, depth)
                break
            node, depth = parent, depth + 1
    return out


def test_root_ancestors_match_walk(spark):
    rng = random.Random(5)
    parents: dict[int, int | None] = {i: None for i in range(1, 6)}
    for i in range(6, 300):
        parents[i] = rng.choice([None, rng.randrange(1, i), 10_000 + i])  # 10_000+ ids dangle
    chain = list(range(1000, 1100))  # one chain a hundred links long
    parents[chain[0]] = None
    for a, b in zip(chain[1:], chain[:-1]):
        parents[a] = b
    parents.update({500: 501, 501: 502, 502: 500, 503: 500, 504: 503})  # a loop and two nodes leading into it
    parents[505] = 505  # a task that is its own parent
    df = spark.createDataFrame([(k, v) for k, v in parents.items()], "id bigint, parent bigint")
    got = {r["id"]: (r["root_id"], r["depth"]) for r in graph.root_ancestors(df).collect()}
    assert got == walk_roots(parents)


def components(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_link: dict[str, list[int]] = {}
    for node, link in memberships:
        if node in parent:
            by_link.setdefault(link, []).append(node)
    for members in by_link.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(1, 400))
    memberships = [(n, f"L{rng.randrange(300)}") for n in nodes for _ in range(rng.randrange(0, 3))]
    memberships += [(n, f"chain{n}") for n in range(500, 560)] + [(n + 1, f"chain{n}") for n in range(500, 560)]
    nodes += list(range(500, 561))
    memberships.append((99_999, "L1"))  # a member that is not a node is ignored
    n_df = spark.createDataFrame([(n,) for n in nodes], "node bigint")
    e_df = spark.createDataFrame(memberships, "node bigint, link string")
    got = {r["node"]: r["component"] for r in graph.connected_components(n_df, e_df).collect()}
    assert got == components(nodes, memberships)


def test_a_hot_key_is_looked_up_in_parts(spark):
    rows = spark.range(5000).selectExpr("id as node", "if(id < 4990, 7, id) as key")
    values = spark.createDataFrame([(7, "hot"), (4995, "rare"), (9999, "unused")], "key bigint, value string")
    found = graph.look_up(rows, values, "key", "node")
    assert found.columns == ["node", "key", "value"]
    assert {(r["value"], r["count"]) for r in found.groupBy("value").count().collect()} == {("hot", 4990), ("rare", 1), (None, 9)}


def test_rows_of_a_hot_key_stay_spread(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(8000).selectExpr("id as node", "7L as key")
        found = graph.look_up(rows, spark.createDataFrame([(7, "hot")], "key bigint, value string"), "key", "node")
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 8000 and max(sizes) < 3000


def test_linked_work_groups_on_extracts(spark, sf001, odd):
    from fibreline.plans import works as works_plans
    from tests.oracle import duck_rows

    for data_dir in (sf001, odd):
        _, finished = duck_rows(works_plans.FINISHED_TASKS_SQL, data_dir)
        _, labels = duck_rows(works_plans.NAP_LABELS_SQL, data_dir)
        nodes = [r[0] for r in finished]
        comp = components(nodes, [(int(card), nap) for card, nap in labels])
        sizes: dict[int, int] = {}
        for c in comp.values():
            sizes[c] = sizes.get(c, 0) + 1
        got = {r["task_id"]: (r["group_id"], r["group_size"]) for r in works_plans.linked_work_groups(spark, data_dir).collect()}
        assert got == {n: (comp[n], sizes[comp[n]]) for n in nodes}
