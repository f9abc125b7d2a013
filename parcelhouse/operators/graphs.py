"""Graph algorithms implemented as iterative joins. Intermediate results are materialized in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, expr, lit

from parcelhouse.operators.joins import SkewedKey, lookup
from parcelhouse.sizing import is_small, get_shuffle_partitions
from parcelhouse.workspace import materialize, materialize_and_count

_CHECKPOINT_INTERVAL = 6


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative member of its ``component``.

    Each iteration contracts every node into the neighbour with the lowest hash, which removes a constant fraction
    of the nodes regardless of id order (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Even a long chain therefore takes a logarithmic number of iterations on a shrinking graph.
    """
    mappings, remaining_edges = [], True
    while remaining_edges:
        endpoints_df = edges_df.selectExpr(
            "explode(array(a, b)) AS node",
            f"IF(xxhash64(a, {len(mappings)}) < xxhash64(b, {len(mappings)}), a, b) AS preferred",
        )
        representative = expr(
            f"min_by(preferred, xxhash64(preferred, {len(mappings)})) AS component"
        )
        mapping_df = materialize(
            endpoints_df.groupBy("node").agg(representative), "merged-nodes"
        )
        mappings.append(mapping_df)
        mapped_df = lookup(
            edges_df,
            SkewedKey(edges_df, "a", spread_by="b"),
            mapping_df,
            "node",
            one="component",
        )
        mapped_df = lookup(
            mapped_df,
            SkewedKey(edges_df, "b", spread_by="a"),
            mapping_df,
            "node",
            other="component",
        )
        edges_df = mapped_df.where("one != other").selectExpr(
            "least(one, other) AS a", "greatest(one, other) AS b"
        )
        edges_df, remaining_edges = materialize_and_count(edges_df.distinct(), "edges")

    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        labels_df = lookup(
            mapping_df,
            SkewedKey(mapping_df, "component", spread_by="node"),
            labels_df,
            "node",
            final="component",
        )
        labels_df = labels_df.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels_df


def shortest_paths(edges_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``origin`` to each reachable ``node``, and its fewest ``hops``.

    Edges are directed from ``source`` to ``target`` and have a positive ``length``. Each iteration extends only the
    paths improved by the previous one, which are exactly those whose hop count equals the iterations completed.
    """
    adjacency_df = edges_df.groupBy("source", "target").agg(
        F.min("length").alias("length"), lit(1).alias("hop")
    )
    # Add zero-length self-loops so that each iteration reads the current paths only once.
    nodes_df = edges_df.select("target").union(origins_df).distinct()
    adjacency_df = materialize(
        adjacency_df.union(nodes_df.selectExpr("target AS source", "target", "0", "0")),
        "moves",
    )
    paths_df = origins_df.distinct().selectExpr(
        "origin", "origin AS node", "0L AS distance", "0 AS hops"
    )
    can_broadcast = is_small(adjacency_df)
    iteration, improved = 0, True
    while improved:
        if can_broadcast:
            # Partition by origin and broadcast the edges to avoid a shuffle between iterations.
            paths_df = paths_df.repartition(get_shuffle_partitions(paths_df), "origin")
            adjacency_df = broadcast(adjacency_df)
        for _ in range(_CHECKPOINT_INTERVAL):
            paths_df = (
                paths_df.join(
                    adjacency_df,
                    expr(f"node = source AND (hop = 0 OR hops = {iteration})"),
                )
                .groupBy("origin", "target")
                .agg(
                    expr(
                        "min(struct(distance + length AS distance, hops + hop AS hops)) AS least"
                    )
                )
                .selectExpr("origin", "target AS node", "least.*")
            )
            iteration += 1
        paths_df, improved = materialize_and_count(
            paths_df, "paths", f"hops = {iteration}"
        )
    return paths_df


def roll_up(nodes_df: DataFrame) -> DataFrame:
    """Sum the ``weight`` of nodes up a hierarchy of any depth, defined by ``id`` and ``parent``.

    Returns each ``id`` with its ``weight``, ``depth`` (number of ancestors), ``root``, number of ``descendants``, and
    ``total`` subtree weight including its own. References to missing parents are ignored. Nodes on a cycle are all
    ancestors of each other, and both they and their descendants have a null root.
    """
    linked_df = lookup(nodes_df, "parent", nodes_df, up="id").select(
        "id", "up", "weight"
    )
    rollup_df, has_cycles = _run_pointer_doubling(linked_df)
    if not has_cycles:
        return rollup_df.selectExpr(
            "id",
            "weight",
            "depth",
            "top AS root",
            "members - 1 AS descendants",
            "total",
        )

    cycle_nodes_df = rollup_df.where("up IS NOT NULL").selectExpr("up AS id").distinct()
    cycles_df = connected_components(
        linked_df.join(cycle_nodes_df, "id").selectExpr("id AS a", "up AS b")
    )
    labelled_df = lookup(linked_df, "id", cycles_df, "node", cycle="component")
    trees_df, _ = _run_pointer_doubling(
        labelled_df.selectExpr("id", "IF(cycle IS NULL, up, NULL) AS up", "weight")
    )
    trees_df = lookup(trees_df, "top", cycles_df, "node", cycle="component")
    cycle_totals = trees_df.where("cycle IS NOT NULL AND id = top").groupBy("cycle")
    cycle_totals = cycle_totals.agg(
        expr(
            "struct(int(count(1)) AS length, sum(members) AS members, sum(total) AS total) AS ring"
        )
    )
    return lookup(trees_df, "cycle", cycle_totals, "cycle", ring="ring").selectExpr(
        "id",
        "weight",
        "depth + coalesce(ring.length - 1, 0) AS depth",
        "IF(ring IS NULL, top, NULL) AS root",
        "coalesce(IF(id = top, ring.members, NULL), members) - 1 AS descendants",
        "coalesce(IF(id = top, ring.total, NULL), total) AS total",
    )


def _run_pointer_doubling(linked_df: DataFrame) -> tuple[DataFrame, bool]:
    """Aggregate subtrees by pointer doubling, keeping one row per node throughout.

    After iteration k, ``up`` is the ancestor 2^k levels above, ``top`` the highest one reached, and ``members`` and
    ``total`` cover the nodes fewer than 2^k levels below. The set of pointer targets shrinks on every iteration
    until it is empty or only nodes on cycles remain. The returned flag is true if there are cycles.
    """
    state_df = linked_df.selectExpr(
        "*",
        "coalesce(up, id) AS top",
        "int(up IS NOT NULL) AS depth",
        "1L AS members",
        "weight AS total",
    )
    state_df = materialize(state_df, "hierarchy")
    target_count = None
    while True:
        target_count, previous_count = (
            state_df.agg(count_distinct("up")).first()[0],
            target_count,
        )
        if target_count in (0, previous_count):
            return state_df, target_count > 0
        subtotals_df = state_df.groupBy("up").agg(
            F.sum("members").alias("members"), F.sum("total").alias("total")
        )
        next_df = lookup(
            state_df,
            SkewedKey(state_df, "up"),
            state_df,
            next_up="up",
            next_top="top",
            further="depth",
        )
        next_df = lookup(
            next_df,
            "id",
            subtotals_df,
            "up",
            more_members="members",
            more_total="total",
        ).selectExpr(
            "id",
            "next_up AS up",
            "weight",
            "coalesce(next_top, top) AS top",
            "depth + coalesce(further, 0) AS depth",
            "members + coalesce(more_members, 0) AS members",
            "total + coalesce(more_total, 0) AS total",
        )
        state_df = materialize(next_df, "hierarchy")
