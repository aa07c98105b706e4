"""Iterative graph algorithms built on joins and aggregations. Edges run from `source` to `target`, both non-null.

Each algorithm checkpoints its state to the shared scratch directory. This truncates the query plan and limits
recomputation after an executor failure to the work done since the last checkpoint.
"""

from __future__ import annotations

from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgerspark.functions.dates import date_literal
from ledgerspark.operators.dedup import keep_first
from ledgerspark.operators.merge import union_all
from ledgerspark.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from ledgerspark.scratch import ScratchDir, materialize

OPPOSITE_ENDPOINT = {"source": "target", "target": "source"}
PAGE_RANK_CHECKPOINT_INTERVAL = 10
TRACE_PRUNING_INTERVAL = 3
TRACE_SHORTCUT_INTERVAL = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` connected to another node with its `component` (lowest node ID) and the component's `size`.

    In each iteration, every node points to its neighbour with the lowest hash. Its leader is that neighbour or the
    node that neighbour points to, whichever has the lower hash, so a star or clique collapses in one iteration. Nodes
    sharing a leader are contracted and the process repeats. Reseeding the hash each time makes the expected number of
    iterations logarithmic, even for long chains (based on Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    with ScratchDir(edges.sparkSession) as scratch:
        edges = scratch.save(_to_simple_graph(edges))
        contractions = []
        while not contractions or not edges.isEmpty():
            min_neighbours = scratch.save(
                _find_min_neighbours(edges, seed=len(contractions))
            )
            hot_nodes = find_hot_keys_from_counts(min_neighbours, "node", "degree")
            contractions.append(
                scratch.save(_assign_leaders(min_neighbours, hot_nodes))
            )
            edges = scratch.save(
                _to_simple_graph(_contract_edges(edges, contractions[-1], hot_nodes))
            )

        labels = contractions.pop()
        hot_leaders = (
            find_hot_keys(union_all(contractions), "leader") if contractions else None
        )
        for leaders in reversed(contractions):
            joined = salted_join(
                leaders,
                labels.toDF("leader", "root"),
                hot_leaders,
                "left",
                spread_by=F.hash("node"),
            )
            labels = joined.select("node", coalesce("root", "leader").alias("leader"))
        labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(
        labels, components, find_hot_keys(labels, "leader"), spread_by=F.hash("node")
    ).drop("leader")


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        least("source", "target").alias("source"),
        greatest("source", "target").alias("target"),
    )
    return ordered.filter(col("source") != col("target")).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with its `degree` and `lowest`, a struct of the minimum neighbour hash and that neighbour."""
    adjacency = edges.selectExpr(
        "stack(2, source, target, target, source) as (node, neighbour)"
    )
    neighbour_hash = xxhash64("neighbour", lit(seed))
    lowest = struct(
        F.min(neighbour_hash).alias("hash"),
        min_by("neighbour", neighbour_hash).alias("neighbour"),
    )
    return adjacency.groupBy("node").agg(
        lowest.alias("lowest"), F.count("*").alias("degree")
    )


def _assign_leaders(min_neighbours: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    first_hops = min_neighbours.withColumn("via", col("lowest.neighbour"))
    second_hops = min_neighbours.selectExpr("node as via", "lowest as beyond")
    joined = salted_join(
        first_hops, second_hops, hot_nodes.named("via"), spread_by=F.hash("node")
    )
    return joined.select("node", least("lowest", "beyond")["neighbour"].alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    for endpoint in OPPOSITE_ENDPOINT:
        edges = _join_on_endpoint(
            endpoint, edges, leaders, hot_nodes
        ).withColumnRenamed("leader", f"{endpoint}_leader")
    return edges.selectExpr("source_leader as source", "target_leader as target")


def _join_on_endpoint(
    endpoint: str, edges: DataFrame, nodes: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Join node attributes onto one endpoint of each edge, salting hot nodes by the opposite endpoint."""
    return salted_join(
        edges,
        nodes.withColumnRenamed("node", endpoint),
        hot_nodes.named(endpoint),
        spread_by=F.hash(OPPOSITE_ENDPOINT[endpoint]),
    )


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Return the PageRank `score` of each `node` after exactly `steps` iterations, starting from uniform scores.

    Parallel edges and self-loops all count. Dangling nodes distribute their score evenly across all nodes. Because
    they behave identically, they are lumped into one node until the last iteration, so each iteration needs one join
    and one aggregation, with no global sum.
    """

    def sum_scores(messages: DataFrame, amount: Column, step: int) -> DataFrame:
        return (
            messages.groupBy("target" if step == steps else "lumped")
            .agg(F.sum(amount))
            .toDF("source", "score")
        )

    with ScratchDir(edges.sparkSession) as scratch:
        transitions = scratch.save(_build_transitions(edges, scratch))
        hot_sources = find_hot_keys(transitions, "source")
        scores = sum_scores(transitions.filter(col("base") > 0), col("base"), step=0)
        contribution = (1 - damping) * col("base") + damping * col("share") * col(
            "score"
        )
        for step in range(1, steps + 1):
            # A shuffle hash join on the per-node scores avoids sorting the much larger edge set in every iteration.
            messages = salted_join(
                transitions,
                scores.hint("shuffle_hash"),
                hot_sources,
                spread_by=F.hash("target"),
            )
            scores = sum_scores(messages, contribution, step)
            if step % PAGE_RANK_CHECKPOINT_INTERVAL == 0 and step < steps:
                scores = scratch.save(scores)
        return materialize(scores.toDF("node", "score"))


def _build_transitions(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each edge's transition probability (`share`) and its target's ID after lumping dangling nodes (`lumped`).

    The lumped dangling node gets a teleport edge to every node. These edges also carry the uniform `base` score, so
    in a graph without dangling nodes they originate from an arbitrary node with a share of 0.
    """
    links = scratch.save(
        edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    endpoints = links.selectExpr(
        "stack(2, source, weight, target, 0L) as (node, weight)"
    )
    nodes = scratch.save(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("outgoing"), F.count("*").alias("degree")
        )
    )
    hot_nodes = find_hot_keys_from_counts(nodes, "node", "degree")
    num_nodes, fallback_node, dangling_node = nodes.selectExpr(
        "count(*)", "min(node)", "min(node) filter (where outgoing = 0)"
    ).first()
    nodes = nodes.withColumn(
        "lumped", when(col("outgoing") == 0, dangling_node).otherwise(col("node"))
    )
    links = _join_on_endpoint(
        "source", links, nodes.select("node", "outgoing"), hot_nodes
    )
    links = _join_on_endpoint(
        "target", links, nodes.select("node", "lumped"), hot_nodes
    )
    link_transitions = links.selectExpr(
        "source", "target", "lumped", "weight / outgoing as share", "0D as base"
    )
    teleport_transitions = nodes.select(
        lit(fallback_node if dangling_node is None else dangling_node).alias("source"),
        col("node").alias("target"),
        "lumped",
        lit(0.0 if dangling_node is None else 1 / num_nodes).alias("share"),
        lit(1 / max(num_nodes, 1)).alias("base"),
    )
    return link_transitions.unionByName(teleport_transitions)


def find_earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the earliest `day` each non-origin `node` is reached from `origins` via edges with non-decreasing `day`.

    Each iteration expands the frontier of nodes whose arrival day just improved, until the frontier is empty. Edges
    that can no longer affect the result are pruned periodically. In long searches, each node's earliest incoming edge
    is extended backwards by path doubling, so a chain of pass-through nodes takes a logarithmic number of iterations.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        unique_edges = edges.filter(col("source") != col("target")).distinct()
        active_edges = scratch.save(
            unique_edges.selectExpr(
                "source", "target", "day as departs", "day as arrives"
            )
        )
        hot_sources = find_hot_keys(active_edges, "source")
        hot_targets = find_hot_keys(active_edges, "target")
        start_nodes = arrivals = frontier = scratch.save(
            origins.toDF("node").withColumn("day", date_literal(date.min))
        )
        shortcuts = None

        for step in count(1):
            if frontier.isEmpty():
                return materialize(
                    _min_arrival_per_node(arrivals).join(
                        start_nodes, "node", "left_anti"
                    )
                )
            traversed = _filter_traversable_edges(active_edges, frontier, hot_sources)
            if shortcuts is not None:
                shortcuts = scratch.save(_double_shortcuts(shortcuts, hot_sources))
                traversed = traversed.unionByName(
                    _filter_traversable_edges(shortcuts, arrivals, hot_sources)
                )
            frontier = scratch.save(_find_improved_arrivals(traversed, arrivals))
            arrivals = arrivals.unionByName(frontier)
            if step % TRACE_PRUNING_INTERVAL == 0:
                arrivals = scratch.save(_min_arrival_per_node(arrivals))
                active_edges = scratch.save(
                    _prune_edges(active_edges, arrivals, hot_sources, hot_targets)
                )
            if step % TRACE_SHORTCUT_INTERVAL == 0:
                shortcuts = keep_first(
                    active_edges, ["target"], struct("arrives", "source")
                )


def _min_arrival_per_node(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("node").agg(F.min("day").alias("day"))


def _filter_traversable_edges(
    edges: DataFrame, arrivals: DataFrame, hot_sources: HotKeys
) -> DataFrame:
    return salted_join(
        edges,
        arrivals.toDF("source", "day"),
        hot_sources,
        "left_semi",
        expr("departs >= day"),
    )


def _find_improved_arrivals(traversed: DataFrame, arrivals: DataFrame) -> DataFrame:
    per_node = union_all(
        [traversed.selectExpr("target as node", "arrives"), arrivals]
    ).groupBy("node")
    earliest = per_node.agg(
        F.min("arrives").alias("offered"), F.min("day").alias("known")
    )
    return earliest.filter("known is null or offered < known").selectExpr(
        "node", "offered as day"
    )


def _prune_edges(
    edges: DataFrame, arrivals: DataFrame, hot_sources: HotKeys, hot_targets: HotKeys
) -> DataFrame:
    """Drop edges that cannot improve their target's arrival day, or that depart before their source can be reached."""
    lower_bounds = _min_arrival_per_node(
        arrivals.unionByName(edges.selectExpr("target as node", "arrives as day"))
    )
    candidates = salted_join(
        edges,
        arrivals.toDF("target", "day"),
        hot_targets,
        "left_anti",
        expr("arrives >= day"),
    )
    return _filter_traversable_edges(candidates, lower_bounds, hot_sources)


def _double_shortcuts(shortcuts: DataFrame, hot_sources: HotKeys) -> DataFrame:
    """Extend each shortcut backwards by prepending the shortcut that ends at its source."""
    incoming = shortcuts.selectExpr(
        "source as origin",
        "target as source",
        "departs as starts",
        "arrives as connects",
    )
    chained = salted_join(
        shortcuts, incoming, hot_sources, where=expr("connects <= departs")
    )
    return chained.selectExpr(
        "origin as source", "target", "starts as departs", "arrives"
    )
