"""PageRank and connected components, implemented with joins and aggregations.

``nodes`` has the column ``node``; ``edges`` has distinct rows of ``source`` and ``target``. No
step collects an adjacency list, so a high-degree node costs no more than its edges.
"""

import itertools
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backissue.operators.joins import lookup_join
from backissue.session import spool, spooled

_STEPS_PER_CHECKPOINT = 5


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's ``n_in``, ``n_out`` and ``score`` after exactly ``iterations`` steps.

    Scores start uniform, and dangling nodes redistribute theirs across all nodes.

    In every step each node gets the same base score plus the contributions of its incoming edges.
    A score is therefore the sum, over k, of the base score k steps earlier times the weight of the
    length-k walks ending at the node. Computing the walks needs no global aggregate and touches
    only the nodes they still reach. The base scores are derived afterwards, as scores sum to 1.
    """
    with ExitStack() as stack:
        edges, _ = stack.enter_context(spooled(edges))
        endpoints = edges.selectExpr(
            "stack(2, source, 0, 1, target, 1, 0) AS (node, n_in, n_out)"
        )
        degrees = endpoints.groupBy("node").agg(
            F.expr("sum(n_in) n_in"), F.expr("sum(n_out) n_out")
        )
        transitions = edges.join(
            degrees.withColumnRenamed("node", "source"), "source"
        ).select("source", "target", (F.lit(damping) / F.col("n_out")).alias("share"))
        transitions, _ = stack.enter_context(spooled(transitions))
        initial_walks = nodes.selectExpr("node", "0 AS length", "1D AS weight")
        walks = _sum_walk_weights(initial_walks, transitions, iterations, stack)

        totals = dict(walks.groupBy("length").sum("weight").collect())
        base_scores: list[float] = []
        for _ in range(iterations + 1):
            propagated = sum(
                base * totals.get(length, 0.0)
                for length, base in enumerate(base_scores, start=1)
            )
            base_scores.insert(0, (1 - propagated) / totals.get(0, 1.0))

        score = F.sum(F.lit(base_scores)[F.col("length")] * F.col("weight")).alias(
            "score"
        )
        ranked = (
            walks.groupBy("node").agg(score).join(degrees, "node", "left").fillna(0)
        )
        return spool(ranked.select("node", "n_in", "n_out", "score"))[0]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its component's ``group_id`` (the smallest node) and ``group_size``.

    Each pass merges every node into the node with the lowest hash among itself and its neighbours.
    That contracts the graph by a constant factor whatever its shape, so even a chain takes only a
    logarithmic number of passes (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Two consecutive passes use the same hash seed, which collapses any hub.
    """
    with ExitStack() as stack:
        edges, n_edges = stack.enter_context(spooled(edges.where("source != target")))
        merges = []
        for pass_no in itertools.count():
            if not n_edges:
                break
            merges.append(_merge_into_neighbours(edges, seed=pass_no // 2))
            edges, n_edges = stack.enter_context(
                spooled(_contract_edges(edges, merges[-1]))
            )

        # Composing from the last pass to the first keeps each join as small as that pass's graph.
        mappings = [nodes.selectExpr("node", "node AS leader"), *merges]
        leaders, _ = spool(reduce(_compose_merges, reversed(mappings)))
    components = leaders.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(leaders, components, "leader", spread_by="node").drop("leader")


def _sum_walk_weights(
    initial_walks: DataFrame, transitions: DataFrame, max_length: int, stack: ExitStack
) -> DataFrame:
    """Return the total ``weight`` of the walks of each ``length`` that end at each ``node``."""
    checkpointed = [initial_walks]
    pending = []
    frontier = initial_walks
    for length in range(1, max_length + 1):
        contributions = frontier.withColumnRenamed("node", "source").join(
            transitions, "source"
        )
        frontier = contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr(f"{length} AS length"), F.expr("sum(weight * share) AS weight")
        )
        pending.append(frontier)
        if len(pending) == _STEPS_PER_CHECKPOINT or length == max_length:
            walks, n_walks = stack.enter_context(
                spooled(reduce(DataFrame.union, pending))
            )
            if not n_walks:
                break
            checkpointed.append(walks)
            pending = []
            frontier = walks.where(F.col("length") == length)
    return reduce(DataFrame.union, checkpointed)


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> str:
        return f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS node)"

    candidates = edges.selectExpr(
        "explode(array(source, target)) AS node",
        f"least({build_sort_key('source')}, {build_sort_key('target')}) AS lowest",
    )
    return candidates.groupBy("node").agg(F.expr("min(lowest).node AS leader"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges,
            mapping.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            spread_by="source, target",
        )
    non_loop_edges = edges.where("new_source != new_target")
    return non_loop_edges.selectExpr(
        "least(new_source, new_target) AS source",
        "greatest(new_source, new_target) AS target",
    ).distinct()


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-leader mappings, applying ``earlier`` and then ``later``."""
    joined = lookup_join(
        earlier, later.toDF("leader", "final"), "leader", "left", spread_by="node"
    )
    return joined.selectExpr("node", "nvl(final, leader) AS leader")
