"""Distributed connected components and nearest-seed search for graphs too large for one machine.

Both iterate the same joins and aggregations at any scale. Each iteration is checkpointed to a
shared folder, which truncates lineage and survives executor loss. Skew from high-degree nodes is
handled by map-side partial aggregation and salted joins.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pricetide.operators.joins import lookup
from pricetide.stores.folder import Folder

# The number of times per iteration that a node's parent is replaced with its grandparent.
_POINTER_JUMPS = 3


def connected_components(edges: DataFrame, scratch: Folder) -> DataFrame:
    """Assign each `node` of the edges (`a`, `b`) a `component`, identified by one of its members.

    Each iteration contracts every node into its lowest-ranked neighbour. Ranks are hashes, so the
    graph shrinks geometrically even if it is one long chain: the iteration count is logarithmic in
    its size (Bögeholz et al., "In-database connected component analysis", 2020).
    """
    (edges, edge_count), levels = (
        _materialize_and_count(edges.select("a", "b"), scratch),
        [],
    )
    while edge_count:
        levels.append(scratch.save(_find_ancestors(edges), "ancestors"))
        for end, other_end in ("ab", "ba"):
            joined = lookup(
                edges, levels[-1].toDF(end, "parent"), [end], spread_by=[other_end]
            )
            edges = joined.select(F.col("parent").alias(end), other_end)
        canonical = edges.where("a != b").selectExpr(
            "least(a, b) as a", "greatest(a, b) as b"
        )
        edges, edge_count = _materialize_and_count(canonical.distinct(), scratch)
    components = levels.pop() if levels else edges
    for ancestors in reversed(levels):
        components = _jump_to_grandparents(ancestors, components)
    components = components.toDF("node", "component")
    return scratch.save(components, "components") if levels else components


def find_nearest_seeds(
    edges: DataFrame, seeds: DataFrame, scratch: Folder
) -> DataFrame:
    """Find shortest paths from the seeds (`node`, `label`) over the undirected edges (`a`, `b`).

    Returns each reachable non-seed `node`, the lowest `label` among its nearest seeds, and the
    distance in `hops`. Chains are first compressed in a logarithmic number of iterations, so the
    search itself takes one iteration per branching node on the path, not one per hop.
    """
    bidirectional = edges.where("a != b").selectExpr(
        "stack(2, a, b, b, a) as (node, source)"
    )
    arcs = lookup(
        bidirectional, seeds.select("node"), ["node"], "left_anti", spread_by=["source"]
    )
    arcs = _compress_chains(scratch.save(arcs.distinct(), "arcs"), scratch)
    frontier = seeds.withColumn("hops", F.lit(0))
    visited = frontier.withColumn("step", F.lit(0)).limit(0)
    for step in count(1):
        sources = frontier.selectExpr("node as source", "label", "hops as before")
        candidates = lookup(arcs, sources, ["source"], spread_by=["node"]).selectExpr(
            "node", "label", "before + hops as hops", f"{step} as step"
        )
        best = visited.unionByName(candidates).groupBy("node")
        best = best.agg(F.min(F.struct("hops", "label", "step")).alias("best"))
        is_updated = F.col("step") == step
        visited, updated_count = _materialize_and_count(
            best.select("node", "best.*"), scratch, is_updated
        )
        if not updated_count:
            return visited.select("node", "label", "hops")
        frontier = visited.where(is_updated)


def _find_ancestors(edges: DataFrame) -> DataFrame:
    """Map each `node` to a `parent` by following lowest-ranked neighbours for a few steps."""
    min_neighbour = F.min(F.struct(F.xxhash64("near"), "near"))["near"]
    neighbours = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) as (node, near)")
    ancestors = parents = neighbours.groupBy("node").agg(min_neighbour.alias("parent"))
    for _ in range(_POINTER_JUMPS):
        ancestors = _jump_to_grandparents(ancestors, parents)
    return ancestors


def _jump_to_grandparents(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each node's `parent` with its grandparent, if it has one."""
    joined = lookup(
        nodes, parents.toDF("parent", "above"), ["parent"], "left", spread_by=["node"]
    )
    return joined.select("node", F.coalesce("above", "parent").alias("parent"))


def _compress_chains(arcs: DataFrame, scratch: Folder) -> DataFrame:
    """Extend each arc (`node`, `source`) until its source is no longer a degree-2 node.

    An arc that ends at a degree-2 node is joined to that node's other arc, so its `hops` double in
    each iteration. `first` and `last` are the nodes adjacent to its two endpoints. Arcs that never
    terminate belong to an isolated cycle and are dropped.
    """
    chain_nodes = (
        arcs.groupBy("node").count().where("count = 2").selectExpr("node", "true")
    )
    flagged = lookup(
        arcs,
        chain_nodes.toDF("source", "goes_on"),
        ["source"],
        "left",
        spread_by=["node"],
    )
    paths = flagged.selectExpr(
        "node", "source as first", "node as last", "source", "1L as hops", "goes_on"
    )
    is_active = F.isnotnull("goes_on")
    prev_active_count = None
    while True:
        paths, active_count = _materialize_and_count(paths, scratch, is_active)
        if active_count in (0, prev_active_count):
            return paths.where(~is_active).selectExpr("node", "source", "int(hops)")
        prev_active_count = active_count
        next_paths = paths.select(
            F.col("node").alias("source"), F.struct("*").alias("next")
        )
        extended = lookup(paths.where(is_active), next_paths, ["source"]).where(
            "next.first != last"
        )
        paths = paths.where(~is_active).union(
            extended.selectExpr(
                "node",
                "first",
                "next.last",
                "next.source",
                "hops + next.hops",
                "next.goes_on",
            )
        )


def _materialize_and_count(
    df: DataFrame, scratch: Folder, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Save `df` and count its rows during the write, only those matching `condition` if given."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return (
        scratch.save(df.observe(observation, count_expr.alias("rows")), "pass"),
        observation.get["rows"],
    )
