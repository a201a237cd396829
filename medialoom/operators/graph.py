"""Distributed graph algorithms over many graphs at once.

A graph is identified by key columns (for link snapshots: wiki and date);
nodes and edges carry those keys, so one job iterates every graph together
and each iteration is a few joins and partially aggregated group-bys.  Per
graph scalars (node count, the sum used to normalize ranks) form a table
with one row per graph, bounded by the number of graphs, not by their size.
Lineage is cut with reliable checkpoints so long iterations keep a short
plan and survive lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

DAMPING = 0.85


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _distinct_graph(nodes, edges, keys, node, src, dst) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes (v) and edges (u, v), stored once for all iterations."""
    return (
        _checkpoint(nodes.select(*keys, F.col(node).alias("v")).distinct()),
        _checkpoint(edges.select(*keys, F.col(src).alias("u"), F.col(dst).alias("v")).distinct()),
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    node: str = "page_id",
    src: str = "src",
    dst: str = "dst",
    damping: float = DAMPING,
    tol: float = 1e-7,
    max_iter: int = 1000,
    check_every: int = 12,
) -> DataFrame:
    """PageRank of every node of every graph; ranks sum to 1 per graph.

    rank(v) = (1-d)/N + d * (sum of rank(u)/out(u) over in-neighbours u
    + dangling mass / N).  All graphs are iterated together as distributed
    joins until the error bound of every graph is below ``tol`` relative to
    its smallest possible rank; RuntimeError if ``max_iter`` steps do not get
    there.
    """
    keys = list(keys)
    n, e = _distinct_graph(nodes, edges, keys, node, src, dst)
    # One number in place of the keys makes every join and shuffle of the iteration smaller.
    graphs = _checkpoint(n.select(*keys).distinct().withColumn("_graph", F.monotonically_increasing_id()))
    numbered = [t.join(F.broadcast(graphs), keys).drop(*keys) for t in (n, e)]
    ranks = _power_iteration(*numbered, ["_graph"], damping, tol, max_iter, check_every)
    return ranks.join(F.broadcast(graphs), "_graph").select(*keys, F.col("v").alias(node), F.col("r").alias("rank"))


def _power_iteration(
    n: DataFrame, e: DataFrame, keys: list[str], damping: float, tol: float, max_iter: int, check_every: int
) -> DataFrame:
    """Power iteration as joins.

    Iterates x = (1-d)/N + d * (sum of x(u)/out(u) over in-neighbours u),
    where dangling pages pass on nothing, and divides x by its sum per graph
    at the end.  That normalized fixed point is exactly the PageRank with
    the dangling mass spread over all N pages, since both solve
    (I - d P^T) x = const * 1; each step then reads the previous vector
    once, so the plan between checkpoints grows linearly, with no per-graph
    side table.

    The steps between two checkpoints form one lazy plan, so the exchange
    of the edge weights (u, v, 1/out(u)) by source is computed once per
    segment and reused by every step in it; each step adds only the
    partially aggregated contributions per target and the rank vector.
    Lineage is cut every ``check_every`` steps, where the error bound of
    every graph is also checked. What then still changes is mostly the total,
    which shrinks by the same factor in each step; the sum of all further
    changes of that kind is added at once.
    """
    out = e.groupBy(*keys, "u").agg(F.count(F.lit(1)).alias("out"))
    sizes = n.groupBy(*keys).agg(F.count(F.lit(1)).alias("N"))
    w = _checkpoint(
        e.join(out, [*keys, "u"]).select(*keys, "u", "v", (1.0 / F.col("out")).alias("w"))
    )
    linking = out.select(*keys, F.col("u").alias("v"), F.lit(True).alias("linking"))
    info = _checkpoint(n.join(F.broadcast(sizes), keys).join(linking, [*keys, "v"], "left").select(*keys, "v", "N", "linking"))
    x = info.select(*keys, "v", "N", "linking", (1.0 / F.col("N")).alias("x"))

    def step(cur: DataFrame) -> DataFrame:
        src = cur.select(*keys, F.col("v").alias("u"), F.col("x").alias("xu"))
        contrib = w.join(src.hint("shuffle_hash"), [*keys, "u"]).groupBy(*keys, "v").agg(
            F.sum(F.col("xu") * F.col("w")).alias("c")
        )
        return info.join(contrib, [*keys, "v"], "left").select(
            *keys, "v", "N", "linking", ((1.0 - damping) / F.col("N") + damping * F.coalesce("c", F.lit(0.0))).alias("x")
        )

    # With b = (1-d)/N, let no page change by more than c * b in a step from x. Then x/(1-c) is at
    # least what a step makes of it, and x/(1+c) at most; steps keep that order, so the fixed point
    # lies between the two, and normalized ranks are off by a factor of (1+c)/(1-c) at most.
    change = F.col("x") - F.col("x0")
    total, passed = F.col("total"), damping * F.coalesce("passed", F.lit(0.0))
    for i in range(1, max_iter + 1):
        if i % check_every == 0 or i == max_iter:
            prev = _checkpoint(x)
            x = _checkpoint(step(prev))
            both = x.join(prev.select(*keys, "v", F.col("x").alias("x0")), [*keys, "v"])
            changes = _checkpoint(both.groupBy(*keys).agg(
                (F.max(F.abs(change)) * F.first("N")).alias("most"), F.sum(F.abs(change)).alias("size"),
                F.sum(change).alias("total"), F.sum(F.when(F.col("linking"), change)).alias("passed"),
            ))
            most = changes.agg(F.max("most")).first()[0]
            if most is None or 2.0 * most / (1.0 - damping) < 0.9 * tol:
                break
            # Only where nearly all pages change the same way; elsewhere it could enlarge other errors.
            ahead = F.when(F.abs(total) > 0.9 * F.col("size"), passed / (total - passed)).otherwise(0.0)
            x = both.join(F.broadcast(changes), keys).select(*keys, "v", "N", "linking", (F.col("x") + ahead * change).alias("x"))
        else:
            x = step(x)
    else:
        raise RuntimeError(f"PageRank did not reach {tol} within {max_iter} steps")
    total = x.groupBy(*keys).agg(F.sum("x").alias("s"))
    # One row per graph: bounded by the number of graphs, not their size.
    return x.join(F.broadcast(total), keys).select(*keys, "v", (F.col("x") / F.col("s")).alias("r"))


def connected_components(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    node: str = "page_id",
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Weakly connected components labelled by their smallest node id.
    Returns (keys, node, component, component_size)."""
    keys = list(keys)
    n, e = _distinct_graph(nodes, edges, keys, node, src, dst)
    labels = component_labels(e, keys)
    found = n.join(labels.withColumnRenamed("a", "v"), [*keys, "v"], "left").select(
        *keys, "v", F.coalesce("component", "v").alias("component")
    )
    sizes = found.groupBy(*keys, "component").agg(F.count(F.lit(1)).cast("bigint").alias("component_size"))
    return found.join(sizes, [*keys, "component"]).select(*keys, F.col("v").alias(node), "component", "component_size")


def component_labels(edges: DataFrame, keys: Sequence[str] = (), max_rounds: int = 100) -> DataFrame:
    """(keys, a, component): the smallest node id of the component of every
    node that is not itself that smallest one, from edges (u, v).

    Alternates the large-star and small-star operations of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), which
    converges in O(log^2 n) rounds; each operation is a min aggregate per
    node joined back to that node's edges, so no neighbour list is ever
    collected.  RuntimeError if ``max_rounds`` rounds do not converge.
    """
    keys = list(keys)

    def ordered(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter(F.col("a") != F.col("b"))
        return pairs.select(*keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def large_star(pairs: DataFrame) -> DataFrame:
        sym = pairs.unionByName(pairs.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
        m = sym.groupBy(*keys, "a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        out = sym.filter(F.col("b") > F.col("a")).join(m, [*keys, "a"]).select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))
        return out.filter(F.col("a") != F.col("b"))

    def small_star(pairs: DataFrame) -> DataFrame:
        # pairs are (a, b) with a > b: b is a smaller neighbour of a.
        m = pairs.groupBy(*keys, "a").agg(F.min("b").alias("m"))
        moved = pairs.join(m, [*keys, "a"]).select(*keys, F.col("b").alias("a"), F.col("m").alias("b"))
        return ordered(moved.unionByName(m.select(*keys, "a", F.col("m").alias("b"))))

    def settled(pairs: DataFrame) -> bool:
        # Every node above its component's smallest one has a single pair, and none points to it.
        ends = pairs.select(*keys, F.col("a").alias("v"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
            pairs.select(*keys, F.col("b").alias("v"), F.lit(0).alias("down"), F.lit(1).alias("up"))
        )
        loose = ends.groupBy(*keys, "v").agg(F.sum("down").alias("down"), F.max("up").alias("up")).filter("down > 1 or down + up > 1")
        return loose.isEmpty()

    pairs = _checkpoint(ordered(edges.select(*keys, F.col("u").alias("a"), F.col("v").alias("b"))))
    for _ in range(max_rounds):
        if settled(pairs):
            return pairs.withColumnRenamed("b", "component")
        pairs = _checkpoint(small_star(large_star(pairs)))
    raise RuntimeError(f"components did not converge within {max_rounds} rounds")
