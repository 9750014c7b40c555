"""Connected components of an edge table, by alternating large and small stars.

Each round rewires the edges in two steps without changing which nodes are
connected:

* large star: every node links each of its larger neighbours straight to
  the smallest node of its closed neighbourhood;
* small star: every node links itself and its smaller neighbours to the
  smallest of them.

Rounds repeat until a round leaves the edge set unchanged; the graph is then
a set of stars, each centred on the smallest node of its component. Long
chains need a logarithmic number of rounds, where plain min-label
propagation needs as many rounds as the chain is long.

Every step is an aggregation of the smallest neighbour per node (combined
map-side) and an equi-join of the edges with one row per node, so a node of
huge degree never lands in one task whole: the join's skew handling splits
its edges. Each round's edges are written as a reliable checkpoint before
the next round reads them: lineage stays one round long, and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.session import shared_dir

def _undirected(pairs: DataFrame, x: str, y: str, distinct: bool = True) -> DataFrame:
    """Edges as (u, v) with u > v, self loops removed, and repeats unless asked."""
    out = pairs.select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).filter(F.col("u") != F.col("v"))
    return out.distinct() if distinct else out


def _both_ways(edges: DataFrame) -> DataFrame:
    """(a, b): b is a neighbour of a, for each direction of every edge."""
    return edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    low = d.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    linked = d.filter(F.col("b") > F.col("a")).join(low, "a")
    # Repeats are harmless to the small star, which removes them.
    return _undirected(linked, "b", "m", distinct=False)


def _small_star(edges: DataFrame) -> DataFrame:
    smaller = _both_ways(edges).filter(F.col("b") < F.col("a"))
    low = smaller.groupBy("a").agg(F.min("b").alias("m"))
    linked = smaller.join(low, "a").select("b", "m").unionByName(
        low.select(F.col("a").alias("b"), "m"))
    return _undirected(linked, "b", "m")


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    above: dict = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        joins = []
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(a), top(b)
            joins.append(a != b)
            above[a] = b
        yield batch.filter(pa.array(joins, pa.bool_()))


def spanning_edges(edges: DataFrame) -> DataFrame:
    """Edges (src, dst) without those whose ends other edges of the same partition connect already.

    The components stay the same. A partition keeps fewer edges than it has
    nodes, however densely they are linked.
    """
    edges = edges.select("src", "dst")
    return edges.mapInArrow(_forest, edges.schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """edges(src, dst) of comparable node ids -> (node, component = smallest node).

    Nodes that only appear in self loops have no component row.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    current = _undirected(edges, "src", "dst").checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        old = current.select("u", "v", F.lit(True).alias("_old"))
        new = nxt.select("u", "v", F.lit(True).alias("_new"))
        changed = old.join(new, ["u", "v"], "full_outer").filter(
            F.col("_old").isNull() | F.col("_new").isNull()).limit(1).count()
        current = nxt
        if changed == 0:
            break
    # A star: each leaf's one neighbour is the centre; the centre is smallest.
    d = _both_ways(current)
    return d.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).select(
        F.col("a").alias("node"), "component")
