"""Connected components of a large undirected graph, as DataFrame rounds.

Implements the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round is a
few aggregations and joins over the edge list; after convergence every node
points at the smallest node of its component.  Rounds grow logarithmically
with the graph, each round's edges are checkpointed to cut the lineage, and
no component is ever gathered into one task: a hub node's edges are spread
by the joins, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

MAX_ROUNDS = 64


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbourhood member."""
    nbr = _undirected(edges)
    low = nbr.groupBy("src").agg(F.min("dst").alias("_sl_m")).select(
        "src", F.least(F.col("src"), F.col("_sl_m")).alias("_sl_m")
    )
    return (
        nbr.where(F.col("dst") > F.col("src"))
        .join(low, "src")
        .select(F.col("dst").alias("src"), F.col("_sl_m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    nbr = _undirected(edges)
    lower = nbr.where(F.col("dst") < F.col("src"))
    low = lower.groupBy("src").agg(F.min("dst").alias("_sl_m"))
    moved = lower.join(low, "src").select(F.col("dst").alias("src"), F.col("_sl_m").alias("dst"))
    anchor = low.select("src", F.col("_sl_m").alias("dst"))
    return moved.unionByName(anchor).where(F.col("src") != F.col("dst")).distinct()


def _edge_digest(edges: DataFrame) -> tuple:
    """Order-independent digest of an edge set: row count and summed row hashes."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h"),
    ).first()
    return row["n"], row["h"]


def _is_star_forest(edges: DataFrame) -> bool:
    """Exact end test: every node has at most one pointer and no pointer target points on.

    Then the edges are disjoint stars, each star one whole component, since
    the rounds never change which nodes are connected.
    """
    targets = edges.select(F.col("dst").alias("src")).distinct()
    chained = edges.join(targets, "src", "left_semi").limit(1).count()
    forked = edges.groupBy("src").count().where(F.col("count") > 1).limit(1).count()
    return chained == 0 and forked == 0


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component`` for every node of the edge list ``src, dst``.

    ``component`` is the smallest node of the node's connected component by
    the column type's ordering.  A round that leaves the edge set's digest
    unchanged ends the loop once the exact star test passes.  Fails if the
    rounds have not converged after ``max_rounds``.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    current = current.checkpoint(eager=True)
    digest = _edge_digest(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        nxt_digest = _edge_digest(nxt)
        current, unchanged, digest = nxt, nxt_digest == digest, nxt_digest
        if unchanged and _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    nodes = edges.select(F.col("src").alias("node")).unionByName(
        edges.select(F.col("dst").alias("node"))
    ).distinct()
    pointers = current.groupBy("src").agg(F.min("dst").alias("component"))
    return nodes.join(pointers, nodes["node"] == pointers["src"], "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("component"), F.col("node"))).alias("component")
    )
