"""Connected components of an edge table, found by star contraction.

Every round replaces the edges of a node by edges to the smallest node it
knows, first among larger neighbours, then among smaller ones. A long chain
shrinks by about half each round, and a hub costs only one grouped minimum
and one join, so no task ever holds the neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with its component's smallest node.

    Returns ``node`` and ``component``, one row per node that has an edge to
    another node. Loops, repeated edges and edges with a null end are ignored;
    an empty table gives an empty result. Rounds are cut with checkpoints in
    the shared folder, so a lost executor never repeats earlier rounds.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct().checkpoint()
    state = None
    while True:
        size, change = _fingerprint(links)
        if size == 0 or (size, change) == state:
            break
        state = (size, change)
        links = _small_star(_large_star(links)).checkpoint()
    tops = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return tops.unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple[int, object]:
    """Row count and an order-free checksum; equal values mean that a round changed nothing."""
    row = links.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")
    ).first()
    return row.n, row.s


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node around it."""
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.where("v > u").join(least, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
