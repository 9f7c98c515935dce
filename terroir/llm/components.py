"""Connected components of large graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.llm.tables import stored


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge, in place, the sets of nodes ``a[i]`` and ``b[i]`` for every i.

    ``roots`` maps each node to the smallest node of its set.
    """
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(nearer := roots[roots], roots):
            roots[:] = nearer


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that has an edge.

    ``edges`` has two long columns, ``a`` and ``b``; direction, repeats and
    self-loops do not matter. ``component`` is the smallest node reachable.
    Alternates two steps until nothing changes: each node links its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number
    of edges never grows, and each step is a grouped minimum joined back to
    the edges, so a node with very many neighbours is split like any skewed
    join. Steps are stored, so a lost executor repeats one step at most.
    """
    links = stored(
        edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "components")
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = stored(larger.distinct(), "components")
        least = stored(larger.groupBy("u").agg(F.min("v").alias("m")), "components")
        smaller = larger.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(
            smaller.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "components"
        )
        if (now := _state(links)) == state:
            break
        state = now
    # Every link now leads from a node to its component's smallest node.
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
