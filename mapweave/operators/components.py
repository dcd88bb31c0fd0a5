"""Connected components of a graph given as edges.

Rounds of two steps turn every component into a star around its smallest node: each node passes its
smallest neighbour to its larger ones, then to its smaller ones. The number of rounds grows with the
logarithm of the graph's size, and no step gathers a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapweave.operators.ids import materialize


def _pass_on(pairs: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to its smallest one.

    ``pairs`` holds ``(node, other)``. The smallest neighbour is found by partial aggregation, so a
    node with very many edges does no harm; Spark splits its rows in the join.
    """
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    joined = pairs.join(smallest, "node")
    if larger:
        return (joined.where(F.col("other") > F.col("node"))
                .select(F.col("other").alias("node"), F.least("node", "least").alias("other")))
    return (joined.where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(smallest.select("node", F.col("least").alias("other"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, label)`` for every node of the edges ``(a, b)``: the smallest id it is connected to.

    Edges may repeat, run either way or join a node to itself. Edges with a null end are left out.
    """
    ends = (F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    stars = materialize(known.select(*ends).where(F.col("node") != F.col("other")).distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        stars = materialize(_pass_on(_pass_on(both, True).distinct(), False).distinct())
    found = stars.select(F.col("node").alias("id"), F.col("other").alias("label"))
    nodes = known.select(F.col("a").alias("id")).union(known.select("b")).distinct()
    return nodes.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
