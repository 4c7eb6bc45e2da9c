"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweave.llm.storage import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to the smallest neighbour it knows. Edges never outgrow the input, and
    the number of rounds grows with the logarithm of the longest chain. Links with a NULL
    end or to the node itself connect nothing.
    """
    ends = F.col(left), F.col(right)
    edges = stored(
        links.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low")).distinct()
    )
    state = _fingerprint(edges)
    while state[0]:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("to"))
        handed = both.where("other > node").join(smallest, "node").select(F.col("other").alias("node"), F.col("to").alias("other")).distinct()
        handed = stored(handed)
        smallest = handed.groupBy("node").agg(F.min("other").alias("to"))
        moved = handed.join(smallest, "node").where("other != to").select("other", "to")
        edges = stored(smallest.union(moved).toDF("high", "low").distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
