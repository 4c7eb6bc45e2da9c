"""Join helpers.

Dimension joins carry no hints: with adaptive execution Spark measures each side at run
time and switches a sort-merge join to a broadcast hash join only when the measured side
is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``, and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweave.operators.history import END, START


def lookup_left_join(left: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup that holds one row per ``key``; left rows are never multiplied."""
    return left.join(lookup, key, "left")


def as_of_join(rows: DataFrame, history: DataFrame, key: str, at: Column, attributes: list[str], result: str, how: str = "left") -> DataFrame:
    """``rows`` with a struct ``result``: the ``attributes`` that their ``key`` had at the
    instant ``at``, and under ``current`` those that it has now.

    An instant before the first version takes that one; a NULL instant takes the current one.

    The versions of a key, at most one per load, travel as one sorted array. So this is a plain
    join on the key with one row per key on the right: no range condition, no row is ever
    multiplied, and Spark can broadcast a small history or split a key with very many rows.
    """
    versions = history.groupBy(F.col(key).cast("string").alias(key)).agg(
        F.array_sort(F.collect_list(F.struct(START, F.struct(*attributes).alias("values")))).alias("_versions")
    )
    begun = F.size(F.filter("_versions", lambda v: v[START] <= at))
    known = F.col("_versions").isNotNull()
    chosen = F.when(at.isNull(), F.element_at("_versions", -1)).otherwise(F.element_at("_versions", F.greatest(begun, F.lit(1))))
    both = F.when(known, chosen["values"].withField("current", F.element_at("_versions", -1)["values"]))
    return rows.join(versions, key, how).withColumn(result, both).drop("_versions")
