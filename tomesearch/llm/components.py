"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomesearch.llm.rows import saved


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b) that has a link to another node.

    The component is the smallest node reachable. Each round hangs every
    node's larger neighbours on its smallest one, then its smaller neighbours
    on the smallest of them, until all components are stars; that takes a
    number of rounds in the order of the logarithm of the longest chain.
    Self-links and null ends are ignored.
    """
    now = saved(
        edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("a is not null and b is not null and a != b").distinct(),
        "components",
    )
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        first = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(first, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")))).alias("e")
        )
        now = saved(small.select("e.*").where("hi != lo").distinct(), "components")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
