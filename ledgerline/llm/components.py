"""Connected components of a graph of links, kept in Spark at every step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.saved import saved


def _to_least_neighbour(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger neighbours, or itself and its smaller ones, to the least node beside it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    sides = both.toDF("node", "other")
    if not larger:
        sides = sides.where("other < node")
    least = sides.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    joined = sides.join(least, "node")
    if larger:
        moved = joined.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("other").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node of a link but the least of its component: the node and that least node.

    links has two long columns, the ends of each link. Every round links the neighbours of a
    node to the least of them, first the larger ones and then the smaller, which brings
    components of any shape to stars in a number of rounds that grows with the logarithm of
    their size. The rounds end when no link changes.
    """
    ends = links.toDF("a", "b")
    links = saved(
        ends.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(), "links"
    )
    state = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if mark == state or not mark[0]:
            return links.toDF("node", "root")
        state = mark
        links = saved(_to_least_neighbour(_to_least_neighbour(links, larger=True), larger=False), "links")
