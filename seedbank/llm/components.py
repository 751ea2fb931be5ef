"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedbank.storage import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every node's neighbours to the smallest among them and itself.

    ``links`` hold (``a``, ``b``) with a > b. With ``larger_only`` only neighbours larger than
    the node are linked anew, else only smaller ones and the node. Links are merged, so that no
    round gathers them in the driver.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least.hint("merge"), "a").where("b > a" if larger_only else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` have two columns of numbers; their order, repeated links and links of a node to
    itself do not matter, links with a null are ignored. Nodes without links are not returned.

    Alternates large-star and small-star steps until nothing changes. Each round is written to a
    scratch table, so a lost executor repeats one round at most; rounds grow with the logarithm
    of the longest chain.
    """
    a, b = (F.col(c).cast("long") for c in links.columns[:2])
    links = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where((a != b)).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
        links = materialize(_stars(_stars(links, True), False), "links")
