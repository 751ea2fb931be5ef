"""Subtree totals of large trees by parallel contraction.

Leaves are raked into their parents, and nodes with a single child are spliced out of their
chains, round after round, until only the root is left. A chain loses about half its nodes in a
round, so the rounds grow with the logarithm of the tree's depth. Going back through the rounds,
a spliced node's total follows from that of the child it was spliced onto.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seedbank.storage import materialize


def _turn(depth: Column) -> Column:
    """Which of two neighbours on a chain goes first: odd depths, then those odd when halved, and so on."""
    return F.reverse(F.lpad(F.bin(depth), 64, "0"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and all nodes below it.

    ``tree`` has a row for each node: ``node`` and ``up`` (its parent, NULL for a root) are structs with
    the same fields, among them ``depth``, which grows from parent to child; ``kids`` counts the
    children. Values are whole numbers. Several roots and an empty table are fine.
    """
    carried = {v: f"{v}_carried" for v in values}  # of spliced parents, for the next node above
    live = materialize(
        tree.select("node", "up", "kids", *values, *(F.lit(0).cast("long").alias(c) for c in carried.values())), "tree"
    )
    raked, spliced = [], []
    while True:
        leaves = live.where("kids = 0")
        raked.append(leaves.select("node", *values))
        inner = live.where("kids > 0")
        if inner.isEmpty():
            break
        fed = leaves.where("up is not null").groupBy(F.col("up").alias("node")).agg(
            F.count("*").alias("gone"), *(F.sum(F.col(v) + F.col(c)).alias(f"{v}_fed") for v, c in carried.items())
        )
        none = F.lit(0).cast("long")
        inner = materialize(
            inner.join(fed, "node", "left").select(
                "node", "up", (F.col("kids") - F.coalesce("gone", none)).alias("kids"),
                *((F.col(v) + F.coalesce(f"{v}_fed", none)).alias(v) for v in values), *carried.values(),
            ),
            "raked",
        )
        # A node goes when it comes before its parent and its only child, so no two neighbours go at once.
        chain = inner.where((F.col("kids") == 1) & (_turn(F.col("node.depth")) > _turn(F.col("up.depth")))).select(
            F.col("node").alias("gone"), F.col("up").alias("above"), *(F.col(v).alias(f"{v}_gone") for v in values),
            *(F.col(c).alias(f"{c}_gone") for c in carried.values()),
        )
        first = (F.col("up") == F.col("gone")) & (_turn(F.col("gone.depth")) > _turn(F.col("node.depth")))
        joined = materialize(inner.join(chain, first, "left"), "spliced")
        out = joined.where("gone is not null")
        spliced.append(out.select(F.col("gone").alias("node"), F.col("node").alias("child"), *((F.col(f"{v}_gone") + F.col(c)).alias(v) for v, c in carried.items())))
        live = materialize(
            joined.join(out.select(F.col("gone").alias("node")), "node", "left_anti").select(
                "node", F.coalesce("above", "up").alias("up"), "kids", *values,
                *((F.col(c) + F.coalesce(F.col(f"{v}_gone") + F.col(f"{c}_gone"), none)).alias(c) for v, c in carried.items()),
            ),
            "tree",
        )
    totals = raked.pop()
    for leaves, out in zip(reversed(raked), reversed(spliced), strict=True):
        below = totals.select(F.col("node").alias("child"), *(F.col(v).alias(f"{v}_below") for v in values))
        back = out.join(below, "child").select("node", *((F.col(v) + F.col(f"{v}_below")).alias(v) for v in values))
        totals = reduce(DataFrame.unionByName, [totals, materialize(back, "expanded"), leaves])
    return totals
