"""Forecasts of a hierarchy made to add up, using what every level predicts by itself.

The wanted values add up and minimise the sum of (value - base)^2 / k over all nodes, where k counts the
leaves below a node. On a tree this needs no matrix: seen from above, the best cost of a subtree depends
only on its total x and is (x - m)^2 / c plus a constant. Going up, children with (m, c) give their parent
(sum of m, sum of c), which its own base with weight 1 / k then joins. Going down, a parent's total shares its
difference from the sum of m among the children in proportion to c. Each level is one aggregation up and one
join down, so no node's children have to meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_own_base(summed: DataFrame, own: DataFrame, on: list[str]) -> DataFrame:
    """Adds to ``on..., low_m, low_c, k`` the node's own ``base`` and the ``m`` and ``c`` that hold for its subtree."""
    joined = summed.join(own.select(*on, "base"), on)
    c = 1 / (1 / F.col("low_c") + 1 / F.col("k"))
    return joined.withColumn("c", c).withColumn("m", F.col("c") * (F.col("low_m") / F.col("low_c") + F.col("base") / F.col("k")))


def reconcile(leaves: DataFrame, upper: list[tuple[list[str], DataFrame]], leaf_keys: list[str], at: str = "ts") -> list[DataFrame]:
    """Coherent values ``keys..., at, k, base, yhat`` of the leaves and of each level above, in that order.

    ``leaves`` is ``leaf_keys..., at, open, base`` with the keys of all levels among ``leaf_keys``; ``upper`` lists the
    levels upwards as (keys, forecasts ``keys..., at, base``), the last one with no keys. Leaves that are not ``open``,
    and nodes without an open leaf, get 0 and take no part. Keys must not be null.
    """
    levels = [leaves.where("open").select(*leaf_keys, at, "base", F.lit(1).cast("long").alias("k"), F.col("base").alias("m"), F.lit(1.0).alias("c"))]
    for keys, own in upper:
        below = levels[-1].groupBy(*keys, at).agg(F.sum("m").alias("low_m"), F.sum("c").alias("low_c"), F.sum("k").alias("k"))
        levels.append(_with_own_base(below, own, [*keys, at]))

    solved = [levels[-1].withColumn("yhat", F.col("m"))]
    for level, (keys, _) in zip(levels[-2::-1], upper[::-1], strict=True):
        parent = solved[-1].select(*keys, at, ((F.col("yhat") - F.col("low_m")) / F.col("low_c")).alias("shift"))
        solved.append(level.join(parent, [*keys, at]).withColumn("yhat", F.col("m") + F.col("c") * F.col("shift")).drop("shift"))

    names = [leaf_keys, *[keys for keys, _ in upper]]
    every = [leaves, *[own for _, own in upper]]
    return [
        own.select(*keys, at, "base").join(found.select(*keys, at, "k", "yhat"), [*keys, at], "left").fillna(0, ["k", "yhat"])
        for keys, own, found in zip(names, every, solved[::-1], strict=True)
    ]
