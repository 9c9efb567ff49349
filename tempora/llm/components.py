"""Connected components of a table of links, without gathering any of them on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that each linked id reaches over ``links`` (``a, b``).

    Each round an id takes the smallest label among its own and its neighbours', then the label of
    that label, so a star needs two rounds and a chain a logarithmic number. Labels are checkpointed
    every round. Ids without a link are not in the result.
    """
    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(links.where("a != b").select(F.inline(both_ways)).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("near")).select("id", F.least("id", "near").alias("component"))
    labels = cut_lineage(labels, "components")
    while True:
        around = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("around"))
        hooked = labels.join(around, "id").select("id", F.least("component", "around").alias("low"), F.col("component").alias("before"))
        leaders = labels.select(F.col("id").alias("low"), F.col("component").alias("jump"))
        moved = cut_lineage(hooked.join(leaders, "low").select("id", F.col("jump").alias("component"), (F.col("jump") != F.col("before")).alias("moved")), "components")
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
