"""Connected components over a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableworks.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` holds two BIGINT columns ``a`` and ``b``; order and repeats do not
    matter, links with a null end are ignored.  Returns ``node`` and ``component``,
    one row per node that has a link to another node; no links give no rows.

    Each round lowers the label of a node, and that of the node it is labelled
    with, to the smallest label two steps away.  The number of rounds grows with
    the logarithm of the longest path, and only one number per round reaches the
    driver.  Labels are checkpointed, so a lost executor costs no earlier round.
    """
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = checkpointed(links.where("a <> b").select(F.explode(ends).alias("e")).select("e.a", "e.b").distinct())
    labels = checkpointed(both.groupBy("a").agg(F.min("b").alias("b"))
                          .select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    before = None
    while (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        upper = labels.select(F.col("node").alias("component"), F.col("component").alias("root"))
        roots = labels.join(upper, "component", "left").withColumn("root", F.coalesce("root", "component"))
        heard = (both.join(roots.select(F.col("node").alias("b"), "root"), "b")
                 .groupBy("a").agg(F.min("root").alias("heard")))
        low = F.least("root", "heard")
        offers = F.array(F.struct("node", low.alias("component")),
                         F.struct(F.col("component").alias("node"), low.alias("component")))
        labels = checkpointed(roots.join(heard, roots["node"] == heard["a"])
                              .select(F.explode(offers).alias("o"))
                              .groupBy("o.node").agg(F.min("o.component").alias("component")))
    return labels
