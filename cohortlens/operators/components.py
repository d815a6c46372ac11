"""Connected components of an undirected graph given as an edge list.

Every node that has a smaller neighbour hooks onto its smallest one, hooks are followed up to
their roots by pointer jumping, and the edges are rewritten between roots. Only nodes smaller
than all their neighbours stay roots, so each pass at least halves the number of nodes left in
a component, in whatever order its ids come: a chain of a million reports takes about twenty
passes and a star takes one. There is no limit on passes.

Every join here has one row per node on one side and reads both sides from written tables, the
form in which adaptive execution splits a node with very many edges over several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import cut_lineage


def star_edges(nodes: DataFrame, node: str, key_cols) -> DataFrame:
    """Link every node of a key group to the group's smallest node, instead of linking all
    pairs: the group stays connected with one edge per member. Rows with a NULL key part
    form no group."""
    keyed = nodes.select(node, *key_cols)
    for k in key_cols:
        keyed = keyed.where(F.col(k).isNotNull())
    # Written out, so that the join below reads two plain shuffles and can split a hot key.
    hub = cut_lineage(keyed.groupBy(*key_cols).agg(F.min(node).alias("hub"), F.max(node).alias("last"))
                      .where(F.col("hub") != F.col("last")).drop("last"))
    return (keyed.join(hub, list(key_cols))
            .where(F.col(node) != F.col("hub"))
            .select(F.col(node).alias("src"), F.col("hub").alias("dst")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high"))
            .where(F.col("low") != F.col("high")).distinct())


def _follow(rows: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by what it hooks onto, if anything."""
    step = hooks.select(F.col("id").alias("_from"), F.col("root").alias("_to"))
    return (rows.join(step, F.col(column) == F.col("_from"), "left")
            .withColumn(column, F.coalesce("_to", column)).drop("_from", "_to"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: each node of ``edges`` (``src, dst``) with the smallest id of its
    connected component. Self loops and NULL ends are ignored."""
    pairs = cut_lineage(_ordered(edges))
    labels = None
    while not pairs.isEmpty():
        hooks = cut_lineage(pairs.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("root")))
        while True:
            jumped = cut_lineage(_follow(hooks.withColumn("was", F.col("root")), "root", hooks))
            settled = jumped.where(F.col("root") != F.col("was")).isEmpty()
            hooks = jumped.drop("was")
            if settled:
                break
        if labels is None:
            nodes = pairs.select(F.explode(F.array("low", "high")).alias("id")).distinct()
            labels = nodes.withColumn("component", F.col("id"))
        labels = cut_lineage(_follow(labels, "component", hooks))
        pairs = cut_lineage(_ordered(_follow(_follow(pairs, "low", hooks), "high", hooks)
                                     .select(F.col("low").alias("src"), F.col("high").alias("dst"))))
    if labels is None:
        return pairs.select(F.col("low").alias("id"), F.col("low").alias("component"))
    return labels
