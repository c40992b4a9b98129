"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import write_once


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node around it.

    ``links`` has src > dst. With ``only_larger`` every node sees all its neighbours and only
    those larger than itself are linked anew (the node keeps its own way down); without it a
    node sees its smaller neighbours and is linked too.
    """
    if only_larger:
        seen = links.select(F.col("src").alias("node"), F.col("dst").alias("other")).unionByName(
            links.select(F.col("dst").alias("node"), F.col("src").alias("other")))
    else:
        seen = links.select(F.col("src").alias("node"), F.col("dst").alias("other"))
    smallest = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    joined = seen.join(smallest, "node")
    if only_larger:
        moved = joined.where("other > node").select(F.col("other").alias("src"), F.col("low").alias("dst"))
    else:
        moved = joined.select(F.col("other").alias("src"), F.col("low").alias("dst")).unionByName(
            smallest.select(F.col("node").alias("src"), F.col("low").alias("dst")))
    return moved.where("src > dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; component is its smallest node.

    ``links`` has two comparable columns ``a`` and ``b``; direction, repeats, self-links and
    nulls don't matter. Alternating star steps shorten all paths by about half each time, so a
    few steps suffice even for long chains. No step gathers a component in one task: smallest
    neighbours are partial aggregates. Each step is written, so lineage stays short. No links
    give an empty table.
    """
    links = write_once(links.where("a <> b").select(F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
                       .distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.hash("src", "dst").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = write_once(_to_smallest(_to_smallest(links, True), False), "links")
    roots = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
