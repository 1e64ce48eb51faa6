"""Connected components of a large undirected graph, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimcast.session import materialize, new_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a`` and ``b``, integers) other than that node
    itself: rows (node, component).

    Alternates two steps until nothing changes: every node links its larger neighbours to the smallest node next to
    it, then its smaller ones. The number of rounds grows with the logarithm of the longest path. Every round is written to the
    shared workspace, so a lost executor costs a re-read. Self-links and links with a null end are ignored.
    """
    folder = new_workspace(edges.sparkSession, "components")
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next")).distinct()
    links, before, turn = materialize(links, f"{folder}/0"), None, 0
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "next").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select("node", F.col("next").alias("component"))
        before, turn = state, turn + 1
        both = links.unionByName(links.select(F.col("next").alias("node"), F.col("node").alias("next")))
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        far = both.join(least, "node").where("next > node")
        far = far.select(F.col("next").alias("node"), F.least("node", "least").alias("next")).distinct()
        least = far.groupBy("node").agg(F.min("next").alias("least"))
        near = far.join(least, "node")
        near = near.select(F.explode(F.array("node", "next")).alias("node"), "least").where("node != least")
        links = materialize(near.select("node", F.col("least").alias("next")).distinct(), f"{folder}/{turn}")
