"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.ranking import stable

#: Edges of one node are dealt over so many join keys, as one node may have most of them.
_WAYS = 8


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Per node of an edge (``node``), the smallest node that chains of edges lead to (``component``).

    Large and small stars alternate: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows. Each round shortens paths, so their number grows with the logarithm of
    the longest chain; it ends when a round changes nothing. Edges with a null end are left out.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    links = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(high.alias("node"), low.alias("to"))
    links, seen = stable(links.distinct()), None
    while True:
        both = links.union(links.select("to", "node"))
        smaller = both.groupBy("node").agg(F.min("to").alias("least")).where("least < node")
        smaller = smaller.select(F.col("node").alias("to"), "least", F.explode(F.sequence(F.lit(0), F.lit(_WAYS - 1))).alias("way"))
        large = (
            links.where("to < node").withColumn("way", F.pmod(F.xxhash64("node"), F.lit(_WAYS)).cast("int"))
            .join(smaller, ["to", "way"], "left").select("node", F.coalesce("least", "to").alias("to"))
        )
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").where("least < to").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = stable(small.union(least).distinct())
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots)
