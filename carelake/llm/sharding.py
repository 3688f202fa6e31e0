"""Assignment of records to weighted shards that hardly changes when shards are added or removed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that ``key`` scores highest with, each shard by its own hash of the key.

    A shard gets rows in proportion to its weight. A new shard only takes rows to itself; a changed
    weight moves rows only to or from its shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight over 0")

    def score(shard: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.lit(float(weights[shard])) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))

    return (F.greatest(*map(score, range(len(weights)))) if len(weights) > 1 else score(0))["shard"]


def shard_rows(docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id", text_column: str = "text", part_rows: int = 1_000_000) -> DataFrame:
    """Deal all rows into ``len(weights)`` shards by their id and number them within each.

    Returns id, size (UTF-8 bytes of the text plus 1), text_crc32, shard, slot (0, 1, ... without gaps in
    a shard) and grown_shard (the shard if another one of mean weight were added). A null text is empty.
    A row without an id is dealt by the hash of its text.

    Slots are counted in parts of about ``part_rows`` rows a shard or fewer, so no task sorts a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = docs.count() // part_rows + 16
    rows = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.coalesce(F.col("id").cast("string"), F.concat(F.lit("text "), "text_crc32"))
    rows = rows.select(
        "*", rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, sum(weights) / len(weights)]).alias("grown_shard"),
        F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"),
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    nth = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "text_crc32", "size"))
    out = rows.withColumn("nth", nth).join(begins, ["shard", "part"])
    return out.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("begin") + F.col("nth") - 1).alias("slot"), "grown_shard")
