"""Relational building blocks shared by the jobs.

All of them are plain DataFrame operations that Catalyst plans: aggregates run
as partial (map-side) plus final aggregation, so a hot key is collapsed on the
map side before the shuffle, and joins are planned by size (broadcast when the
scan statistics or the runtime size are under the broadcast threshold,
shuffled otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more rows than this is joined in several parts.
PART_ROWS = 10_000


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Drop redelivered copies of rows sharing ``key``.

    Used where the data guarantees that rows equal in the key are exact copies,
    so whichever copy survives is the same row."""
    return df.dropDuplicates([key])


def latest_by(df: DataFrame, key: str, values: Sequence[str], order: Sequence[Column | str],
              prefix: str = "") -> DataFrame:
    """Per ``key``, the ``values`` of the row that is largest in ``order``.

    ``max_by`` over a struct of the order columns is a partial aggregate, so a
    key with many rows never gathers them in one place. NULLs in the order
    struct sort first, as an 'earliest' value."""
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), ordering).alias("_pick")
    out = df.groupBy(key).agg(picked)
    return out.select(key, *[F.col(f"_pick.{v}").alias(prefix + v) for v in values])


def count_per(df: DataFrame, key: str, name: str) -> DataFrame:
    """Row count per non-NULL ``key``, to be left-joined (pre-aggregated before the join)."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def keys_of(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``key``, as a set to semi-, anti- or left-join against."""
    out = df.filter(F.col(key).isNotNull()).select(F.col(key).alias(name or key)).distinct()
    return out


def flag_join(df: DataFrame, on: Column | str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``on`` is among ``keys[key]`` (an EXISTS as a value).

    ``keys`` must be distinct in ``key`` so the left join cannot fan out."""
    k = keys.select(F.col(key).alias("_flag_key")).withColumn(flag, F.lit(True))
    left_key = F.col(on) if isinstance(on, str) else on
    out = df.join(k, left_key == F.col("_flag_key"), "left").drop("_flag_key")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def table_sized(df: DataFrame) -> DataFrame:
    """A join side that grows with the tables, to be shuffled.

    Spark guesses the size of a scan from its compressed files. The rows may take a hundred times as much,
    and a side that looks small would be gathered by the driver and sent to every executor."""
    return df.hint("merge")


def key_parts(df: DataFrame, key: str) -> DataFrame:
    """Each value of ``key`` with more than ``PART_ROWS`` rows, as ``_key``, and into how many ``_parts`` to deal them."""
    counts = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > PART_ROWS)
    return counts.select("_key", F.ceil(F.col("_n") / PART_ROWS).cast("int").alias("_parts"))


def join_in_parts(df: DataFrame, other: DataFrame, key: str, by: str, parts: DataFrame) -> DataFrame:
    """``df`` left-joined with ``other`` on ``key``, where one key may hold a large share of the rows of ``df``.

    A join on the key alone sorts all rows of a key in one task. Here the rows of the keys in ``parts`` (of
    ``key_parts``) are dealt over several join keys by the hash of ``by``, and ``other`` is repeated for each of them."""
    # One row per PART_ROWS rows at most, so broadcasting it is safe.
    parts, count = F.broadcast(parts), F.coalesce("_parts", F.lit(1))
    dealt = df.join(parts, F.col(key).eqNullSafe(F.col("_key")), "left").withColumn("_part", F.pmod(F.xxhash64(by), count).cast("int"))
    repeated = other.join(parts, F.col(key) == F.col("_key"), "left").withColumn("_part", F.explode(F.sequence(F.lit(0), count - 1)))
    return dealt.drop("_key", "_parts").join(table_sized(repeated.drop("_key", "_parts")), [key, "_part"], "left").drop("_part")


def attach(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of ``scalars``, a global aggregate (exactly one row), to every row of ``df``.

    A global ``agg`` without grouping always yields one row, so the product has
    as many rows as ``df``; Spark plans it as a broadcast of that single row."""
    return df.crossJoin(scalars)


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row global aggregates side by side into one row."""
    out = frames[0]
    for f in frames[1:]:
        out = attach(out, f)
    return out
