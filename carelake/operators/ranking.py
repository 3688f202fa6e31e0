"""Global ordinals, paging and text search without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition. Instead, ``with_position`` range-partitions and sorts the rows,
cuts the lineage with a reliable checkpoint (so recomputation after a lost
executor cannot reshuffle rows into different partitions), counts each
partition, and adds the running count of the earlier partitions. The only
thing gathered in one place is one row per partition.

Pages are the rows of a range of these ordinals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.relational import attach
from carelake.session import shared_folder


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and cut its lineage in the folder that all executors share."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  partitions: int | None = None, keep_partition: bool = False) -> DataFrame:
    """Add the 1-based ordinal of every row in ``order``, which must be a total order.

    ``keep_partition`` keeps the range partition index as ``_part``."""
    # Without an explicit count the range exchange uses the session's shuffle partitions and
    # adaptive execution may merge neighbouring ranges, which keeps them in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    ranged = stable(ranged)
    counts = ranged.groupBy("_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per partition: a proven size bound, so broadcasting it is safe.
    out = ranged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(name, (F.col("_row") - F.col("_first") + F.col("_offset") + 1).cast("bigint"))
    out = out.drop("_row", "_first", "_n", "_offset")
    return out if keep_partition else out.drop("_part")


def page_of(df: DataFrame, order: Sequence[Column | str], page: int = 1, page_limit: int = 20,
            name: str = "position") -> DataFrame:
    """Rows ``(page-1)*limit+1 .. page*limit`` of ``order`` with their 1-based position, plus
    ``total`` and ``total_pages`` (ceiling, 0 when empty) of the whole candidate set."""
    page, limit = max(int(page), 1), max(int(page_limit), 1)
    # Numbering is spread over tasks: a late page is no larger a task than the first. It writes the
    # candidates down, so counting them doesn't compute them again.
    numbered = with_position(df, order, name)
    rows = numbered.filter(F.col(name).between((page - 1) * limit + 1, page * limit))
    totals = numbered.agg(F.count(F.lit(1)).alias("total"))
    totals = totals.withColumn("total_pages", F.ceil(F.col("total") / F.lit(limit)).cast("bigint"))
    return attach(rows, totals)


def number_within(df: DataFrame, key: str, order: Sequence[Column | str], name: str = "number") -> DataFrame:
    """Add the 1-based ordinal of each row within its ``key`` group, in ``order``.

    A window partitioned by ``key`` sorts a whole group in one task, which
    fails when one key holds a large share of the rows. Here the rows get a
    global position in (key, order) from ``with_position``, which splits a hot
    key across range partitions, and the group's first position is subtracted.

    The first position is joined back on (key, range partition), not on the key
    alone: a hot key spans many range partitions, so its rows are spread over as
    many join keys and no task receives the whole group."""
    ranked = with_position(df, [F.col(key).asc_nulls_first(), *order], "_pos", keep_partition=True)
    per_part = ranked.groupBy(F.col(key).alias("_key"), F.col("_part").alias("_fpart")).agg(
        F.min("_pos").alias("_part_first"))
    per_key = per_part.groupBy(F.col("_key").alias("_gkey")).agg(F.min("_part_first").alias("_first"))
    firsts = per_part.join(per_key, F.col("_key").eqNullSafe(F.col("_gkey"))).select("_key", "_fpart", "_first")
    # NULL is a group of its own, so the keys are matched NULL-safely.
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_fpart"))
    out = ranked.join(firsts, same).withColumn(name, (F.col("_pos") - F.col("_first") + 1).cast("int"))
    return out.drop("_pos", "_first", "_part", "_key", "_fpart")
