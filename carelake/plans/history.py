"""What differs between two snapshots, record by record."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources import schemas, snapshot
from carelake.sources.tables import Tables


def table_changes(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """The records of two states of one table that differ: id, change and changed_columns.

    A record is 'added', 'removed' or 'changed'; only the last names columns, in ascending order. Repeated
    equal rows count once; rows without a key are no records. Of records with several different rows,
    those columns changed whose values differ taken together.

    Only the key and a 64-bit hash of each value are shuffled, and summed on both sides of the shuffle.
    """
    columns = sorted(c for c in before.columns if c != key)

    def hashes(df: DataFrame, side: int) -> DataFrame:
        rows = df.where(F.col(key).isNotNull())
        return rows.select(F.col(key).cast("string").alias("id"), F.lit(side).alias("side"), *[F.xxhash64(F.col(c)).alias(f"h{i}") for i, c in enumerate(columns)])

    rows = hashes(before, -1).union(hashes(after, 1)).distinct()
    sums = [F.sum(F.col(f"h{i}").cast("decimal(20,0)") * F.col("side")).alias(f"h{i}") for i in range(len(columns))]
    per = rows.groupBy("id").agg(F.min("side").alias("least"), F.max("side").alias("most"), *sums)
    changed = F.filter(F.array(*[F.when(F.col(f"h{i}") != 0, c) for i, c in enumerate(columns)]), lambda c: c.isNotNull())
    change = F.when(F.col("least") == 1, "added").when(F.col("most") == -1, "removed").when(F.size(changed) > 0, "changed")
    return per.select("id", change.alias("change"), F.when(change == "changed", changed).alias("changed_columns")).where("change is not null")


def snapshot_changes(before: Tables, after: Tables, names: Sequence[str]) -> DataFrame:
    """The changed records of several tables: table_name, id, change, changed_columns."""
    logs = [table_changes(before.get(n), after.get(n), schemas.KEYS[n]).select(F.lit(n).alias("table_name"), "*") for n in names]
    return reduce(DataFrame.union, logs)


def publish_with_log(before: Tables, after: Tables, target: str, sid: str) -> DataFrame:
    """Publish the replaced tables of ``after`` as a new snapshot, with the log of its changes written beside it.

    Returns the log as written. Tables that weren't replaced keep their files."""
    changed = after.replaced()
    unchanged = {n: p for n, p in before.files().items() if n not in changed}
    log = snapshot_changes(before, after, sorted(n for n in changed if n in schemas.KEYS))
    snapshot.write_snapshot(before.spark, target, sid, changed, unchanged, {"changes": log})
    return before.spark.read.schema(log.schema).parquet(f"{target.rstrip('/')}/changes/{sid}")
