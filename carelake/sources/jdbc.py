"""Copy the operational tables from the relational database into a typed snapshot.

Each table is read with ``spark.read.jdbc``. Large tables are split into
parallel range reads on a timestamp column (``created_at`` / ``opened_at``),
so no single connection streams a whole table; the bounds come from a
``min``/``max`` query pushed to the database. TLS is a matter of the
connection URL and properties (for MySQL: ``sslMode=VERIFY_IDENTITY`` with a
trust store). The database stores flags as 0/1 integers; they are cast to
booleans and every column to its declared type before the snapshot is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources import schemas, snapshot

# Column used to split the read of each large table into parallel ranges.
PARTITION_COLUMNS = {
    "users": "created_at", "guardians": "created_at", "dependents": "created_at",
    "chat_sessions": "opened_at", "messages": "created_at", "payments": "created_at",
    "ai_model_runs": "created_at",
}

# The eighteen operational tables.
TABLES = list(schemas.ALL_TABLES)


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast every column to its declared type; 0/1 integer flags become booleans."""
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c.isNull(), None).otherwise(c.cast("int") != 0)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_jdbc(spark: SparkSession, url: str, properties: dict[str, str], name: str,
              partitions: int = 64) -> DataFrame:
    """Read one table; large tables in ``partitions`` parallel ranges of their timestamp column."""
    col = PARTITION_COLUMNS.get(name)
    if col is None:
        raw = spark.read.jdbc(url, name, properties=properties)
    else:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({col}) lo, MAX({col}) hi FROM {name}) b",
                                 properties=properties).first()
        if bounds["lo"] is None:
            raw = spark.read.jdbc(url, name, properties=properties)
        else:
            raw = spark.read.jdbc(url, name, column=col, lowerBound=str(bounds["lo"]),
                                  upperBound=str(bounds["hi"]), numPartitions=partitions,
                                  properties=properties)
    return typed(raw, schemas.ALL_TABLES[name])


def import_snapshot(spark: SparkSession, url: str, properties: dict[str, str], target: str, sid: str,
                    names: list[str] | None = None) -> dict[str, str]:
    """Copy the tables into a new snapshot under ``target`` and publish it when all are written."""
    frames = {n: load_jdbc(spark, url, properties, n) for n in (names or TABLES)}
    return snapshot.write_snapshot(spark, target, sid, frames)
