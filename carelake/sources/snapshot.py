"""Immutable snapshots: write tables to a fresh folder, then publish them all at once.

Parquet files support neither UPDATE nor MERGE, so every change produces a new
snapshot. Layout under a snapshot root::

    <root>/data/<snapshot_id>-<attempt>/<table>.parquet   table files written by this snapshot
    <root>/manifests/<snapshot_id>/part-*.json    one row per table: its path and row count

A manifest is itself a small DataFrame write, so it becomes visible only when
Spark's output committer commits it: readers never see a half-written
snapshot. The manifest lists every table of the snapshot; tables a change did
not touch point at the previous snapshot's files instead of being copied.
Every attempt writes to a folder of its own, so files of a published snapshot are
never touched. A snapshot id that is published already is returned as it is.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources import schemas
from carelake.sources.tables import Tables, table_path

MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("published_at", T.StringType()),
])


def snapshot_id(*parts: object) -> str:
    """A deterministic id from the inputs that define a snapshot."""
    h = hashlib.sha256("|".join(str(p) for p in parts).encode()).hexdigest()[:16]
    return f"s-{h}"


def source_version(spark: SparkSession, path: str) -> str:
    """What tells one state of a folder's Parquet files from another: their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return str(tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))


def published_paths(spark: SparkSession, root: str, sid: str) -> dict[str, str]:
    """The tables of a published snapshot, none if it isn't published."""
    try:
        found = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/manifests/{sid}").collect()
    except AnalysisException:
        return {}
    return {r["table_name"]: r["path"] for r in found}


def write_snapshot(spark: SparkSession, root: str, sid: str, changed: dict[str, DataFrame],
                   unchanged: dict[str, str] | None = None, beside: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Write ``changed`` tables to a fresh folder under ``<root>/data/`` and publish the manifest last.

    ``unchanged`` maps table names to the files they keep. ``beside`` names further results that are
    kept as ``<root>/<name>/<sid>`` but are no tables. Returns the published table paths."""
    root = root.rstrip("/")
    done = published_paths(spark, root, sid)
    if done:
        return done
    folder = f"{root}/data/{sid}-{uuid.uuid4().hex[:12]}"
    paths = dict(unchanged or {})
    counts: dict[str, int] = {}
    for name, df in changed.items():
        paths[name] = f"{folder}/{name}.parquet"
        df.write.parquet(paths[name])
        counts[name] = spark.read.parquet(paths[name]).count()
    for name, df in (beside or {}).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}/{sid}")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    rows = [(sid, n, p, counts.get(n), stamp) for n, p in sorted(paths.items())]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1)
    manifest.write.mode("overwrite").json(f"{root}/manifests/{sid}")
    return paths


def read_manifest(spark: SparkSession, root: str, sid: str | None = None) -> DataFrame:
    """The published manifest of ``sid``, or of the latest published snapshot."""
    m = spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/manifests/*")
    if sid is not None:
        return m.filter(F.col("snapshot_id") == sid)
    latest = m.agg(F.max_by("snapshot_id", F.struct("published_at", "snapshot_id")).alias("sid"))
    return m.join(latest, m.snapshot_id == latest.sid, "left_semi")


def load_snapshot(spark: SparkSession, root: str, sid: str | None = None) -> Tables:
    """Tables of a published snapshot, read through its manifest. A listed table whose files are gone,
    optional or not, is an error."""
    paths = {r["table_name"]: r["path"] for r in read_manifest(spark, root, sid).collect()}
    t = Tables(spark, root, _paths=paths)
    for name, p in paths.items():
        if name in schemas.ALL_TABLES:
            t._cache[name] = spark.read.schema(schemas.ALL_TABLES[name]).parquet(p)
    return t


def source_paths(root: str, names: list[str] | None = None) -> dict[str, str]:
    """Paths of the tables of a plain snapshot folder (one ``<table>.parquet`` each)."""
    return {n: table_path(root, n) for n in (names or list(schemas.CORE_TABLES))}
