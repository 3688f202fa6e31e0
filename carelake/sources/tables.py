"""Typed scans of a snapshot folder.

A snapshot is a folder holding one Parquet file (or folder of part files) per
table, named ``<table>.parquet``. Scans are lazy: nothing is read until an
action runs, so only the columns and row groups a query needs reach the
executors (column pruning and filter push-down happen in the Parquet scan).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carelake.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _scan(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table at ``root``, or None if nothing lies at its path. Any other fault is an error."""
    try:
        return spark.read.schema(schemas.ALL_TABLES[name]).parquet(table_path(root, name))
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema. An optional table that an extract lacks is empty; a
    missing core table is an error."""
    found = _scan(spark, root, name)
    if found is not None:
        return found
    if name not in schemas.OPTIONAL_TABLES:
        raise FileNotFoundError(table_path(root, name))
    return spark.createDataFrame([], schemas.ALL_TABLES[name])


def exists(spark: SparkSession, root: str, name: str) -> bool:
    return _scan(spark, root, name) is not None


@dataclass
class Tables:
    """Lazily scanned domain tables of one snapshot, addressed by attribute."""

    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)
    _paths: dict[str, str] = field(default_factory=dict)
    _new: set[str] = field(default_factory=set)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.ALL_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            if self._paths and name in schemas.OPTIONAL_TABLES:
                # A published snapshot lists all its tables, so this one never existed.
                self._cache[name] = self.spark.createDataFrame([], schemas.ALL_TABLES[name])
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same snapshot with some tables swapped for new frames."""
        return Tables(self.spark, self.root, {**self._cache, **frames}, dict(self._paths), self._new | set(frames))

    def replaced(self) -> dict[str, DataFrame]:
        """The tables that differ from the files of this snapshot."""
        return {name: self._cache[name] for name in self._new}

    def files(self) -> dict[str, str]:
        """Where each table of this snapshot lies; tables that it lacks are left out."""
        return self._paths or {name: table_path(self.root, name) for name in schemas.ALL_TABLES if exists(self.spark, self.root, name)}

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """Typed, lazy access to every table of the snapshot at ``root``."""
    return Tables(spark, root)


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Tables backed by in-memory frames; absent tables are empty with their schema."""
    t = Tables(spark, "")
    for name, schema in schemas.ALL_TABLES.items():
        t._cache[name] = frames.get(name, spark.createDataFrame([], schema))
    return t
