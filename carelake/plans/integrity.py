"""Key and reference checks, and the ingestion of raw extracts into clean snapshots.

Parquet enforces neither unique keys nor foreign keys, so both are checked
here: one grouped count over the keys of all tables and the columns that
refer to them finds duplicates, NULL keys and broken references together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.ranking import stable
from carelake.operators.relational import one_row
from carelake.sources import schemas, snapshot
from carelake.sources.tables import Tables, read_table

# Keyed tables checked for duplicate and NULL keys.
KEYED = ["users", "guardians", "dependents", "chat_sessions", "messages", "payments", "ai_model_runs",
         "classification", "subscription_plans", "insurance_companies"]

# (table, column, table whose key it refers to); NULL references are not checked.
REFERENCES = [
    ("guardians", "user_id", "users"),
    ("payments", "user_id", "users"),
    ("chat_sessions", "reviewed_by", "users"),
    ("chat_sessions", "guardian_id", "guardians"),
    ("guardian_dependent", "guardian_id", "guardians"),
    ("chat_sessions", "dependent_id", "dependents"),
    ("guardian_dependent", "dependent_id", "dependents"),
    ("chat_sessions", "classification_id", "classification"),
    ("messages", "session_id", "chat_sessions"),
    ("ai_model_runs", "session_id", "chat_sessions"),
    ("message_flags", "message_id", "messages"),
    ("payments", "plan_id", "subscription_plans"),
    ("guardians", "insurance_company_id", "insurance_companies"),
    ("dependents", "insurance_company_id", "insurance_companies"),
]

# Insurer id 0 means "no insurer" and is not a reference.
NO_REFERENCE = {("guardians", "insurance_company_id"): 0, ("dependents", "insurance_company_id"): 0}


def violations(frames: dict[str, DataFrame], references: list[tuple[str, str, str]]) -> DataFrame:
    """One row per duplicate key, NULL key or broken reference in ``frames`` (tables by name).

    Every table is read once and yields its key and its references, each tagged with the table whose
    key it is and with a place: 0 for the key, 1 and up for the columns that refer to it. One count per
    (table, value) and place then answers everything: a value that occurs at a reference and not at
    place 0 is broken. Counting starts on the map side, so frequent values are reduced before the shuffle."""
    places = {name: [(name, schemas.KEYS[name])] for name in frames if name in schemas.KEYS}
    for table, column, parent in references:
        places[parent].append((table, column))
    tagged = []
    for table, df in frames.items():
        entries = []
        for parent, columns in places.items():
            for place, (owner, column) in enumerate(columns):
                if owner != table:
                    continue
                value = F.col(column)
                checked = F.lit(True) if place == 0 else value.isNotNull()
                if (table, column) in NO_REFERENCE:
                    checked &= value != NO_REFERENCE[table, column]
                entries.append(F.when(checked, F.struct(F.lit(parent).alias("parent"), F.lit(place).alias("place"),
                                                        value.cast("string").alias("value"))))
        if entries:
            tagged.append(df.select(F.explode(F.array(*entries)).alias("e")).filter("e is not null").select("e.*"))
    most = max(map(len, places.values()))
    counts = reduce(DataFrame.unionByName, tagged).groupBy("parent", "value").agg(
        *[F.count_if(F.col("place") == i).alias(f"_{i}") for i in range(most)])
    found = []
    for parent, columns in places.items():
        for place, (table, column) in enumerate(columns):
            rows, keys = F.col(f"_{place}"), F.col("_0")
            if place == 0:
                kind = F.when((rows > 0) & F.col("value").isNull(), "null_key").when(rows > 1, "duplicate_key")
            else:
                kind = F.when((rows > 0) & (keys == 0), "broken_reference")
            kind = F.when(F.col("parent") == parent, kind)
            found.append(F.when(kind.isNotNull(), F.struct(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), kind.alias("violation"),
                F.col("value"), rows.cast("bigint").alias("rows"))))
    # Values without any fault leave before the list of possible faults is built.
    return counts.filter("_0 <> 1 or value is null").select(F.explode(F.array(*found)).alias("v")).filter("v is not null").select("v.*")


def check_constraints(t: Tables) -> DataFrame:
    """One row per duplicate key, NULL key or broken reference across the domain tables."""
    names = dict.fromkeys([*KEYED, *(table for table, _, _ in REFERENCES)])
    return violations({name: t.get(name) for name in names}, REFERENCES)


def split_clean(df: DataFrame, key: str | None) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their reason) of one raw table.

    Keyed tables: exact repeats collapse to one row; a NULL key, or a key shared
    by rows that differ, quarantines every row carrying it. Unkeyed tables pass
    through whole, repeats included.

    Only keys are counted and shuffled to find those that occur more than once. The
    rows that carry one are written apart and compared whole: the smallest and the largest row
    of a key are equal exactly when all its rows are copies. All other rows are clean as they are
    and move at most once, where there are too many repeated keys to send to every task."""
    if key is None:
        return df, df.limit(0).withColumn("reason", F.lit(None).cast("string"))
    keyed = df.filter(F.col(key).isNotNull())
    repeated = stable(keyed.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_k"))
    again = stable(keyed.join(repeated, F.col(key) == F.col("_k"), "left_semi"))
    row = F.struct(*df.columns)
    versions = again.groupBy(F.col(key).alias("_k")).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    once = keyed.join(repeated, F.col(key) == F.col("_k"), "left_anti")
    clean = once.unionByName(versions.filter(same).select("_lo.*"))
    conflicts = again.join(versions.filter(~same).select("_k"), F.col(key) == F.col("_k"), "left_semi")
    quarantined = conflicts.withColumn("reason", F.lit("key_conflict")).unionByName(
        df.filter(F.col(key).isNull()).withColumn("reason", F.lit("null_key")))
    return clean, quarantined


def snapshot_ingest(spark: SparkSession, source: str, target: str, sid: str | None = None) -> DataFrame:
    """Read the raw tables at ``source`` with their declared schemas, drop redelivered rows,
    quarantine key conflicts, and publish a clean snapshot under ``target``.

    Returns one row per table: rows read, written and quarantined, the latter two counted in the files
    written. Quarantined rows are kept with their reason under ``<target>/quarantine/<snapshot>/``."""
    sid = sid or snapshot.snapshot_id("ingest", source, snapshot.source_version(spark, source))
    quarantine = f"{target.rstrip('/')}/quarantine/{sid}"
    paths = snapshot.published_paths(spark, target, sid)
    if not paths:
        clean: dict[str, DataFrame] = {}
        for name in schemas.CORE_TABLES:
            clean[name], bad = split_clean(read_table(spark, source, name), schemas.KEYS.get(name))
            bad.write.mode("overwrite").parquet(f"{quarantine}/{name}.parquet")
        paths = snapshot.write_snapshot(spark, target, sid, clean)
    stats = []
    for name in schemas.CORE_TABLES:
        files = {"rows_read": read_table(spark, source, name),
                 "rows_written": spark.read.schema(schemas.CORE_TABLES[name]).parquet(paths[name]),
                 "rows_quarantined": spark.read.schema(schemas.CORE_TABLES[name]).parquet(f"{quarantine}/{name}.parquet")}
        counts = one_row(*[df.agg(F.count(F.lit(1)).alias(column)) for column, df in files.items()])
        stats.append(counts.select(F.lit(name).alias("table_name"), *files))
    return reduce(DataFrame.unionByName, stats)


def snapshot_publish(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                     sid: str) -> DataFrame:
    """Write every table in full to a fresh snapshot, publish it, and read the row counts back."""
    snapshot.write_snapshot(spark, target, sid, tables)
    published = snapshot.load_snapshot(spark, target, sid)
    counts = [published.get(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n in tables]
    return reduce(DataFrame.unionByName, counts)
