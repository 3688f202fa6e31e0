"""A Spark session configured for these jobs.

Clusters normally bring their own configuration; these are the settings the
jobs are designed around, applied only where the cluster leaves them unset.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings that only take effect when the Spark context starts.
STARTUP_CONF = {
    # Delete checkpoint files of ordinals and component rounds once their frames are unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

RECOMMENDED_CONF = {
    # Adaptive execution: runtime join strategy, partition coalescing and skewed-join splitting.
    # Several joins are keyed by guardian or session ids where one key can carry a large share.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Naive timestamps everywhere; UTC for anything derived from instants.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # ANSI semantics: overflow and invalid casts fail instead of producing wrong numbers.
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "carelake", master: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session; recommended settings fill only what the environment leaves unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**STARTUP_CONF, **overrides}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    for k, v in RECOMMENDED_CONF.items():
        if k in overrides:
            continue
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate files that every executor can read.

    ``spark.checkpoint.dir`` names it; without that, it lies in the warehouse folder."""
    conf = spark.sparkContext.getConf()
    folder = conf.get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints").rstrip("/")
