"""Language-model token and cost accounting.

``ai_model_runs`` can carry redelivered copies of a run (same id, same row);
every measure counts a run once. Runs are reduced per session before they
meet the session and guardian tables, so the joins see one row per session
rather than one per call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import numbers
from carelake.operators.relational import one_per_key
from carelake.sources.tables import Tables


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run id (copies of a run are identical rows)."""
    return one_per_key(runs, "id")


def _runs(t: Tables, runs: DataFrame | None) -> DataFrame:
    """``runs``, where the distinct runs are known already, else those of ``t``."""
    return distinct_runs(t.ai_model_runs) if runs is None else runs


def both_tokens(c_in: str = "input_tokens", c_out: str = "output_tokens") -> Column:
    """Tokens of a run counted only when both sides are known."""
    return F.col(c_in).cast("bigint") + F.col(c_out).cast("bigint")


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("calls"),
        F.sum(both_tokens()).alias("_tokens"),
        F.sum("cost_usd").alias("_cost"),
    ]


def _finish(df: DataFrame, *keys: str) -> DataFrame:
    return df.select(*keys, "calls", F.coalesce("_tokens", F.lit(0)).cast("bigint").alias("tokens"),
                     numbers.money(F.col("_cost"), 4).alias("cost_usd"))


def usage_summary(t: Tables, runs: DataFrame | None = None) -> DataFrame:
    """Totals over all runs: calls, token sums, cost (4 decimals) and mean latency."""
    r = _runs(t, runs).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("input_tokens").alias("_in"),
        F.sum("output_tokens").alias("_out"),
        F.sum("cost_usd").alias("_cost"),
        F.avg("latency_ms").alias("_lat"),
    )
    i = F.coalesce("_in", F.lit(0)).cast("bigint")
    o = F.coalesce("_out", F.lit(0)).cast("bigint")
    return r.select(
        "calls",
        i.alias("input_tokens"),
        o.alias("output_tokens"),
        (i + o).alias("total_tokens"),
        numbers.money(F.col("_cost"), 4).alias("cost_usd"),
        F.coalesce(F.bround("_lat", 0), F.lit(0.0)).cast("bigint").alias("avg_latency_ms"),
    )


def usage_by_day(t: Tables, runs: DataFrame | None = None) -> DataFrame:
    """Per calendar date of the call: calls, tokens (runs with both sides known) and cost."""
    r = _runs(t, runs)
    return _finish(r.groupBy(F.to_date("created_at").alias("date")).agg(*_measures()), "date")


def usage_by_user(t: Tables, runs: DataFrame | None = None) -> DataFrame:
    """Usage per guardian, reached through the run's session; runs without one drop out."""
    per_session = (_runs(t, runs).filter(F.col("session_id").isNotNull())
                   .groupBy("session_id").agg(
                       F.count(F.lit(1)).alias("calls"),
                       F.sum(both_tokens()).alias("_tokens"),
                       F.sum("cost_usd").alias("_cost")))
    sessions = t.chat_sessions.select(F.col("id").alias("session_id"), "guardian_id")
    per_guardian = (per_session.join(sessions, "session_id")
                    .groupBy("guardian_id").agg(F.sum("calls").alias("calls"),
                                                F.sum("_tokens").alias("_tokens"),
                                                F.sum("_cost").alias("_cost")))
    g = t.guardians.select(F.col("id").alias("guardian_id"), "user_id", F.col("full_name").alias("guardian"))
    u = t.users.select(F.col("id").alias("user_id"), F.col("phone_number").alias("phone"))
    out = per_guardian.join(g, "guardian_id").join(u, "user_id")
    return _finish(out.withColumn("calls", F.col("calls").cast("bigint")), "guardian_id", "guardian", "phone")
