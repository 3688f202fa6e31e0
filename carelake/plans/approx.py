"""Approximate distinct counts for very large tables.

Tasks send one small theta sketch each instead of their distinct keys, so keys are never
shuffled. A sketch keeps all keys until it is full: up to thousands of them, answers are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates, numbers
from carelake.functions.dates import AsOf
from carelake.operators.relational import attach
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"

# The sketch keeps 2^14 keys: exact below that, about 1% off beyond.
SKETCH_BITS = 14


def distinct_estimate(c: str) -> Column:
    """Distinct non-NULL values of ``c``, as an aggregate."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), SKETCH_BITS)).cast("bigint")


def active_accounts_approx(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """Estimated guardians with a session in the last 30 days, and their share of all accounts."""
    since = dates.as_of_ts(as_of) - F.expr("INTERVAL 30 DAYS")
    recent = t.chat_sessions.filter(F.col("opened_at") >= since)
    out = attach(recent.agg(distinct_estimate("guardian_id").alias("active_guardians")), t.guardians.agg(F.count("*").alias("accounts")))
    return out.select("active_guardians", "accounts",
                      numbers.pct(F.col("active_guardians"), F.col("accounts")).alias("active_account_rate"))


def confirmed_payers_approx(t: Tables) -> DataFrame:
    """Estimated distinct users with a confirmed payment, and premium conversion over all users."""
    paid = t.payments.filter(F.col("status") == "confirmed")
    out = attach(paid.agg(distinct_estimate("user_id").alias("payers")), t.users.agg(F.count("*").alias("users")))
    return out.select("payers", "users",
                      numbers.pct(F.col("payers"), F.col("users")).alias("premium_conversion"))
