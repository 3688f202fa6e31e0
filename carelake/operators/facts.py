"""Shared derived sets: who is a live guardian, who has paid, which sessions were answered.

The service uses several definitions of the same word ("premium", "account",
"in person", "answered"); each helper here names exactly one of them so the
jobs pick the right one explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import text
from carelake.operators.relational import keys_of


def live_guardian_users(users: DataFrame) -> DataFrame:
    """Users with role 'guardian' that are not soft-deleted."""
    return users.filter((F.col("role") == "guardian") & F.col("deleted_at").isNull())


def confirmed_payers(payments: DataFrame, name: str = "user_id") -> DataFrame:
    """Distinct user ids with at least one confirmed payment ("premium" = ever paid)."""
    return keys_of(payments.filter(F.col("status") == "confirmed"), "user_id", name)


def is_bot_role(role: Column | str) -> Column:
    """Sender role 'bot' or 'assistant', ignoring case."""
    r = F.col(role) if isinstance(role, str) else role
    return F.lower(r).isin("bot", "assistant")


def is_family_role(role: Column | str) -> Column:
    """Sender role exactly 'user' or 'guardian' (case-sensitive)."""
    r = F.col(role) if isinstance(role, str) else role
    return F.coalesce(r.isin("user", "guardian"), F.lit(False))


def answered_sessions(messages: DataFrame, name: str = "session_id") -> DataFrame:
    """Distinct session ids that received at least one bot or assistant message.

    The distinct is partially aggregated on the map side, so a session with a
    huge share of all messages still leaves each map task as one row."""
    return keys_of(messages.filter(is_bot_role("sender_role")), "session_id", name)


def class_names(classification: DataFrame) -> DataFrame:
    """classification as (classification_id, class_name) for joining onto sessions."""
    return classification.select(F.col("id").alias("classification_id"), F.col("name").alias("class_name"))


def with_class_name(sessions: DataFrame, classification: DataFrame) -> DataFrame:
    """Sessions with the matched classification name (NULL when unclassified or unknown)."""
    return sessions.join(class_names(classification), "classification_id", "left")


def classified(sessions: DataFrame, classification: DataFrame) -> DataFrame:
    """Only sessions whose classification id matches a classification row."""
    return sessions.join(class_names(classification), "classification_id", "inner")


def in_person_referral(sessions_hospital: Column, appointment_type: Column) -> Column:
    """In person: a hospital is set, or the type equals 'presencial' ignoring case and accents."""
    return sessions_hospital.isNotNull() | text.equals_folded(appointment_type, "presencial")


def attention_type(appointment_type: Column | str) -> Column:
    """'in_person' when the lower-cased appointment type starts with 'pres', else 'virtual'."""
    a = F.col(appointment_type) if isinstance(appointment_type, str) else appointment_type
    return F.when(F.coalesce(F.lower(a).startswith("pres"), F.lit(False)), "in_person").otherwise("virtual")


def session_status(status: Column | str, fsm_state: Column | str) -> Column:
    """'closed' when closed, else 'waiting' while the bot awaits the family, else 'active'."""
    s = F.col(status) if isinstance(status, str) else status
    f = F.col(fsm_state) if isinstance(fsm_state, str) else fsm_state
    return (F.when(F.coalesce(s == "closed", F.lit(False)), "closed")
            .when(F.coalesce(f == "awaiting_user", F.lit(False)), "waiting")
            .otherwise("active"))
