"""Families' personal data: masked in transcripts for outside review, erased after they left."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates, text
from carelake.functions.dates import AsOf
from carelake.operators.ranking import stable
from carelake.operators.relational import join_in_parts, key_parts, keys_of, one_per_key
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"

MAIL, NUMBER, NAME = "[correo]", "[número]", "[nombre]"

#: The tables that hold rows of families.
FAMILY_TABLES = ("users", "guardians", "dependents", "guardian_dependent", "chat_sessions", "messages", "message_flags", "payments", "ai_model_runs")


def _name_words(name: str) -> Column:
    """The words of a name with three letters or more, without case and accents."""
    return F.filter(F.split(text.unaccent(F.lower(name)), r"[^\p{L}]+"), lambda w: F.length(w) >= 3)


def family_names(t: Tables) -> DataFrame:
    """Per session, the distinct words in the names of its guardian, that guardian's user and children, and its own child."""
    users = t.users.select(F.col("id").alias("user_id"), "full_name")
    guardians = t.guardians.select(F.col("id").alias("guardian_id"), "user_id", "full_name")
    children = t.dependents.select(F.col("id").alias("dependent_id"), "full_name")
    linked = t.guardian_dependent.select("guardian_id", "dependent_id").distinct().join(children, "dependent_id")
    named = [guardians.select("guardian_id", "full_name"), guardians.drop("full_name").join(users, "user_id").select("guardian_id", "full_name"),
             linked.select("guardian_id", "full_name")]
    words = reduce(DataFrame.union, named).select("guardian_id", F.explode(_name_words("full_name")).alias("word"))
    family = words.groupBy("guardian_id").agg(F.collect_set("word").alias("family"))
    own = children.select("dependent_id", _name_words("full_name").alias("own"))
    sessions = t.chat_sessions.select(F.col("id").alias("session_id"), "guardian_id", "dependent_id")
    none = F.array().cast("array<string>")
    both = F.array_union(F.coalesce("family", none), F.coalesce("own", none))
    return sessions.join(family, "guardian_id", "left").join(own, "dependent_id", "left").select("session_id", both.alias("names"))


def masked(content: Column, names: Column) -> Column:
    """``content`` with marks for e-mail addresses, numbers of seven digits or more, and words among ``names``.

    The repetitions never step back, so very long texts take time in proportion to their length."""
    content = F.regexp_replace(content, r"(?U)(?<!\S)[^\s@]*+@\S*+", MAIL)
    content = F.regexp_replace(content, "[0-9](?:[ .-]?[0-9]){6,}+", NUMBER)
    pieces = F.regexp_extract_all(content, F.lit(r"\[(?:correo|número)\]|[\p{L}\p{M}]++|[^\p{L}\p{M}\[]++|\["), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.when(F.array_contains(names, text.unaccent(F.lower(p))), NAME).otherwise(p)), "")


def mask_transcripts(t: Tables) -> DataFrame:
    """Every message once, with addresses, phone and document numbers and the family's own names masked.

    Messages of unknown sessions have no names to mask; null texts stay null."""
    # Copies are few: looking for them before the shuffle would only sort all texts once more.
    messages = one_per_key(t.messages.select("id", "session_id", "content").repartition("id"), "id")
    names = F.coalesce("names", F.array().cast("array<string>"))
    named = join_in_parts(messages, family_names(t), "session_id", "id", stable(key_parts(t.messages, "session_id")))
    return named.select(F.col("id").alias("message_id"), "session_id", masked(F.col("content"), names).alias("content"))


def without_families(t: Tables, before: AsOf = AS_OF) -> dict[str, DataFrame]:
    """The family tables without the accounts deleted before a time and everything that belongs to them alone.

    A child goes if all its guardians go; one without any guardian stays. A session of another family that
    names an erased child stays without the child."""
    left = F.coalesce((F.col("role") == "guardian") & (F.col("deleted_at") < dates.as_of_ts(before)), F.lit(False))
    users = stable(keys_of(t.users.where(left), "id", "user_id"))
    guardians = stable(keys_of(t.guardians.join(users, "user_id", "left_semi"), "id", "guardian_id"))
    sessions = stable(keys_of(t.chat_sessions.join(guardians, "guardian_id", "left_semi"), "id", "session_id"))
    links = t.guardian_dependent.join(guardians.withColumn("gone", F.lit(True)), "guardian_id", "left")
    children = links.groupBy("dependent_id").agg(F.bool_and(F.coalesce("gone", F.lit(False))).alias("gone")).where("gone").select("dependent_id")
    children = stable(children)
    messages = keys_of(t.messages.join(sessions, "session_id", "left_semi"), "id", "message_id")

    def kept(name: str, gone: DataFrame, column: str) -> DataFrame:
        rows, key = t.get(name), gone.columns[0]
        return rows.join(gone.withColumnRenamed(key, "_gone"), F.col(column) == F.col("_gone"), "left_anti")

    stay = kept("chat_sessions", guardians, "guardian_id")
    stay = stay.join(children.withColumnRenamed("dependent_id", "_gone"), F.col("dependent_id") == F.col("_gone"), "left")
    stay = stay.withColumn("dependent_id", F.when(F.col("_gone").isNull(), F.col("dependent_id"))).drop("_gone")
    return {
        "users": t.users.where(~left), "guardians": kept("guardians", users, "user_id"), "dependents": kept("dependents", children, "id"),
        "guardian_dependent": kept("guardian_dependent", guardians, "guardian_id"), "chat_sessions": stay,
        "messages": kept("messages", sessions, "session_id"), "message_flags": kept("message_flags", messages, "message_id"),
        "payments": kept("payments", users, "user_id"), "ai_model_runs": kept("ai_model_runs", sessions, "session_id"),
    }


def rows_erased(before: Tables, after: Tables) -> DataFrame:
    """Per family table: table_name, rows_erased and rows_left."""
    counts = [t.get(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("table_name"), F.lit(late).alias("late"), "n")
              for n in FAMILY_TABLES for late, t in ((False, before), (True, after))]
    left = F.sum(F.when(F.col("late"), F.col("n")).otherwise(0))
    was = F.sum(F.when(F.col("late"), 0).otherwise(F.col("n")))
    return reduce(DataFrame.union, counts).groupBy("table_name").agg((was - left).alias("rows_erased"), left.alias("rows_left"))
