"""Children who were registered twice, for instance by each parent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import text
from carelake.operators.relational import count_per
from carelake.sources.tables import Tables


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of one birthday with at most one character inserted, left out or replaced.

    ``names`` holds distinct (birthday, name). Two such names become equal when the right character is
    left out of one or both, so only names that share such a shortened form are compared."""
    shortened = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.xxhash64(
        F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))))
    forms = names.select("birthday", "name", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), shortened))).alias("form"))
    pairs = forms.join(forms.withColumnRenamed("name", "other_name"), ["birthday", "form"]).where("name < other_name")
    return pairs.where(F.levenshtein("name", "other_name", 1) >= 0).select("birthday", "name", "other_name").distinct()


def duplicate_children(t: Tables) -> DataFrame:
    """Pairs of registrations with equal birthdays and almost equal names: child_id, other_id (the larger id),
    same_name, and the sessions of both.

    Case, accents and white space of names don't matter. Children without a birthday or name match nobody,
    nor do two with different css numbers or different id numbers."""
    name = text.collapse_ws(text.unaccent(F.lower("full_name")))
    kids = t.dependents.select("id", "birthday", name.alias("name"), text.blank_to_null("css_number").alias("css"), text.blank_to_null("id_number").alias("document"))
    kids = kids.where("birthday is not null and name != ''")
    names = kids.select("birthday", "name").distinct()
    pairs = similar_names(names).union(names.select("birthday", "name", "name"))
    others = kids.select("birthday", *[F.col(c).alias(f"other_{c}") for c in ("id", "name", "css", "document")])

    def agree(c: str) -> Column:
        return F.coalesce(F.col(c) == F.col(f"other_{c}"), F.lit(True))

    same = F.col("name") == F.col("other_name")
    found = pairs.join(kids, ["birthday", "name"]).join(others, ["birthday", "other_name"]).where(agree("css") & agree("document"))
    found = found.where((~same & (F.col("id") != F.col("other_id"))) | (F.col("id") < F.col("other_id"))).select(
        F.least("id", "other_id").alias("child_id"), F.greatest("id", "other_id").alias("other_id"), same.alias("same_name"))
    sessions = count_per(t.chat_sessions, "dependent_id", "n")
    for c in ("child_id", "other_id"):
        found = found.join(sessions.select(F.col("dependent_id").alias(c), F.col("n").alias(f"n_{c}")), c, "left")
    total = F.coalesce("n_child_id", F.lit(0)) + F.coalesce("n_other_id", F.lit(0))
    return found.select("child_id", "other_id", "same_name", total.cast("bigint").alias("sessions"))
