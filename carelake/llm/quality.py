"""Text quality rules: every rule is evaluated once into a ledger, on which any policy can be applied later."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A rule's place is its bit in the ledger: add new rules at the end. Each condition says that a text fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
#: Versioned sets of rules that must hold; versions are never changed.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "short_words", "long_words", "symbols", "repeated_lines"),
}


def bits(rules: Sequence[str]) -> int:
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the id and its text's measurements; a null text is empty.

    n_words; word_chars (characters in words); n_symbols (characters of #*$%&|<>); n_lines (lines with a
    word); n_dup_lines (those equal to an earlier one); n_repeat_words (words in three-word windows that the
    text has twice or more).

    Windows are told apart by a 64-bit hash. Sorted by it, equal windows are neighbours; no text is exploded into rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    white = r"[ \t-\r]+"
    out = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    out = out.withColumn("words", F.array_remove(F.split("text", white), ""))
    out = out.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \t-\r]")))
    window = F.transform("words", lambda x, i: F.struct(F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.cast("long").alias("place")))
    out = out.withColumn("windows", F.sort_array(F.slice(window, 1, F.greatest(F.size("words") - 2, F.lit(0)))))
    twins = F.filter(F.sequence(F.lit(0), F.greatest(F.size("windows") - 2, F.lit(0))), lambda i: F.get("windows", i + 1)["hash"] == F.get("windows", i)["hash"])
    places = F.flatten(F.transform(twins, lambda i: F.array(*[F.get("windows", k)["place"] for k in (i, i + 1)])))
    out = out.withColumn("repeated", F.sort_array(F.array_distinct(places)))
    covered = F.transform("repeated", lambda x, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("repeated", i + 1) - x, F.lit(3).cast("long"))))
    return out.select(
        F.col("id").alias(id_column), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"),
    )


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failed``: one bit for every rule that the row fails."""
    marks = [F.when(F.expr(condition), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, condition in enumerate(RULES.values())]
    total = marks[0]
    for mark in marks[1:]:
        total = total.bitwiseOR(mark)
    return measured.withColumn("failed", total)


def passes(policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(bits(policies[policy])).cast("long")) == 0


def ablations(rows: DataFrame, policy: str, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """Per rule of the policy: rows that fail it, and rows that would be kept if the policy lacked it."""
    failed = F.col("failed").bitwiseAND(F.lit(bits(policies[policy])).cast("long"))
    patterns = rows.groupBy(failed.alias("failed")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(bits([r])).cast("long").alias("bit")) for r in policies[policy]])).alias("r")
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("failed") == F.col("r.bit")
    return patterns.select("*", rules).groupBy("r.rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"), F.coalesce(F.sum(F.when(only, F.col("n"))), F.lit(0)).alias("n_only"))
