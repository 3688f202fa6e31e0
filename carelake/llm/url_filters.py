"""Web captures judged by the domain lists that held when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Visits of one domain are dealt over so many join keys: a top-level domain has a large share of all hosts.
_WAYS = 16


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without port, user and closing dot; null without one."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """From dated list entries (domain, category, day, listed), the days on which each domain was listed.

    An entry holds until the next one for the same domain and category. Returns domain, category,
    from_day and to_day (exclusive; null: still listed). Of entries for the same day, one that
    lists wins. Entries without a domain or day count for nothing; a null category is one of its own.
    """
    days = entries.where("domain is not null and day is not null").groupBy(F.lower("domain").alias("domain"), "category", F.to_date("day").alias("from_day"))
    days = days.agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    following = F.lead("from_day").over(Window.partitionBy("domain", "category").orderBy("from_day"))
    return days.withColumn("to_day", following).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame, id_column: str = "page_id", url_column: str = "url", fetched_column: str = "fetched_at") -> DataFrame:
    """For every capture, the list categories that held for its host or a parent domain when it was fetched.

    Returns id, host, fetched_day, categories (sorted) and blocked (whether there are any). Captures
    without a host or fetch time are on no list.

    Lists are matched once for each host and day, not for each capture, so a host with very many
    captures costs no more than another.
    """
    rows = captures.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"), F.to_date(F.col(fetched_column)).alias("fetched_day"))
    visits = rows.where("host is not null and fetched_day is not null").select("host", "fetched_day").distinct()
    labels = F.split("host", r"\.")
    domain = F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    spans = validity(entries).withColumn("way", F.explode(F.sequence(F.lit(0), F.lit(_WAYS - 1))))
    way = F.pmod(F.xxhash64("host", "fetched_day"), F.lit(_WAYS)).cast("int")
    active = visits.select("*", domain.alias("domain"), way.alias("way")).join(spans, ["domain", "way"]).where("fetched_day >= from_day and (to_day is null or fetched_day < to_day)")
    verdicts = active.groupBy("host", "fetched_day").agg(F.sort_array(F.collect_set(F.coalesce("category", F.lit("")))).alias("categories"))
    out = rows.join(verdicts, ["host", "fetched_day"], "left")
    categories = F.coalesce("categories", F.array().cast("array<string>"))
    return out.select(F.col("id").alias(id_column), "host", "fetched_day", categories.alias("categories"), (F.size(categories) > 0).alias("blocked"))
