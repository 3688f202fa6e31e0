"""Free-text search and paged directories.

Matching ignores case and accents through the ``UNICODE_CI_AI`` collation
(``contains`` on a collated value), runs inside the scan's generated code and
needs no shuffle. Ordinals over the full match set come from
``with_position`` (range-partitioned, no single-task window); pages come from
a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import text
from carelake.functions.dates import AsOf
from carelake.operators import facts
from carelake.operators.ranking import page_of, with_position
from carelake.plans import views
from carelake.plans.staff import staff_directory
from carelake.sources.tables import Tables


def _any_contains(q: str, *cols: str):
    cond = F.lit(False)
    for c in cols:
        cond = cond | text.contains_folded(c, q)
    return cond


def account_search(t: Tables, q: str = "0001") -> DataFrame:
    """Live guardian accounts whose name, account code or phone contains ``q``; newest first."""
    u = facts.live_guardian_users(t.users).select(F.col("id").alias("user_id"), "phone_number",
                                                  F.col("created_at").alias("u_created"))
    j = t.guardians.join(u, "user_id")
    if q:
        j = j.filter(_any_contains(q, "full_name", "account_code", "phone_number"))
    j = j.select(F.col("id").alias("guardian_id"), "account_code", F.col("phone_number").alias("phone"),
                 "u_created")
    out = with_position(j, [F.col("u_created").desc(), F.col("guardian_id").asc()])
    return out.drop("u_created")


def patient_search(t: Tables, q: str = "mar", as_of: AsOf = views.AS_OF) -> DataFrame:
    """Patient rows whose child or guardian name contains ``q``, by child name."""
    p = views.patient_profiles(t, as_of)
    if q:
        p = p.filter(_any_contains(q, "name", "guardian"))
    p = p.select(F.col("id").alias("dependent_id"), "guardian_id", "name", "guardian")
    order = [text.folded("name").asc_nulls_first(), F.col("dependent_id").asc(), F.col("guardian_id").asc()]
    return with_position(p, order)


def guardian_directory_page(t: Tables, q: str = "perez", page: int = 1, page_limit: int = 20) -> DataFrame:
    """One alphabetical page of guardians of non-deleted users matching ``q`` in name, phone or email."""
    u = t.users.filter(F.col("deleted_at").isNull()).select(F.col("id").alias("user_id"), "phone_number", "email")
    j = t.guardians.join(u, "user_id")
    if q:
        j = j.filter(_any_contains(q, "full_name", "phone_number", "email"))
    j = j.select(F.col("id").alias("guardian_id"), F.col("full_name").alias("name"))
    rows = page_of(j, [text.folded("name").asc_nulls_first(), F.col("guardian_id").asc()], page, page_limit)
    return rows.select("guardian_id", "name", "position", "total", "total_pages")


def staff_search(t: Tables, q: str = "perez") -> DataFrame:
    """Non-deleted internal users whose email or name contains ``q``, ignoring case and accents."""
    s = staff_directory(t)
    if q:
        s = s.filter(_any_contains(q, "email", "name"))
    return s
