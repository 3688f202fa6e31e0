"""Validated batch change sets over immutable snapshots.

Every operation takes the current tables, a DataFrame of change requests
(each with a unique ``seq``) and the as-of time that stamps new and changed
rows, and returns a ``ChangeResult``:

* ``tables``: the new versions of the tables it changes (lazy DataFrames, to
  be written as a new snapshot with ``sources.snapshot.write_snapshot``);
* ``rejects``: (seq, reason, detail) for refused requests, reason being
  ``not_found``, ``conflict`` or ``invalid``;
* ``outcomes``: one row per request with its outcome and resulting values.

All requests are validated before anything changes, so a refused request
changes nothing. Several patches to one key fold to the last non-NULL value
per column by ``seq``. New ids are derived from the batch id and ``seq``, so a
retried batch produces the same rows.

Requests are joined to the tables by key (shuffle joins sized by Catalyst);
only catalogue-sized inputs (plans, insurers) and per-batch orderings of a
handful of administrators use unpartitioned windows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes, dates, text
from carelake.functions.dates import AsOf
from carelake.operators.relational import attach, table_sized
from carelake.plans.metrics import current_plan
from carelake.sources import schemas, snapshot
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"

DASHBOARD_HASH = "!dashboard-created"


@dataclass
class ChangeResult:
    tables: dict[str, DataFrame]
    rejects: DataFrame
    outcomes: DataFrame
    extra: dict[str, DataFrame] = field(default_factory=dict)


def new_id(batch_id: str, kind: str, seq: Column) -> Column:
    """Deterministic UUID-shaped id from the batch, the kind of row and the request's seq."""
    h = F.sha2(F.concat_ws(":", F.lit(batch_id), F.lit(kind), seq.cast("string")), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def rejects_of(outcomes: DataFrame, accepted: tuple[str, ...] = ("accepted",), detail: Column | None = None) -> DataFrame:
    """(seq, reason, detail) of the requests whose outcome is a refusal."""
    if detail is None:
        key = next((c for c in ("guardian_id", "user_id", "patient_id", "session_id", "id") if c in outcomes.columns), None)
        why = codes.lookup({"not_found": "no such row", "conflict": "clashes with another row or request", "invalid": "a value is missing or unknown"}, "outcome", "refused")
        detail = F.concat_ws(": ", F.col(key).cast("string") if key else F.lit(None).cast("string"), why)
    bad = outcomes.filter(~F.col("outcome").isin(*accepted, "unchanged", "applied"))
    return bad.select(F.col("seq").cast("bigint"), F.col("outcome").alias("reason"),
                      detail.alias("detail"))


def fold_last(df: DataFrame, key: str, fields: list[str], seq: str = "seq") -> DataFrame:
    """Per key, the last non-NULL value of every field by seq (NULL = leave unchanged)."""
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(seq))).alias(f) for f in fields]
    return df.groupBy(key).agg(*aggs)


def plan_ok(requests: DataFrame) -> Column:
    """Whether a request names no plan or a known one."""
    if "plan" not in requests.columns:
        return F.lit(True)
    return F.col("plan").isNull() | F.lower(text.ustrip("plan")).isin(*PLANS)


# Guardians

def ingest_guardians(t: Tables, requests: DataFrame, as_of: AsOf = AS_OF, batch_id: str = "batch") -> ChangeResult:
    """Create one user and one guardian per valid request, with normalised contact fields.

    ``requests``: seq, name, phone, email, relationship, id_number, insurance_id,
    status, plan. A request without name, phone or email is invalid."""
    ts = dates.as_of_ts(as_of)
    r = requests
    valid = F.col("name").isNotNull() & F.col("phone").isNotNull() & F.col("email").isNotNull() & plan_ok(requests)
    status_in = F.lower(text.ustrip("status"))
    status = F.when(status_in.isin(*codes.ACCOUNT_STATUSES), status_in).otherwise("active")
    rel = codes.lookup(codes.RELATIONSHIP_IN, F.lower(text.ustrip("relationship")), "tutor")
    norm = r.select(
        "seq",
        F.when(valid, "accepted").otherwise("invalid").alias("outcome"),
        F.lower(text.ustrip("email")).alias("email"),
        F.regexp_replace(text.ustrip("phone"), "^\\++", "").alias("phone_number"),
        text.ustrip("name").alias("full_name"),
        rel.alias("relationship_type"),
        status.alias("status"),
        (status == "active").alias("is_active"),
        F.lit("guardian").alias("role"),
        F.lit(DASHBOARD_HASH).alias("password_hash"),
        F.when(text.ustrip("id_number") != "", text.ustrip("id_number")).alias("id_number"),
        F.col("insurance_id").cast("int").alias("insurance_company_id"),
        ts.alias("created_at"),
        new_id(batch_id, "user", F.col("seq")).alias("user_id"),
        new_id(batch_id, "guardian", F.col("seq")).alias("guardian_id"),
    )
    ok = norm.filter(F.col("outcome") == "accepted")
    new_users = ok.select(
        F.col("user_id").alias("id"), "email", "phone_number", "password_hash",
        F.lit(None).cast("string").alias("full_name"), "role", "status", "is_active",
        F.lit(False).alias("dashboard_access"), F.lit(False).alias("must_change_password"),
        F.lit(0).alias("free_sessions_used"), F.lit(None).cast("string").alias("id_number"),
        F.lit(None).cast("timestamp_ntz").alias("subscription_expires_at"), "created_at",
        F.col("created_at").alias("updated_at"), F.lit(None).cast("timestamp_ntz").alias("last_login_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
    new_guardians = ok.select(
        F.col("guardian_id").alias("id"), "user_id", "full_name", "relationship_type",
        F.lit(None).cast("string").alias("account_code"), F.lit(None).cast("string").alias("gender"),
        "id_number", *[F.lit(None).cast("string").alias(c) for c in ("address", "country", "province", "city")],
        "insurance_company_id", F.lit(None).cast("string").alias("policy_number"), "created_at")
    cols = ["email", "phone_number", "full_name", "relationship_type", "status", "is_active", "role",
            "password_hash", "id_number", "insurance_company_id", "created_at"]
    accepted = F.col("outcome") == "accepted"
    outcomes = norm.select(F.col("seq").cast("bigint"), "outcome",
                           *[F.when(accepted, F.col(c)).alias(c) for c in cols])
    tables = {
        "users": t.users.unionByName(new_users.select(*schemas.USERS.fieldNames())),
        "guardians": t.guardians.unionByName(new_guardians.select(*schemas.GUARDIANS.fieldNames())),
    }
    result = ChangeResult(tables, rejects_of(outcomes, detail=F.lit("name, phone and email are required, and a known plan if any")), outcomes)
    if "plan" not in requests.columns:
        return result
    plans = norm.filter(F.col("outcome") == "accepted").join(requests.select("seq", "plan"), "seq").select(
        "seq", "user_id", "plan")
    return with_plan_changes(t, result, plans, as_of, batch_id)


PATCH_GUARDIAN_FIELDS = ["name", "phone", "email", "relationship", "gender", "status", "country", "city",
                         "province", "address", "id_number", "policy_number", "insurance_id"]


def patch_guardians(t: Tables, patches: DataFrame, as_of: AsOf = AS_OF, batch_id: str = "batch") -> ChangeResult:
    """Partial updates to guardians and their users; NULL fields are left unchanged.

    Blank country, address and id_number clear them; blank city and province
    become ''; an empty policy and insurer 0 clear them. An unknown
    relationship, gender or status makes the patch invalid. An optional ``plan`` column
    moves the guardian's user between plans as ``apply_plan_changes`` does."""
    ts = dates.as_of_ts(as_of)
    p = patches.select("seq", "guardian_id", *[F.col(c) if c in patches.columns else F.lit(None).alias(c)
                                               for c in PATCH_GUARDIAN_FIELDS], plan_ok(patches).alias("_plan_ok"))
    rel_ok = F.col("relationship").isNull() | F.lower(text.ustrip("relationship")).isin(*codes.RELATIONSHIP_IN)
    gender_ok = F.col("gender").isNull() | F.col("gender").isin(*codes.GENDERS)
    status_ok = F.col("status").isNull() | F.lower(text.ustrip("status")).isin(*codes.ACCOUNT_STATUSES)
    known = t.guardians.select(F.col("id").alias("guardian_id"), F.lit(True).alias("_known"))
    p = p.join(known, "guardian_id", "left")
    outcome = (F.when(F.col("_known").isNull(), "not_found")
               .when(~(rel_ok & gender_ok & status_ok & F.col("_plan_ok")), "invalid").otherwise("accepted"))
    p = p.withColumn("outcome", outcome)
    ok = p.filter(F.col("outcome") == "accepted").select(
        "seq", "guardian_id",
        text.ustrip("name").alias("name"),
        text.ustrip("phone").alias("phone"),
        text.ustrip("email").alias("email"),
        codes.lookup(codes.RELATIONSHIP_IN, F.lower(text.ustrip("relationship"))).alias("relationship"),
        F.col("gender"),
        F.lower(text.ustrip("status")).alias("status"),
        # Blank-to-NULL fields carry a marker so that "clear" survives the NULL = unchanged fold.
        F.when(F.col("country").isNotNull(), F.struct(text.blank_to_null(text.ustrip("country")).alias("v"))).alias("country"),
        text.ustrip("city").alias("city"),
        text.ustrip("province").alias("province"),
        F.when(F.col("address").isNotNull(), F.struct(text.blank_to_null(text.ustrip("address")).alias("v"))).alias("address"),
        F.when(F.col("id_number").isNotNull(), F.struct(text.blank_to_null(text.ustrip("id_number")).alias("v"))).alias("id_number"),
        F.when(F.col("policy_number").isNotNull(), F.struct(text.empty_to_null("policy_number").alias("v"))).alias("policy_number"),
        F.when(F.col("insurance_id").isNotNull(),
               F.struct(F.when(F.col("insurance_id") != 0, F.col("insurance_id").cast("int")).alias("v"))).alias("insurance_id"),
    )
    folded = fold_last(ok, "guardian_id", [c for c in ok.columns if c not in ("seq", "guardian_id")])
    # The fold's column names overlap the table's: prefix both sides.
    gt = t.guardians.select(*[F.col(c).alias(f"o_{c}") for c in t.guardians.columns])
    f2 = folded.select(*[F.col(c).alias(f"n_{c}") for c in folded.columns])
    j = gt.join(f2, gt.o_id == f2.n_guardian_id, "left")

    def keep(n: str, o: str) -> Column:
        return F.coalesce(F.col(f"n_{n}"), F.col(f"o_{o}"))

    def clear(n: str, o: str) -> Column:
        return F.when(F.col(f"n_{n}").isNotNull(), F.col(f"n_{n}.v")).otherwise(F.col(f"o_{o}"))

    new_g = j.select(
        F.col("o_id").alias("id"), F.col("o_user_id").alias("user_id"),
        keep("name", "full_name").alias("full_name"),
        keep("relationship", "relationship_type").alias("relationship_type"),
        F.col("o_account_code").alias("account_code"),
        keep("gender", "gender").alias("gender"),
        clear("id_number", "id_number").alias("id_number"),
        clear("address", "address").alias("address"),
        clear("country", "country").alias("country"),
        keep("province", "province").alias("province"),
        keep("city", "city").alias("city"),
        clear("insurance_id", "insurance_company_id").alias("insurance_company_id"),
        clear("policy_number", "policy_number").alias("policy_number"),
        F.col("o_created_at").alias("created_at"),
    )
    # Several patched guardians may share a user: their changes fold into one, the last by seq.
    owners = t.guardians.select(F.col("id").alias("guardian_id"), F.col("user_id").alias("uid"))
    user_changes = fold_last(ok.join(owners, "guardian_id"), "uid", ["phone", "email", "status"]).select(
        "uid", F.col("phone").alias("n_phone"), F.col("email").alias("n_email"), F.col("status").alias("n_status"))
    user_changes = user_changes.filter(F.coalesce("n_phone", "n_email", "n_status").isNotNull())
    u = t.users.join(user_changes, t.users.id == user_changes.uid, "left")
    touched = F.col("uid").isNotNull()
    new_u = u.select(*[
        (F.coalesce("n_email", "email").alias("email") if c == "email" else
         F.coalesce("n_phone", "phone_number").alias("phone_number") if c == "phone_number" else
         F.coalesce("n_status", "status").alias("status") if c == "status" else
         F.when(F.col("n_status").isNotNull(), F.col("n_status") == "active").otherwise(F.col("is_active"))
         .alias("is_active") if c == "is_active" else
         F.when(touched, ts).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at" else
         F.col(c)) for c in schemas.USERS.fieldNames()])
    after = (new_g.select(F.col("id").alias("guardian_id"), "user_id", "country", "city", "insurance_company_id")
             .join(new_u.select(F.col("id").alias("user_id"), "email", "status", "is_active", "updated_at"),
                   "user_id", "left"))
    outcomes = p.select("seq", "guardian_id", "outcome").join(after, "guardian_id", "left").select(
        F.col("seq").cast("bigint"), "guardian_id", "outcome", "country", "city", "insurance_company_id", "email",
        "status", "is_active", "updated_at")
    result = ChangeResult({"guardians": new_g, "users": new_u}, rejects_of(outcomes), outcomes)
    if "plan" not in patches.columns:
        return result
    # A plan in an accepted patch moves the guardian's user between plans, after the patch.
    users_of = t.guardians.select(F.col("id").alias("guardian_id"), "user_id")
    plans = (patches.select("seq", "guardian_id", "plan").join(p.select("seq", "outcome"), "seq")
             .filter(F.col("outcome") == "accepted").join(users_of, "guardian_id").select("seq", "user_id", "plan"))
    return with_plan_changes(t, result, plans, as_of, batch_id)


def soft_delete_guardians(t: Tables, ids: DataFrame, as_of: AsOf = AS_OF) -> ChangeResult:
    """Mark the users of the given guardians inactive and deleted; no row is removed."""
    ts = dates.as_of_ts(as_of)
    g = t.guardians.select(F.col("id").alias("guardian_id"), "user_id")
    req = ids.select("seq", "guardian_id").join(g, "guardian_id", "left")
    req = req.withColumn("outcome", F.when(F.col("user_id").isNull(), "not_found").otherwise("accepted"))
    targets = req.filter(F.col("outcome") == "accepted").select(F.col("user_id").alias("_uid")).distinct()
    u = t.users.join(targets, t.users.id == targets._uid, "left")
    hit = F.col("_uid").isNotNull()
    new_u = u.select(*[
        (F.when(hit, F.lit("inactive")).otherwise(F.col(c)).alias(c) if c == "status" else
         F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active" else
         F.when(hit, ts).otherwise(F.col(c)).alias(c) if c in ("deleted_at", "updated_at") else F.col(c))
        for c in schemas.USERS.fieldNames()])
    outcomes = req.select(F.col("seq").cast("bigint"), "guardian_id", "user_id", "outcome")
    return ChangeResult({"users": new_u}, rejects_of(outcomes, detail=F.lit("unknown guardian")), outcomes)


# Plans and payments

def cheapest_premium_plan(plans: DataFrame) -> DataFrame:
    """One row: the active plan with the lowest monthly price above zero (ties by id), if any."""
    p = plans.filter(F.col("active") & (F.col("price_monthly_usd") > 0))
    pick = F.min_by(F.struct("id", "price_monthly_usd", "price_annual_usd"), F.struct("price_monthly_usd", "id"))
    return p.agg(pick.alias("_p")).select(F.col("_p.id").alias("p_id"), F.col("_p.price_monthly_usd").alias("p_monthly"),
                                          F.col("_p.price_annual_usd").alias("p_annual"))


PLANS = ["free", "premium_monthly", "premium_annual"]


def apply_plan_changes(t: Tables, changes: DataFrame, as_of: AsOf = AS_OF, batch_id: str = "batch") -> ChangeResult:
    """Move users between free and premium plans.

    ``changes``: seq, user_id, plan. One change per user per batch (later ones
    are conflicts). A change equal to the current plan is 'unchanged'. Otherwise
    every confirmed payment of the user is refunded; free clears the expiry;
    premium records a confirmed payment for the cheapest active premium plan at
    the cycle's price and extends the expiry by a month or a year from the later
    of the current expiry and the as-of time."""
    ts = dates.as_of_ts(as_of)
    c = changes.select("seq", "user_id", F.lower(text.ustrip("plan")).alias("plan"))
    first = c.groupBy("user_id").agg(F.min("seq").alias("_first"))
    users = t.users.select(F.col("id").alias("user_id"), "subscription_expires_at")
    cur = current_plan(t).withColumnRenamed("plan", "current")
    confirmed = (t.payments.filter(F.col("status") == "confirmed").groupBy("user_id")
                 .agg(F.count(F.lit(1)).alias("_confirmed")))
    cheapest = cheapest_premium_plan(t.subscription_plans)
    j = (c.join(first, "user_id", "left").join(table_sized(users.withColumn("_exists", F.lit(True))), "user_id", "left")
         .join(table_sized(cur), "user_id", "left").join(table_sized(confirmed), "user_id", "left"))
    j = attach(j, cheapest)
    premium = F.col("plan").isin("premium_monthly", "premium_annual")
    outcome = (F.when(F.col("_exists").isNull(), "not_found")
               .when(~F.coalesce(F.col("plan").isin(*PLANS), F.lit(False)), "invalid")
               .when(F.col("seq") != F.col("_first"), "conflict")
               .when(F.col("plan") == F.col("current"), "unchanged")
               .when(premium & F.col("p_id").isNull(), "conflict")
               .otherwise("applied"))
    j = j.withColumn("outcome", outcome)
    applied = F.col("outcome") == "applied"
    annual = F.col("plan") == "premium_annual"
    base = F.greatest(F.coalesce("subscription_expires_at", ts), ts)
    new_expiry = (F.when(F.col("plan") == "free", F.lit(None).cast("timestamp_ntz"))
                  .when(annual, F.timestamp_add("YEAR", F.lit(1), base))
                  .otherwise(F.timestamp_add("MONTH", F.lit(1), base)))
    j = j.withColumn("new_amount", F.when(applied & premium, F.when(annual, F.col("p_annual")).otherwise(F.col("p_monthly")))
                     .cast("decimal(12,2)"))
    j = j.withColumn("expiry_after", F.when(applied, new_expiry).otherwise(F.col("subscription_expires_at")))
    outcomes = j.select(F.col("seq").cast("bigint"), "user_id", "outcome",
                        F.when(applied, F.coalesce("_confirmed", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("refunded"),
                        "new_amount", F.col("expiry_after").alias("subscription_expires_at"))
    done = j.filter(applied)
    refund_users = done.select(F.col("user_id").alias("_ru"))
    p = t.payments.join(refund_users, t.payments.user_id == refund_users._ru, "left")
    refunded = F.col("_ru").isNotNull() & (F.col("status") == "confirmed")
    pay = p.select(*[F.when(refunded, F.lit("refunded")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
                     for c in schemas.PAYMENTS.fieldNames()])
    new_pay = done.filter(premium).select(
        new_id(batch_id, "payment", F.col("seq")).alias("id"), "user_id", F.col("p_id").alias("plan_id"),
        F.when(annual, "annual").otherwise("monthly").alias("billing_cycle"), F.lit("tilopay").alias("provider"),
        F.lit(None).cast("string").alias("provider_txn_id"), F.col("new_amount").alias("amount_usd"),
        F.lit("confirmed").alias("status"), ts.alias("created_at"), ts.alias("confirmed_at"))
    exp = done.select(F.col("user_id").alias("_eu"), F.col("expiry_after").alias("_exp"))
    u = t.users.join(exp, t.users.id == exp._eu, "left")
    hit = F.col("_eu").isNotNull()
    new_users = u.select(*[
        (F.when(hit, F.col("_exp")).otherwise(F.col(c)).alias(c) if c == "subscription_expires_at" else
         F.when(hit, ts).otherwise(F.col(c)).alias(c) if c == "updated_at" else F.col(c))
        for c in schemas.USERS.fieldNames()])
    tables = {"payments": pay.unionByName(new_pay), "users": new_users}
    return ChangeResult(tables, rejects_of(outcomes), outcomes)


def ingest_payments(t: Tables, requests: DataFrame, as_of: AsOf = AS_OF, batch_id: str = "batch") -> ChangeResult:
    """Record payments for existing guardians, normalising cycle, provider and status and resolving the plan.

    ``requests``: seq, guardian_id, amount, method, billing_cycle, status, plan_id,
    txn_id. The subscription expiry is not extended."""
    ts = dates.as_of_ts(as_of)
    g = t.guardians.select(F.col("id").alias("guardian_id"), F.col("user_id").alias("_user"))
    r = requests.join(g, "guardian_id", "left")
    r = r.withColumn("outcome", F.when(F.col("_user").isNull(), "not_found")
                     .when(F.col("amount").isNull(), "invalid").otherwise("accepted"))
    cycle = F.when(F.col("billing_cycle").isin("monthly", "annual"), F.col("billing_cycle")).otherwise("monthly")
    status = F.when(F.col("status").isin(*codes.PAYMENT_STATUS), F.col("status")).otherwise("confirmed")
    r = r.withColumn("_cycle", cycle).withColumn("_status", status).withColumn(
        "_amount", F.col("amount").cast("decimal(12,2)"))
    plans = t.subscription_plans
    known = plans.select(F.col("id").alias("plan_id"), F.lit(True).alias("_plan_known"))
    active = plans.filter(F.col("active"))
    by_price = (active.select("id", F.lit("monthly").alias("_cycle"), F.col("price_monthly_usd").alias("_amount"))
                .unionByName(active.select("id", F.lit("annual").alias("_cycle"), F.col("price_annual_usd").alias("_amount")))
                .groupBy("_cycle", "_amount").agg(F.min("id").alias("_price_plan")))
    cheapest = active.agg(F.min_by("id", F.struct("price_monthly_usd", "id")).alias("_cheapest"))
    r = r.join(known, "plan_id", "left").join(by_price, ["_cycle", "_amount"], "left")
    r = attach(r, cheapest)
    plan = F.when(F.col("_plan_known").isNotNull(), F.col("plan_id")).otherwise(F.coalesce("_price_plan", "_cheapest"))
    accepted = F.col("outcome") == "accepted"
    rows = r.select(
        F.col("seq").cast("bigint"), "outcome",
        F.when(accepted, F.col("_user")).alias("user_id"),
        F.when(accepted, plan).alias("plan_id"),
        F.when(accepted, F.col("_cycle")).alias("billing_cycle"),
        F.when(accepted, F.when(F.lower("method") == "yappy", "yappy").otherwise("tilopay")).alias("provider"),
        F.when(accepted, F.col("txn_id")).alias("provider_txn_id"),
        F.when(accepted, F.col("_amount")).alias("amount_usd"),
        F.when(accepted, F.col("_status")).alias("status"),
        F.when(accepted, ts).alias("created_at"),
        F.when(accepted & (F.col("_status") == "confirmed"), ts).alias("confirmed_at"),
    )
    new_pay = rows.filter(F.col("outcome") == "accepted").withColumn(
        "id", new_id(batch_id, "payment", F.col("seq"))).select(*schemas.PAYMENTS.fieldNames())
    return ChangeResult({"payments": t.payments.unionByName(new_pay)}, rejects_of(rows), rows)


# Patients

def ingest_patients(t: Tables, requests: DataFrame, as_of: AsOf = AS_OF, batch_id: str = "batch") -> ChangeResult:
    """Register children under existing guardians and link them as primary.

    ``requests``: seq, guardian_id, name, birth_date (text, ISO date in the first
    10 characters), blood_type (A+ ... O-), weight_kg, conditions, allergies
    (arrays), insurance_id, policy_number, id_number, school, css_number."""
    ts = dates.as_of_ts(as_of)
    known = t.guardians.select(F.col("id").alias("guardian_id"), F.lit(True).alias("_known"))
    r = requests.join(known, "guardian_id", "left")
    bday = F.try_to_date(F.substring("birth_date", 1, 10), "yyyy-MM-dd")
    r = r.withColumn("_bday", bday).withColumn(
        "outcome", F.when(F.col("_known").isNull(), "not_found").when(F.col("_bday").isNull(), "invalid")
        .otherwise("accepted"))

    def opt(c: str, typ: str = "string") -> Column:
        return F.col(c) if c in requests.columns else F.lit(None).cast(typ)

    def joined(c: str) -> Column:
        items = F.filter(F.transform(F.coalesce(opt(c, "array<string>"), F.array().cast("array<string>")),
                                     lambda x: text.ustrip(x)), lambda x: x != "")
        return text.join_list(items)

    accepted = F.col("outcome") == "accepted"
    weight = opt("weight_kg", "decimal(5,2)").cast("decimal(5,2)")
    rows = r.select(
        F.col("seq").cast("bigint"), "outcome",
        F.when(accepted, F.col("guardian_id")).alias("guardian_id"),
        F.when(accepted, text.ustrip("name")).alias("full_name"),
        F.when(accepted, F.col("_bday")).alias("birthday"),
        F.when(accepted, codes.lookup(codes.BLOOD_IN, opt("blood_type"))).alias("blood_type"),
        F.when(accepted, weight).alias("weight_kg"),
        F.when(accepted & weight.isNotNull(), F.lit("kg")).alias("weight_input_unit"),
        F.when(accepted, joined("conditions")).alias("known_conditions"),
        F.when(accepted, ts).alias("created_at"),
        F.when(accepted, joined("allergies")).alias("_allergies"),
        F.when(accepted, opt("insurance_id", "int").cast("int")).alias("_ins"),
        F.when(accepted, text.empty_to_null(opt("policy_number"))).alias("_policy"),
        F.when(accepted, text.empty_to_null(opt("id_number"))).alias("_id_number"),
        F.when(accepted, text.empty_to_null(opt("school"))).alias("_school"),
        F.when(accepted, text.empty_to_null(opt("css_number"))).alias("_css"),
    )
    ok = rows.filter(accepted).withColumn("id", new_id(batch_id, "dependent", F.col("seq")))
    new_d = ok.select("id", "full_name", "birthday", F.col("_css").alias("css_number"), F.col("_id_number").alias("id_number"),
                      F.col("_school").alias("school"), "blood_type", "weight_kg", "weight_input_unit",
                      "known_conditions", F.col("_allergies").alias("allergies"),
                      F.col("_ins").alias("insurance_company_id"), F.col("_policy").alias("policy_number"), "created_at")
    new_links = ok.select("guardian_id", F.col("id").alias("dependent_id"), F.lit(True).alias("is_primary"))
    outcomes = rows.select("seq", "outcome", "guardian_id", "full_name", "birthday", "blood_type", "weight_kg",
                           "weight_input_unit", "known_conditions", "created_at")
    tables = {"dependents": t.dependents.unionByName(new_d.select(*schemas.DEPENDENTS.fieldNames())),
              "guardian_dependent": t.guardian_dependent.unionByName(new_links)}
    return ChangeResult(tables, rejects_of(outcomes), outcomes)


PATCH_PATIENT_FIELDS = ["name", "birth_date", "weight_kg", "blood_type", "conditions", "allergies", "insurance_id",
                        "policy_number", "id_number", "school"]


def patch_patients(t: Tables, patches: DataFrame) -> ChangeResult:
    """Partial updates to children: name, birth date, weight, blood type (an unknown type
    clears it), lists, insurer (0 is kept as given), policy, document and school (empty to NULL).
    An unknown child is not_found; an unparsable birth date is invalid."""
    types = {"weight_kg": "decimal(5,2)", "conditions": "array<string>", "allergies": "array<string>",
             "insurance_id": "int"}

    def opt(c: str) -> Column:
        return F.col(c) if c in patches.columns else F.lit(None).cast(types.get(c, "string"))

    p = patches.select("seq", "dependent_id", *[opt(c).alias(c) for c in PATCH_PATIENT_FIELDS])
    known = t.dependents.select(F.col("id").alias("dependent_id"), F.lit(True).alias("_known"))
    p = p.join(known, "dependent_id", "left")
    bday = F.try_to_date(F.substring("birth_date", 1, 10), "yyyy-MM-dd")
    p = p.withColumn("outcome", F.when(F.col("_known").isNull(), "not_found")
                     .when(F.col("birth_date").isNotNull() & bday.isNull(), "invalid").otherwise("accepted"))

    def wrap(v: Column, present: Column) -> Column:
        return F.when(present.isNotNull(), F.struct(v.alias("v")))

    ok = p.filter(F.col("outcome") == "accepted").select(
        "seq", "dependent_id",
        wrap(text.ustrip("name"), F.col("name")).alias("name"),
        wrap(bday, F.col("birth_date")).alias("birthday"),
        wrap(F.col("weight_kg").cast("decimal(5,2)"), F.col("weight_kg")).alias("weight_kg"),
        wrap(codes.lookup(codes.BLOOD_IN, "blood_type"), F.col("blood_type")).alias("blood_type"),
        wrap(text.join_list(F.filter(F.transform("conditions", lambda x: text.ustrip(x)), lambda x: x != "")),
             F.col("conditions")).alias("known_conditions"),
        wrap(text.join_list(F.filter(F.transform("allergies", lambda x: text.ustrip(x)), lambda x: x != "")),
             F.col("allergies")).alias("allergies"),
        wrap(F.col("insurance_id").cast("int"), F.col("insurance_id")).alias("insurance_company_id"),
        wrap(text.empty_to_null("policy_number"), F.col("policy_number")).alias("policy_number"),
        wrap(text.empty_to_null("id_number"), F.col("id_number")).alias("id_number"),
        wrap(text.empty_to_null("school"), F.col("school")).alias("school"),
    )
    fields = [c for c in ok.columns if c not in ("seq", "dependent_id")]
    folded = fold_last(ok, "dependent_id", fields).select(
        F.col("dependent_id").alias("_did"), *[F.col(f).alias(f"n_{f}") for f in fields])
    d = t.dependents.join(folded, t.dependents.id == folded._did, "left")
    new_d = d.select(*[F.when(F.col(f"n_{c}").isNotNull(), F.col(f"n_{c}.v")).otherwise(F.col(c)).alias(c)
                       if c in fields else F.col(c) for c in schemas.DEPENDENTS.fieldNames()])
    outcomes = p.select(F.col("seq").cast("bigint"), "dependent_id", "outcome")
    return ChangeResult({"dependents": new_d}, rejects_of(outcomes), outcomes)


def delete_patients(t: Tables, ids: DataFrame) -> ChangeResult:
    """Hard-delete children: detach their sessions, remove their links and the child rows."""
    known = t.dependents.select(F.col("id").alias("dependent_id"), F.lit(True).alias("_known"))
    req = ids.select("seq", "dependent_id").join(known, "dependent_id", "left")
    req = req.withColumn("outcome", F.when(F.col("_known").isNull(), "not_found").otherwise("accepted"))
    gone = req.filter(F.col("outcome") == "accepted").select(F.col("dependent_id").alias("_gone")).distinct()
    s = t.chat_sessions.join(gone, t.chat_sessions.dependent_id == gone._gone, "left")
    sessions = s.select(*[F.when(F.col("_gone").isNotNull(), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
                          if c == "dependent_id" else F.col(c) for c in schemas.CHAT_SESSIONS.fieldNames()])
    links = t.guardian_dependent.join(gone, t.guardian_dependent.dependent_id == gone._gone, "left_anti")
    deps = t.dependents.join(gone, t.dependents.id == gone._gone, "left_anti")
    outcomes = req.select(F.col("seq").cast("bigint"), "dependent_id", "outcome")
    detached = s.agg(F.count_if(F.col("_gone").isNotNull()).alias("sessions_detached"))
    tables = {"chat_sessions": sessions, "guardian_dependent": links, "dependents": deps}
    return ChangeResult(tables, rejects_of(outcomes, detail=F.lit("unknown patient")), outcomes,
                        {"detached": detached})


# Consultations

def apply_review_notes(t: Tables, changes: DataFrame, as_of: AsOf = AS_OF) -> ChangeResult:
    """Set doctor_note, reviewed_by (NULL overwrites) and reviewed_at on existing sessions;
    of several notes for one session the last by seq wins."""
    ts = dates.as_of_ts(as_of)
    known = t.chat_sessions.select(F.col("id").alias("session_id"), F.lit(True).alias("_known"))
    req = changes.select("seq", "session_id", "note", "reviewed_by").join(known, "session_id", "left")
    req = req.withColumn("outcome", F.when(F.col("_known").isNull(), "not_found").otherwise("accepted"))
    last = (req.filter(F.col("outcome") == "accepted").groupBy("session_id")
            .agg(F.max_by(F.struct("note", "reviewed_by"), F.col("seq")).alias("_n")))
    s = t.chat_sessions.join(last, t.chat_sessions.id == last.session_id, "left")
    hit = F.col("session_id").isNotNull()
    new_s = s.select(*[
        (F.when(hit, F.col("_n.note")).otherwise(F.col(c)).alias(c) if c == "doctor_note" else
         F.when(hit, F.col("_n.reviewed_by")).otherwise(F.col(c)).alias(c) if c == "reviewed_by" else
         F.when(hit, ts).otherwise(F.col(c)).alias(c) if c == "reviewed_at" else F.col(c))
        for c in schemas.CHAT_SESSIONS.fieldNames()])
    outcomes = req.select(F.col("seq").cast("bigint"), "session_id", "outcome")
    return ChangeResult({"chat_sessions": new_s}, rejects_of(outcomes, detail=F.lit("unknown session")), outcomes)


# Catalogues

def upsert_insurers(t: Tables, changes: DataFrame) -> ChangeResult:
    """Insert, rename and (de)activate insurers in seq order.

    ``changes``: seq, op ('insert' or 'patch'), id, name, active. Names are
    trimmed; an insert or rename whose name equals, ignoring case and accents, an
    existing name or an earlier accepted one in the batch is a conflict; a patch
    of an unknown id is not_found. Inserts get the next ids after the current
    maximum, in seq order."""
    ins = t.insurance_companies
    c = changes.select("seq", "op", F.col("id").cast("int").alias("id"), text.ustrip("name").alias("name"), "active")
    known = ins.select(F.col("id").alias("id"), F.lit(True).alias("_known"))
    c = c.join(known, "id", "left")
    existing = ins.select(text.folded("name").alias("_fold"), F.col("id").alias("_owner"))
    named = c.filter(F.col("name").isNotNull() & ((F.col("op") == "insert") | F.col("_known").isNotNull()))
    named = named.withColumn("_fold", text.folded("name"))
    clash = named.join(existing, "_fold", "left").filter(
        F.col("_owner").isNotNull() & (F.col("_owner").isNull() | (F.col("_owner") != F.coalesce("id", F.lit(-1)))))
    clash = clash.select("seq").distinct().withColumn("_clash", F.lit(True))
    free = named.join(clash, "seq", "left_anti")
    first = free.groupBy("_fold").agg(F.min("seq").alias("_first_seq"))
    later = free.join(first, "_fold").filter(F.col("seq") != F.col("_first_seq")).select("seq").withColumn("_dup", F.lit(True))
    c = c.join(clash, "seq", "left").join(later, "seq", "left")
    outcome = (F.when((F.col("op") == "patch") & F.col("_known").isNull(), "not_found")
               .when((F.col("op") == "insert") & F.col("name").isNull(), "invalid")
               .when(F.col("_clash").isNotNull() | F.col("_dup").isNotNull(), "conflict")
               .otherwise("accepted"))
    c = c.withColumn("outcome", outcome)
    ok = c.filter(F.col("outcome") == "accepted")
    max_id = ins.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    # Inserts of one batch: a small, batch-sized ordering.
    new_rows = (attach(ok.filter(F.col("op") == "insert"), max_id)
                .withColumn("id", (F.col("_max") + F.row_number().over(Window.orderBy("seq"))).cast("int"))
                .select("id", "name", F.coalesce(F.col("active"), F.lit(True)).alias("active")))
    patches = fold_last(ok.filter(F.col("op") == "patch"), "id", ["name", "active"])
    patched = ins.join(patches.select(F.col("id").alias("_pid"), F.col("name").alias("_n"), F.col("active").alias("_a")),
                       ins.id == F.col("_pid"), "left")
    patched = patched.select("id", F.coalesce("_n", "name").alias("name"), F.coalesce("_a", "active").alias("active"))
    outcomes = c.select(F.col("seq").cast("bigint"), "op", "id", "outcome")
    return ChangeResult({"insurance_companies": patched.unionByName(new_rows)}, rejects_of(outcomes), outcomes)


# Staff

def super_admin_pool(users: DataFrame) -> DataFrame:
    """Users that keep the dashboard administrable: active super administrators with access."""
    return users.filter((F.col("role") == "super_admin") & F.col("deleted_at").isNull()
                        & (F.col("status") == "active") & F.coalesce(F.col("dashboard_access"), F.lit(False)))


def guard_admin_changes(t: Tables, requests: DataFrame) -> DataFrame:
    """Decide, in seq order, which staff changes may proceed.

    ``requests``: seq, user_id (target), actor_id, removes_access (the change
    deletes, demotes, deactivates or locks the target out). Outcome per request:
    'not_found' (unknown or deleted target, or already removed earlier in the
    batch), 'conflict' (an actor removing their own access, or removing the last
    active super administrator with dashboard access), else 'accepted'.

    Only requests that remove a pooled super administrator depend on order; they
    are numbered with a window over that handful of rows, and the k-th is
    accepted while at least one other pooled administrator would remain."""
    live = t.users.filter(F.col("deleted_at").isNull()).select(F.col("id").alias("user_id"), "role")
    pool = super_admin_pool(t.users).select(F.col("id").alias("user_id"), F.lit(True).alias("_pooled"))
    pool_size = pool.agg(F.count(F.lit(1)).alias("_pool"))
    r = attach(requests.join(live.withColumn("_live", F.lit(True)), "user_id", "left").join(pool, "user_id", "left"), pool_size)
    removes = F.coalesce(F.col("removes_access"), F.lit(True))
    r = r.withColumn("_base", F.when(F.col("_live").isNull(), "not_found")
                     .when(removes & (F.col("user_id") == F.col("actor_id")), "conflict"))
    # Refused and harmless requests before it don't count.
    first = r.filter(F.col("_base").isNull() & removes).groupBy("user_id").agg(F.min("seq").alias("_first"))
    r = r.join(first, "user_id", "left")
    pooled_removals = r.filter(F.col("_base").isNull() & removes & F.col("_pooled").isNotNull()
                               & (F.col("seq") == F.col("_first")))
    # One row per request removing a pooled super administrator: a handful of rows.
    k = pooled_removals.select("seq", F.row_number().over(Window.orderBy("seq")).alias("_k"))
    r = r.join(k, "seq", "left")
    accepted_pooled = F.col("_k").isNotNull() & (F.col("_pool") - F.col("_k") >= 1)
    taken = r.filter(accepted_pooled).agg(F.count(F.lit(1)).alias("_taken"))
    r = attach(r, taken)
    # Requests for super administrators outside the pool need one pooled admin left.
    unpooled_admin = (F.col("role") == "super_admin") & F.col("_pooled").isNull()
    outcome = (F.when(F.col("_base").isNotNull(), F.col("_base"))
               .when(F.col("_k").isNotNull(), F.when(accepted_pooled, "accepted").otherwise("conflict"))
               .when(removes & unpooled_admin & (F.col("_pool") - F.col("_taken") < 1), "conflict")
               .otherwise("accepted"))
    r = r.withColumn("_o", outcome)
    firsts = r.filter(F.col("seq") == F.col("_first")).select("user_id", F.col("_o").alias("_first_outcome"))
    r = r.join(firsts, "user_id", "left")
    later = F.coalesce(F.col("seq") > F.col("_first"), F.lit(False))
    final = (F.when(later & (F.col("_first_outcome") == "accepted"), "not_found")
             .when(later & F.col("_base").isNull() & removes, F.col("_first_outcome")).otherwise(F.col("_o")))
    return r.select(F.col("seq").cast("bigint"), "user_id", final.alias("outcome"))


def soft_delete_staff(t: Tables, requests: DataFrame, as_of: AsOf = AS_OF) -> ChangeResult:
    """Deactivate internal users, refusing self-deletion and removal of the last active super
    administrator with dashboard access. ``requests``: seq, user_id, actor_id."""
    ts = dates.as_of_ts(as_of)
    outcomes = guard_admin_changes(t, requests.withColumn("removes_access", F.lit(True)))
    gone = outcomes.filter(F.col("outcome") == "accepted").select(F.col("user_id").alias("_gone")).distinct()
    u = t.users.join(gone, t.users.id == gone._gone, "left")
    hit = F.col("_gone").isNotNull()
    new_u = u.select(*[
        (F.when(hit, ts).otherwise(F.col(c)).alias(c) if c in ("deleted_at", "updated_at") else
         F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c in ("is_active", "dashboard_access") else
         F.when(hit, F.lit("inactive")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c))
        for c in schemas.USERS.fieldNames()])
    return ChangeResult({"users": new_u}, rejects_of(outcomes), outcomes)


def publish_change(t: Tables, result: ChangeResult, target: str, sid: str) -> dict[str, str]:
    """Write the changed tables as a new snapshot under ``target`` (unchanged tables keep
    their files), write the rejects beside it, and publish."""
    changed = {**t.replaced(), **result.tables}
    unchanged = {n: p for n, p in t.files().items() if n not in changed}
    return snapshot.write_snapshot(t.spark, target, sid, changed, unchanged, {"rejects": result.rejects})


def deactivate(t: Tables, table: str, ids: DataFrame) -> ChangeResult:
    """Soft-delete centres or insurers: ``active = false`` for the given ids; unknown ids are not_found.

    ``ids``: seq, id. Rows are kept so history that points at them stays readable."""
    if table not in ("hospitals", "insurance_companies"):
        raise ValueError("only hospitals and insurance_companies are deactivated this way")
    df = t.get(table)
    known = df.select(F.col("id").cast("string").alias("_id"), F.lit(True).alias("_known"))
    req = ids.select("seq", F.col("id").cast("string").alias("_id")).join(known, "_id", "left")
    req = req.withColumn("outcome", F.when(F.col("_known").isNull(), "not_found").otherwise("accepted"))
    gone = req.filter(F.col("outcome") == "accepted").select(F.col("_id").alias("_gone")).distinct()
    j = df.join(gone, df.id.cast("string") == F.col("_gone"), "left")
    new = j.select(*[F.when(F.col("_gone").isNotNull(), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "active"
                     else F.col(c) for c in df.columns])
    outcomes = req.select(F.col("seq").cast("bigint"), F.col("_id").alias("id"), "outcome")
    return ChangeResult({table: new}, rejects_of(outcomes), outcomes)


def with_plan_changes(t: Tables, result: ChangeResult, plans: DataFrame, as_of: AsOf = AS_OF,
                      batch_id: str = "batch") -> ChangeResult:
    """Apply the plan requested alongside guardian creations or patches (``plans``: seq,
    user_id, plan; NULL plans are skipped) on top of ``result``'s tables."""
    requested = plans.filter(F.col("plan").isNotNull())
    base = t.replace(**result.tables)
    plan_result = apply_plan_changes(base, requested, as_of, batch_id)
    tables = dict(result.tables)
    tables.update(plan_result.tables)
    return ChangeResult(tables, result.rejects.unionByName(plan_result.rejects), result.outcomes,
                        {**result.extra, "plan_outcomes": plan_result.outcomes})
