"""Denormalised entity views: guardians, patients, consultations, payments and accounts.

Counts and "latest" lookups are aggregated per key *before* they are joined,
so a guardian with thousands of sessions adds one row to a join, not
thousands. Nested values (children, transcripts) are built per guardian or
per session with sorted ``collect_list``; arrays are always sorted so the
output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes, dates, text
from carelake.functions.dates import AsOf
from carelake.operators import facts
from carelake.operators.ranking import page_of, with_position
from carelake.operators.relational import count_per, latest_by, one_per_key
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"


# Children

def insurance_struct(ins_id: Column, ins_name: Column, policy: Column) -> Column:
    """{id, name, policy_number}; NULL when the insurer id is NULL or 0; '' policy is NULL."""
    s = F.struct(ins_id.cast("int").alias("id"), ins_name.alias("name"),
                 text.empty_to_null(policy).alias("policy_number"))
    return F.when(F.coalesce(ins_id != 0, F.lit(False)), s)


def children_base(t: Tables) -> DataFrame:
    """One row per child with the display fields shared by guardian and patient views."""
    d = t.dependents
    ins = t.insurance_companies.select(F.col("id").alias("_ins_id"), F.col("name").alias("_ins_name"))
    d = d.join(ins, d.insurance_company_id == ins._ins_id, "left")
    return d.select(
        F.col("id").alias("dependent_id"),
        F.col("full_name").alias("name"),
        F.col("birthday").alias("birth_date"),
        "id_number",
        "school",
        codes.lookup(codes.BLOOD_OUT, "blood_type").alias("blood_type"),
        F.col("weight_kg").cast("double").alias("weight_kg"),
        text.split_list("known_conditions").alias("conditions"),
        text.split_list("allergies").alias("allergies"),
        insurance_struct(F.col("insurance_company_id"), F.col("_ins_name"), F.col("policy_number"))
        .alias("insurance"),
        "css_number",
    )


CHILD_FIELDS = ["name", "birth_date", "id_number", "school", "blood_type", "weight_kg", "conditions",
                "allergies", "insurance"]


def guardian_children(t: Tables) -> DataFrame:
    """Per guardian, the array of its children sorted by name then id; [] when childless."""
    kids = children_base(t)
    links = t.guardian_dependent.select("guardian_id", "dependent_id")
    j = links.join(kids, "dependent_id")
    item = F.struct(F.col("name").alias("_k1"), F.col("dependent_id").alias("_k2"),
                    F.struct(F.col("dependent_id").alias("id"), *CHILD_FIELDS).alias("child"))
    per = j.groupBy("guardian_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    per = per.select("guardian_id", F.transform("_items", lambda x: x["child"]).alias("children"))
    g = t.guardians.select(F.col("id").alias("guardian_id"))
    out = g.join(per, "guardian_id", "left")
    empty = F.array().cast(per.schema["children"].dataType)
    return out.select("guardian_id", F.coalesce("children", empty).alias("children"))


def current_plan_of_users(t: Tables) -> DataFrame:
    confirmed = t.payments.filter(F.col("status") == "confirmed")
    latest = latest_by(confirmed, "user_id", ["billing_cycle"], ["confirmed_at", "id"])
    return latest.select("user_id", codes.lookup(codes.PLAN, "billing_cycle", "free").alias("plan"))


def subscription_state(expiry: Column, as_of: AsOf) -> Column:
    """'none' without expiry, 'active' when it is after the as-of time, else 'expired'."""
    return (F.when(expiry.isNull(), "none")
            .when(expiry > dates.as_of_ts(as_of), "active").otherwise("expired"))


def country_of(country: Column, phone: Column) -> Column:
    """Stored country when non-empty; else from the phone prefix: 57 is Colombia, else Panama."""
    p = F.regexp_replace(F.coalesce(phone, F.lit("")), "^\\++", "")
    guess = F.when(p.startswith("57"), "Colombia").otherwise("Panama")
    return F.coalesce(text.empty_to_null(country), guess)


def guardian_profiles(t: Tables, as_of: AsOf = AS_OF, include_deleted: bool = False) -> DataFrame:
    """One row per guardian with contact, address, plan, insurer, portal flag and children."""
    g = t.guardians
    u = t.users.select(F.col("id").alias("user_id"), "phone_number", "email", F.col("status").alias("u_status"),
                       "password_hash", "subscription_expires_at", "deleted_at", F.col("created_at").alias("u_created_at"))
    if not include_deleted:
        u = u.filter(F.col("deleted_at").isNull())
    ins = t.insurance_companies.select(F.col("id").alias("_ins_id"), F.col("name").alias("_ins_name"))
    chats = count_per(t.chat_sessions, "guardian_id", "chats").withColumnRenamed("guardian_id", "id")
    j = (g.join(u, "user_id").join(ins, g.insurance_company_id == ins._ins_id, "left")
         .join(chats, "id", "left").join(current_plan_of_users(t), "user_id", "left")
         .join(guardian_children(t).withColumnRenamed("guardian_id", "id"), "id", "left"))
    return j.select(
        "id",
        F.col("phone_number").alias("phone"),
        "email",
        F.col("full_name").alias("name"),
        "account_code",
        "gender",
        "id_number",
        codes.lookup(codes.RELATIONSHIP_OUT, "relationship_type", "guardian").alias("relationship"),
        country_of(F.col("country"), F.col("phone_number")).alias("country"),
        "province",
        "address",
        F.coalesce(text.empty_to_null("city"), text.empty_to_null("province"), F.lit("")).alias("city"),
        codes.lookup(codes.GUARDIAN_STATUS, "u_status", "active").alias("status"),
        F.coalesce("plan", F.lit("free")).alias("plan"),
        insurance_struct(F.col("insurance_company_id"), F.col("_ins_name"), F.col("policy_number"))
        .alias("insurance"),
        F.col("u_created_at").alias("registered_at"),
        "subscription_expires_at",
        subscription_state(F.col("subscription_expires_at"), as_of).alias("subscription_state"),
        F.coalesce(F.lower("password_hash").startswith("pbkdf2"), F.lit(False)).alias("portal_enabled"),
        F.coalesce("chats", F.lit(0)).cast("bigint").alias("chats"),
        "children",
    )


# Patients

def patient_profiles(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """One row per (child, linked guardian) with clinical basics, age and guardian contact.

    Joins are ordered so the two keyed by child id share one partitioning and the
    guardian side is joined to its user before meeting the links."""
    kids = children_base(t)
    per_child = (t.chat_sessions.filter(F.col("dependent_id").isNotNull()).groupBy("dependent_id")
                 .agg(F.count(F.lit(1)).alias("chats"), F.max("opened_at").alias("last_consultation")))
    links = t.guardian_dependent.select("guardian_id", "dependent_id")
    child_side = links.join(kids, "dependent_id").join(per_child, "dependent_id", "left")
    g = t.guardians.select(F.col("id").alias("guardian_id"), "user_id", F.col("full_name").alias("guardian"),
                           "account_code", "address")
    u = t.users.select(F.col("id").alias("user_id"), F.col("phone_number").alias("phone"),
                       F.col("status").alias("u_status"))
    guardian_side = g.join(u, "user_id")
    j = child_side.join(guardian_side, "guardian_id")
    return j.select(
        F.col("dependent_id").alias("id"),
        "guardian_id",
        *CHILD_FIELDS,
        F.coalesce("css_number", F.lit("")).alias("national_id"),
        dates.age_years("birth_date", dates.as_of_date(as_of)).alias("age"),
        "guardian",
        "phone",
        "account_code",
        "address",
        codes.lookup(codes.PATIENT_STATUS, "u_status", "pending").alias("status"),
        F.coalesce("chats", F.lit(0)).cast("bigint").alias("chats"),
        "last_consultation",
    )


# Consultations

def _session_people(t: Tables) -> DataFrame:
    """Sessions whose guardian and the guardian's user exist, with the family fields."""
    s = t.chat_sessions
    g = t.guardians.select(F.col("id").alias("guardian_id"), "user_id", F.col("full_name").alias("guardian"),
                           "account_code", F.col("insurance_company_id").alias("g_ins"))
    u = t.users.select(F.col("id").alias("user_id"), F.col("phone_number").alias("phone"))
    d = t.dependents.select(F.col("id").alias("dependent_id"), F.col("full_name").alias("_patient"),
                            F.col("insurance_company_id").alias("d_ins"))
    return s.join(g.join(u, "user_id"), "guardian_id").join(d, "dependent_id", "left")


def triage_of(class_name: Column) -> Column:
    return codes.lookup(codes.TRIAGE, class_name, "general")


def derivation_of(class_name: Column) -> Column:
    return F.when(class_name.isNotNull(), codes.lookup(codes.DERIVATION, class_name, "home"))


def last_messages(messages: DataFrame) -> DataFrame:
    """Per session, the first 200 characters of the latest message (by time, then larger id) and its time."""
    # Cut before the aggregate, so that no longer text is shuffled.
    messages = messages.select("session_id", "id", "created_at", F.substring("content", 1, 200).alias("content"))
    return latest_by(messages, "session_id", ["content", "created_at"], ["created_at", "id"], prefix="last_")


def chat_summaries(t: Tables, derivation: str | None = None, insurance_id: int | None = None,
                   date_from: str | None = None, date_to: str | None = None,
                   guardian_id: str | None = None) -> DataFrame:
    """One consultation-list row per session with family, patient, insurer, triage and last message.

    The optional filters are those of the consultation list (see ``chat_candidates``), ANDed."""
    s = _session_people(t)
    if any(v is not None for v in (derivation, insurance_id, date_from, date_to, guardian_id)):
        ids = chat_candidates(t, derivation, insurance_id, date_from, date_to, guardian_id).select("id")
        s = s.join(ids, "id", "left_semi")
    ins = t.insurance_companies.select(F.col("id").alias("_ins_id"), F.col("name").alias("insurance"))
    s = s.withColumn("_ins_id", F.coalesce("g_ins", "d_ins")).join(ins, "_ins_id", "left")
    s = facts.with_class_name(s, t.classification)
    last = last_messages(t.messages).withColumnRenamed("session_id", "id")
    s = s.join(last, "id", "left")
    return s.select(
        "id",
        "guardian",
        F.coalesce("_patient", F.lit("")).alias("patient"),
        "phone",
        "guardian_id",
        F.col("dependent_id").alias("patient_id"),
        "account_code",
        "insurance",
        triage_of(F.col("class_name")).alias("triage"),
        derivation_of(F.col("class_name")).alias("derivation"),
        facts.attention_type("appointment_type").alias("attention_type"),
        facts.session_status("status", "fsm_state").alias("status"),
        text.empty_to_null("summary").alias("ai_summary"),
        F.col("feedback_score").alias("rating"),
        "doctor_note",
        "reviewed_by",
        "reviewed_at",
        F.coalesce("tech_failure", F.lit(False)).alias("tech_failure"),
        F.coalesce("last_content", F.lit("")).alias("last_message"),
        F.col("last_created_at").alias("last_message_at"),
        F.col("opened_at").alias("started_at"),
        "closed_at",
    )


TRANSCRIPT_ITEM = "struct<role:string,text:string,time:timestamp_ntz,type:string,alerts:array<string>>"


def message_items(t: Tables, messages: DataFrame | None = None) -> DataFrame:
    """One row per distinct message with its transcript item and sort keys."""
    m = one_per_key(messages if messages is not None else t.messages, "id")
    alerts = (t.message_flags.groupBy(F.col("message_id").alias("id"))
              .agg(F.sort_array(F.collect_list("flag_type")).alias("alerts")))
    m = m.join(alerts, "id", "left")
    item = F.struct(
        codes.lookup(codes.MESSAGE_ROLE, "sender_role", "system").alias("role"),
        F.col("content").alias("text"),
        F.col("created_at").alias("time"),
        F.coalesce(text.empty_to_null("content_type"), F.lit("text")).alias("type"),
        F.coalesce("alerts", F.array().cast("array<string>")).alias("alerts"),
    )
    return m.select("session_id", "created_at", "id", item.alias("item"))


def transcripts_of(items: DataFrame) -> DataFrame:
    """Per session, its items ordered by time then message id."""
    keyed = F.struct(F.col("created_at").alias("_t"), F.col("id").alias("_id"), F.col("item").alias("item"))
    per = items.groupBy("session_id").agg(F.array_sort(F.collect_list(keyed)).alias("_m"))
    return per.select("session_id", F.transform("_m", lambda x: x["item"]).alias("messages"))


def chat_transcripts(t: Tables) -> DataFrame:
    """Per session with messages: the time-ordered transcript with roles, types and alerts."""
    sessions = t.chat_sessions.select(F.col("id").alias("session_id"))
    # Nest first, then keep known sessions: the semi-join sees one row per session, so a
    # session holding a large share of the messages does not skew it.
    return transcripts_of(message_items(t)).join(sessions, "session_id", "left_semi")


DERIVATION_FILTER = {"home": "general", "appointment": "urgente", "emergency": "emergencia"}


def chat_candidates(t: Tables, derivation: str | None = None, insurance_id: int | None = None,
                    date_from: str | None = None, date_to: str | None = None,
                    guardian_id: str | None = None) -> DataFrame:
    """Sessions of existing guardians and users, filtered by the consultation-list filters."""
    s = _session_people(t)
    if derivation is not None:
        if derivation not in DERIVATION_FILTER:
            raise ValueError(f"unknown derivation {derivation!r}; expected one of {sorted(DERIVATION_FILTER)}")
        s = facts.classified(s, t.classification).filter(F.col("class_name") == DERIVATION_FILTER[derivation])
    if insurance_id is not None:
        s = s.filter(F.coalesce("g_ins", "d_ins") == F.lit(int(insurance_id)))
    if date_from:
        s = s.filter(F.col("opened_at") >= F.lit(date_from).cast("date").cast("timestamp_ntz"))
    if date_to:
        s = s.filter(F.col("opened_at") < F.date_add(F.lit(date_to).cast("date"), 1).cast("timestamp_ntz"))
    if guardian_id is not None:
        s = s.filter(F.col("guardian_id") == guardian_id)
    return s


def chat_list_page(t: Tables, derivation: str | None = "home", date_from: str | None = "2025-01-01",
                   date_to: str | None = "2025-09-30", page: int = 2, page_limit: int = 20,
                   insurance_id: int | None = None, guardian_id: str | None = None) -> DataFrame:
    """One page of the filtered consultation list, newest first, with each row's transcript.

    The page is cut before any nesting: only the page's sessions (at most
    ``page_limit``) are semi-joined to the messages."""
    c = chat_candidates(t, derivation, insurance_id, date_from, date_to, guardian_id)
    c = c.select(F.col("id").alias("session_id"), "opened_at")
    rows = page_of(c, [F.col("opened_at").desc(), F.col("session_id").asc()], page, page_limit)
    rows = rows.select("session_id", "position", "total", "total_pages")
    page_ids = rows.select("session_id")
    msgs = t.messages.join(page_ids, "session_id", "left_semi")
    items = message_items(t, msgs)
    out = rows.join(transcripts_of(items), "session_id", "left")
    empty = F.array().cast(f"array<{TRANSCRIPT_ITEM}>")
    return out.select("session_id", "position", "total", "total_pages",
                      F.coalesce("messages", empty).alias("messages"))


# Payments

def _ledger(t: Tables) -> DataFrame:
    p = t.payments
    u = t.users.select(F.col("id").alias("user_id"))
    g = t.guardians.select("user_id", F.col("full_name").alias("_guardian"))
    j = p.join(u, "user_id").join(g, "user_id", "left")
    return j.select(
        F.col("id").alias("payment_id"),
        F.coalesce(text.empty_to_null("provider_txn_id"), F.col("id")).alias("id"),
        F.coalesce("_guardian", F.lit("")).alias("guardian"),
        F.coalesce(F.col("amount_usd").cast("double"), F.lit(0.0)).alias("amount"),
        codes.lookup(codes.PAYMENT_METHOD, "provider", "yappy").alias("method"),
        codes.lookup(codes.PLAN, "billing_cycle", "free").alias("plan"),
        codes.lookup(codes.PAYMENT_STATUS, "status", "pending").alias("status"),
        F.coalesce("confirmed_at", "created_at").alias("date"),
        F.col("status").alias("provider_response"),
        F.lit("credit").alias("payment_type"),
        "user_id",
    )


def payment_ledger(t: Tables) -> DataFrame:
    """Payments of existing users with display id, payer, mapped method, plan and status."""
    return _ledger(t).drop("user_id")


# Accounts

def account_overview(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """One row per live guardian account with raw fields, counts, latest payment and plan."""
    g = t.guardians
    u = facts.live_guardian_users(t.users).select(
        F.col("id").alias("user_id"), F.col("phone_number").alias("phone"), "email",
        F.col("status").alias("u_status"), F.col("created_at").alias("u_created"), "subscription_expires_at")
    ins = t.insurance_companies.select(F.col("id").alias("_ins_id"), F.col("name").alias("insurance"))
    children = count_per(t.guardian_dependent, "guardian_id", "children").withColumnRenamed("guardian_id", "id")
    chats = count_per(t.chat_sessions, "guardian_id", "chats").withColumnRenamed("guardian_id", "id")
    last_payment = latest_by(t.payments, "user_id", ["status"], ["created_at", "id"], prefix="pay_")
    plans = t.subscription_plans.select(F.col("id").alias("plan_id"), F.col("name").alias("plan_name"))
    confirmed = t.payments.filter(F.col("status") == "confirmed").join(plans, "plan_id")
    last_plan = latest_by(confirmed, "user_id", ["plan_name"], ["confirmed_at", "id"])
    j = (g.join(u, "user_id").join(ins, g.insurance_company_id == ins._ins_id, "left")
         .join(children, "id", "left").join(chats, "id", "left")
         .join(last_payment, "user_id", "left").join(last_plan, "user_id", "left"))
    return j.select(
        "id", "account_code", F.col("full_name").alias("guardian"), "id_number", "gender", "phone", "email",
        "country", "province", "city", "address", "insurance",
        F.col("u_status").alias("status"),
        F.coalesce(text.empty_to_null("plan_name"), F.lit("free")).alias("plan"),
        F.col("pay_status").alias("payment_status"),
        F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
        F.coalesce("chats", F.lit(0)).cast("bigint").alias("chats"),
        F.col("u_created").alias("created_at"),
        "subscription_expires_at",
        subscription_state(F.col("subscription_expires_at"), as_of).alias("subscription_state"),
    )


# Family portal

def portal_chats(t: Tables, guardian_ids: DataFrame) -> DataFrame:
    """Sessions of the given guardians, with only the fields a family portal may show."""
    ids = guardian_ids.select(F.col("guardian_id")).distinct()
    s = t.chat_sessions.join(ids, "guardian_id", "left_semi")
    d = t.dependents.select(F.col("id").alias("dependent_id"), F.col("full_name").alias("_patient"))
    s = facts.with_class_name(s.join(d, "dependent_id", "left"), t.classification)
    return s.select(
        "id",
        F.coalesce("_patient", F.lit("")).alias("patient"),
        triage_of(F.col("class_name")).alias("triage"),
        facts.attention_type("appointment_type").alias("attention_type"),
        text.empty_to_null("summary").alias("ai_summary"),
        F.col("feedback_score").alias("rating"),
        F.col("opened_at").alias("started_at"),
        "closed_at",
        facts.session_status("status", "fsm_state").alias("status"),
    )


def portal_payments(t: Tables, guardian_ids: DataFrame) -> DataFrame:
    """Ledger rows of payments made by the users of the given guardians."""
    ids = guardian_ids.select(F.col("guardian_id").alias("id")).distinct()
    users = t.guardians.join(ids, "id", "left_semi").select("user_id").distinct()
    return _ledger(t).join(users, "user_id", "left_semi").drop("user_id")


SCOPABLE = ("guardian_profiles", "guardian_children", "patient_profiles", "chat_summaries", "payment_ledger")


def scope_to_guardians(t: Tables, view: str, guardian_ids: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """Restrict a guardian-keyed view to the given guardians (a family's own rows).

    ``guardian_ids`` holds a ``guardian_id`` column; the restriction is a semi-join,
    so the ids may be as many as the guardians. Payments are matched through the
    guardian's user; the consultation list is reduced to the portal's fields."""
    ids = guardian_ids.select("guardian_id").distinct()
    if view == "guardian_profiles":
        return guardian_profiles(t, as_of).join(ids.withColumnRenamed("guardian_id", "id"), "id", "left_semi")
    if view == "guardian_children":
        return guardian_children(t).join(ids, "guardian_id", "left_semi")
    if view == "patient_profiles":
        return patient_profiles(t, as_of).join(ids, "guardian_id", "left_semi")
    if view == "chat_summaries":
        return portal_chats(t, ids)
    if view == "payment_ledger":
        return portal_payments(t, ids)
    raise ValueError(f"unknown view {view!r}; expected one of {SCOPABLE}")


def portal_onboarding(t: Tables, only_missing: bool = True) -> DataFrame:
    """Guardians of non-deleted users, optionally only those still without a portal password."""
    u = t.users.filter(F.col("deleted_at").isNull()).select(
        F.col("id").alias("user_id"), "phone_number", "password_hash")
    j = t.guardians.join(u, "user_id")
    has = F.coalesce(F.lower("password_hash").startswith("pbkdf2"), F.lit(False))
    if only_missing:
        j = j.filter(F.col("password_hash").isNotNull() & ~has)
    j = j.select(F.col("id").alias("guardian_id"), F.col("full_name").alias("name"),
                 F.col("phone_number").alias("phone"), has.alias("has_password"))
    return with_position(j, [text.folded("name").asc_nulls_first(), F.col("guardian_id").asc()])


# Catalogues

def plan_catalog(t: Tables) -> DataFrame:
    """Active subscription plans, cheapest first."""
    p = t.subscription_plans.filter(F.col("active"))
    # A fixed price list: the window sees a handful of rows.
    rank = F.row_number().over(Window.orderBy("price_monthly_usd", "id"))
    return p.select("id", "name", "max_dependents", F.col("price_monthly_usd").cast("double").alias("price_monthly"),
                    F.col("price_annual_usd").cast("double").alias("price_annual"), rank.alias("rank"))


def insurer_catalog(t: Tables) -> DataFrame:
    """Active insurers, alphabetical ignoring case and accents."""
    i = t.insurance_companies.filter(F.col("active"))
    # A catalogue of insurers: the window sees a few dozen rows.
    rank = F.row_number().over(Window.orderBy(text.folded("name"), "id"))
    return i.select("id", "name", rank.alias("rank"))
