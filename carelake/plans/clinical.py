"""Clinical histories compiled from consultation transcripts, for every child in one job.

Per-session facts (stated reason, last guidance, red flags) are partial
aggregates over the messages grouped by session: ``min_by`` / ``max_by`` on a
struct ordering and ``collect_set`` all combine on the map side, so the
long-running demo session with a large share of all messages never lands
whole in one task. Sessions are then numbered per child with a skew-safe
ordinal and nested per child only for the final export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import codes, dates, text
from carelake.functions.dates import AsOf
from carelake.operators import facts
from carelake.operators.ranking import number_within
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"

REASON_CHARS = 900
GUIDANCE_CHARS = 1400


def informative(content) -> "F.Column":
    """More than 3 words that are not all greetings."""
    w = text.words(content)
    greetings = F.array(*[F.lit(g) for g in codes.GREETINGS])
    return (F.size(w) > 3) & ~F.forall(w, lambda x: F.array_contains(greetings, x))


def session_message_facts(messages: DataFrame) -> DataFrame:
    """Per session: the stated reason and the last guidance, in one pass over the messages.

    reason: the first family message (role exactly 'user' or 'guardian') that is
    informative, else the first family message. guidance: the last message of
    any other role. Order is time, then message id. Redelivered copies of a
    message are identical, so they cannot change a first or last pick."""
    messages = messages.select("id", "session_id", "sender_role", "content", "created_at")
    fam = facts.is_family_role("sender_role")
    content = F.coalesce(F.col("content"), F.lit(""))
    reason_order = F.when(fam, F.struct(~informative(F.col("content")), F.col("created_at"), F.col("id")))
    guidance_order = F.when(~fam, F.struct(F.col("created_at"), F.col("id")))
    agg = messages.groupBy("session_id").agg(
        F.min_by(content, reason_order).alias("_reason"),
        F.max_by(content, guidance_order).alias("_guidance"),
    )
    return agg.select("session_id",
                      F.coalesce(text.ustrip("_reason"), F.lit("")).alias("reason"),
                      F.coalesce(text.ustrip("_guidance"), F.lit("")).alias("guidance"))


def consult_reason(t: Tables) -> DataFrame:
    """Per session, the family's stated reason ('' when the family wrote nothing)."""
    f = session_message_facts(t.messages).select("session_id", "reason")
    s = t.chat_sessions.select(F.col("id").alias("session_id"))
    return s.join(f, "session_id", "left").select("session_id", F.coalesce("reason", F.lit("")).alias("reason"))


def consult_guidance(t: Tables) -> DataFrame:
    """Per session, the last message from any role other than the family, stripped."""
    f = session_message_facts(t.messages).select("session_id", "guidance")
    s = t.chat_sessions.select(F.col("id").alias("session_id"))
    return s.join(f, "session_id", "left").select("session_id",
                                                  F.coalesce("guidance", F.lit("")).alias("guidance"))


def consult_flags(t: Tables) -> DataFrame:
    """Per session with red flags: the distinct codes sorted, and their Spanish labels joined."""
    m = t.messages.select(F.col("id").alias("message_id"), "session_id")
    j = t.message_flags.join(m, "message_id")
    per = j.groupBy("session_id").agg(F.array_sort(F.collect_set("flag_type")).alias("codes"))
    labels = F.transform("codes", lambda c: codes.lookup(codes.FLAG_LABEL, c, c))
    return per.select("session_id", "codes", F.array_join(labels, ", ").alias("labels"))


def clinical_header(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """Per child with a guardian: demographics, age, insurer, history and one guardian's contact.

    The guardian is the primary link first, then the lowest guardian id, picked
    with a partial ``min_by`` rather than a window."""
    g = t.guardians.select(F.col("id").alias("guardian_id"), "user_id", F.col("full_name").alias("guardian_name"),
                           F.col("id_number").alias("guardian_id_number"), "relationship_type", "account_code",
                           "address", "city", "province", F.col("insurance_company_id").alias("g_ins"))
    u = t.users.select(F.col("id").alias("user_id"), F.col("phone_number").alias("phone"))
    gu = g.join(u, "user_id")
    links = t.guardian_dependent.join(gu.select("guardian_id"), "guardian_id", "left_semi")
    chosen = links.groupBy("dependent_id").agg(
        F.min_by("guardian_id", F.struct(~F.coalesce("is_primary", F.lit(False)), F.col("guardian_id")))
        .alias("guardian_id"))
    d = t.dependents.withColumnRenamed("id", "dependent_id")
    j = d.join(chosen, "dependent_id").join(gu, "guardian_id")
    ins = t.insurance_companies.select(F.col("id").alias("_ins_id"), F.col("name").alias("insurance"))
    j = j.withColumn("_ins_id", F.coalesce("insurance_company_id", "g_ins")).join(ins, "_ins_id", "left")
    city = text.empty_to_null("city")
    province = text.empty_to_null("province")
    return j.select(
        "dependent_id",
        F.col("full_name").alias("name"),
        F.col("birthday").alias("birth_date"),
        dates.age_years("birthday", dates.as_of_date(as_of)).alias("age"),
        "id_number",
        F.col("weight_kg").cast("double").alias("weight_kg"),
        codes.lookup(codes.BLOOD_OUT, "blood_type").alias("blood_type"),
        "school",
        "insurance",
        "policy_number",
        F.coalesce(text.empty_to_null("allergies"), F.lit(codes.NOTHING_REPORTED)).alias("allergies"),
        F.coalesce(text.empty_to_null("known_conditions"), F.lit(codes.NOTHING_REPORTED)).alias("known_conditions"),
        "guardian_id",
        "guardian_name",
        "guardian_id_number",
        codes.lookup(codes.RELATIONSHIP_LABEL, "relationship_type").alias("relationship"),
        "phone",
        "account_code",
        "address",
        F.when(city.isNotNull() | province.isNotNull(), F.concat_ws(" · ", city, province)).alias("city_province"),
    )


def clinical_timeline(t: Tables) -> DataFrame:
    """Per (child, session), numbered by opening time: conduct, flags, review, reason and guidance.

    Sessions are numbered on a narrow (child, session, opening time) frame first;
    every other per-session fact is then joined by session id, so all the joins
    share one partitioning by session."""
    s = t.chat_sessions.join(t.dependents.select(F.col("id").alias("dependent_id")), "dependent_id", "left_semi")
    numbered = number_within(s.select("dependent_id", F.col("id").alias("session_id"), "opened_at"), "dependent_id",
                             [F.col("opened_at").asc_nulls_first(), F.col("session_id").asc()])
    s = facts.with_class_name(s, t.classification)
    # Few sessions are reviewed: only those meet the users, and the result joins by session like all other facts.
    users = t.users.select(F.col("id").alias("reviewed_by"), F.col("full_name").alias("reviewer"))
    reviewers = t.chat_sessions.filter(F.col("reviewed_by").isNotNull()).select("id", "reviewed_by").join(users, "reviewed_by").select("id", "reviewer")
    s = s.join(reviewers, "id", "left")
    msg = session_message_facts(t.messages).withColumnRenamed("session_id", "id")
    flags = consult_flags(t).select(F.col("session_id").alias("id"), F.col("labels").alias("_flags"))
    s = s.join(msg, "id", "left").join(flags, "id", "left")
    s = s.join(numbered.select(F.col("session_id").alias("id"), "number"), "id")
    summary = text.empty_to_null("summary")
    return s.select(
        "dependent_id",
        F.col("id").alias("session_id"),
        "number",
        "opened_at",
        codes.lookup(codes.CONDUCT, "class_name", "Sin clasificar").alias("conduct"),
        F.coalesce("_flags", F.lit("")).alias("flags"),
        F.coalesce(F.col("doctor_note") != "", F.lit(False)).alias("reviewed"),
        "doctor_note",
        "reviewer",
        "reviewed_at",
        F.coalesce("tech_failure", F.lit(False)).alias("tech_failure"),
        summary.alias("summary"),
        F.when(summary.isNull(), text.empty_to_null(text.trim_to(F.coalesce("reason", F.lit("")), REASON_CHARS)))
        .alias("reason"),
        F.when(summary.isNull(), text.empty_to_null(text.trim_to(F.coalesce("guidance", F.lit("")), GUIDANCE_CHARS)))
        .alias("guidance"),
    )


def clinical_history_export(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """One row per child with a guardian: the header as a struct, the number of sessions and the
    document's file name. The numbered timeline stays a flat table keyed by child
    (``clinical_timeline``) and is written beside the headers by ``write_clinical_histories``, so a
    child with very many sessions never becomes one oversized record."""
    header = clinical_header(t, as_of)
    counts = t.chat_sessions.filter(F.col("dependent_id").isNotNull()).groupBy("dependent_id").agg(
        F.count(F.lit(1)).alias("sessions"))
    out = header.join(counts, "dependent_id", "left")
    return out.select(
        "dependent_id",
        F.struct(*[F.col(c) for c in header.columns]).alias("header"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.concat(F.lit("historia-clinica-"), text.slug("name"), F.lit("-"), F.col("dependent_id"), F.lit(".json")).alias("file_name"),
    )


def write_clinical_histories(t: Tables, out: str, as_of: AsOf = AS_OF) -> dict[str, str]:
    """Write every child's history as JSON lines: headers, and the timeline sorted by child and
    number so one child's entries are contiguous. Returns the two folders, which must not exist yet."""
    out = out.rstrip("/")
    paths = {"headers": f"{out}/headers", "timeline": f"{out}/timeline"}
    clinical_history_export(t, as_of).write.json(paths["headers"])
    (clinical_timeline(t).repartitionByRange("dependent_id").sortWithinPartitions("dependent_id", "number")
     .write.json(paths["timeline"]))
    return paths
