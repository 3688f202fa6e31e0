"""Batch changes to staff users, their care-centre affiliations and the centre and specialty catalogues.

Same shape as ``carelake.plans.changes``: validate every request first,
return the new tables, the rejects and one outcome row per request.
Within a batch, requests are decided as if they came one after another; uniqueness against
the table is an anti-join on the normalised value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes, dates, text
from carelake.functions.dates import AsOf
from carelake.operators.ranking import stable
from carelake.operators.relational import attach, flag_join
from carelake.plans import changes
from carelake.plans.changes import AS_OF, ChangeResult, fold_last, guard_admin_changes, new_id, rejects_of
from carelake.sources import schemas
from carelake.sources.tables import Tables


def _opt(df: DataFrame, c: str, typ: str = "string") -> Column:
    return F.col(c) if c in df.columns else F.lit(None).cast(typ)


def clean_centers(c: Column) -> Column:
    """Centre ids with blanks and repeats dropped (NULL list stays NULL = unchanged)."""
    return F.array_distinct(F.filter(F.transform(c, lambda x: text.ustrip(x)), lambda x: x != ""))


def flag_unknown_centers(t: Tables, requests: DataFrame) -> DataFrame:
    """Add ``_lost``: whether a request (seq, centers) names a centre that doesn't exist."""
    wanted = requests.select("seq", F.explode(clean_centers(F.col("centers"))).alias("id"))
    lost = wanted.join(t.hospitals.select("id"), "id", "left_anti").select("seq").distinct()
    return flag_join(requests, "seq", lost, "seq", "_lost")


def replace_affiliations(t: Tables, rows: DataFrame) -> ChangeResult:
    """Replace each user's set of affiliated centres; ``[]`` empties it.

    ``rows``: seq, user_id, centers (array of centre ids). Unknown users are
    not_found; a set naming an unknown centre is invalid and changes nothing.
    Of several rows for one user the last by seq wins. Re-applying a batch
    changes nothing further."""
    live = t.users.filter(F.col("deleted_at").isNull()).select(F.col("id").alias("user_id"), F.lit(True).alias("_live"))
    r = rows.select("seq", "user_id", clean_centers(F.col("centers")).alias("centers")).join(live, "user_id", "left")
    r = flag_unknown_centers(t, r)
    outcome = (F.when(F.col("_live").isNull(), "not_found")
               .when(F.col("centers").isNull() | F.col("_lost"), "invalid")
               .otherwise("accepted"))
    r = r.withColumn("outcome", outcome)
    last = (r.filter(F.col("outcome") == "accepted").groupBy("user_id")
            .agg(F.max_by("centers", F.col("seq")).alias("centers")))
    last = last.withColumnRenamed("user_id", "doctor_id")
    kept = t.doctor_hospital_affiliations.join(last.select("doctor_id"), "doctor_id", "left_anti")
    new = last.select("doctor_id", F.explode("centers").alias("hospital_id"), F.lit(True).alias("active"))
    outcomes = r.select(F.col("seq").cast("bigint"), "user_id", "outcome", F.size("centers").alias("centers"))
    return ChangeResult({"doctor_hospital_affiliations": kept.unionByName(new)},
                        rejects_of(outcomes, detail=F.lit("unknown user or centre")), outcomes)


def refused_claims(claims: DataFrame) -> DataFrame:
    """Requests (``seq``) that can't have all they claim, if requests are decided one after another.

    ``claims``: seq, value, owner. A request is refused if an earlier accepted one gave one of its values to another
    owner; what a refused request claims stays free. All requests that come first for each of their values are
    accepted at once, those that clash with them are refused, and the rest goes into the next round."""
    wanted = claims.filter("value is not null").distinct()
    contested = wanted.groupBy("value").agg(F.count_distinct("owner").alias("_owners")).filter("_owners > 1").select("value")
    left = stable(wanted.join(contested, "value", "left_semi"))
    refused = left.select("seq").limit(0)
    while not left.isEmpty():
        firsts = left.groupBy("value").agg(F.min("seq").alias("_first"))
        ready = left.join(firsts, "value").groupBy("seq").agg(F.bool_and(F.col("seq") == F.col("_first")).alias("_ready")).filter("_ready")
        accepted = stable(left.join(ready.select("seq"), "seq", "left_semi"))
        given = accepted.select("value", F.col("owner").alias("_holder"))
        losers = stable(left.join(given, "value").filter("_holder <> owner").select("seq").distinct())
        refused = refused.union(losers)
        left = stable(left.join(accepted.select("seq").union(losers), "seq", "left_anti"))
    return refused


def _phone_digits(c: Column) -> Column:
    return text.digits_only(c)


def ingest_staff(t: Tables, rows: DataFrame, as_of: AsOf = AS_OF, batch_id: str = "batch") -> ChangeResult:
    """Create internal users: internal role required; email (lower-cased) and phone digits
    unique among non-deleted users and within the batch; a missing phone becomes
    'dash-' + 12 id characters; active with dashboard access unless told otherwise. Doctors
    get a doctor row (licence '' by default). No credential is created. Centres, when
    given, are linked as with ``replace_affiliations``; an unknown one makes the request invalid.
    Valid requests are decided one after another: a refused one leaves its email and phone to later ones."""
    ts = dates.as_of_ts(as_of)
    r = rows.select(
        "seq",
        new_id(batch_id, "staff", F.col("seq")).alias("user_id"),
        F.lower(text.ustrip(_opt(rows, "email"))).alias("email"),
        text.ustrip(_opt(rows, "full_name")).alias("full_name"),
        _opt(rows, "role").alias("role"),
        _phone_digits(_opt(rows, "phone")).alias("_digits"),
        _opt(rows, "phone").alias("_phone"),
        _opt(rows, "dashboard_access", "boolean").alias("_access"),
        _opt(rows, "license_id").alias("license_id"),
        _opt(rows, "specialty").alias("specialty"),
        _opt(rows, "id_number").alias("id_number"),
        _opt(rows, "centers", "array<string>").alias("centers"),
    )
    live = t.users.filter(F.col("deleted_at").isNull())
    taken_email = live.select(F.lower(text.ustrip("email")).alias("email")).distinct().withColumn("_email_taken", F.lit(True))
    taken_phone = (live.select(_phone_digits(F.col("phone_number")).alias("_digits")).filter(F.col("_digits") != "")
                   .distinct().withColumn("_phone_taken", F.lit(True)))
    r = flag_unknown_centers(t, r).join(taken_email, "email", "left").join(taken_phone, "_digits", "left")
    has_phone = F.coalesce(F.col("_digits") != "", F.lit(False))
    r = r.withColumn("_pre", F.when(~F.coalesce(F.col("role").isin(*codes.INTERNAL_ROLES), F.lit(False))
                                    | F.coalesce(F.col("email") == "", F.lit(True)) | F.col("_lost"), "invalid")
                     .when(F.col("_email_taken").isNotNull() | (has_phone & F.col("_phone_taken").isNotNull()), "conflict"))
    r = stable(r)
    contacts = F.explode(F.array(F.concat(F.lit("mail "), "email"), F.when(has_phone, F.concat(F.lit("phone "), "_digits"))))
    late = refused_claims(r.filter("_pre is null").select("seq", contacts.alias("value"), F.col("seq").alias("owner")))
    r = flag_join(r, "seq", late, "seq", "_late")
    r = stable(r.withColumn("outcome", F.coalesce("_pre", F.when(F.col("_late"), "conflict"), F.lit("accepted"))))
    phone = F.when(has_phone, F.col("_digits")).otherwise(
        F.concat(F.lit("dash-"), F.substring(F.regexp_replace("user_id", "-", ""), 1, 12)))
    ok = r.filter(F.col("outcome") == "accepted").withColumn("phone_number", phone)
    new_users = ok.select(
        F.col("user_id").alias("id"), "email", "phone_number", F.lit(None).cast("string").alias("password_hash"),
        "full_name", "role", F.lit("active").alias("status"), F.lit(True).alias("is_active"),
        F.coalesce("_access", F.lit(True)).alias("dashboard_access"), F.lit(False).alias("must_change_password"),
        F.lit(0).alias("free_sessions_used"), "id_number", F.lit(None).cast("timestamp_ntz").alias("subscription_expires_at"),
        ts.alias("created_at"), ts.alias("updated_at"), F.lit(None).cast("timestamp_ntz").alias("last_login_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"))
    doctors = ok.filter(F.col("role") == "doctor").select(
        "user_id", "full_name", F.coalesce("license_id", F.lit("")).alias("license_id"), "specialty")
    users = t.users.unionByName(new_users.select(*schemas.USERS.fieldNames()))
    tables = {"users": users, "users_doctor": t.users_doctor.unionByName(doctors)}
    links = ok.filter(F.col("centers").isNotNull()).select("seq", "user_id", "centers")
    aff = replace_affiliations(t.replace(users=users), links)
    tables["doctor_hospital_affiliations"] = aff.tables["doctor_hospital_affiliations"]
    outcomes = r.select(F.col("seq").cast("bigint"), F.when(F.col("outcome") == "accepted", F.col("user_id")).alias("user_id"),
                        "outcome", "email")
    return ChangeResult(tables, rejects_of(outcomes), outcomes)


def patch_staff(t: Tables, rows: DataFrame, as_of: AsOf = AS_OF, self_service: bool = False) -> ChangeResult:
    """Patch non-deleted internal users; NULL fields are unchanged.

    Fields: full_name, email (unique among other non-deleted users), role (internal),
    status (also sets is_active), id_number, dashboard_access, license_id and specialty
    (mirrored to an existing doctor row only), centers. ``self_service`` allows only a
    non-blank name, an email with '@' and a dot after it, a phone (ignored when it has no
    digits) and centres. Emails and phones must differ from those of other users and, within the
    batch, from those that an earlier accepted request gives someone else. An unknown centre is invalid.
    Demoting, deactivating or locking out goes through ``guard_admin_changes``; one may demote
    oneself, but not deactivate or lock oneself out."""
    ts = dates.as_of_ts(as_of)
    r = rows.select(
        "seq", "user_id", _opt(rows, "actor_id").alias("actor_id"),
        text.ustrip(_opt(rows, "full_name")).alias("full_name"),
        F.lower(text.ustrip(_opt(rows, "email"))).alias("email"),
        _phone_digits(_opt(rows, "phone")).alias("phone"),
        (F.lit(None).cast("string") if self_service else _opt(rows, "role")).alias("role"),
        (F.lit(None).cast("string") if self_service else F.lower(text.ustrip(_opt(rows, "status")))).alias("status"),
        (F.lit(None).cast("string") if self_service else _opt(rows, "id_number")).alias("id_number"),
        (F.lit(None).cast("boolean") if self_service else _opt(rows, "dashboard_access", "boolean")).alias("dashboard_access"),
        (F.lit(None).cast("string") if self_service else _opt(rows, "license_id")).alias("license_id"),
        (F.lit(None).cast("string") if self_service else _opt(rows, "specialty")).alias("specialty"),
        _opt(rows, "centers", "array<string>").alias("centers"),
    )
    r = r.withColumn("phone", F.when(F.col("phone") != "", F.col("phone")))
    staff = t.users.filter(F.col("deleted_at").isNull() & (F.col("role") != "guardian"))
    cur = staff.select(F.col("id").alias("user_id"), F.col("role").alias("_role"), F.col("status").alias("_status"),
                       F.col("dashboard_access").alias("_access"))
    r = r.join(cur, "user_id", "left")
    live = t.users.filter(F.col("deleted_at").isNull())
    email, phone = F.lower(text.ustrip("email")), F.nullif(_phone_digits(F.col("phone_number")), F.lit(""))

    def contacts(df: DataFrame, mail: Column, number: Column, owner: str, *more: str) -> DataFrame:
        """A row per contact value, marked by its kind."""
        values = F.array(F.concat(F.lit("mail "), mail), F.concat(F.lit("phone "), number))
        return df.select(F.explode(values).alias("contact"), F.col(owner).alias("owner"), *more).filter("contact is not null")

    asked = contacts(r, F.col("email"), F.col("phone"), "user_id", "seq")
    held = contacts(live, email, phone, "id").withColumnRenamed("owner", "holder")
    r = flag_join(r, "seq", asked.join(held, "contact").filter("holder <> owner").select("seq").distinct(), "seq", "_clash")
    r = flag_unknown_centers(t, r)
    bad_email = F.col("email").isNotNull() & ~F.col("email").rlike("^[^@]+@[^@]*\\.[^@]*$") if self_service \
        else F.col("email").isNotNull() & (F.col("email") == "")
    bad = ((F.col("role").isNotNull() & ~F.col("role").isin(*codes.INTERNAL_ROLES))
           | (F.col("status").isNotNull() & ~F.col("status").isin(*codes.ACCOUNT_STATUSES))
           | (F.col("full_name").isNotNull() & (F.col("full_name") == "")) | bad_email | F.col("_lost"))
    demotes = (F.col("_role") == "super_admin") & F.col("role").isNotNull() & (F.col("role") != "super_admin")
    shuts_out = F.coalesce(F.col("status") != "active", F.lit(False)) | F.coalesce(~F.col("dashboard_access"), F.lit(False))
    r = r.withColumn("removes_access", F.coalesce(demotes, F.lit(False)) | shuts_out)
    pre = (F.when(F.col("_role").isNull(), "not_found").when(bad, "invalid").when(F.col("_clash"), "conflict"))
    # Later steps read the judged requests several times; kept as files, they are judged once.
    r = stable(r.withColumn("_pre", pre))
    own = F.coalesce(shuts_out & (F.col("user_id") == F.col("actor_id")), F.lit(False))
    claims = stable(asked.withColumnRenamed("contact", "value").join(r.filter(F.col("_pre").isNull() & ~own).select("seq", "removes_access"), "seq"))
    removals = r.filter(F.col("_pre").isNull() & F.col("removes_access")).select(
        "seq", "user_id", F.when(shuts_out, F.col("actor_id")).alias("actor_id"), "removes_access")
    while True:
        late = refused_claims(claims.select("seq", "value", "owner"))
        guarded = stable(guard_admin_changes(t, removals.join(late, "seq", "left_anti")))
        # What the guard refuses leaves its contacts to others. That may change later decisions, so the first one
        # counts; for the same administrator all further ones are refused too.
        lost = guarded.filter("outcome <> 'accepted'").join(claims, "seq", "left_semi").agg(F.min_by(F.struct("seq", "user_id"), "seq").alias("x")).first().x
        if lost is None:
            break
        claims = stable(claims.filter(~(F.col("removes_access") & (F.col("owner") == lost.user_id) & (F.col("seq") >= lost.seq))))
    given = claims.join(late, "seq", "left_anti").select(F.col("value").alias("contact"), F.col("owner").alias("holder"), F.col("seq").alias("_since"))
    late = asked.join(given, "contact").filter("holder <> owner and _since < seq").select("seq").distinct()
    r = flag_join(r, "seq", late, "seq", "_late").withColumn("_pre", F.coalesce("_pre", F.when(F.col("_late"), "conflict")))
    r = r.join(guarded.select("seq", F.col("outcome").alias("_guard")), "seq", "left")
    r = stable(r.withColumn("outcome", F.coalesce("_pre", "_guard", F.lit("accepted"))))
    fields = ["full_name", "email", "phone", "role", "status", "id_number", "dashboard_access", "license_id", "specialty"]
    ok = r.filter(F.col("outcome") == "accepted")
    folded = fold_last(ok, "user_id", fields).select(F.col("user_id").alias("_uid"), *[F.col(f).alias(f"n_{f}") for f in fields])
    u = t.users.join(folded, t.users.id == F.col("_uid"), "left")
    hit = F.col("_uid").isNotNull()
    mapping = {"full_name": "n_full_name", "email": "n_email", "phone_number": "n_phone", "role": "n_role",
               "status": "n_status", "id_number": "n_id_number", "dashboard_access": "n_dashboard_access"}
    cols = []
    for c in schemas.USERS.fieldNames():
        if c in mapping:
            cols.append(F.coalesce(F.col(mapping[c]), F.col(c)).alias(c))
        elif c == "is_active":
            cols.append(F.when(F.col("n_status").isNotNull(), F.col("n_status") == "active").otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, ts).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    users = u.select(*cols)
    d = t.users_doctor.join(folded, t.users_doctor.user_id == F.col("_uid"), "left")
    doctors = d.select("user_id", F.coalesce("n_full_name", "full_name").alias("full_name"),
                       F.coalesce("n_license_id", "license_id").alias("license_id"),
                       F.coalesce("n_specialty", "specialty").alias("specialty"))
    tables = {"users": users, "users_doctor": doctors}
    links = ok.filter(F.col("centers").isNotNull()).select("seq", "user_id", "centers")
    tables["doctor_hospital_affiliations"] = replace_affiliations(t, links).tables["doctor_hospital_affiliations"]
    outcomes = r.select(F.col("seq").cast("bigint"), "user_id", "outcome")
    return ChangeResult(tables, rejects_of(outcomes), outcomes)


def upsert_centers(t: Tables, rows: DataFrame, batch_id: str = "batch", as_of: AsOf = AS_OF) -> ChangeResult:
    """Insert and patch care centres.

    ``rows``: seq, op ('insert' or 'patch'), id, name, city, address, phone, tier,
    recommended, country. Names and cities are trimmed. Inserts need both, replace an
    unknown tier by 'publico_minsa', default the country to 'Panamá' and start active.
    Patches change what they give; an unknown tier is invalid there; an unknown id is
    not_found. Of several patches to one centre the last value of each field by seq holds."""
    r = rows.select("seq", "op", *[_opt(rows, c).alias(c) for c in ("id", "name", "city", "address", "phone", "tier",
                                                                     "country")],
                    _opt(rows, "recommended", "boolean").alias("recommended"))
    r = r.withColumns({c: F.nullif(text.ustrip(c), F.lit("")) for c in ("name", "city")})
    known = t.hospitals.select("id", F.lit(True).alias("_known"))
    r = r.join(known, "id", "left")
    tier_ok = F.col("tier").isNull() | F.col("tier").isin(*codes.CENTER_TIERS)
    outcome = (F.when(F.col("op") == "insert", F.when(F.col("name").isNull() | F.col("city").isNull(), "invalid").otherwise("accepted"))
               .when(F.col("_known").isNull(), "not_found").when(~tier_ok, "invalid").otherwise("accepted"))
    r = r.withColumn("outcome", outcome)
    ins = r.filter((F.col("outcome") == "accepted") & (F.col("op") == "insert")).select(
        new_id(batch_id, "center", F.col("seq")).alias("id"), "name", "city", "address", "phone",
        F.when(F.col("tier").isin(*codes.CENTER_TIERS), F.col("tier")).otherwise("publico_minsa").alias("tier"),
        F.coalesce("country", F.lit("Panamá")).alias("country"),
        F.coalesce("recommended", F.lit(False)).alias("recommended"), F.lit(True).alias("active"),
        dates.as_of_ts(as_of).alias("created_at"))
    fields = ["name", "city", "address", "phone", "tier", "recommended"]
    patches = fold_last(r.filter((F.col("outcome") == "accepted") & (F.col("op") == "patch")), "id", fields)
    p = patches.select(F.col("id").alias("_pid"), *[F.col(f).alias(f"n_{f}") for f in fields])
    h = t.hospitals.join(p, t.hospitals.id == F.col("_pid"), "left")
    patched = h.select(*[F.coalesce(F.col(f"n_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
                         for c in schemas.HOSPITALS.fieldNames()])
    outcomes = r.select(F.col("seq").cast("bigint"), "op", "id", "outcome")
    return ChangeResult({"hospitals": patched.unionByName(ins.select(*schemas.HOSPITALS.fieldNames()))},
                        rejects_of(outcomes), outcomes)


def upsert_specialties(t: Tables, rows: DataFrame) -> ChangeResult:
    """Add, rename and hard-delete specialties in seq order.

    ``rows``: seq, op ('insert', 'rename' or 'delete'), id, name. Names are trimmed;
    a name equal, ignoring case and accents, to another existing name or to an
    earlier accepted one is a conflict; deleting a specialty some doctor row names
    is a conflict; an unknown id is not_found. New ids follow the current maximum."""
    sp = t.specialties
    r = rows.select("seq", "op", F.col("id").cast("int").alias("id"), text.ustrip(_opt(rows, "name")).alias("name"))
    known = sp.select("id", F.col("name").alias("_old"), F.lit(True).alias("_known"))
    r = r.join(known, "id", "left")
    existing = sp.select(text.folded("name").alias("_fold"), F.col("id").alias("_owner"))
    named = r.filter(F.col("op").isin("insert", "rename") & F.col("name").isNotNull()).withColumn(
        "_fold", text.folded("name"))
    clash = (named.join(existing, "_fold").filter(F.col("_owner") != F.coalesce("id", F.lit(-1)))
             .select("seq").distinct().withColumn("_clash", F.lit(True)))
    free = named.filter((F.col("op") == "insert") | F.col("_known").isNotNull()).join(clash, "seq", "left_anti")
    first = free.groupBy("_fold").agg(F.min("seq").alias("_first"))
    later = free.join(first, "_fold").filter(F.col("seq") != F.col("_first")).select("seq").withColumn("_dup", F.lit(True))
    used = t.users_doctor.select(text.folded("specialty").alias("_used")).distinct().withColumn("_ref", F.lit(True))
    r = r.join(clash, "seq", "left").join(later, "seq", "left")
    r = r.join(used, text.folded("_old") == F.col("_used"), "left")
    outcome = (F.when((F.col("op") != "insert") & F.col("_known").isNull(), "not_found")
               .when((F.col("op") != "delete") & F.col("name").isNull(), "invalid")
               .when((F.col("op") == "delete") & F.col("_ref").isNotNull(), "conflict")
               .when(F.col("_clash").isNotNull() | F.col("_dup").isNotNull(), "conflict")
               .otherwise("accepted"))
    r = r.withColumn("outcome", outcome)
    ok = r.filter(F.col("outcome") == "accepted")
    max_id = sp.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max"))
    # Inserts of one batch: a small, batch-sized ordering.
    new_rows = (attach(ok.filter(F.col("op") == "insert"), max_id)
                .select((F.col("_max") + F.row_number().over(Window.orderBy("seq"))).cast("int").alias("id"), "name"))
    renames = fold_last(ok.filter(F.col("op") == "rename"), "id", ["name"]).select(
        F.col("id").alias("_rid"), F.col("name").alias("_new"))
    deleted = ok.filter(F.col("op") == "delete").select(F.col("id").alias("_did")).distinct()
    kept = sp.join(deleted, sp.id == F.col("_did"), "left_anti").join(renames, F.col("id") == F.col("_rid"), "left")
    kept = kept.select("id", F.coalesce("_new", "name").alias("name"))
    outcomes = r.select(F.col("seq").cast("bigint"), "op", "id", "outcome")
    return ChangeResult({"specialties": kept.unionByName(new_rows)}, rejects_of(outcomes), outcomes)


def upsert_catalog(t: Tables, kind: str, rows: DataFrame) -> ChangeResult:
    """Catalogue changes by kind: 'insurers' (add, rename, (de)activate) or 'specialties'
    (add, rename, delete)."""
    if kind == "insurers":
        return changes.upsert_insurers(t, rows)
    if kind == "specialties":
        return upsert_specialties(t, rows)
    raise ValueError("kind must be 'insurers' or 'specialties'")


def soft_delete(t: Tables, kind: str, ids: DataFrame, as_of: AsOf = AS_OF) -> ChangeResult:
    """Soft deletes by kind: 'guardian' (ids: seq, guardian_id), 'staff' (seq, user_id, actor_id,
    under the last-administrator guard), 'center' or 'insurer' (seq, id; set inactive)."""
    if kind == "guardian":
        return changes.soft_delete_guardians(t, ids, as_of)
    if kind == "staff":
        return changes.soft_delete_staff(t, ids, as_of)
    if kind == "center":
        return changes.deactivate(t, "hospitals", ids)
    if kind == "insurer":
        return changes.deactivate(t, "insurance_companies", ids)
    raise ValueError("kind must be 'guardian', 'staff', 'center' or 'insurer'")
