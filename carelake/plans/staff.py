"""Internal users and the care-centre, specialty and geography catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes, text
from carelake.sources.tables import Tables


def staff_directory(t: Tables, role: str | None = None, dashboard_only: bool = False) -> DataFrame:
    """Non-deleted internal users with dashboard role, credential and access flags, licence and specialty.

    ``dashboard_only`` replaces the role test with "has dashboard access"; the
    password hash itself is never emitted, only whether one is set."""
    u = t.users.filter(F.col("deleted_at").isNull())
    if dashboard_only:
        u = u.filter(F.coalesce(F.col("dashboard_access"), F.lit(False)))
    else:
        u = u.filter(F.col("role") != "guardian")
        if role:
            u = u.filter(F.col("role") == role)
    doc = t.users_doctor.select(F.col("user_id").alias("id"), "license_id", "specialty")
    j = u.join(doc, "id", "left")
    return j.select(
        "id",
        F.col("full_name").alias("name"),
        "email",
        F.col("phone_number").alias("phone"),
        "role",
        codes.lookup(codes.DASHBOARD_ROLE, "role", "Guardian").alias("dashboard_role"),
        "status",
        "is_active",
        "dashboard_access",
        F.coalesce(F.col("password_hash") != "", F.lit(False)).alias("has_password"),
        "must_change_password",
        "id_number",
        "license_id",
        "specialty",
        "created_at",
        "last_login_at",
    )


def staff_centers(t: Tables) -> DataFrame:
    """Per user, the centres {id, name, city} of active affiliations, sorted by name then id."""
    a = t.doctor_hospital_affiliations.withColumnRenamed("doctor_id", "user_id").filter(F.coalesce(F.col("active"), F.lit(False))).distinct()
    h = t.hospitals.select(F.col("id").alias("hospital_id"), "name", "city")
    j = a.join(h, "hospital_id")
    item = F.struct(F.col("name").alias("_k"), F.col("hospital_id").alias("_id"),
                    F.struct(F.col("hospital_id").alias("id"), "name", "city").alias("c"))
    per = j.groupBy("user_id").agg(F.array_sort(F.collect_list(item)).alias("_c"))
    return per.select("user_id", F.transform("_c", lambda x: x["c"]).alias("centers"))


def center_type(name_col: str = "name"):
    """'Clinic' when the name mentions a clinic, else 'Emergency' for urgent care, else 'Hospital'."""
    n = F.lower(F.coalesce(F.col(name_col), F.lit("")))
    return (F.when(n.contains("clínic") | n.contains("clinic"), "Clinic")
            .when(n.contains("urgenc"), "Emergency").otherwise("Hospital"))


def center_directory(t: Tables, include_inactive: bool = False) -> DataFrame:
    """Care centres with derived type, contact fields, tier and recommendation, alphabetical."""
    h = t.hospitals
    if not include_inactive:
        h = h.filter(F.coalesce(F.col("active"), F.lit(False)))
    return h.select(
        "id", "name", center_type().alias("type"),
        F.coalesce("city", F.lit("")).alias("city"),
        F.coalesce("address", F.lit("")).alias("address"),
        F.coalesce("phone", F.lit("")).alias("phone"),
        "tier", F.lit("24/7").alias("hours"),
        F.coalesce("recommended", F.lit(False)).alias("recommended"),
    ).orderBy(text.folded("name"), "id")


def specialty_catalog(t: Tables) -> DataFrame:
    """All specialty names, alphabetical ignoring case and accents."""
    # A catalogue: the window sees one row per specialty.
    rank = F.row_number().over(Window.orderBy(text.folded("name"), "id"))
    return t.specialties.select("id", "name", rank.alias("rank"))


def geo_catalog(t: Tables) -> DataFrame:
    """Active countries with the sorted names of their active states ([] when none)."""
    c = t.countries.filter(F.coalesce(F.col("active"), F.lit(False)))
    s = (t.states.filter(F.coalesce(F.col("active"), F.lit(False)))
         .groupBy(F.col("country_code").alias("code")).agg(F.sort_array(F.collect_list("name")).alias("states")))
    j = c.join(s, "code", "left")
    return j.select("code", "name", "phone_code",
                    F.coalesce("states", F.array().cast("array<string>")).alias("states")).orderBy(
        text.folded("name"), "code")
