"""Declared schemas of the domain tables.

Every table is read with an explicit ``StructType`` so that a changed or
partially written file fails loudly instead of silently re-typing a column.
Timestamps are naive wall-clock times (``TIMESTAMP_NTZ``); money and model
cost stay decimal until the final projection.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


USERS = _schema(
    ("id", S), ("email", S), ("phone_number", S), ("password_hash", S), ("full_name", S),
    ("role", S), ("status", S), ("is_active", B), ("dashboard_access", B),
    ("must_change_password", B), ("free_sessions_used", I), ("id_number", S),
    ("subscription_expires_at", TS), ("created_at", TS), ("updated_at", TS),
    ("last_login_at", TS), ("deleted_at", TS),
)

GUARDIANS = _schema(
    ("id", S), ("user_id", S), ("full_name", S), ("relationship_type", S), ("account_code", S),
    ("gender", S), ("id_number", S), ("address", S), ("country", S), ("province", S),
    ("city", S), ("insurance_company_id", I), ("policy_number", S), ("created_at", TS),
)

DEPENDENTS = _schema(
    ("id", S), ("full_name", S), ("birthday", D), ("css_number", S), ("id_number", S),
    ("school", S), ("blood_type", S), ("weight_kg", T.DecimalType(5, 2)),
    ("weight_input_unit", S), ("known_conditions", S), ("allergies", S),
    ("insurance_company_id", I), ("policy_number", S), ("created_at", TS),
)

GUARDIAN_DEPENDENT = _schema(("guardian_id", S), ("dependent_id", S), ("is_primary", B))

CHAT_SESSIONS = _schema(
    ("id", S), ("guardian_id", S), ("dependent_id", S), ("classification_id", I),
    ("hospital_id", S), ("appointment_type", S), ("status", S), ("fsm_state", S),
    ("summary", S), ("feedback_score", I), ("er_confirmed", B), ("tech_failure", B),
    ("doctor_note", S), ("reviewed_by", S), ("reviewed_at", TS), ("opened_at", TS),
    ("closed_at", TS),
)

MESSAGES = _schema(
    ("id", S), ("session_id", S), ("sender_role", S), ("content", S), ("content_type", S),
    ("created_at", TS),
)

MESSAGE_FLAGS = _schema(("message_id", S), ("flag_type", S))

PAYMENTS = _schema(
    ("id", S), ("user_id", S), ("plan_id", S), ("billing_cycle", S), ("provider", S),
    ("provider_txn_id", S), ("amount_usd", T.DecimalType(12, 2)), ("status", S),
    ("created_at", TS), ("confirmed_at", TS),
)

AI_MODEL_RUNS = _schema(
    ("id", L), ("session_id", S), ("input_tokens", I), ("output_tokens", I),
    ("cost_usd", T.DecimalType(12, 6)), ("latency_ms", I), ("created_at", TS),
)

CLASSIFICATION = _schema(("id", I), ("name", S))

SUBSCRIPTION_PLANS = _schema(
    ("id", S), ("name", S), ("max_dependents", I), ("price_monthly_usd", T.DecimalType(12, 2)),
    ("price_annual_usd", T.DecimalType(12, 2)), ("active", B),
)

INSURANCE_COMPANIES = _schema(("id", I), ("name", S), ("active", B))

# Care-centre, staff and geography catalogues. The operational database has
# them; extracts may not, in which case they load as empty tables.
HOSPITALS = _schema(
    ("id", S), ("name", S), ("city", S), ("address", S), ("phone", S), ("tier", S),
    ("country", S), ("recommended", B), ("active", B), ("created_at", TS),
)

SPECIALTIES = _schema(("id", I), ("name", S))

USERS_DOCTOR = _schema(("user_id", S), ("full_name", S), ("license_id", S), ("specialty", S))

DOCTOR_HOSPITAL_AFFILIATIONS = _schema(("doctor_id", S), ("hospital_id", S), ("active", B))

COUNTRIES = _schema(("code", S), ("name", S), ("phone_code", S), ("active", B))

STATES = _schema(("id", I), ("country_code", S), ("name", S), ("active", B))

# Tables every extract carries, then the optional catalogues.
CORE_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "guardians": GUARDIANS,
    "dependents": DEPENDENTS,
    "guardian_dependent": GUARDIAN_DEPENDENT,
    "chat_sessions": CHAT_SESSIONS,
    "messages": MESSAGES,
    "message_flags": MESSAGE_FLAGS,
    "payments": PAYMENTS,
    "ai_model_runs": AI_MODEL_RUNS,
    "classification": CLASSIFICATION,
    "subscription_plans": SUBSCRIPTION_PLANS,
    "insurance_companies": INSURANCE_COMPANIES,
}

OPTIONAL_TABLES: dict[str, T.StructType] = {
    "hospitals": HOSPITALS,
    "specialties": SPECIALTIES,
    "users_doctor": USERS_DOCTOR,
    "doctor_hospital_affiliations": DOCTOR_HOSPITAL_AFFILIATIONS,
    "countries": COUNTRIES,
    "states": STATES,
}

ALL_TABLES: dict[str, T.StructType] = {**CORE_TABLES, **OPTIONAL_TABLES}

# Primary key of each keyed table; the two bridge tables have none.
KEYS: dict[str, str] = {
    "users": "id",
    "guardians": "id",
    "dependents": "id",
    "chat_sessions": "id",
    "messages": "id",
    "payments": "id",
    "ai_model_runs": "id",
    "classification": "id",
    "subscription_plans": "id",
    "insurance_companies": "id",
    "hospitals": "id",
    "specialties": "id",
    "users_doctor": "user_id",
    "countries": "code",
    "states": "id",
}
