"""Code tables of the service: how stored codes map to displayed or exported values.

Each map is a literal ``MapType`` column looked up with ``try_element_at``, so
the lookup is a hash probe inside generated code, never a join.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(mapping: dict[str, str], c: Column | str, default: str | Column | None = None) -> Column:
    """``mapping[c]`` with ``default`` for unknown or NULL codes (exact, case-sensitive)."""
    c = F.col(c) if isinstance(c, str) else c
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    hit = F.try_element_at(m, c)
    if default is None:
        return hit
    return F.coalesce(hit, default if isinstance(default, Column) else F.lit(default))


# Guardian relationship: stored Spanish code -> API value (default 'guardian').
RELATIONSHIP_OUT = {"madre": "mother", "padre": "father", "tutor": "guardian", "otro": "guardian",
                    "abuelo": "grandparent"}
# Guardian relationship: API value -> stored Spanish code.
RELATIONSHIP_IN = {"mother": "madre", "father": "padre", "guardian": "tutor", "grandparent": "abuelo"}
# Guardian relationship as printed on the clinical history.
RELATIONSHIP_LABEL = {"madre": "Madre", "padre": "Padre", "tutor": "Tutor/a", "abuelo": "Abuelo/a",
                      "otro": "Otro"}

# Account status of a guardian's user as shown on the guardian list (default 'active').
GUARDIAN_STATUS = {"active": "active", "inactive": "suspended", "suspended": "suspended",
                   "deleted": "inactive"}
# Account status as shown on the patient list (default 'pending').
PATIENT_STATUS = {"active": "active", "inactive": "suspended", "suspended": "suspended"}

# Triage level of a classification name (unknown names read as 'general').
TRIAGE = {"general": "general", "urgente": "urgent", "emergencia": "emergency"}
# Clinical derivation of a classification name.
DERIVATION = {"general": "home", "urgente": "appointment", "emergencia": "emergency"}
# Display label of a triage level on the triage chart.
TRIAGE_LEVEL = {"general": "General", "urgente": "Urgent", "emergencia": "Emergency"}
# Recommended conduct printed on the clinical history (default 'Sin clasificar').
CONDUCT = {"general": "Manejo en casa", "urgente": "Consulta médica", "emergencia": "Urgencias"}

# Payment provider -> payment method shown (default 'yappy').
PAYMENT_METHOD = {"tilopay": "yappy", "yappy": "yappy", "stripe": "stripe"}
# Known payment statuses (anything else shows as 'pending').
PAYMENT_STATUS = {"confirmed": "confirmed", "pending": "pending", "failed": "failed",
                  "refunded": "refunded"}
# Billing cycle -> plan (default 'free').
PLAN = {"annual": "premium_annual", "monthly": "premium_monthly"}

# Message sender role -> transcript role (default 'system').
MESSAGE_ROLE = {"user": "guardian", "guardian": "guardian", "assistant": "bot", "bot": "bot"}

# Stored blood-type code -> printed blood type, and back.
BLOOD_OUT = {"a_pos": "A+", "a_neg": "A-", "b_pos": "B+", "b_neg": "B-", "ab_pos": "AB+",
             "ab_neg": "AB-", "o_pos": "O+", "o_neg": "O-"}
BLOOD_IN = {v: k for k, v in BLOOD_OUT.items()}

# Internal staff role -> dashboard role (default 'Guardian'). These eight are the internal roles.
DASHBOARD_ROLE = {"super_admin": "Admin", "admin": "Admin", "soporte_tecnico": "Admin",
                  "oficial_privacidad": "Admin", "doctor": "Doctor", "auditor_medico": "Doctor",
                  "marketing": "Sales", "gerente_cuenta": "Sales"}
INTERNAL_ROLES = list(DASHBOARD_ROLE)

# Clinical red-flag code -> Spanish label (unknown codes print as themselves).
FLAG_LABEL = {"dificultad_respiratoria": "Dificultad respiratoria", "fiebre_alta": "Fiebre alta",
              "convulsion": "Convulsión", "deshidratacion": "Deshidratación",
              "sangrado": "Sangrado", "letargo": "Letargo / decaimiento"}

# Words that on their own only greet; a message made only of them states no reason.
GREETINGS = ["hola", "holaa", "holaaa", "buenas", "buenos", "dias", "días", "tardes", "noches",
             "hey", "saludos", "que", "tal", "buen", "dia", "día"]

# Accepted input codes of change requests.
ACCOUNT_STATUSES = ["active", "suspended", "inactive"]
GENDERS = ["femenino", "masculino", "otro", "prefiere_no_decir"]
CENTER_TIERS = ["privado_tier1", "css", "publico_minsa"]

# Labels used when a grouped value is missing.
NO_INSURER = "Sin seguro"
NO_COUNTRY = "Sin definir"
NO_GENDER = "prefiere_no_decir"
NOTHING_REPORTED = "Ninguna referida"
