"""Dashboard metrics: accounts, conversion, revenue, satisfaction, triage and retention.

Each metric is a lazy DataFrame over the snapshot's tables. Multi-figure
metrics compute one conditional aggregate per table (one scan each) and put
the one-row results side by side. Grouped metrics return one row per group;
they are small (bounded by months, weeks, insurers or code values), so their
final ordering and ordinal windows are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes, dates, numbers, text
from carelake.functions.dates import AsOf
from carelake.operators import facts
from carelake.operators.relational import attach, flag_join, keys_of, latest_by, one_row, table_sized
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"

_EMERGENCY = "emergencia"


def _count(name: str = "n"):
    return F.count(F.lit(1)).alias(name)


def summary(t: Tables, answered: DataFrame | None = None) -> DataFrame:
    """Headline figures over live guardian accounts, payments and sessions (one row).

    ``answered``: the answered sessions, where they are known already."""
    answered = facts.answered_sessions(t.messages) if answered is None else answered
    payers = facts.confirmed_payers(t.payments)
    live = facts.live_guardian_users(t.users).select("id", "status")
    accounts = flag_join(live, "id", payers, "user_id", "premium").agg(
        _count("accounts_total"),
        F.count_if(F.col("status") == "active").alias("accounts_active"),
        F.count_if("premium").alias("accounts_premium"),
    )
    revenue = t.payments.filter(F.col("status") == "confirmed").agg(
        numbers.money(F.sum("amount_usd")).alias("revenue_usd"))

    sessions = t.chat_sessions.select("id", "classification_id", "er_confirmed", "feedback_score")
    sessions = flag_join(sessions, "id", answered, "session_id", "answered")
    sessions = facts.with_class_name(sessions, t.classification)
    emergency = F.col("class_name") == _EMERGENCY
    usage = sessions.agg(
        _count("sessions"),
        F.count_if("answered").alias("completed"),
        F.count_if(emergency).alias("red_flags_to_emergency"),
        F.count_if(emergency & F.col("er_confirmed").isNotNull()).alias("er_answered"),
        F.count_if(emergency & F.col("er_confirmed")).alias("er_confirmed"),
        F.avg("feedback_score").alias("_csat"),
    )
    out = one_row(accounts, revenue, usage)
    return out.select(
        "accounts_total",
        "accounts_active",
        "accounts_premium",
        (F.col("accounts_total") - F.col("accounts_premium")).alias("accounts_free"),
        numbers.pct(F.col("accounts_premium"), F.col("accounts_total")).alias("conversion_rate"),
        "revenue_usd",
        F.bround(F.col("_csat") / 5.0 * 100.0, 1).alias("csat"),
        "sessions",
        (F.col("sessions") - F.col("completed")).alias("abandoned"),
        numbers.pct(F.col("completed"), F.col("sessions")).alias("session_completion_rate"),
        "red_flags_to_emergency",
        numbers.pct(F.col("red_flags_to_emergency"), F.col("sessions")).alias("red_flag_rate"),
        "er_answered",
        "er_confirmed",
        numbers.pct(F.col("er_confirmed"), F.col("er_answered"), default=None).alias("reported_er_rate"),
    )


def kpis(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """Top-line key figures; "this month" starts at the as-of month and has no upper bound."""
    m = dates.month_start(as_of)
    users = t.users.agg(_count("users"), F.count_if(F.col("status") == "active").alias("active_guardians"))
    children = t.dependents.agg(_count("registered_children"))
    confirmed = t.payments.filter(F.col("status") == "confirmed")
    pay = confirmed.agg(
        F.count_distinct("user_id").alias("payers"),
        F.sum(F.when(F.col("confirmed_at") >= m, F.col("amount_usd"))).alias("_revenue"),
    )
    s = facts.with_class_name(
        t.chat_sessions.select("classification_id", "opened_at", "feedback_score", "hospital_id",
                               "appointment_type"), t.classification)
    ses = s.agg(
        F.count_if(F.col("opened_at") >= m).alias("sessions_this_month"),
        F.avg("feedback_score").alias("_csat"),
        F.count_if(F.col("class_name") == _EMERGENCY).alias("emergencies_detected"),
        F.count_if(facts.in_person_referral(F.col("hospital_id"), F.col("appointment_type")))
        .alias("in_person_referrals"),
    )
    out = one_row(users, children, pay, ses)
    den = F.when(F.col("users") > 0, F.col("users")).otherwise(F.lit(1))
    return out.select(
        "active_guardians",
        "registered_children",
        "sessions_this_month",
        numbers.pct(F.col("payers"), den).alias("premium_conversion"),
        F.coalesce(F.bround(F.col("_csat") / 5.0 * 100.0, 0), F.lit(0.0)).cast("bigint").alias("csat"),
        "emergencies_detected",
        "in_person_referrals",
        numbers.money(F.col("_revenue")).alias("revenue_this_month"),
    )


def current_plan(t: Tables) -> DataFrame:
    """Per user, the plan of the billing cycle of the latest confirmed payment (else free).

    Latest is by confirmed_at (NULL counts as earliest), then the larger payment id."""
    confirmed = t.payments.filter(F.col("status") == "confirmed")
    latest = latest_by(confirmed, "user_id", ["billing_cycle"], ["confirmed_at", "id"])
    users = t.users.select(F.col("id").alias("user_id"))
    out = users.join(table_sized(latest), "user_id", "left")
    return out.select("user_id", codes.lookup(codes.PLAN, "billing_cycle", "free").alias("plan"))


def plan_distribution(t: Tables) -> DataFrame:
    """Users per current plan, over every user (staff and deleted included)."""
    return current_plan(t).groupBy("plan").agg(_count("users"))


def sessions_per_month(t: Tables) -> DataFrame:
    """Sessions per (year, month) of opening, with confirmed payments of the same month."""
    s = t.chat_sessions.filter(F.col("opened_at").isNotNull()).groupBy(
        F.year("opened_at").alias("year"), F.month("opened_at").alias("month")).agg(_count("sessions"))
    p = (t.payments.filter((F.col("status") == "confirmed") & F.col("confirmed_at").isNotNull())
         .groupBy(F.year("confirmed_at").alias("year"), F.month("confirmed_at").alias("month"))
         .agg(_count("premium")))
    out = s.join(p, ["year", "month"], "left")
    label = F.date_format(F.make_date("year", "month", F.lit(1)), "MMM")
    return out.select("year", "month", label.alias("label"), "sessions",
                      F.coalesce("premium", F.lit(0)).cast("bigint").alias("premium"))


def triage_distribution(t: Tables) -> DataFrame:
    """Classified sessions per triage level: General, Urgent, Emergency, then other names."""
    counts = facts.classified(t.chat_sessions.select("classification_id"), t.classification)
    counts = counts.groupBy("class_name").agg(_count("value"))
    capitalised = F.concat(F.upper(F.substring("class_name", 1, 1)), F.lower(F.substring("class_name", 2, 1 << 30)))
    fixed = codes.lookup({"general": "1", "urgente": "2", "emergencia": "3"}, "class_name")
    # One row per classification name: a catalogue-sized window.
    order = Window.orderBy(F.coalesce(fixed, F.lit("4")), "class_name")
    return counts.select(
        codes.lookup(codes.TRIAGE_LEVEL, "class_name", capitalised).alias("level"),
        "value",
        F.row_number().over(order).alias("position"),
    )


def attention_type(t: Tables) -> DataFrame:
    """All sessions split into in-person referrals and virtual care (always two rows)."""
    s = t.chat_sessions.agg(
        _count("total"),
        F.count_if(facts.in_person_referral(F.col("hospital_id"), F.col("appointment_type"))).alias("in_person"),
    )
    s = s.select((F.col("total") - F.col("in_person")).alias("virtual"), "in_person")
    return s.unpivot([], ["virtual", "in_person"], "type", "value").select(
        "type", F.col("value").cast("bigint").alias("value"))


def csat_weekly(t: Tables) -> DataFrame:
    """Mean rating of rated, closed sessions per Sunday-start week, as a 0-100 score."""
    s = t.chat_sessions.filter(F.col("feedback_score").isNotNull() & F.col("closed_at").isNotNull())
    weekly = s.groupBy(dates.week_start_sunday("closed_at").alias("week_start")).agg(
        F.sum("feedback_score").cast("decimal(30,0)").alias("_sum"), _count("_n"))
    # Score = mean/5*100 = sum*20/n, in decimals so that .5 ties round away from zero exactly.
    score = F.round(F.col("_sum") * F.lit(20) / F.col("_n").cast("decimal(30,0)"), 0).cast("int")
    # One row per calendar week: a window bounded by the time span, not by the data size.
    ordinal = F.row_number().over(Window.orderBy("week_start"))
    return weekly.select(F.concat(F.lit("W"), ordinal.cast("string")).alias("week"), "week_start",
                         score.alias("csat"))


def accounts_by_month(t: Tables) -> DataFrame:
    """New live guardian accounts per 'yyyy-MM' of registration."""
    live = facts.live_guardian_users(t.users)
    return live.groupBy(dates.year_month("created_at").alias("month")).agg(_count("value"))


def accounts_by_plan(t: Tables) -> DataFrame:
    """Live guardian accounts as premium (any confirmed payment ever) or free."""
    live = facts.live_guardian_users(t.users).select("id")
    flagged = flag_join(live, "id", facts.confirmed_payers(t.payments), "user_id", "premium")
    plan = F.when(F.col("premium"), "premium").otherwise("free")
    return flagged.groupBy(plan.alias("plan")).agg(_count("value"))


def group_folded(df: DataFrame, label: str, out: str = "name", value: str = "value") -> DataFrame:
    """Count rows per ``label`` ignoring case and accents (not spaces); each group is named by its
    smallest original value in binary order."""
    return (df.groupBy(text.folded(label).alias("_k"))
            .agg(F.min(F.col(label)).alias(out), _count(value)).drop("_k"))


def insurer_of(ids_col: str, insurers: DataFrame) -> DataFrame:
    return insurers.select(F.col("id").alias(ids_col), F.col("name").alias("_insurer"))


def accounts_by_insurance(t: Tables) -> DataFrame:
    """Guardian accounts per insurer name; no, 0 or unknown insurer is 'Sin seguro'."""
    g = t.guardians.select(F.when(F.col("insurance_company_id") != 0, F.col("insurance_company_id"))
                           .alias("ins_id"))
    g = g.join(insurer_of("ins_id", t.insurance_companies), "ins_id", "left")
    g = g.select(F.coalesce("_insurer", F.lit(codes.NO_INSURER)).alias("label"))
    return group_folded(g, "label")


def accounts_by_country(t: Tables) -> DataFrame:
    """Guardian accounts per stored country; NULL or '' is 'Sin definir'."""
    g = t.guardians.select(F.coalesce(text.empty_to_null("country"), F.lit(codes.NO_COUNTRY)).alias("label"))
    return group_folded(g, "label")


def accounts_by_gender(t: Tables) -> DataFrame:
    """Guardian accounts per gender; NULL merges into 'prefiere_no_decir'."""
    g = t.guardians.select(F.coalesce("gender", F.lit(codes.NO_GENDER)).alias("label"))
    return group_folded(g, "label")


def children_totals(t: Tables) -> DataFrame:
    """Registered children and the mean per guardian account."""
    out = one_row(t.dependents.agg(_count("total")), t.guardians.agg(_count("_g")))
    return out.select("total", numbers.ratio(F.col("total"), F.col("_g")).alias("per_account_avg"))


def children_by_month(t: Tables) -> DataFrame:
    """Children registered per 'yyyy-MM' (NULL creation time is its own row)."""
    return t.dependents.groupBy(dates.year_month("created_at").alias("month")).agg(_count("value"))


# Age bands of the children chart: (upper bound exclusive, label), then the open band.
AGE_BANDS = [(1, "0-1"), (3, "1-2"), (6, "3-5"), (12, "6-11")]
OPEN_BAND = "12+"


def children_by_age(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """Children per age band at the as-of date; a NULL birthday lands in '12+'."""
    age = F.when(F.col("birthday").isNotNull(), dates.age_years("birthday", dates.as_of_date(as_of)))
    band = F.lit(OPEN_BAND)
    pos = F.lit(len(AGE_BANDS) + 1)
    for i, (bound, label) in reversed(list(enumerate(AGE_BANDS, start=1))):
        band = F.when(age < bound, label).otherwise(band)
        pos = F.when(age < bound, i).otherwise(pos)
    d = t.dependents.select(band.alias("bucket"), pos.alias("position"))
    return d.groupBy("bucket", "position").agg(_count("value")).select("bucket", "value", "position")


def chat_totals(t: Tables, answered: DataFrame | None = None) -> DataFrame:
    """Session states and mean sessions and emergencies per guardian account.

    ``answered``: the answered sessions, where they are known already."""
    answered = facts.answered_sessions(t.messages) if answered is None else answered
    s = t.chat_sessions.select("id", "status", "classification_id")
    s = flag_join(s, "id", answered, "session_id", "answered")
    s = facts.with_class_name(s, t.classification)
    agg = s.agg(
        _count("total"),
        F.count_if(F.col("status") == "active").alias("open"),
        F.count_if(F.col("status") == "closed").alias("closed"),
        F.count_if(~F.col("answered")).alias("abandoned"),
        F.count_if(F.col("class_name") == _EMERGENCY).alias("_emergencies"),
    )
    out = one_row(agg, t.guardians.agg(_count("_g")))
    return out.select(
        "total", "open", "closed", "abandoned",
        numbers.ratio(F.col("total"), F.col("_g")).alias("per_account_avg"),
        numbers.ratio(F.col("_emergencies"), F.col("_g")).alias("emergencies_per_account_avg"),
    )


def chats_by_month(t: Tables) -> DataFrame:
    """Sessions per 'yyyy-MM' of opening (NULL opening time is its own row)."""
    return t.chat_sessions.groupBy(dates.year_month("opened_at").alias("month")).agg(_count("value"))


def chats_by_derivation(t: Tables) -> DataFrame:
    """Classified sessions per derivation, with their share of all sessions."""
    c = facts.classified(t.chat_sessions.select("classification_id"), t.classification)
    c = c.groupBy("class_name").agg(_count("value"))
    total = t.chat_sessions.agg(_count("_all"))
    out = attach(c, total)
    return out.select(codes.lookup(codes.DERIVATION, "class_name", F.col("class_name")).alias("type"),
                      "value", numbers.pct(F.col("value"), F.col("_all")).alias("percent"))


def derivation_curves(t: Tables) -> DataFrame:
    """Home, appointment and emergency counts per month with any classified session."""
    c = facts.classified(t.chat_sessions.select("classification_id", "opened_at"), t.classification)
    n = F.col("class_name")
    return c.groupBy(dates.year_month("opened_at").alias("month")).agg(
        F.count_if(n == "general").alias("home"),
        F.count_if(n == "urgente").alias("appointment"),
        F.count_if(n == _EMERGENCY).alias("emergency"),
    )


def time_to_first_consult(t: Tables) -> DataFrame:
    """Mean whole minutes from account creation to the guardian's first session."""
    first = (t.chat_sessions.filter(F.col("opened_at").isNotNull())
             .groupBy(F.col("guardian_id").alias("gid")).agg(F.min("opened_at").alias("first")))
    g = t.guardians.select(F.col("id").alias("gid"), "user_id")
    u = t.users.select(F.col("id").alias("user_id"), F.col("created_at").alias("u_created"))
    j = g.join(u, "user_id").join(first, "gid")
    avg = j.agg(F.avg(dates.whole_minutes("u_created", "first")).alias("_m"))
    return avg.select(F.bround("_m", 1).alias("minutes_avg"))


def time_to_resolution(t: Tables) -> DataFrame:
    """Mean whole minutes open-to-close of sessions resolved or closed by the family."""
    s = t.chat_sessions.filter(
        F.col("closed_at").isNotNull() & F.col("opened_at").isNotNull()
        & F.lower("fsm_state").isin("resolved", "closed_user"))
    avg = s.agg(F.avg(dates.whole_minutes("opened_at", "closed_at")).alias("_m"))
    return avg.select(F.bround("_m", 1).alias("minutes_avg"))


def activity_and_churn(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """Share of guardian accounts active in the last 30 days and idle for the last 60."""
    ts = dates.as_of_ts(as_of)
    s = t.chat_sessions.select("guardian_id", "opened_at")
    active = s.filter(F.col("opened_at") >= ts - F.expr("INTERVAL 30 DAYS")).agg(
        F.count_distinct("guardian_id").alias("_active"))
    recent = keys_of(s.filter(F.col("opened_at") >= ts - F.expr("INTERVAL 60 DAYS")), "guardian_id", "id")
    g = t.guardians.select("id")
    churned = g.join(recent, "id", "left_anti").agg(_count("_churned"))
    out = one_row(active, churned, g.agg(_count("_g")))
    return out.select(numbers.pct(F.col("_active"), F.col("_g")).alias("active_account_rate"),
                      numbers.pct(F.col("_churned"), F.col("_g")).alias("churn_rate"))


def free_not_converted(t: Tables) -> DataFrame:
    """Live guardian accounts that used free sessions and never had a confirmed payment."""
    live = facts.live_guardian_users(t.users).filter(F.col("free_sessions_used") > 0).select("id")
    payers = facts.confirmed_payers(t.payments, "id")
    return live.join(payers, "id", "left_anti").agg(_count("value"))


def tech_failures(t: Tables) -> DataFrame:
    """Sessions with a technical failure and their share of all sessions (2 decimals)."""
    s = t.chat_sessions.agg(F.count_if(F.col("tech_failure")).alias("sessions"), _count("_all"))
    return s.select("sessions", numbers.pct(F.col("sessions"), F.col("_all"), scale=2).alias("rate"))


def _insured_sessions(t: Tables, insurance_id: int | None, date_from: str | None,
                      date_to: str | None) -> DataFrame:
    s = t.chat_sessions.select("guardian_id", "dependent_id", "classification_id", "opened_at")
    if date_from:
        s = s.filter(F.col("opened_at") >= F.lit(date_from).cast("date").cast("timestamp_ntz"))
    if date_to:
        upper = F.date_add(F.lit(date_to).cast("date"), 1).cast("timestamp_ntz")
        s = s.filter(F.col("opened_at") < upper)
    g = t.guardians.select(F.col("id").alias("guardian_id"), F.col("insurance_company_id").alias("g_ins"))
    d = t.dependents.select(F.col("id").alias("dependent_id"), F.col("insurance_company_id").alias("d_ins"))
    s = s.join(g, "guardian_id").join(d, "dependent_id", "left")
    s = s.withColumn("ins_id", F.coalesce("g_ins", "d_ins"))
    if insurance_id is not None:
        s = s.filter(F.col("ins_id") == F.lit(int(insurance_id)))
    s = s.join(insurer_of("ins_id", t.insurance_companies), "ins_id", "left")
    return facts.with_class_name(s, t.classification)


def insurance_breakdown(t: Tables, insurance_id: int | None = None, date_from: str | None = "2025-01-01",
                        date_to: str | None = "2025-06-30") -> DataFrame:
    """Per insurer (guardian's, else the child's), sessions by derivation within [from, to]."""
    s = _insured_sessions(t, insurance_id, date_from, date_to)
    s = s.withColumn("label", F.coalesce("_insurer", F.lit(codes.NO_INSURER)))
    n = F.col("class_name")
    classified = n.isNotNull() & (n != "")
    return (s.groupBy(text.folded("label").alias("_k")).agg(
        F.min("label").alias("insurance"),
        F.count_if(classified & ~n.isin("urgente", _EMERGENCY)).alias("home"),
        F.count_if(n == "urgente").alias("appointment"),
        F.count_if(n == _EMERGENCY).alias("emergency"),
        _count("total"),
    ).drop("_k"))


def insurance_totals(t: Tables, insurance_id: int | None = None, date_from: str | None = "2025-01-01",
                     date_to: str | None = "2025-06-30") -> DataFrame:
    """Sessions and emergencies summed over the insurer breakdown with the same filters."""
    s = _insured_sessions(t, insurance_id, date_from, date_to)
    return s.agg(_count("consultations"), F.count_if(F.col("class_name") == _EMERGENCY).alias("emergencies"))
