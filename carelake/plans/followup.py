"""How families fare over time: monthly cohorts, returns after mild advice, flag surges, waits for the bot.

A single child, session or guardian may own a large share of all rows. Such
groups are cut by time (72 hours, one hour) before any window runs over them,
and everything else is aggregated per key before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes, dates, numbers
from carelake.functions.dates import AsOf
from carelake.operators import facts
from carelake.operators.ranking import number_within, stable
from carelake.operators.relational import attach, keys_of, one_per_key
from carelake.sources.tables import Tables

AS_OF = "2025-12-01 00:00:00"

#: Triage levels by classification name, the most severe last.
LEVELS = ("general", "urgente", "emergencia")
RETURN_HOURS = 72
BASELINE_WEEKS = 8


def _month(ts: Column | str) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(ts) * 12 + F.month(ts) - 1


def signup_cohorts(t: Tables, as_of: AsOf = AS_OF) -> DataFrame:
    """Per month of registration and month since: accounts that consult, their payments and model cost.

    Deleted accounts stay in their cohort. Months run up to the last one that began before ``as_of``,
    also when nothing happened in them. Events before an account's own month are left out."""
    end = dates.as_of_ts(as_of)
    accounts = t.users.filter((F.col("role") == "guardian") & (F.col("created_at") < end))
    accounts = accounts.join(keys_of(t.guardians, "user_id", "id"), "id", "left_semi").select(
        F.col("id").alias("user_id"), dates.year_month("created_at").alias("cohort"), _month("created_at").alias("joined"))

    def monthly(df: DataFrame, key: str, ts: str, value: Column) -> DataFrame:
        return df.filter(F.col(ts) < end).groupBy(key, _month(ts).alias("month")).agg(value.alias("value"))

    sessions = t.chat_sessions.select("id", "guardian_id", "opened_at")
    active = monthly(sessions, "guardian_id", "opened_at", F.lit(1)).select("guardian_id", "month", F.lit(1).alias("active"))
    runs = monthly(one_per_key(t.ai_model_runs.select("id", "session_id", "created_at", "cost_usd"), "id"),
                   "session_id", "created_at", F.sum("cost_usd"))
    cost = runs.join(sessions.select(F.col("id").alias("session_id"), "guardian_id"), "session_id").groupBy(
        "guardian_id", "month").agg(F.sum("value").alias("cost"))
    owners = t.guardians.select(F.col("id").alias("guardian_id"), "user_id")
    used = active.unionByName(cost, allowMissingColumns=True).groupBy("guardian_id", "month").agg(
        F.max("active").alias("active"), F.sum("cost").alias("cost")).join(owners, "guardian_id").drop("guardian_id")
    paid = monthly(t.payments.filter(F.col("status") == "confirmed"), "user_id", "confirmed_at", F.sum("amount_usd"))
    events = used.unionByName(paid.withColumnRenamed("value", "revenue"), allowMissingColumns=True).groupBy("user_id", "month").agg(
        F.max("active").alias("active"), F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    totals = events.join(accounts, "user_id").filter("month >= joined").groupBy("cohort", (F.col("month") - F.col("joined")).alias("month_no")).agg(
        F.sum("active").alias("active"), F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))

    last = _month(end - F.expr("interval 1 microsecond"))
    sizes = accounts.groupBy("cohort", "joined").agg(F.count(F.lit(1)).alias("accounts"))
    grid = sizes.select("cohort", "accounts", F.explode(F.sequence(F.lit(0), last - F.col("joined"))).alias("month_no"))
    return grid.join(totals, ["cohort", "month_no"], "left").select(
        "cohort", "month_no", "accounts", F.coalesce("active", F.lit(0)).cast("bigint").alias("active_accounts"),
        numbers.money(F.col("revenue")).alias("revenue_usd"), numbers.money(F.col("cost")).alias("model_cost_usd"))


def triage_escalations(t: Tables, hours: int = RETURN_HOURS) -> DataFrame:
    """Sessions after which the same child was triaged more severely within ``hours``, with the first such session.

    Sessions without a child, an opening time or a known level count for nothing.

    A child's sessions are cut into spans of ``hours``. What follows a session lies in its own span or
    the next, so severe sessions also go to the span before theirs and no window holds a whole child."""
    span = hours * 3_600_000_000
    s = facts.classified(t.chat_sessions.select(F.col("id").alias("session_id"), "dependent_id", "opened_at", "classification_id"), t.classification)
    severity = F.array_position(F.array(*map(F.lit, LEVELS)), F.col("class_name")).cast("int")
    s = s.filter(F.col("class_name").isin(*LEVELS) & F.col("dependent_id").isNotNull() & F.col("opened_at").isNotNull())
    s = s.select("session_id", "dependent_id", "opened_at", F.col("class_name").alias("level"), severity.alias("severity"), dates.micros("opened_at").alias("at"))
    own = F.floor(F.col("at") / F.lit(span))
    s = s.withColumn("span", F.explode(F.when(F.col("severity") > 1, F.array(own, own - 1)).otherwise(F.array(own))))

    # Newest first: the frame holds what was opened later, not at the same moment.
    later = Window.partitionBy("dependent_id", "span").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    row = F.struct("at", "session_id", "level", "opened_at")
    worse = [F.min(F.when(F.col("severity") > k, row)).over(later) for k in range(1, len(LEVELS))]
    found = F.coalesce(*[F.when(F.col("severity") == k, w) for k, w in enumerate(worse, 1)])
    s = s.withColumn("next", found).filter((F.col("span") == own) & (F.col("next.at") - F.col("at") <= span))
    return s.select("session_id", "dependent_id", "level", F.col("next.session_id").alias("next_session_id"),
                    F.col("next.level").alias("next_level"), dates.whole_minutes("opened_at", F.col("next.opened_at")).alias("minutes_between"))


def red_flag_surges(t: Tables, as_of: AsOf = AS_OF, least: int = 5, times: float = 2.0) -> DataFrame:
    """Sessions per province, red flag and week, with the mean of the eight weeks before.

    A week is a surge with at least ``least`` sessions and more than ``times`` that mean. Weeks start
    on Sunday and must end before ``as_of``; weeks without sessions are listed with 0."""
    last = F.date_sub(dates.week_start_sunday(dates.as_of_ts(as_of)), 7)
    on = t.messages.select(F.col("id").alias("message_id"), "session_id")
    flagged = t.message_flags.distinct().join(on, "message_id").select("session_id", "flag_type").distinct()
    weeks = t.chat_sessions.select(F.col("id").alias("session_id"), "guardian_id", dates.week_start_sunday("opened_at").alias("week_start"))
    per_guardian = flagged.join(weeks.filter(F.col("week_start") <= last), "session_id").groupBy(
        "guardian_id", "flag_type", "week_start").agg(F.count(F.lit(1)).alias("n"))
    where = t.guardians.select(F.col("id").alias("guardian_id"), F.nullif("province", F.lit("")).alias("province"))
    counts = per_guardian.join(where, "guardian_id", "left").groupBy(
        F.coalesce("province", F.lit(codes.NO_COUNTRY)).alias("province"), "flag_type", "week_start").agg(F.sum("n").alias("n"))
    first = counts.agg(F.min("week_start").alias("first"))
    grid = attach(counts.select("province", "flag_type").distinct(), first).select(
        "province", "flag_type", F.explode(F.sequence(F.col("first"), last, F.expr("interval 7 days"))).alias("week_start"))
    out = grid.join(counts, ["province", "flag_type", "week_start"], "left").withColumn("sessions", F.coalesce("n", F.lit(0)))
    before = Window.partitionBy("province", "flag_type").orderBy("week_start").rowsBetween(-BASELINE_WEEKS, -1)
    out = out.withColumn("baseline", F.when(F.count(F.lit(1)).over(before) == BASELINE_WEEKS, F.avg("sessions").over(before)))
    surge = (F.col("sessions") >= least) & (F.col("sessions") > times * F.col("baseline"))
    return out.select("province", "flag_type", "week_start", "sessions", "baseline", F.coalesce(surge, F.lit(False)).alias("surge"))


def family_turns(messages: DataFrame) -> DataFrame:
    """Unbroken runs of family messages: session_id, id and began of the first one, replied (the next bot message).

    Sessions are cut by the hour. A window finds turns and replies within an hour; one over a single
    row per hour carries the last speaker and the next reply across hours, so a long-running session
    is spread over tasks."""
    family, said = F.col("family"), F.when(~F.col("family"), F.col("created_at"))
    m = messages.select("id", "session_id", "created_at", "sender_role").filter(facts.is_family_role("sender_role") | facts.is_bot_role("sender_role"))
    m = one_per_key(m, "id").select("id", "session_id", "created_at", facts.is_family_role("sender_role").alias("family"),
                                    F.floor(dates.micros("created_at") / F.lit(3_600_000_000)).alias("hour"))
    newest = Window.partitionBy("session_id", "hour").orderBy(F.desc("created_at"), F.desc("id"))
    rows = m.select("*", F.lead("family").over(newest).alias("before"),
                    F.last(said, ignorenulls=True).over(newest.rowsBetween(Window.unboundedPreceding, -1)).alias("reply"))
    hours = m.groupBy("session_id", "hour").agg(F.max_by("family", F.struct("created_at", "id")).alias("ended"), F.min(said).alias("reply"))
    back = Window.partitionBy("session_id").orderBy(F.desc("hour"))
    edges = hours.select("session_id", "hour", F.lead("ended").over(back).alias("before_hour"),
                         F.last("reply", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("later_reply"))
    turns = rows.filter(family & ~F.coalesce("before", F.lit(False))).join(edges, ["session_id", "hour"])
    turns = turns.filter(~F.coalesce("before", "before_hour", F.lit(False)))
    return turns.select("session_id", "id", F.col("created_at").alias("began"), F.coalesce("reply", "later_reply").alias("replied"))


def bot_response_times(t: Tables) -> DataFrame:
    """Per month: turns of the family, the share answered by the bot, and the median and 95% wait in seconds.

    The waits are exact: every month's waits are numbered in order, and the one at each share is taken."""
    # Kept, as both the counts and the numbers need them. Equal waits may be numbered in any order.
    turns = stable(family_turns(t.messages).select(dates.year_month("began").alias("month"),
                                                   (dates.micros("replied") - dates.micros("began")).alias("wait")))
    months = turns.groupBy("month").agg(F.count(F.lit(1)).alias("turns"), F.count("wait").alias("answered"))
    waits = number_within(turns.filter("wait is not null"), "month", ["wait"], "nth")

    def at(percent: int) -> Column:
        """The wait that is the first to cover so many percent of the answered turns."""
        return F.max(F.when(F.col("nth") == F.expr(f"({percent} * answered + 99) div 100"), F.col("wait"))) / 1e6

    shares = waits.join(months, "month").groupBy("month").agg(at(50).alias("median_seconds"), at(95).alias("p95_seconds"))
    return months.join(shares, "month", "left").select(
        "month", "turns", "answered", numbers.pct(F.col("answered"), F.col("turns")).alias("answered_rate"), "median_seconds", "p95_seconds")


def unanswered_flags(messages: DataFrame, flags: DataFrame, minutes: int = 5) -> DataFrame:
    """Family messages with a red flag that the bot didn't answer in time: message_id, session_id, flags (sorted),
    sent_at and answered_at, the first later reply if there is one.

    Only a bot message later than the flagged one is a reply. Repeated messages and flags count once. As in
    ``family_turns``, sessions are cut by the hour, and one row per hour carries the next reply across hours."""
    raised = flags.where("flag_type is not null").groupBy(F.col("message_id").alias("id")).agg(F.array_sort(F.collect_set("flag_type")).alias("flags"))
    m = one_per_key(messages.select("id", "session_id", "created_at", "sender_role"), "id")
    asked = m.where(facts.is_family_role("sender_role")).join(raised, "id").drop("sender_role")
    replies = m.where(facts.is_bot_role("sender_role")).select("session_id", F.col("created_at").alias("reply"), "created_at").distinct()
    rows = asked.unionByName(replies, allowMissingColumns=True).withColumn("at", dates.micros("created_at"))
    rows = rows.withColumn("hour", F.floor(F.col("at") / F.lit(3_600_000_000)))
    # Newest first, so the frame of all later rows only grows.
    later = Window.partitionBy("session_id", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("session_id", "hour").agg(F.min("reply").alias("reply"))
    after = Window.partitionBy("session_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("session_id", "hour", F.last("reply", ignorenulls=True).over(after).alias("next_hours"))
    found = rows.withColumn("same_hour", F.min("reply").over(later)).where("id is not null").join(hours, ["session_id", "hour"], "left")
    found = found.withColumn("answered_at", F.coalesce("same_hour", "next_hours"))
    late = F.col("answered_at").isNull() | (dates.micros("answered_at") - F.col("at") > minutes * 60_000_000)
    return found.where(late).select(F.col("id").alias("message_id"), "session_id", "flags", F.col("created_at").alias("sent_at"), "answered_at")
