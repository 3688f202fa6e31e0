"""Enrolling families in steps that build on each other, and merging families that registered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates, text
from carelake.functions.dates import AsOf
from carelake.operators.ranking import stable
from carelake.operators.relational import table_sized
from carelake.plans import changes
from carelake.plans.changes import AS_OF, ChangeResult, new_id
from carelake.sources import schemas, snapshot
from carelake.sources.tables import Tables


def copy_children(t: Tables, requests: DataFrame, as_of: AsOf = AS_OF, batch_id: str = "batch") -> ChangeResult:
    """Give guardians copies of registered children, under new ids and with a primary link.

    ``requests``: seq, guardian_id, dependent_id. An unknown guardian or child is not_found."""
    g = t.guardians.select(F.col("id").alias("guardian_id"), F.lit(True).alias("_g"))
    child = t.dependents.withColumnRenamed("id", "dependent_id")
    r = requests.select("seq", "guardian_id", "dependent_id").join(table_sized(g), "guardian_id", "left").join(
        table_sized(child.withColumn("_d", F.lit(True))), "dependent_id", "left")
    r = r.withColumn("outcome", F.when(F.col("_g") & F.col("_d"), "accepted").otherwise("not_found"))
    r = r.withColumns({"id": new_id(batch_id, "dependent", F.col("seq")), "created_at": dates.as_of_ts(as_of)})
    new = r.filter(F.col("outcome") == "accepted")
    links = new.select("guardian_id", F.col("id").alias("dependent_id"), F.lit(True).alias("is_primary"))
    outcomes = r.select(F.col("seq").cast("bigint"), "guardian_id", "dependent_id", "outcome")
    return ChangeResult({"dependents": t.dependents.unionByName(new.select(*schemas.DEPENDENTS.fieldNames())),
                         "guardian_dependent": t.guardian_dependent.unionByName(links)}, changes.rejects_of(outcomes), outcomes)


def onboard_families(t: Tables, families: DataFrame, children: DataFrame, target: str, batch_id: str, as_of: AsOf = AS_OF) -> DataFrame:
    """Enrol families in three published changes: accounts, then children, then plans.

    ``families``: seq, name, phone, email, plan. ``children``: seq (a number of its own), family (its seq),
    dependent_id (the child to copy). Each change starts from the snapshot that the one before it published
    under ``target``; all of them stay readable, and repeating a batch id changes nothing.
    Returns per accepted family, as the last snapshot has it: seq, email, full_name, children, amount_usd
    and subscription_expires_at."""
    requests = families.select("seq", "name", "phone", "email", *[F.lit(None).cast("string").alias(c) for c in ("relationship", "id_number", "insurance_id", "status")])

    def publish(result: ChangeResult, step: str) -> Tables:
        sid = f"{batch_id}-{step}"
        changes.publish_change(t, result, target, sid)
        return snapshot.load_snapshot(t.spark, target, sid)

    t = publish(changes.ingest_guardians(t, requests, as_of, batch_id), "accounts")
    wanted = children.select("seq", new_id(batch_id, "guardian", F.col("family")).alias("guardian_id"), "dependent_id")
    t = publish(copy_children(t, wanted, as_of, batch_id), "children")
    ids = families.select("seq", "plan", new_id(batch_id, "user", F.col("seq")).alias("user_id"), new_id(batch_id, "guardian", F.col("seq")).alias("guardian_id"))
    plans = ids.filter("plan is not null").join(table_sized(t.users.select(F.col("id").alias("user_id"))), "user_id", "left_semi")
    t = publish(changes.apply_plan_changes(t, plans.select("seq", "user_id", "plan"), as_of, batch_id), "plans")

    users = t.users.select(F.col("id").alias("user_id"), "email", "subscription_expires_at")
    links = t.guardian_dependent.join(ids, "guardian_id", "left_semi").groupBy("guardian_id").agg(F.count(F.lit(1)).alias("children"))
    paid = t.payments.filter(F.col("status") == "confirmed").join(ids, "user_id", "left_semi").groupBy("user_id").agg(F.sum("amount_usd").cast("decimal(12,2)").alias("amount_usd"))
    out = ids.join(table_sized(users), "user_id").join(table_sized(t.guardians.select(F.col("id").alias("guardian_id"), "full_name")), "guardian_id")
    return out.join(table_sized(links), "guardian_id", "left").join(table_sized(paid), "user_id", "left").select(
        F.col("seq").cast("bigint"), "email", "full_name", F.coalesce("children", F.lit(0)).alias("children"), "amount_usd", "subscription_expires_at")


def merge_duplicate_accounts(t: Tables, as_of: AsOf = AS_OF) -> ChangeResult:
    """Merge live guardian accounts with the same email, up to case and outer white space, into the oldest.

    Their children, consultations and payments move to it, and it gets the latest subscription end. The
    others are retired: marked as deleted, with all rows kept. Links that become equal are kept once.
    ``outcomes`` has a row per retired account: user_id, survivor_id, and the children, sessions and payments moved."""
    ts = dates.as_of_ts(as_of)
    first = t.guardians.groupBy("user_id").agg(F.min("id").alias("guardian_id"))
    email = F.lower(text.ustrip("email"))
    live = t.users.filter((F.col("role") == "guardian") & F.col("deleted_at").isNull() & (email != "")).select(
        F.col("id").alias("user_id"), email.alias("email"), "created_at", "subscription_expires_at").join(table_sized(first), "user_id")
    oldest = F.min_by(F.struct(F.col("user_id").alias("survivor_id"), F.col("guardian_id").alias("heir_id")), F.struct("created_at", "user_id"))
    families = live.groupBy("email").agg(oldest.alias("s"), F.max("subscription_expires_at").alias("latest"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("email", "s.*", "latest")
    # Every table and count below needs these few accounts, so they are found once.
    families = stable(families)
    retired = stable(table_sized(live).join(families, "email").filter("user_id <> survivor_id").select("user_id", "survivor_id", "heir_id"))
    moved = stable(table_sized(t.guardians.select(F.col("id").alias("guardian_id"), "user_id")).join(retired, "user_id"))

    def moving(table: str, key: str, to: str, names: DataFrame) -> DataFrame:
        """All rows with their old key in ``_old`` if it changes."""
        heirs = names.select(F.col(key).alias("_old"), F.col(to).alias("_new"))
        df = t.get(table)
        return table_sized(df).join(heirs, df[key] == heirs["_old"], "left").withColumn(key, F.coalesce("_new", key)).drop("_new")

    links = moving("guardian_dependent", "guardian_id", "heir_id", moved)
    sessions = moving("chat_sessions", "guardian_id", "heir_id", moved)
    payments = moving("payments", "user_id", "survivor_id", retired)
    owner = moved.select(F.col("guardian_id").alias("_old"), F.col("user_id").alias("_user"))
    n_children = links.join(owner, "_old").select("_user", "dependent_id").distinct().groupBy("_user").agg(F.count("dependent_id").alias("children"))
    n_sessions = sessions.filter("_old is not null").groupBy("_old").agg(F.count(F.lit(1)).alias("n")).join(owner, "_old").groupBy("_user").agg(F.sum("n").alias("sessions"))
    n_payments = payments.filter("_old is not null").groupBy(F.col("_old").alias("_user")).agg(F.count(F.lit(1)).alias("payments"))
    outcomes = retired.select("user_id", "survivor_id", F.col("user_id").alias("_user"))
    for counts in (n_children, n_sessions, n_payments):
        outcomes = outcomes.join(counts, "_user", "left")
    outcomes = outcomes.select("user_id", "survivor_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "sessions", "payments")])

    fates = retired.select(F.col("user_id").alias("_id"), F.lit(True).alias("_gone"), F.lit(None).cast("timestamp_ntz").alias("_latest")).unionByName(
        families.select(F.col("survivor_id").alias("_id"), F.lit(False).alias("_gone"), F.col("latest").alias("_latest")))
    u = t.users.join(fates, t.users["id"] == fates["_id"], "left")
    gone, kept = F.coalesce("_gone", F.lit(False)), F.coalesce(~F.col("_gone"), F.lit(False))
    users = u.withColumns({
        "deleted_at": F.when(gone, ts).otherwise(F.col("deleted_at")), "updated_at": F.when(gone, ts).otherwise(F.col("updated_at")),
        "is_active": F.when(gone, False).otherwise(F.col("is_active")), "status": F.when(gone, "inactive").otherwise(F.col("status")),
        "subscription_expires_at": F.when(kept, F.col("_latest")).otherwise(F.col("subscription_expires_at")),
    }).select(*schemas.USERS.fieldNames())
    tables = {
        "users": users, "chat_sessions": sessions.drop("_old"), "payments": payments.drop("_old"),
        "guardian_dependent": links.groupBy("guardian_id", "dependent_id").agg(F.bool_or("is_primary").alias("is_primary")),
    }
    nothing = outcomes.limit(0).select(F.lit(0).cast("bigint").alias("seq"), F.lit("").alias("reason"), F.lit("").alias("detail"))
    return ChangeResult(tables, nothing, outcomes)
