"""Which families will consult again: a logistic regression on how they used the service so far.

The same figures are taken at several moments: those before the cut-off, whose
outcome is known by then, train the model, and those at the cut-off are scored.
Only rows dated before a moment count, and no field that is set later, such as
a session's rating or a payment's status.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import dates
from carelake.sources.tables import Tables

CUT_OFF = dt.datetime(2025, 10, 2)
DAYS = 60
#: How many earlier periods of ``DAYS`` days train the model.
PERIODS = 4
WINDOWS = (14, 30, 60, 120, 240)
FEATURES = [*(f"sessions_{d}" for d in WINDOWS), "sessions", "idle_days", "age_days", "never", "payments", "unpaid_days"]


def usage_before(t: Tables, moment: dt.datetime) -> DataFrame:
    """Per guardian known at ``moment``: the features, and whether a session follows within ``DAYS`` days."""
    at, end = dates.as_of_ts(moment), dates.as_of_ts(moment + dt.timedelta(days=DAYS))
    ago = F.timestamp_diff("DAY", F.col("opened_at"), at)
    known = F.col("opened_at") < at
    sessions = t.chat_sessions.filter(F.col("opened_at") < end).groupBy("guardian_id").agg(
        *[F.count_if(known & (ago < d)).alias(f"sessions_{d}") for d in WINDOWS], F.count_if(known).alias("sessions"),
        F.min(F.when(known, ago)).alias("idle_days"), F.bool_or(~known).alias("returned"))
    payments = t.payments.filter(F.col("created_at") < at).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.min(F.timestamp_diff("DAY", F.col("created_at"), at)).alias("unpaid_days"))
    g = t.guardians.filter(F.col("created_at") < at).select(
        F.col("id").alias("guardian_id"), "user_id", F.timestamp_diff("DAY", F.col("created_at"), at).alias("age_days"))
    rows = g.join(sessions, "guardian_id", "left").join(payments, "user_id", "left")
    rows = rows.withColumn("never", F.coalesce(F.col("sessions") == 0, F.lit(True)).cast("int"))
    # Who never consulted or paid has been idle since registration.
    idle = {c: F.coalesce(c, "age_days") for c in ("idle_days", "unpaid_days")}
    return rows.withColumns(idle).select(
        "guardian_id", F.coalesce("returned", F.lit(False)).alias("returned"),
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in FEATURES])


def return_forecast(t: Tables, folder: str, cut_off: dt.datetime = CUT_OFF) -> DataFrame:
    """Per guardian registered before ``cut_off``: the chance of a session in the next 60 days, and whether one came.

    The fitted model and the scores are written to a new folder under ``folder``. Without any guardians
    in the earlier periods there is nothing to learn, and everyone scores 0.5."""
    past = usage_before(t, cut_off - dt.timedelta(days=DAYS))
    for k in range(2, PERIODS + 1):
        past = past.unionByName(usage_before(t, cut_off - k * dt.timedelta(days=DAYS)))
    now = usage_before(t, cut_off)
    folder = f"{folder.rstrip('/')}/{uuid.uuid4()}"
    score = F.lit(0.5)
    if not past.isEmpty():
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(labelCol="label", regParam=0.001)]
        model = Pipeline(stages=steps).fit(past.withColumn("label", F.col("returned").cast("double")))
        model.save(f"{folder}/model")
        now, score = model.transform(now), vector_to_array("probability")[1]
    now.select("guardian_id", score.alias("score"), "returned").write.parquet(f"{folder}/scores")
    return t.spark.read.parquet(f"{folder}/scores")
