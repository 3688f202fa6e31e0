"""Triage level from the family's own words: a multinomial naive Bayes model in DataFrames.

Features are the lower-cased words and word pairs of family messages (role
'user' or 'guardian') plus the red-flag codes raised on them, as
``flag:<code>`` tokens; bot, assistant and system text is never read.
Training is two grouped counts, (class, token) and (class); scoring is a join
of the tokens with the per-class log-probabilities and a per-session
``max_by``. Messages are shuffled as texts; their many tokens are made after
that and summed up where they arise, so neither a long session nor a frequent
word gathers in one task. The model is a plain table (token, class,
log-probability) written next to the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import text
from carelake.operators import facts
from carelake.operators.ranking import stable
from carelake.operators.relational import one_per_key
from carelake.sources.tables import Tables

LABELS = ["general", "urgente", "emergencia"]
HELD_OUT_ENDINGS = ("0", "1", "2", "3")
SMOOTHING = 1.0


def held_out(id_col: str = "session_id"):
    c = F.col(id_col)
    return F.substring(c, -1, 1).isin(*HELD_OUT_ENDINGS)


def labelled_sessions(t: Tables) -> DataFrame:
    s = facts.classified(t.chat_sessions.select(F.col("id").alias("session_id"), "classification_id"),
                         t.classification)
    return s.filter(F.col("class_name").isin(*LABELS)).select("session_id", F.col("class_name").alias("label"))


def tokens_of(t: Tables, sessions: DataFrame) -> DataFrame:
    """The columns of ``sessions`` with a row for every word, word pair and flag code (``token``) of their family messages."""
    m = one_per_key(t.messages.filter(facts.is_family_role("sender_role")).select("id", "session_id", "content"), "id")
    flags = t.message_flags.groupBy(F.col("message_id").alias("id")).agg(F.collect_list(F.struct("flag_type")).alias("flags"))
    m = m.join(flags, "id", "left").drop("id").join(sessions, "session_id").withColumn("w", text.words("content"))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("w") - 1, F.lit(1))),
                        lambda i: F.concat_ws(" ", F.element_at("w", i), F.element_at("w", i + 1)))
    none = F.array().cast("array<string>")
    codes = F.coalesce(F.transform("flags", lambda f: F.concat(F.lit("flag:"), f["flag_type"])), none)
    return m.select(*sessions.columns, F.explode(F.concat("w", F.when(F.size("w") > 1, pairs).otherwise(none), codes)).alias("token"))


def fit(tokens: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(token log-probabilities per class, class log-priors) from labelled tokens."""
    per = stable(tokens.groupBy("label", "token").agg(F.count(F.lit(1)).alias("n")))
    vocab = per.select("token").distinct()
    v = vocab.count()
    totals = per.groupBy("label").agg(F.sum("n").alias("total"))
    grid = vocab.select("token", F.explode(F.array(*[F.lit(c) for c in LABELS])).alias("label"))
    model = (grid.join(per, ["label", "token"], "left").join(totals, "label")
             .select("token", "label", F.log((F.coalesce("n", F.lit(0)) + SMOOTHING)
                                             / (F.col("total") + SMOOTHING * F.lit(v))).alias("logp")))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy(F.lit(1))
    # One row per class: a three-row window.
    priors = counts.select("label", F.log(F.col("k") / F.sum("k").over(w)).alias("prior"))
    return model, priors


def predict(tokens: DataFrame, model: DataFrame, priors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Most probable class per session (sessions without known tokens get the prior's choice)."""
    scored = tokens.join(model, "token").groupBy("session_id", "label").agg(
        F.sum("logp").alias("ll"))
    base = sessions.select("session_id", F.explode(F.array(*[F.lit(c) for c in LABELS])).alias("label"))
    s = base.join(priors, "label").join(scored, ["session_id", "label"], "left").withColumn(
        "score", F.col("prior") + F.coalesce("ll", F.lit(0.0)))
    return s.groupBy("session_id").agg(F.max_by("label", F.struct("score", "label")).alias("predicted"))


def triage_text_model(t: Tables, model_path: str | None = None) -> DataFrame:
    """Train on labelled sessions outside the held-out set and score the held-out ones."""
    labels = labelled_sessions(t)
    train = labels.filter(~held_out())
    test = labels.filter(held_out())
    model, priors = fit(tokens_of(t, train), train)
    if model_path:
        # Read back, the model has a known size: a small one goes to the tokens, which then needn't be shuffled.
        model, priors = (_kept(df, f"{model_path.rstrip('/')}/{name}") for df, name in ((model, "token_logp"), (priors, "priors")))
    pred = predict(tokens_of(t, test.select("session_id")), model, priors, test)
    return test.join(pred, "session_id", "left").select("session_id", "label", "predicted")


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
