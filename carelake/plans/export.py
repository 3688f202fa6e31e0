"""Materialise every usage and dashboard metric for one as-of time, formatted for display.

Each metric is written as JSON lines under ``<out>/<metric>/``: timestamps as
'yyyy-MM-dd HH:mm', dates as ISO dates, decimals as floats. The metrics are
small aggregates, so each is coalesced to one file a dashboard can fetch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.dates import AsOf
from carelake.operators import facts
from carelake.operators.ranking import stable
from carelake.plans import metrics, usage
from carelake.sources.tables import Tables

AS_OF = metrics.AS_OF


def dashboard_metrics(t: Tables, as_of: AsOf = AS_OF) -> dict[str, DataFrame]:
    """Every usage and dashboard metric, by name.

    The two largest tables are read once: the answered sessions and the distinct model runs are
    written down and shared by the metrics that need them."""
    answered = stable(facts.answered_sessions(t.messages))
    runs = stable(usage.distinct_runs(t.ai_model_runs))
    return {
        "usage_summary": usage.usage_summary(t, runs),
        "usage_by_day": usage.usage_by_day(t, runs),
        "usage_by_user": usage.usage_by_user(t, runs),
        "kpis": metrics.kpis(t, as_of),
        "summary": metrics.summary(t, answered),
        "sessions_per_month": metrics.sessions_per_month(t),
        "triage_distribution": metrics.triage_distribution(t),
        "plan_distribution": metrics.plan_distribution(t),
        "attention_type": metrics.attention_type(t),
        "csat_weekly": metrics.csat_weekly(t),
        "accounts_by_month": metrics.accounts_by_month(t),
        "accounts_by_plan": metrics.accounts_by_plan(t),
        "accounts_by_insurance": metrics.accounts_by_insurance(t),
        "accounts_by_country": metrics.accounts_by_country(t),
        "accounts_by_gender": metrics.accounts_by_gender(t),
        "children_totals": metrics.children_totals(t),
        "children_by_month": metrics.children_by_month(t),
        "children_by_age": metrics.children_by_age(t, as_of),
        "chat_totals": metrics.chat_totals(t, answered),
        "chats_by_month": metrics.chats_by_month(t),
        "chats_by_derivation": metrics.chats_by_derivation(t),
        "derivation_curves": metrics.derivation_curves(t),
        "time_to_first_consult": metrics.time_to_first_consult(t),
        "time_to_resolution": metrics.time_to_resolution(t),
        "activity_and_churn": metrics.activity_and_churn(t, as_of),
        "free_not_converted": metrics.free_not_converted(t),
        "tech_failures": metrics.tech_failures(t),
        "insurance_breakdown": metrics.insurance_breakdown(t),
        "insurance_totals": metrics.insurance_totals(t),
    }


def for_display(df: DataFrame) -> DataFrame:
    """Timestamps to 'yyyy-MM-dd HH:mm', dates to ISO text, decimals to double."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("double")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_metrics(t: Tables, out: str, as_of: AsOf = AS_OF) -> DataFrame:
    """Write every metric under ``out`` and return (metric, rows, path) read back from the files."""
    out = out.rstrip("/")
    written = []
    for name, df in dashboard_metrics(t, as_of).items():
        path = f"{out}/{name}"
        shown = for_display(df)
        shown.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
        back = t.spark.read.schema(shown.schema).json(path)
        written.append(back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("metric"), "rows", F.lit(path).alias("path")))
    return reduce(DataFrame.unionByName, written)
