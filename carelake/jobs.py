"""Runnable jobs: each takes a Spark session and a snapshot folder and returns the result.

These are the entry points a scheduler calls. They load the snapshot's tables
lazily with declared schemas and hand them to the plan functions, using the
dashboard's default parameters (as-of time, date range, search text, page).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import (approx, changes, clinical, enrolment, export, followup, households, integrity, metrics, privacy,
                            return_model, search, sessions, staff, subscriptions, triage_model, usage, views)
from carelake.session import shared_folder
from carelake.sources import snapshot
from carelake.sources.tables import load_tables
from carelake.streaming import streams

AS_OF = metrics.AS_OF


# Usage accounting

def usage_summary(spark: SparkSession, path: str) -> DataFrame:
    return usage.usage_summary(load_tables(spark, path))


def usage_by_day(spark: SparkSession, path: str) -> DataFrame:
    return usage.usage_by_day(load_tables(spark, path))


def usage_by_user(spark: SparkSession, path: str) -> DataFrame:
    return usage.usage_by_user(load_tables(spark, path))


# Dashboard metrics

def summary(spark: SparkSession, path: str) -> DataFrame:
    return metrics.summary(load_tables(spark, path))


def kpis(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.kpis(load_tables(spark, path), as_of)


def current_plan(spark: SparkSession, path: str) -> DataFrame:
    return metrics.current_plan(load_tables(spark, path))


def plan_distribution(spark: SparkSession, path: str) -> DataFrame:
    return metrics.plan_distribution(load_tables(spark, path))


def sessions_per_month(spark: SparkSession, path: str) -> DataFrame:
    return metrics.sessions_per_month(load_tables(spark, path))


def triage_distribution(spark: SparkSession, path: str) -> DataFrame:
    return metrics.triage_distribution(load_tables(spark, path))


def attention_type(spark: SparkSession, path: str) -> DataFrame:
    return metrics.attention_type(load_tables(spark, path))


def csat_weekly(spark: SparkSession, path: str) -> DataFrame:
    return metrics.csat_weekly(load_tables(spark, path))


def accounts_by_month(spark: SparkSession, path: str) -> DataFrame:
    return metrics.accounts_by_month(load_tables(spark, path))


def accounts_by_plan(spark: SparkSession, path: str) -> DataFrame:
    return metrics.accounts_by_plan(load_tables(spark, path))


def accounts_by_insurance(spark: SparkSession, path: str) -> DataFrame:
    return metrics.accounts_by_insurance(load_tables(spark, path))


def accounts_by_country(spark: SparkSession, path: str) -> DataFrame:
    return metrics.accounts_by_country(load_tables(spark, path))


def accounts_by_gender(spark: SparkSession, path: str) -> DataFrame:
    return metrics.accounts_by_gender(load_tables(spark, path))


def children_totals(spark: SparkSession, path: str) -> DataFrame:
    return metrics.children_totals(load_tables(spark, path))


def children_by_month(spark: SparkSession, path: str) -> DataFrame:
    return metrics.children_by_month(load_tables(spark, path))


def children_by_age(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.children_by_age(load_tables(spark, path), as_of)


def chat_totals(spark: SparkSession, path: str) -> DataFrame:
    return metrics.chat_totals(load_tables(spark, path))


def chats_by_month(spark: SparkSession, path: str) -> DataFrame:
    return metrics.chats_by_month(load_tables(spark, path))


def chats_by_derivation(spark: SparkSession, path: str) -> DataFrame:
    return metrics.chats_by_derivation(load_tables(spark, path))


def derivation_curves(spark: SparkSession, path: str) -> DataFrame:
    return metrics.derivation_curves(load_tables(spark, path))


def time_to_first_consult(spark: SparkSession, path: str) -> DataFrame:
    return metrics.time_to_first_consult(load_tables(spark, path))


def time_to_resolution(spark: SparkSession, path: str) -> DataFrame:
    return metrics.time_to_resolution(load_tables(spark, path))


def activity_and_churn(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return metrics.activity_and_churn(load_tables(spark, path), as_of)


def free_not_converted(spark: SparkSession, path: str) -> DataFrame:
    return metrics.free_not_converted(load_tables(spark, path))


def tech_failures(spark: SparkSession, path: str) -> DataFrame:
    return metrics.tech_failures(load_tables(spark, path))


def insurance_breakdown(spark: SparkSession, path: str, insurance_id: int | None = None,
                        date_from: str = "2025-01-01", date_to: str = "2025-06-30") -> DataFrame:
    return metrics.insurance_breakdown(load_tables(spark, path), insurance_id, date_from, date_to)


def insurance_totals(spark: SparkSession, path: str, insurance_id: int | None = None,
                     date_from: str = "2025-01-01", date_to: str = "2025-06-30") -> DataFrame:
    return metrics.insurance_totals(load_tables(spark, path), insurance_id, date_from, date_to)


# Entity views

def guardian_profiles(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return views.guardian_profiles(load_tables(spark, path), as_of)


def guardian_children(spark: SparkSession, path: str) -> DataFrame:
    return views.guardian_children(load_tables(spark, path))


def patient_profiles(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return views.patient_profiles(load_tables(spark, path), as_of)


def chat_summaries(spark: SparkSession, path: str) -> DataFrame:
    return views.chat_summaries(load_tables(spark, path))


def chat_transcripts(spark: SparkSession, path: str) -> DataFrame:
    return views.chat_transcripts(load_tables(spark, path))


def chat_list_page(spark: SparkSession, path: str, derivation: str = "home", date_from: str = "2025-01-01",
                   date_to: str = "2025-09-30", page: int = 2, page_limit: int = 20) -> DataFrame:
    return views.chat_list_page(load_tables(spark, path), derivation, date_from, date_to, page, page_limit)


def payment_ledger(spark: SparkSession, path: str) -> DataFrame:
    return views.payment_ledger(load_tables(spark, path))


def account_overview(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return views.account_overview(load_tables(spark, path), as_of)


def portal_onboarding(spark: SparkSession, path: str, only_missing: bool = True) -> DataFrame:
    return views.portal_onboarding(load_tables(spark, path), only_missing)


def plan_catalog(spark: SparkSession, path: str) -> DataFrame:
    return views.plan_catalog(load_tables(spark, path))


def insurer_catalog(spark: SparkSession, path: str) -> DataFrame:
    return views.insurer_catalog(load_tables(spark, path))


# Search and directories

def account_search(spark: SparkSession, path: str, q: str = "0001") -> DataFrame:
    return search.account_search(load_tables(spark, path), q)


def patient_search(spark: SparkSession, path: str, q: str = "mar") -> DataFrame:
    return search.patient_search(load_tables(spark, path), q)


def guardian_directory_page(spark: SparkSession, path: str, q: str = "perez", page: int = 1,
                            page_limit: int = 20) -> DataFrame:
    return search.guardian_directory_page(load_tables(spark, path), q, page, page_limit)


def staff_directory(spark: SparkSession, path: str, role: str | None = None,
                    dashboard_only: bool = False) -> DataFrame:
    return staff.staff_directory(load_tables(spark, path), role, dashboard_only)


def staff_search(spark: SparkSession, path: str, q: str = "perez") -> DataFrame:
    return search.staff_search(load_tables(spark, path), q)


# Clinical histories

def clinical_header(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return clinical.clinical_header(load_tables(spark, path), as_of)


def consult_reason(spark: SparkSession, path: str) -> DataFrame:
    return clinical.consult_reason(load_tables(spark, path))


def consult_guidance(spark: SparkSession, path: str) -> DataFrame:
    return clinical.consult_guidance(load_tables(spark, path))


def consult_flags(spark: SparkSession, path: str) -> DataFrame:
    return clinical.consult_flags(load_tables(spark, path))


def clinical_timeline(spark: SparkSession, path: str) -> DataFrame:
    return clinical.clinical_timeline(load_tables(spark, path))


def clinical_history_export(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Write all histories to a new folder and return the headers read back from it; the consultations lie
    beside them in ``timeline``."""
    t = load_tables(spark, path)
    out = f"{work_dir(spark, 'clinical_history_export', path)}/{uuid.uuid4()}"
    headers = clinical.write_clinical_histories(t, out, as_of)["headers"]
    return spark.read.schema(clinical.clinical_history_export(t, as_of).schema).json(headers)


# Integrity, snapshots and lifecycle

# Version of each stream's state layout: bump it when a stream's aggregation changes, so the
# new code starts from a fresh checkpoint instead of failing on the old state.
STREAM_STATE_VERSION = {"usage_by_day_stream": "1", "session_answer_stream": "1", "message_stream_ingest": "1",
                        "unanswered_red_flags": "1"}


def work_dir(spark: SparkSession, job: str, path: str) -> str:
    """A folder of this job for this source, under the cluster's shared folder. The same
    source gives the same folder, so a rerun resumes or rewrites instead of duplicating."""
    version = STREAM_STATE_VERSION.get(job)
    parts = (job, path) if version is None else (job, path, version)
    return f"{shared_folder(spark)}/carelake/{job}/{snapshot.snapshot_id(*parts)}"


def check_constraints(spark: SparkSession, path: str) -> DataFrame:
    return integrity.check_constraints(load_tables(spark, path))


def snapshot_ingest(spark: SparkSession, path: str) -> DataFrame:
    return integrity.snapshot_ingest(spark, path, work_dir(spark, "snapshot_ingest", path))


def snapshot_publish(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    tables = {name: t.get(name) for name in integrity.schemas.CORE_TABLES}
    target = work_dir(spark, "snapshot_publish", path)
    return integrity.snapshot_publish(spark, tables, target, snapshot.snapshot_id("publish", path, snapshot.source_version(spark, path)))


def merge_duplicate_accounts(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    """Publishes the merged tables as a new snapshot and returns the retired accounts."""
    t, target = load_tables(spark, path), work_dir(spark, "merge_duplicate_accounts", path)
    sid = snapshot.snapshot_id("merge", path, as_of, snapshot.source_version(spark, path))
    result = enrolment.merge_duplicate_accounts(t, as_of)
    changes.publish_change(t, result, target, sid)
    return result.outcomes


def erase_families(spark: SparkSession, path: str, before: str = AS_OF) -> DataFrame:
    """Publishes all tables without the families that left before a time and returns the rows erased from each."""
    t, target = load_tables(spark, path), work_dir(spark, "erase_families", path)
    sid = snapshot.snapshot_id("erase", path, before, snapshot.source_version(spark, path))
    if not snapshot.published_paths(spark, target, sid):
        left = privacy.without_families(t, before)
        snapshot.write_snapshot(spark, target, sid, left, {n: p for n, p in t.files().items() if n not in left})
    return privacy.rows_erased(t, snapshot.load_snapshot(spark, target, sid))


def inactive_session_sweep(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return sessions.inactive_session_sweep(load_tables(spark, path), as_of)


def family_groups(spark: SparkSession, path: str) -> DataFrame:
    return households.family_groups(load_tables(spark, path))


def active_accounts_approx(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return approx.active_accounts_approx(load_tables(spark, path), as_of)


def confirmed_payers_approx(spark: SparkSession, path: str) -> DataFrame:
    return approx.confirmed_payers_approx(load_tables(spark, path))


# Streams

def usage_by_day_stream(spark: SparkSession, path: str) -> DataFrame:
    base = work_dir(spark, "usage_by_day_stream", path)
    return streams.usage_by_day_stream(spark, path, f"{base}/table", f"{base}/checkpoint")


def session_answer_stream(spark: SparkSession, path: str) -> DataFrame:
    base = work_dir(spark, "session_answer_stream", path)
    return streams.session_answer_stream(spark, path, f"{base}/table", f"{base}/checkpoint")


def message_stream_ingest(spark: SparkSession, path: str) -> DataFrame:
    base = work_dir(spark, "message_stream_ingest", path)
    return streams.message_stream_ingest(spark, path, f"{base}/table", f"{base}/checkpoint")


def unanswered_red_flags(spark: SparkSession, path: str) -> DataFrame:
    base = work_dir(spark, "unanswered_red_flags", path)
    return streams.unanswered_red_flags(spark, path, f"{base}/table", f"{base}/checkpoint")


# Model and export

def subscription_movements(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return subscriptions.subscription_movements(load_tables(spark, path), as_of)


def signup_cohorts(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return followup.signup_cohorts(load_tables(spark, path), as_of)


def triage_escalations(spark: SparkSession, path: str) -> DataFrame:
    return followup.triage_escalations(load_tables(spark, path))


def red_flag_surges(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    return followup.red_flag_surges(load_tables(spark, path), as_of)


def bot_response_times(spark: SparkSession, path: str) -> DataFrame:
    return followup.bot_response_times(load_tables(spark, path))


def triage_text_model(spark: SparkSession, path: str) -> DataFrame:
    """Scores held-out sessions and writes the fitted token table beside the job's folder."""
    model = f"{work_dir(spark, 'triage_text_model', path)}/model"
    return triage_model.triage_text_model(load_tables(spark, path), model)


def return_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Scores every family and writes the fitted model beside the scores."""
    return return_model.return_forecast(load_tables(spark, path), work_dir(spark, "return_forecast", path))


def dashboard_metrics_export(spark: SparkSession, path: str, as_of: str = AS_OF) -> DataFrame:
    out = f"{work_dir(spark, 'dashboard_metrics_export', path)}/metrics"
    return export.export_metrics(load_tables(spark, path), out, as_of)
