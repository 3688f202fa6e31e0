"""Plan checks: no Python evaluation, no cartesian products, filters and columns reach the scans."""

import pytest

from carelake import jobs
from tests.conftest import data_dir

# Jobs that only read (the others write snapshots, streams or models when called).
READ_ONLY = [
    "summary", "kpis", "usage_summary", "usage_by_day", "usage_by_user", "current_plan", "plan_distribution",
    "sessions_per_month", "triage_distribution", "attention_type", "csat_weekly", "accounts_by_month",
    "accounts_by_plan", "accounts_by_insurance", "accounts_by_country", "accounts_by_gender", "children_totals",
    "children_by_month", "children_by_age", "chat_totals", "chats_by_month", "chats_by_derivation",
    "derivation_curves", "time_to_first_consult", "time_to_resolution", "activity_and_churn", "free_not_converted",
    "tech_failures", "insurance_breakdown", "insurance_totals", "guardian_profiles", "guardian_children",
    "patient_profiles", "chat_summaries", "chat_transcripts", "payment_ledger", "account_overview",
    "plan_catalog", "insurer_catalog", "staff_directory", "clinical_header", "consult_reason",
    "consult_guidance", "consult_flags", "check_constraints", "inactive_session_sweep",
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian_product(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} plan contains {node}"


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.insurance_breakdown(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(opened_at" in plan and "LessThan(opened_at" in plan
    summary = physical_plan(jobs.summary(spark, data_dir("sf0.001")))
    assert "EqualTo(role,guardian)" in summary
    # Only the needed columns of the wide message table are read for the answered flag.
    assert "ReadSchema: struct<session_id:string,sender_role:string>" in summary
