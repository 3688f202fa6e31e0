"""The triage model on small made-up chats."""

from carelake.plans.triage_model import triage_text_model
from tests.frames import tables


def test_words_and_flags_decide_and_a_small_model_goes_to_the_tokens(spark, tmp_path):
    said = {"general": "tos leve", "urgente": "fiebre alta", "emergencia": "no respira"}
    ids = {name: k for k, name in enumerate(said, 1)}
    sessions = [(f"{name}-{end}", name) for name in said for end in "0123456789"]
    messages = [{"id": s, "session_id": s, "sender_role": "user", "content": said[name]} for s, name in sessions]
    messages += [{"id": f"{s}b", "session_id": s, "sender_role": "bot", "content": "no respira"} for s, _ in sessions]
    t = tables(
        spark, classification=[{"id": k, "name": name} for name, k in ids.items()], messages=messages + messages[:5],
        chat_sessions=[{"id": s, "classification_id": ids[name]} for s, name in sessions],
        message_flags=[{"message_id": s, "flag_type": "APNEA"} for s, name in sessions if name == "emergencia"])
    out = triage_text_model(t, str(tmp_path))
    rows = out.collect()
    assert len(rows) == 12 and all(r.label == r.predicted for r in rows)
    assert spark.read.parquet(f"{tmp_path}/token_logp").where("token = 'flag:APNEA'").count() == 3
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(token" not in plan
