"""Subscription months against a payment-by-payment simulation of made-up payments."""

import calendar
import datetime as dt
import decimal
import random

from carelake.plans.subscriptions import subscription_movements
from tests.frames import tables


def later(ts, months):
    y, m = divmod(ts.year * 12 + ts.month - 1 + months, 12)
    return ts.replace(year=y, month=m + 1, day=min(ts.day, calendar.monthrange(y, m + 1)[1]))


def simulated(payments, last):
    counted = sorted((p for p in payments if p["status"] == "confirmed" and p["confirmed_at"] and p["confirmed_at"] < last), key=lambda p: (p["confirmed_at"], p["id"]))
    ends, spans = {}, []
    for p in counted:
        start = max(p["confirmed_at"], ends.get(p["user_id"], p["confirmed_at"]))
        ends[p["user_id"]] = later(start, 12 if p["billing_cycle"] == "annual" else 1)
        spans.append((p["user_id"], start, ends[p["user_id"]], (p["amount_usd"] or 0) / (12 if p["billing_cycle"] == "annual" else 1)))
    moment, seen, before, out = counted[0]["confirmed_at"].replace(day=1, hour=0, minute=0), set(), set(), []
    while moment < last:
        label, moment = moment.strftime("%Y-%m"), later(moment, 1)
        now = {u for u, s, e, _ in spans if s <= moment < e}
        out.append((label, len(now), len(now - seen), len((now & seen) - before), len(before - now), round(sum(a for _, s, e, a in spans if s <= moment < e), 6)))
        seen, before = seen | now, now
    return out


def test_months_equal_a_simulation(spark):
    rng = random.Random(5)
    days = [dt.datetime(2024, 1, 31, 10), dt.datetime(2024, 3, 1), dt.datetime(2025, 1, 30), dt.datetime(2025, 11, 30, 23), dt.datetime(2025, 12, 1), None]
    payments = []
    for i in range(300):
        at = rng.choice(days) if rng.random() < 0.3 else dt.datetime(2024, 1, 15) + dt.timedelta(hours=rng.randrange(17000))
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(40)}"
        payments.append({"id": f"p{i:03}", "user_id": user, "status": rng.choice(["confirmed"] * 4 + ["refunded"]), "confirmed_at": at,
                         "billing_cycle": rng.choice(["monthly", "monthly", "annual", None]), "amount_usd": rng.choice([None, 12, 96])})
    rows = [{**p, "amount_usd": None if p["amount_usd"] is None else decimal.Decimal(p["amount_usd"])} for p in payments]
    got = [(*tuple(r)[:5], round(r.monthly_usd, 6)) for r in subscription_movements(tables(spark, payments=rows)).orderBy("month").collect()]
    assert got == simulated(payments, dt.datetime(2025, 12, 1))


def test_no_payments_no_months(spark):
    assert subscription_movements(tables(spark)).count() == 0
