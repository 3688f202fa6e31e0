"""Scalar expressions on hand-built values, checked against plain Python definitions."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions import codes, dates, text
from carelake.plans.clinical import informative


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_ustrip_removes_unicode_white_space(spark):
    assert one(spark, text.ustrip, "\t  hola \n ") == "hola"
    assert one(spark, text.ustrip, None) is None


def test_trim_to_cuts_at_last_space_and_adds_ellipsis(spark):
    assert one(spark, lambda c: text.trim_to(c, 9), "abc def ghi") == "abc def…"
    assert one(spark, lambda c: text.trim_to(c, 9), "  abc \n def ") == "abc def"
    assert one(spark, lambda c: text.trim_to(c, 3), "abcdefgh") == "abc…"


def test_informative_needs_more_than_three_non_greeting_words(spark):
    cases = {
        "Hola buenos días que tal": False,   # five words, all greetings
        "tiene tos": False,
        "mi hija tiene fiebre": True,
        "¡Hola! ¿cómo está? mi niño": True,
        None: False,
    }
    for message, expected in cases.items():
        assert one(spark, informative, message) is expected, message


def test_words_match_python_definition(spark):
    import re
    msg = "¡Hola!, mi_hijo   tiene\t39.5° de fiebre 👋"
    python = [w for w in re.sub(r"[^\w ]+", " ", msg.lower()).split() if w]
    assert one(spark, text.words, msg) == python


def test_split_and_join_lists(spark):
    assert one(spark, text.split_list, " asma ;; ; rinitis ") == ["asma", "rinitis"]
    assert one(spark, text.split_list, None) == []
    assert one(spark, lambda c: text.join_list(text.split_list(c)), " ; ") is None


def test_slug(spark):
    assert one(spark, text.slug, "  María José Núñez ") == "mar-a-jos-n-ez"


def test_folded_search_ignores_case_and_accents(spark):
    assert one(spark, lambda c: text.contains_folded(c, "perez"), "Ana PÉREZ Ríos") is True
    assert one(spark, lambda c: text.contains_folded(c, "perez"), None) is False


def test_age_in_whole_years(spark):
    on = F.lit(dt.date(2021, 2, 28))
    assert one(spark, lambda c: dates.age_years(c, on), dt.date(2020, 2, 29), "date") == 0
    assert one(spark, lambda c: dates.age_years(c, F.lit(dt.date(2021, 3, 1))), dt.date(2020, 2, 29), "date") == 1
    assert one(spark, lambda c: dates.age_years(c, on), dt.date(2030, 1, 1), "date") == -9
    assert one(spark, lambda c: dates.age_years(c, on), None, "date") == 0


def test_week_starts_on_sunday(spark):
    # 2025-01-01 is a Wednesday: its week starts on Sunday 2024-12-29.
    assert one(spark, dates.week_start_sunday, dt.datetime(2025, 1, 1, 10), "timestamp_ntz") == dt.date(2024, 12, 29)
    assert one(spark, dates.week_start_sunday, dt.datetime(2025, 1, 5, 0), "timestamp_ntz") == dt.date(2025, 1, 5)


def test_whole_minutes_truncate(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, 50), dt.datetime(2025, 1, 1, 0, 1, 10))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(dates.whole_minutes("a", "b")).first()[0] == 0


def test_lookup_defaults_and_case_sensitivity(spark):
    assert one(spark, lambda c: codes.lookup(codes.MESSAGE_ROLE, c, "system"), "Bot") == "system"
    assert one(spark, lambda c: codes.lookup(codes.MESSAGE_ROLE, c, "system"), "assistant") == "bot"
    assert one(spark, lambda c: codes.lookup(codes.PLAN, c, "free"), None) == "free"
