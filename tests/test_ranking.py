"""Distributed ordinals and pages agree with a brute-force ordering."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from carelake.operators.ranking import number_within, page_of, with_position


def rows(n=500, keys=7, seed=3):
    rnd = random.Random(seed)
    # One key holds about a third of the rows, as a hot key would.
    return [(f"k{0 if rnd.random() < 0.33 else rnd.randrange(1, keys)}", rnd.randrange(50), f"id{i:04d}")
            for i in range(n)]


def test_with_position_is_global_order(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, v int, id string")
    got = {r["id"]: r["position"] for r in with_position(df, [F.col("v").desc(), F.col("id")], partitions=5).collect()}
    expected = {r[2]: i + 1 for i, r in enumerate(sorted(data, key=lambda r: (-r[1], r[2])))}
    assert got == expected


def test_number_within_matches_per_key_ordering(spark):
    data = rows()
    df = spark.createDataFrame(data, "k string, v int, id string")
    got = {r["id"]: r["number"] for r in number_within(df, "k", [F.col("v"), F.col("id")]).collect()}
    expected = {}
    for k in {r[0] for r in data}:
        for i, r in enumerate(sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))):
            expected[r[2]] = i + 1
    assert got == expected


def test_page_of_returns_the_page_and_totals(spark):
    data = rows(53)
    df = spark.createDataFrame(data, "k string, v int, id string")
    page = page_of(df, [F.col("id")], page=3, page_limit=20).orderBy("position").collect()
    assert [r["id"] for r in page] == [f"id{i:04d}" for i in range(40, 53)]
    assert [r["position"] for r in page] == list(range(41, 54))
    assert {(r["total"], r["total_pages"]) for r in page} == {(53, 3)}
    empty = page_of(df.limit(0), [F.col("id")]).collect()
    assert empty == []


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 5)),
                min_size=1, max_size=120))
def test_number_within_on_generated_groups(spark, pairs):
    # Duplicate (key, value) pairs are ordered by the unique id, as the total order requires.
    data = [(k, v, f"id{i:04d}") for i, (k, v) in enumerate(pairs)]
    df = spark.createDataFrame(data, "k string, v int, id string")
    got = {r["id"]: r["number"] for r in number_within(df, "k", [F.col("v"), F.col("id")]).collect()}
    expected = {}
    for k in {r[0] for r in data}:
        for i, r in enumerate(sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))):
            expected[r[2]] = i + 1
    assert got == expected
