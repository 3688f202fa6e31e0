"""The log of changes between two states of a table."""

from carelake.plans.history import table_changes


def test_changes_name_the_columns(spark):
    schema = "id string, b string, a int"
    before = [("same", None, 1), ("same", None, 1), ("text", "", 1), ("both", "x", 1), ("gone", "x", 1), (None, "x", 1), ("swap", "x", 1), ("swap", "y", 2)]
    after = [("same", None, 1), ("text", None, 1), ("both", "x ", None), ("new", "x", 1), ("new", "x", 1), ("swap", "y", 2), ("swap", "x", 1)]
    columns = ["a", "id", "b"]
    got = table_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema).select(columns)).collect()
    assert {tuple(r)[:2]: r.changed_columns for r in got} == {
        ("text", "changed"): ["b"], ("both", "changed"): ["a", "b"], ("gone", "removed"): None, ("new", "added"): None}
    assert len(got) == 4
