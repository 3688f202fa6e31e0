"""Households: guardian accounts that share children, directly or through chains.

Guardians of one child are linked with the child's smallest guardian id, never in all pairs,
so there are as many links as guardian-child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.sources.tables import Tables


def family_groups(t: Tables) -> DataFrame:
    """Per guardian: its household id (smallest guardian id in the component) and size.

    Guardians that appear only in links connect others, but are not counted and name no household."""
    edges = t.guardian_dependent.select("guardian_id", "dependent_id").distinct()
    first = edges.groupBy("dependent_id").agg(F.min("guardian_id").alias("first"))
    found = connected_components(edges.join(first, "dependent_id"), "guardian_id", "first")
    nodes = t.guardians.select(F.col("id").alias("guardian_id")).distinct()
    members = nodes.join(found, F.col("guardian_id") == F.col("node"), "left").select(
        "guardian_id", F.coalesce("component", "guardian_id").alias("component"))
    groups = members.groupBy("component").agg(F.min("guardian_id").alias("group_id"), F.count("*").alias("group_size"))
    return members.join(groups, "component").select("guardian_id", "group_id", "group_size")
