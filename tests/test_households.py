"""Household components agree with a union-find over the same links."""

import random

from carelake.plans.households import family_groups
from tests.frames import tables


def brute_force(guardians, links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_child = {}
    for g, d in links:
        by_child.setdefault(d, []).append(g)
    for gs in by_child.values():
        for g in gs[1:]:
            parent[find(g)] = find(gs[0])
    comp = {}
    for g in guardians:
        comp.setdefault(find(g), []).append(g)
    out = {}
    for members in comp.values():
        for g in members:
            out[g] = (min(members), len(members))
    return out


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    guardians = [f"g{i:03d}" for i in range(60)]
    # A chain g000-g001-...-g009 through shared children, random links, a repeated link,
    # and a guardian id absent from the guardians table that still links two children.
    links = [(f"g{i:03d}", f"c{i}") for i in range(10)] + [(f"g{i + 1:03d}", f"c{i}") for i in range(9)]
    links += [(rnd.choice(guardians), f"r{rnd.randrange(30)}") for _ in range(40)]
    links += [("g010", "c10"), ("g010", "c10"), ("ghost", "c10"), ("ghost", "c11"), ("g011", "c11")]
    t = tables(spark, guardians=[{"id": g} for g in guardians],
               guardian_dependent=[{"guardian_id": g, "dependent_id": d, "is_primary": True} for g, d in links])
    got = {r["guardian_id"]: (r["group_id"], r["group_size"]) for r in family_groups(t).collect()}
    through_ghost = links + [("g010", "c11")]
    assert got == brute_force(guardians, [(g, d) for g, d in through_ghost if g != "ghost"])
    assert got["g009"] == ("g000", got["g000"][1])
