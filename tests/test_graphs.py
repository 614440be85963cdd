"""Tests for connected components of linked accounts and the management hierarchy closure."""

import random

from pyspark.sql import functions as F

from tests.builders import frame, rows
from tillmart.operators import hierarchy, identity


def test_finds_connected_components_in_long_chains_stars_and_cycles(spark):
    node_ids = random.Random(3).sample(range(10**12), 400)
    chain = node_ids[:200]
    star = node_ids[200:397]
    cycle = node_ids[397:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    labels_df = identity.find_connected_components(
        frame(spark, "a bigint, b bigint", edges)
    )
    components_df = labels_df.groupBy("label").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert rows(components_df, "nodes") == sorted(
        (sorted(component),) for component in (chain, star, cycle)
    )


def test_hierarchy_closure_handles_deep_chains_and_cycles(spark):
    managers = {person_id: person_id - 1 for person_id in range(1, 40)}
    managers |= {0: 4, 50: 50, 51: 50, 52: None, 53: 999}
    expected = set()
    for member_id in managers:
        ancestor_id = member_id
        while ancestor_id in managers and (ancestor_id, member_id) not in expected:
            expected.add((ancestor_id, member_id))
            ancestor_id = managers[ancestor_id]
    sellers_df = frame(spark, "id bigint, manager_id bigint", managers.items())
    assert rows(
        hierarchy.build_hierarchy_closure(sellers_df), "person_id", "member"
    ) == sorted(expected)
