"""Tests for hierarchy and connected-component operators against brute-force results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cuadra.operators.components import find_linked_groups
from cuadra.operators.hierarchy import resolve_ancestor_chains, compute_subtree_totals
from tests.building import collect_sorted_rows, table


@pytest.fixture(scope="module")
def parents():
    """Build a parent map: deep chain, high fan-out, orphans, cycles with tails, random edges."""
    rng = random.Random(11)
    parent_by_node = {0: None, 400: 9999, 401: 400, 410: 410, 411: 410}
    parent_by_node |= {node: node - 1 for node in range(1, 131)}
    parent_by_node |= dict.fromkeys(range(200, 400), 3)
    parent_by_node |= {node: 420 + (node + 1) % 7 for node in range(420, 440)}
    parent_by_node |= {
        node: rng.choice([None, *range(500, 640)]) for node in range(500, 620)
    }
    return parent_by_node


def get_ancestors(parents, node):
    """Return the node's ancestors, nearest first, or None if the chain contains a cycle."""
    ancestors = []
    while parents[node] in parents:
        node = parents[node]
        if node in ancestors:
            return None
        ancestors.append(node)
    return ancestors


def test_ancestor_chains_match_brute_force(spark, parents):
    expected = []
    for node in sorted(parents):
        ancestors = get_ancestors(parents, node)
        if ancestors is None:
            expected.append((node, "CYCLE", None, None))
        else:
            root = [node, *ancestors][-1]
            expected.append(
                (
                    node,
                    "ROOTED" if parents[root] is None else "BROKEN",
                    root,
                    len(ancestors),
                )
            )
    df = table(spark, "id bigint, parent bigint", list(parents.items()))
    assert collect_sorted_rows(resolve_ancestor_chains(df, "id", "parent")) == expected


def test_subtree_totals_count_every_descendant_once(spark, parents):
    pay = {node: None if node % 5 == 0 else node - 50 for node in parents}
    descendants_by_node = defaultdict(list)
    for node in parents:
        for depth, ancestor in enumerate(get_ancestors(parents, node) or [], 1):
            descendants_by_node[ancestor].append((depth, pay[node] or 0))
    expected = [
        (
            node,
            sum(d == 1 for d, _ in subtree),
            len(subtree),
            max(subtree)[0],
            sum(p for _, p in subtree),
        )
        for node, subtree in sorted(descendants_by_node.items())
    ]
    employees = [(node, parent, pay[node]) for node, parent in parents.items()]
    df = table(spark, "id bigint, parent bigint, pay bigint", employees)
    assert (
        collect_sorted_rows(compute_subtree_totals(df, "id", "parent", "pay"))
        == expected
    )


def test_linked_groups_handle_long_chains_and_skewed_keys(spark):
    rng = random.Random(4)
    chain = [(f"m{i // 2}", (i + 1) // 2) for i in range(150)]
    skewed = [(None, 7000)] * 300
    random_contacts = [
        (f"s{rng.randrange(200)}", rng.randrange(1000, 1400)) for _ in range(200)
    ]
    unlinked = [(None, None), (None, None), ("7000", None)]
    contacts = chain + skewed + random_contacts + unlinked
    rng.shuffle(contacts)

    groups = []
    for key, contact in enumerate(contacts):
        values = set(contact) - {None}
        overlapping = [group for group in groups if group[1] & values]
        merged = (
            {key}.union(*(g[0] for g in overlapping)),
            values.union(*(g[1] for g in overlapping)),
        )
        groups = [group for group in groups if group not in overlapping] + [merged]
    components = [keys for keys, _ in groups if len(keys) > 1]
    expected = sorted(
        (key, min(keys), len(keys)) for keys in components for key in keys
    )

    records = [(key, *contact) for key, contact in enumerate(contacts)]
    df = table(spark, "id bigint, mail string, phone bigint", records)
    assert (
        collect_sorted_rows(
            find_linked_groups(df, "id", [F.col("mail"), F.col("phone")])
        )
        == expected
    )
