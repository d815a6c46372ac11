"""Connected components against a brute-force search on made-up graphs."""

import random

import pytest

from cohortlens.operators.components import connected_components, star_edges


def brute_force(edges):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    comp = {}
    for start in adj:
        if start in comp:
            continue
        seen, stack = {start}, [start]
        while stack:
            for n in adj[stack.pop()]:
                if n not in seen:
                    seen.add(n)
                    stack.append(n)
        low = min(seen)
        for n in seen:
            comp[n] = low
    return comp


def test_long_chain_and_random_graph(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(200, 260)]           # a long path
    chain = [(b, a) if rng.random() < 0.5 else (a, b) for a, b in chain]
    noise = [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(250)]
    edges = chain + noise + [(5, 5), (7, 8), (8, 7)]        # a self loop and a repeated pair
    got = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    want = {k: v for k, v in brute_force([e for e in edges if e[0] != e[1]]).items()}
    assert got == want


@pytest.mark.parametrize("length", [130, 2000])
def test_chain_in_shuffled_id_order(spark, length):
    ids = list(range(length))
    random.Random(length).shuffle(ids)
    edges = list(zip(ids, ids[1:]))
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert got.groupBy("component").count().collect() == [(0, length)]


def test_one_key_shared_by_half_the_nodes(spark):
    rows = [(i, "shared" if i % 2 else f"own{i // 4}") for i in range(1, 3001)]
    edges = star_edges(spark.createDataFrame(rows, "id long, k string"), "id", ["k"])
    members = {}
    for i, k in rows:
        members.setdefault(k, []).append(i)
    want = {i: min(m) for m in members.values() if len(m) > 1 for i in m}
    assert dict(connected_components(edges).collect()) == want


def test_no_edges(spark):
    none = spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")
    assert connected_components(none).collect() == []


def test_star_edges_link_each_group_to_its_smallest_member(spark):
    rows = [(1, "a"), (3, "a"), (2, "a"), (4, None), (5, "b"), (6, "c"), (6, "c")]
    nodes = spark.createDataFrame(rows, "id long, k string")
    edges = sorted(star_edges(nodes, "id", ["k"]).collect())
    assert edges == [(2, 1), (3, 1)]


def test_salted_term_pairs_equal_brute_force(spark):
    from itertools import combinations

    from cohortlens.plans.signals import term_pairs
    # Made-up term lists: one long report and several short ones.
    rows = [(1, f"t{i:03d}") for i in range(40)] + [(2, "a"), (2, "b"), (2, "c"), (3, "a"), (4, "z")]
    terms = spark.createDataFrame(rows, "VAERS_ID long, symptom string")
    want = sorted((rid, a, b) for rid in {r for r, _ in rows}
                  for a, b in combinations(sorted(t for r, t in rows if r == rid), 2))
    for per_task in (3, 7, 256):
        got = sorted(tuple(r) for r in term_pairs(terms, per_task).collect())
        assert got == want, per_task
