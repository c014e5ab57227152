import random
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from dewline.llm import components, jobs
from dewline.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    find_hamming_pairs,
    choose_partition_count,
)
from dewline.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    compute_component_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    sort_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            compute_component_ids(ids, find_pairs_within_distance(fingerprints, 2)),
        )
    )


def generate_clustered_fingerprints(seed, centres, size, bits=range(64)):
    rng, fingerprints = random.Random(seed), set()
    for centre in [rng.getrandbits(64) for _ in range(centres)]:
        for _ in range(size):
            fingerprints.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
            )
    return sorted(fingerprint - 2**63 for fingerprint in fingerprints)


@pytest.fixture(scope="module")
def rows():
    words = generate_text("original", 1500).split()
    near_duplicates = [
        (n, " ".join(words[6 * n :] + generate_text(n, 2).split())) for n in range(30)
    ]
    return [
        *near_duplicates,
        (40, "Two Words"),
        (41, "two\x0b words"),
        (42, "É"),
        (43, "é"),
        *make_edge_case_rows(),
    ]


def test_components_match_brute_force(spark, rows):
    expected = brute_force(rows)
    assert len({row[1] for row in expected[:30]}) > len(
        {row[2] for row in expected[:30]}
    )
    result = find_near_duplicates(documents(spark, rows)).collect()
    assert sort_rows(
        (i, fingerprint % 2**64, component_id)
        for i, fingerprint, component_id in result
    ) == sort_rows(expected)


def test_keeps_one_row_per_component(spark, rows):
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    representative_ids = [
        i for i, _, component_id in brute_force(rows[:34]) if i == component_id
    ]
    assert sort_rows([row.doc_id] for row in deduplicated) == sort_rows(
        [doc_id] for doc_id in [*representative_ids, 900, 903, 904, 905, 905, None, -7]
    )
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in deduplicated)


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_dir):
    expected = brute_force(read_table_rows(small_dir, "documents", "doc_id", "text"))
    assert sort_rows(jobs.simhash_dedup(spark, small_dir).collect()) == sort_rows(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(1, None), (2, None), (2, 10), (3, 25), (5, None)]
)
def test_hamming_search_matches_brute_force(spark, distance, crowd):
    fingerprints = generate_clustered_fingerprints(distance, centres=6, size=100)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    actual = {
        tuple(pair)
        for pair in find_hamming_pairs(fingerprints_df, distance, crowd).collect()
    }
    assert actual == {
        (fingerprints[a], fingerprints[b])
        for a, b in find_pairs_within_distance(fingerprints, distance)
    }


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(3)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(3000)
    ]
    plan = SearchPlan.fit(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 2
    )
    thresholds = allocate_thresholds(plan.costs(np.array(fingerprints)))
    assert (thresholds[plan.masks.index(correlated_mask)] == -1).all()
    assert (thresholds.sum(axis=0) == 2 - len(plan.partitions) + 1).all()


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(0).random((4, 5, 50)).cumsum(axis=1)
    allocations = [
        allocation for allocation in product(range(5), repeat=4) if sum(allocation) == 4
    ]
    for query, thresholds in enumerate(allocate_thresholds(costs).T):
        optimal = min(
            allocations, key=lambda allocation: costs[range(4), allocation, query].sum()
        )
        assert tuple(thresholds + 1) == optimal


def test_large_corpus_uses_fewer_bit_partitions():
    assert [choose_partition_count(corpus_size, 2) for corpus_size in (1e5, 1e10)] == [
        3,
        2,
    ]


def test_connected_components_of_chain_and_star_graphs_across_tasks(
    spark, monkeypatch, tiny_slices
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 60)
    edges = [
        *pairwise(range(120)),
        *((299, leaf) for leaf in range(130, 250)),
        (260, 261),
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    expected = compute_component_ids(list(range(300)), edges)
    result = components.connected_components(edges_df).collect()
    assert sorted(result) == [(node, expected[node]) for node in np.unique(edges)]
