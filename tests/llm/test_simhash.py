"""SimHash fingerprints, Hamming edges and connected components, checked against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from pitchcast.llm.components import find_connected_components
from pitchcast.llm.hamming import compare_buckets, find_hamming_edges
from pitchcast.llm.queries import near_duplicates
from pitchcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from pitchcast.sources.tables import create_local_df
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    to_sorted_tuples,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import append_table_file, read_sample_rows


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = [sum(digest >> bit & 1 for digest in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_hamming_pairs(fingerprints, radius):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(seed, n_values, n_bits=64):
    """Generate distinct signed fingerprints, each a few bit flips from an earlier one."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < n_values:
        flipped_bits = rng.sample(range(64 - n_bits, 64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return [value - 2**63 for value in dict.fromkeys(values)]


@pytest.mark.parametrize("radius", range(6))
def test_bit_sliced_counters_match_popcounts(radius):
    buckets = [
        make_clustered_fingerprints(seed, size)
        for seed, size in enumerate([3, 64, 5, 200, 61, 130])
    ]
    buckets[2].append(buckets[2][0])
    fingerprints, expected = [], []
    for bucket in buckets:
        rows = dict(enumerate(bucket, len(fingerprints)))
        expected += reference_connected_components(
            rows, brute_force_hamming_pairs(rows, radius)
        ).values()
        fingerprints += bucket
    sizes = np.array(list(map(len, buckets)))
    assert (
        compare_buckets(np.array(fingerprints), sizes, -1, radius).tolist() == expected
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    values = make_clustered_fingerprints(7, 300, n_bits=24)
    fingerprints_df = create_local_df(spark, zip(values), "fingerprint long")
    edges = find_hamming_edges(fingerprints_df, radius=2, max_bucket=8).collect()
    expected = brute_force_hamming_pairs(dict(zip(values, values)), 2)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_chain_and_star_components_are_labelled_by_min_node(spark):
    chain = random.Random(3).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    actual = find_connected_components(
        create_local_df(spark, edges * 2, "node long, peer long")
    ).collect()
    assert sorted(actual) == [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in [*range(101, 200), 500]),
    ]


def test_near_duplicates_job_matches_brute_force(spark, tmp_path):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    long_text = make_random_text(1, 3000)
    edge_cases = [
        None,
        "",
        " \n",
        "A b",
        "a\x0bB",
        "É",
        "é",
        "a\u00a0b c d",
        long_text,
        f"{long_text} more",
    ]
    texts |= dict(enumerate(edge_cases, 1000))
    append_table_file(
        tmp_path,
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 2)
    )
    assert sorted(near_duplicates(spark, str(tmp_path)).collect()) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]) for doc_id in texts
    )
    assert components[1009] == 1008


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        *make_edge_case_rows(),
        (None, make_random_text(8, 30)),
        (5, make_random_text(8, 30).upper()),
    ]
    duplicates = {(9002, ""), (9003, " \t\n "), (None, make_random_text(8, 30))}
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert to_sorted_tuples(deduplicated) == to_sorted_tuples(
        row + CONFLICTING_COLUMNS for row in set(rows) - duplicates
    )


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
