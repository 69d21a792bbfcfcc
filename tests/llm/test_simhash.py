import random
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from cabstand.llm import golay, queries, simhash
from cabstand.llm.components import connected_components
from cabstand.operators.frames import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    make_edge_case_rows,
    split_words,
)


def reference_simhash(text, width=4):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + width]), 42)
        for start in starts
    ]
    bits = sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
    return bits - (bits >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_cluster_roots(fingerprints, max_distance=4):
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    roots = reference_cluster_roots([fingerprint for _, fingerprint in fingerprints])
    group_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in fingerprints if row[0] is not None
    ):
        group_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, group_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("width", [1, 4])
def test_simhashes_match_reference(width):
    actual = simhash.simhashes(pa.array(EDGE_CASE_TEXTS), width)
    assert actual.tolist() == [
        reference_simhash(text, width) for text in EDGE_CASE_TEXTS
    ]


def test_nearby_codewords_match_decoding_of_word_and_single_bit_flips():
    words = np.random.default_rng(1).integers(0, 1 << 23, 2000)
    message_bits = golay.find_nearby_codewords(words)[:, 0] << golay.CHECK_BITS
    assert (
        np.bitwise_count(words ^ message_bits ^ golay.compute_syndromes(message_bits))
        <= 3
    ).all()
    neighbor_codewords = np.array(
        [golay.find_nearby_codewords(words ^ (1 << bit))[:, 0] for bit in range(23)]
    ).T
    assert list(map(set, golay.find_nearby_codewords(words))) == list(
        map(set, neighbor_codewords)
    )


@pytest.mark.parametrize(
    "errors", [e for e in product(range(5), repeat=3) if 3 <= sum(e) <= 4], ids=str
)
def test_near_duplicates_share_lsh_key_for_any_bit_error_distribution(errors):
    rng = random.Random(str(errors))
    for _ in range(200):
        original = perturbed = rng.getrandbits(64)
        for (start_bit, width), count in zip(golay.SEGMENTS, errors, strict=True):
            perturbed ^= sum(
                1 << bit
                for bit in rng.sample(range(start_bit, start_bit + width), count)
            )
        keys, _ = golay.generate_lsh_keys(
            np.array([original, perturbed], np.uint64).view(np.int64)
        )
        assert len(set(keys)) < len(keys)


def test_lsh_collision_rate_for_random_pairs_is_below_one_in_a_million():
    keys, row_indices = golay.generate_lsh_keys(
        np.random.default_rng(2).integers(-(2**63), 2**63, 20_000)
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    candidate_pairs = {
        pair
        for key in unique_keys[counts > 1]
        for pair in combinations(row_indices[keys == key], 2)
    }
    assert len(candidate_pairs) < 1e-6 * 20_000**2 / 2


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(shuffled, shuffled[1:]),
        *((-1, -n) for n in range(1, 99)),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(150)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        create_small_dataframe(spark, edges, "one long, other long")
    )
    assert to_multiset(actual) == to_multiset(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(("distance", "cell_size"), [(4, 1024), (1, 4)])
def test_fingerprint_components_match_reference_when_buckets_are_split(
    spark, distance, cell_size
):
    rng = random.Random(4)
    centers = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    sparse_clusters = [
        center ^ sum(1 << bit for bit in rng.sample(range(63), 3))
        for center in centers * 30
    ]
    dense_cluster = [centers[0] ^ rng.getrandbits(9) for _ in range(150)]
    fingerprints_df = create_small_dataframe(
        spark, zip(sparse_clusters + dense_cluster), "fingerprint long"
    )
    expected = reference_cluster_roots(
        sparse_clusters + dense_cluster, distance
    ).items()
    actual = simhash.find_fingerprint_components(fingerprints_df, distance, cell_size)
    assert to_multiset(actual) == to_multiset(
        pair for pair in expected if pair[0] != pair[1]
    )


def test_sample_duplicate_groups_match_brute_force(spark, sample_dir):
    rows = queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(rows)
    ]
    assert to_multiset(queries.near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_duplicate_groups_match_brute_force(odd_docs):
    assert to_multiset(simhash.find_near_duplicate_groups(odd_docs)) == to_multiset(
        reference_duplicate_groups(make_edge_case_rows())
    )


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(odd_docs):
    deduplicated_rows = simhash.drop_near_duplicates(odd_docs).collect()
    expected = {
        (group_id, fingerprint)
        for doc_id, fingerprint, group_id in reference_duplicate_groups(
            make_edge_case_rows()
        )
        if doc_id == group_id
    }
    assert to_multiset(
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_rows
    ) == to_multiset(expected)
    assert to_multiset(deduplicated_rows) <= to_multiset(odd_docs)


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []


def test_rejects_max_distance_beyond_lsh_guarantee(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_fingerprint_components(
            spark.range(1).toDF("fingerprint"), max_distance=5
        )
