import random
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dugout.llm.documents import read_corpus
from dugout.llm.pigeonring import PigeonringFilter, find_near_duplicate_edges
from dugout.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def classes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_every_bit_flip_distribution_has_matching_key_and_viable_chain(distance):
    ring = PigeonringFilter(distance)
    segments = [ring.chain(start, 1) for start in range(ring.n_segments)]
    for flipped_segments in combinations_with_replacement(segments, distance):
        diff_mask = 0
        for segment in flipped_segments:
            diff_mask |= (unset_bits := segment & ~diff_mask) & -unset_bits
        assert any(
            all(
                (diff_mask & ring.chain(start, length)).bit_count()
                <= ring.budget(length)
                for length in range(1, ring.n_segments + 1)
            )
            for start, mask in ring.keys()
            if not diff_mask & mask
        )


@pytest.mark.parametrize("distance, group_limit", [(3, 2048), (3, 40), (1, 40)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, group_limit
):
    rng, fingerprints = random.Random(distance), set()
    for size, bits in [(8, range(64))] * 40 + [(400, range(0, 64, 3))]:
        centre = rng.getrandbits(64)
        flips = (rng.sample(bits, rng.randint(0, 5)) for _ in range(size))
        fingerprints |= {centre ^ sum(1 << bit for bit in flipped) for flipped in flips}
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(signed_rows, "fingerprint bigint").coalesce(
        2
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_near_duplicate_edges(
            fingerprints_df, distance, group_limit
        ).collect()
    ]
    assert classes(fingerprints, edges) == classes(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force(spark, sample_dir):
    sample = (
        read_corpus(spark, sample_dir).selectExpr("doc_id + 1000", "text").collect()
    )
    fingerprints = {
        (doc_id, text): simhash(text) for doc_id, text in sample + make_edge_case_rows()
    }
    components = classes(
        fingerprints.values(), find_close_pairs(set(fingerprints.values()), 3)
    )
    min_doc_ids = {}
    for (doc_id, _), value in fingerprints.items():
        if doc_id is not None:
            min_doc_ids[components[value]] = min(
                doc_id, min_doc_ids.get(components[value], doc_id)
            )
    hashed_rows = [
        (doc_id, fingerprints[doc_id, text])
        for doc_id, text in sample + make_edge_case_rows()
    ]
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in hashed_rows
    ]
    actual = near_duplicate_groups(
        make_documents_df(spark, sample + make_edge_case_rows())
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [(5, text + " more"), (3, text.replace("ba", "BA")), (9, text), (None, text)]
    rows += [(4, other_text)] * 3 + [
        (4, generate_text(3, 50)),
        (7, None),
        (6, " "),
        (None, generate_text(4, 50)),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=repr) == [
        3,
        4,
        4,
        6,
        None,
    ]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
