import random
import re
from itertools import combinations, pairwise

import pytest
import xxhash

from skyloom.llm import jobs
from skyloom.llm.components import connected_components
from skyloom.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm.conftest import EDGE_CASE_ROWS, sort_rows, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (i, f"{generate_text(i % 6, 600)} {generate_text(i, i // 6)}")
        for i in range(60)
    ],
    (70, "two WORDS"),
    (71, " Two\nwords "),
    (None, "one"),
]


def reference_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_cluster_labels(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 3)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[fingerprint] and row[0] is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None), components[
            fingerprint
        ]


def test_clusters_match_brute_force(documents):
    rows = find_near_duplicates(documents(ROWS)).collect()
    actual = [
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in rows
    ]
    assert sort_rows(actual) == sort_rows(
        row[:3] for row in reference_cluster_labels(ROWS)
    )
    assert len({row[2] for row in actual}) < len({row[1] for row in actual}) - 10


def test_keeps_exactly_one_row_per_cluster(documents):
    docs = documents(ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sort_rows(deduplicated_df.select("doc_id")) == sort_rows(
        cluster[:1] for cluster in {row[2:] for row in reference_cluster_labels(ROWS)}
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(3, 2048), (3, 20), (1, 2048), (4, 2048)]
)
def test_edges_preserve_connectivity_in_dense_clusters(frame, distance, cell_size):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(450)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    edges = build_fingerprint_edges(
        frame([(value,) for value in fingerprints], "fingerprint long"),
        distance,
        cell_size,
    )
    assert find_connected_components(
        fingerprints, edges.collect()
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_finds_chain_and_star_components_across_blocks(frame):
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *[(500, leaf) for leaf in range(400, 480)],
        (7, 7),
        (None, 3),
        (400, 500),
    ]
    random.Random(2).shuffle(edges)
    labels = dict(
        connected_components(frame(edges, "a long, b long"), block_size=50).collect()
    )
    assert labels == dict.fromkeys(range(1, 120), 0) | dict.fromkeys(
        [*range(401, 480), 500], 400
    )


def test_handles_empty_input(documents):
    assert find_near_duplicates(documents([])).isEmpty()


def test_job_matches_brute_force(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component, _ in reference_cluster_labels(rows)
    ]
    assert sort_rows(jobs.near_duplicate_classes(spark, str(sample))) == sort_rows(
        expected
    )
