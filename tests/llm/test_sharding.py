import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from skyloom.llm import jobs
from skyloom.llm.sharding import assign_shards, select_feasible_moves, write_shards
from tests.llm.conftest import EDGE_CASE_ROWS, sort_rows, generate_text


def get_shard_sizes(assignments):
    """Return the size of each shard in bytes, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in rows_by_shard.values()
    )
    return np.array([sum(row.size for row in rows) for rows in rows_by_shard.values()])


def test_colocates_duplicates_and_balances_shard_sizes(documents):
    texts = [
        generate_text(seed, 5 + seed % 40)
        for seed in range(400)
        for _ in range(1 + seed % 7 * (seed < 60))
    ]
    assignments = assign_shards(documents(list(enumerate(texts))), 6).collect()
    assert len({(texts[row.identity.doc_id], row.shard) for row in assignments}) == len(
        set(texts)
    )
    assert (
        len(sizes := get_shard_sizes(assignments)) == 6
        and sizes.max() < 1.02 * sizes.min()
    )


def test_splits_oversized_group_across_shards(documents):
    rows = [
        (doc_id, "the same text" if doc_id % 3 == 0 else f"text {doc_id:08}")
        for doc_id in range(900)
    ]
    assignments = assign_shards(documents(rows), 6).collect()
    assert np.ptp(get_shard_sizes(assignments)) <= 2 * 21
    assert (
        max(
            Counter(
                row.shard for row in assignments if row.identity.doc_id % 3 == 0
            ).values()
        )
        >= 145
    )


def test_label_propagation_finds_communities_when_all_shards_are_full(documents, frame):
    rng = random.Random(0)
    edges = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(5)
    ]
    docs = documents([(node, f"{node:04}") for node in range(400)])
    assignments = assign_shards(
        docs, 4, frame([*edges, (1, 9999), (None, 2)], "a long, b long"), 0.05, 10
    ).collect()
    shard_by_doc = {row.identity.doc_id: row.shard for row in assignments}
    assert np.mean([shard_by_doc[a] != shard_by_doc[b] for a, b in edges]) < 0.2
    assert get_shard_sizes(assignments).max() <= 1.05 * 100 * 12


def test_opposing_moves_free_capacity_for_each_other():
    moves = pd.DataFrame(
        [(0, 1, 5, 9), (1, 0, 5, 9), (2, 1, 5, 1)],
        columns=["shard", "target", "size", "gain"],
    )
    assert select_feasible_moves(moves, np.array([10, 10, 10]), 11).tolist() == [
        True,
        True,
        False,
    ]
    assert select_feasible_moves(
        moves.assign(size=[5, 8, 1]), np.array([10, 10, 10]), 11
    ).tolist() == [False, False, False]


def test_assigns_and_writes_all_edge_case_rows(spark, documents, tmp_path):
    docs = documents(EDGE_CASE_ROWS)
    assignments_df = assign_shards(docs, 3)
    assert get_shard_sizes(assignments_df.collect()).sum() == sum(
        len((text or "").encode()) + 8 for _, text in EDGE_CASE_ROWS
    )
    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    assert sort_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*")
    ) == sort_rows(docs)
    assert assign_shards(documents([]), 3).isEmpty()


def test_job_reports_document_sizes_and_balances_shards(spark, sample):
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .selectExpr("doc_id", "binary(nvl(text, ''))")
        .collect()
    )
    assignments = jobs.document_shards(spark, str(sample)).collect()
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in rows
    )
    assert len(sizes := get_shard_sizes(assignments)) == 24 and np.ptp(sizes) <= max(
        row.size for row in assignments
    )
