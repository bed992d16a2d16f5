import hashlib
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from skyloom.catalog import get_equivalent_sql
from skyloom.llm import jobs
from skyloom.llm.exact_dedup import (
    GraceHashDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.llm.conftest import EDGE_CASE_ROWS, sort_rows, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    *[(i, generate_text(i % 150, 20)) for i in range(400)],
    *[(1000 + i, "A HOT text" if i % 2 else "a hot TEXT") for i in range(200)],
    (None, "ONE"),
    (500, "Ä"),
    (501, "ä"),
    (502, "one "),
]


def reference_dedup(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    for content, ids in ids_by_content.items():
        canonical_id = max(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        yield from (
            (
                doc_id,
                canonical_id,
                len(ids),
                doc_id == canonical_id,
                hashlib.sha256(content).hexdigest(),
            )
            for doc_id in ids
        )


@pytest.mark.parametrize("bucket_bytes", [1 << 25, 600])
def test_duplicates_match_brute_force_with_and_without_spilling(
    documents, bucket_bytes
):
    assert sort_rows(find_exact_duplicates(documents(ROWS), bucket_bytes)) == sort_rows(
        reference_dedup(ROWS)
    )


def test_keeps_one_unchanged_row_per_text(documents):
    docs = documents(ROWS)
    deduplicated_df = drop_exact_duplicates(docs, bucket_bytes=5000)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = sort_rows(deduplicated_df)
    assert sort_rows(row[:1] for row in rows) == sort_rows(
        row[:1] for row in set(reference_dedup(ROWS)) if row[3]
    )
    assert set(map(repr, rows)) <= set(map(repr, sort_rows(docs)))


def test_hash_collisions_do_not_merge_distinct_texts():
    assert find_first_occurrences(
        [b"a", b"b", b"a", b"c", b"b"], [10] * 5
    ).tolist() == [0, 1, 0, 3, 1]


def test_spills_recursively_and_cleans_up_files(tmp_path):
    texts = [f"text {i % 700}" for i in range(1400)]
    records = pa.table(
        {"doc_id": range(1400), "text": texts, "tie": [0] * 1400, "copies": [1] * 1400}
    )
    copy_counts, max_depth = [], 0
    for bucket in GraceHashDeduplicator(str(tmp_path), 400).merged(
        map(pa.table, records.to_batches(10))
    ):
        assert bucket.nbytes < 800
        copy_counts += bucket["copies"].to_pylist()
        max_depth = max(max_depth, len(list(tmp_path.iterdir())))
    assert copy_counts == [2] * 700 and max_depth >= 2 and not list(tmp_path.iterdir())


def test_handles_empty_input(documents):
    assert find_exact_duplicates(documents([])).isEmpty()


def test_job_matches_equivalent_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = connection.execute(
        get_equivalent_sql(jobs.exact_duplicate_groups)
    ).fetchall()
    assert sort_rows(jobs.exact_duplicate_groups(spark, str(sample))) == sort_rows(
        expected
    )
