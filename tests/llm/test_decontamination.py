import hashlib
import re
from collections import defaultdict

import pytest

from skyloom.llm import jobs
from skyloom.llm.decontamination import drop_contaminated, find_contamination
from skyloom.operators import groups
from tests.llm.conftest import EDGE_CASE_ROWS, sort_rows, generate_text

PASSAGE = [f"q{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (1, " ".join(PASSAGE)),
    (1, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[15:])),
    (2, "Short, item here"),
    (3, "straße"),
    (4, "la " * 12),
    (5, None),
    (6, "?!"),
    (None, "an item that has lost its own id"),
    *[(20 + seed, generate_text(seed, 25, vocabulary=3)) for seed in range(5)],
]
ROWS = [
    *EDGE_CASE_ROWS,
    *[
        (
            start,
            f"{generate_text(start, start)} {'; '.join(PASSAGE[start : start + 10]).upper()}",
        )
        for start in range(22)
    ],
    (30, " ".join(PASSAGE[:12] + ["gap"] + PASSAGE[12:])),
    (31, " ".join(PASSAGE[:5])),
    (32, " ".join(PASSAGE[5:14])),
    (33, "a SHORT item\nhere, short item there"),
    (34, "la " * 500),
    (None, "an item that has lost its own id"),
    (906, "short item here"),
    *[(100 + seed, generate_text(100 + seed, 30, vocabulary=3)) for seed in range(40)],
]


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_overlaps(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words, covered, matched_ids = split_words(text), set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    covered.update(range(start, start + width))
                    matched_ids |= item_ids
        spans = zip(
            sorted(i for i in covered if i - 1 not in covered),
            sorted(i + 1 for i in covered if i + 1 not in covered),
        )
        yield doc_id, len(words), len(covered), list(spans), sorted(
            matched_ids - {None}
        )


@pytest.fixture
def benchmark(frame):
    return frame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("gram", [1, 5, 10])
def test_finds_all_overlaps_regardless_of_ngram_size(documents, benchmark, gram):
    actual = find_contamination(documents(ROWS), benchmark, gram=gram).collect()
    assert sort_rows(
        (*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in actual
    ) == sort_rows(reference_overlaps(ROWS, BENCHMARK_ITEMS))


def test_drop_contaminated_keeps_only_clean_rows(documents, benchmark):
    docs = documents(ROWS)
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    expected = [
        row
        for row, overlap in zip(ROWS, reference_overlaps(ROWS, BENCHMARK_ITEMS))
        if not overlap[2]
    ]
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_joins_split_skewed_passage_and_document_keys(
    crowded, split_joins, monkeypatch
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    skewed_ids = crowded.range(0, 8000, 1, 8).selectExpr("if(id % 40 = 0, id, 0) as id")
    passage_expr = (
        "concat_ws(' ', transform(sequence(1, 10), word -> hash(id, word))) as text"
    )
    items = skewed_ids.distinct().selectExpr("id as item_id", passage_expr)
    skew_joins = split_joins(
        find_contamination(skewed_ids.selectExpr("id as doc_id", passage_expr), items)
    )
    assert (skew_joins.count("Inner"), skew_joins.count("LeftOuter")) == (2, 1)


def test_handles_empty_inputs(documents, benchmark):
    assert find_contamination(documents([]), benchmark).isEmpty()
    assert drop_contaminated(documents(ROWS), benchmark.limit(0)).count() == len(ROWS)


def test_job_matches_brute_force(spark, sample):
    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    items = spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    rows = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, n_words, n_matched, len(ids), hash_ids(ids), n_matched > 0)
        for doc_id, n_words, n_matched, _, ids in reference_overlaps(rows, items)
    ]
    assert sort_rows(jobs.benchmark_overlap(spark, str(sample))) == sort_rows(expected)
