import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyloom.llm import jobs, kneser_ney
from skyloom.llm.hash_arrays import (
    MemoryMappedHashTable,
    group_by_shard,
    from_blocks,
    to_blocks,
    write_shard,
)
from skyloom.llm.words import hash_columns
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text

TRAINING_ROWS = [
    *EDGE_CASE_ROWS,
    *[(seed, generate_text(seed, seed % 30, vocabulary=300)) for seed in range(300)],
]
UNSEEN_TEXTS = [
    "",
    "unheard of",
    "W1 w1 unheard w2",
    *[generate_text(seed, 25, vocabulary=400) for seed in range(500, 520)],
]


def tokenize(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for text in texts:
            tokens = ["start", *tokenize(text)]
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tuple(tokens[start:end])
                    for start in range(max(0, end - order), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = [
            self.estimate([counts_of_counts[size, k] for k in range(5)])
            for size in range(1, order + 1)
        ]

    @staticmethod
    def estimate(n):
        discounts = (
            [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if all(n[1:])
            else [0]
        )
        return [
            0,
            *(discounts if min(discounts) > 0 else kneser_ney.FALLBACK_DISCOUNTS),
        ]

    def probability(self, context, token):
        lower_order_prob = (
            self.probability(context[1:], token)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        token_count = counts.get(token, 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            token_count
            - discounts[min(token_count, 3)]
            + discount_mass * lower_order_prob
        ) / sum(counts.values())

    def score(self, text):
        tokens = ["start", *tokenize(text)]
        contexts = (
            tuple(tokens[max(0, i - self.order + 1) : i]) for i in range(1, len(tokens))
        )
        return sum(
            math.log10(self.probability(context, token))
            for context, token in zip(contexts, tokens[1:])
        )


@pytest.mark.parametrize(
    ("order", "tokens_per_shard"), [(1, 10**6), (2, 10**6), (3, 2000), (4, 9000)]
)
def test_scores_match_reference_model(spark, documents, order, tokens_per_shard):
    model = kneser_ney.train(
        documents(TRAINING_ROWS), order=order, tokens_per_shard=tokens_per_shard
    )
    texts = [
        *UNSEEN_TEXTS,
        *[text for _, text in TRAINING_ROWS[:40] if len(text or "") < 9000],
    ]
    scored = kneser_ney.score(
        documents(list(enumerate(texts))), kneser_ney.load(spark, model.folder)
    )
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], order)
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-9
    )


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(
        [generate_text(seed, 20, vocabulary=40) for seed in range(100)], 3
    )
    for context in [("start",), (b"w1", b"w1"), (b"new", b"w2")]:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.followers[()], b"new"]
        ) == pytest.approx(1)


def test_records_round_trip_through_blocks_and_shards(tmp_path):
    keys = np.random.default_rng(0).integers(
        0, 300, (2, 50_000), np.uint64
    ) << np.uint64([[40], [0]])
    blocks = [
        block
        for half in np.split(keys, 2, axis=1)
        for _, block in to_blocks(list(half), [half[1]], 5)
    ]
    hashes, _, values = from_blocks(blocks, 2)
    for shard, rows in group_by_shard(hashes, 3):
        write_shard(str(tmp_path), shard, hashes[rows], [values[0][rows]])
    table = MemoryMappedHashTable(str(tmp_path), 3, [], 1)
    key_counts = Counter(zip(*keys.tolist()))
    assert table.lookup(hash_columns(keys))[0].tolist() == [
        key_counts[key] * key[1] for key in zip(*keys.tolist())
    ]
    assert not table.lookup(hash_columns(keys + np.uint64(1))).any()


@pytest.mark.parametrize("training", [[], [(1, None), (2, " ")]])
def test_model_trained_without_words_scores_edge_case_rows(documents, training):
    model = kneser_ney.train(documents(training))
    scored = kneser_ney.score(documents(EDGE_CASE_ROWS), model).collect()
    assert sorted(row.n_tokens for row in scored) == sorted(
        len(tokenize(text)) for _, text in EDGE_CASE_ROWS
    )
    assert all(
        math.isfinite(row.score) and row.n_known == bool(training) for row in scored
    )
    assert kneser_ney.score(documents([]), model).isEmpty()


def test_job_fits_only_on_training_split(spark, sample):
    texts = dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize(texts[doc_id])
    )
    scored = jobs.language_model_scores(spark, str(sample)).collect()
    total_tokens = train_counts.total()
    for row in scored:
        token_counts = [train_counts[token] for token in tokenize(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            np.log10(
                np.add(token_counts, 1) / (total_tokens + len(train_counts) + 1)
            ).sum()
        )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
