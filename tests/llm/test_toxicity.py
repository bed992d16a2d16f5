"""These tests use made-up words as placeholders for toxic terms."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyloom.errors import InputError
from skyloom.llm import jobs, toxicity
from skyloom.llm.recurrent import forward, initial_weights
from skyloom.llm.word_inputs import Windowed
from tests.llm.conftest import EDGE_CASE_ROWS, sort_rows, generate_text

FAST_SETTINGS = toxicity.ClassifierSettings(steps_per_round=40)


def example(seed, is_toxic, suffixes="abcdef"):
    rng = random.Random(seed)
    words = generate_text(seed, 20 + seed % 150).split()
    for _ in range(2 * is_toxic):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["grubnok", "snarvel"]) + rng.choice(suffixes),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def classifier(documents, frame):
    docs = documents(
        [
            *EDGE_CASE_ROWS,
            *[(seed, example(seed, seed % 5 == 0)) for seed in range(1, 500)],
        ]
    )
    labels = [
        *[(seed, int(seed % 5 == 0)) for seed in range(1, 600)],
        (5, 1),
        (6, None),
        (None, 1),
        (900, 1),
        (905, 0),
    ]
    return toxicity.train(docs, frame(labels, "doc_id long, toxic int"), FAST_SETTINGS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.2, values.shape)
        for name, values in initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]
    d_outputs = rng.normal(size=3)
    gradients, d_inputs = forward(weights, inputs, mask, training=True)[1](d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *[(weights[name], gradients[name]) for name in weights],
    ]:
        perturbation = rng.normal(0, 1e-7, values.shape)
        baseline = forward(weights, inputs, mask, training=False)[0]
        values += perturbation
        finite_difference = (
            forward(weights, inputs, mask, training=False)[0] - baseline
        ) @ d_outputs
        assert finite_difference == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-13
        )


@pytest.mark.parametrize("n_words", [0, 1, 8, 9, 12, 13, 50])
def test_windows_cover_every_word(n_words):
    windows = Windowed.of([b"before", b"word " * n_words, b"after"], window=8, stride=4)
    text_mask = windows.text_of == 1
    covered = {
        start + offset
        for start, length in zip(windows.starts[text_mask], windows.lengths[text_mask])
        for offset in range(length)
    }
    assert covered == set(range(1, n_words + 1))


@pytest.mark.parametrize("endings", ["abcdef", "xyz"])
def test_classifies_held_out_texts_with_seen_and_unseen_suffixes(classifier, endings):
    labels = np.arange(1000, 1300) % 3 == 0
    texts = [
        example(1000 + i, is_toxic, endings).encode()
        for i, is_toxic in enumerate(labels)
    ]
    assert np.mean((classifier.scores(texts) >= toxicity.THRESHOLD) == labels) > 0.97


def test_classifier_combines_long_range_cues():
    def generate_text_with_cues(seed, n_cues):
        words = generate_text(seed, 120, vocabulary=50).split()
        for position in random.Random(seed).sample([10, 60, 110], n_cues):
            words[position] = "grubnok"
        return " ".join(words).encode()

    clean_texts = [
        generate_text_with_cues(seed, int(seed % 4 == 0)) for seed in range(400)
    ]
    model = toxicity.fit(
        clean_texts,
        [generate_text_with_cues(seed, 3) for seed in range(400, 600)],
        1 / 3,
        toxicity.ClassifierSettings(),
    )
    for n_cues in (1, 3):
        predicted_toxic = (
            model.scores(
                [generate_text_with_cues(seed, n_cues) for seed in range(1000, 1100)]
            )
            >= toxicity.THRESHOLD
        )
        assert np.mean(predicted_toxic == (n_cues == 3)) > 0.95


def test_batch_scores_match_individual_scores(classifier):
    texts = [b"w1", example(7, True).encode(), b"", example(8, False).encode()]
    assert classifier.scores(texts) == pytest.approx(
        [classifier.scores([text])[0] for text in texts], abs=1e-5
    )


def test_save_and_load_preserve_scores(spark, classifier, tmp_path):
    texts = [example(seed, seed % 2).encode() for seed in range(2000, 2020)]
    for name, model in {
        "network": classifier,
        "constant": toxicity.ConstantClassifier(0.25),
    }.items():
        toxicity.save(spark, model, model_dir := str(tmp_path / name))
        assert (
            toxicity.load(spark, model_dir).scores(texts).tolist()
            == model.scores(texts).tolist()
        )
        with pytest.raises(InputError, match="exists already"):
            toxicity.save(spark, model, model_dir)


def test_drops_long_text_ending_in_toxic_word_and_keeps_edge_case_rows(
    documents, classifier
):
    docs = documents([*EDGE_CASE_ROWS, (907, generate_text(0, 40_000) + " Snarvela!")])
    non_toxic_df = toxicity.drop_toxic(docs, classifier)
    assert non_toxic_df.dtypes == docs.dtypes and sort_rows(
        non_toxic_df.select("doc_id", "text")
    ) == sort_rows(EDGE_CASE_ROWS)


@pytest.mark.parametrize("labels", [[], [(903, 0)]])
def test_scores_are_zero_without_toxic_training_examples(documents, frame, labels):
    classifier = toxicity.train(
        documents(EDGE_CASE_ROWS), frame(labels, "doc_id long, toxic int")
    )
    assert classifier.scores([b"anything", b""]).tolist() == [0, 0]


def test_job_does_not_leak_held_out_labels(spark, sample, land):
    scored = jobs.toxicity_scores(spark, str(sample)).collect()
    held_out_ids = {row.doc_id for row in scored if row.held_out}
    labels = pq.read_table(sample / "labels.parquet").to_pylist()
    land("documents", pq.read_table(sample / "documents.parquet").to_pylist())
    input_dir = land(
        "labels",
        [
            row | {"toxic": 1} if row["doc_id"] in held_out_ids else row
            for row in labels
        ],
    )
    assert sort_rows(jobs.toxicity_scores(spark, input_dir)) == sort_rows(scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
