"""Toxicity scoring with a bidirectional GRU and attention pooling over character and word features.

A text's score is the maximum of its window scores. Labels are document-level, so training alternates between selecting
each text's highest-scoring window and training on those windows (multiple-instance learning). The network is fitted on
a bounded sample and then scores every window of every text in Spark tasks.
"""

import functools
import io
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from skyloom.errors import require
from skyloom.llm.recurrent import Adam, Weights, forward, initial_weights, sigmoid
from skyloom.llm.rows import text_udf
from skyloom.llm.word_inputs import (
    N_WORD_FEATURES,
    TRIGRAM_BUCKETS,
    WORD_BUCKETS,
    Evidence,
    Windowed,
)
from skyloom.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    hash_columns,
    find_run_boundaries,
    shifted,
    to_utf8_bytes,
)
from skyloom.operators.groups import get_top_n_per_group
from skyloom.operators.reshape import create_small_dataframe
from skyloom.sources import files
from skyloom.workspace import materialize

THRESHOLD = 0.3

_SCORING_BATCH_BYTES = 4 << 20
_WINDOW_BATCH_SIZE = 256
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 4


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for the network architecture and training.

    The training sample is capped at ``sample_documents`` texts per class, ``sample_bytes`` of clean text, and half as
    many bytes of toxic text. A ``window`` spans roughly a paragraph of words, so that weak signals several sentences
    apart are evaluated together.
    """

    sample_documents: int = 5_000
    sample_bytes: int = 10 << 20
    window: int = 128
    stride: int = 96
    embedding: int = 8
    hidden: int = 16
    rounds: int = 3
    steps_per_round: int = 100
    batch: int = 48
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class NeuralClassifier:
    """A fitted classifier. ``shift`` is a logit offset that corrects for the class prior of the labelled corpus."""

    settings: ClassifierSettings
    evidence: Evidence
    weights: Weights
    word_vectors: np.ndarray
    trigram_vectors: np.ndarray
    shift: float

    def embed(self, windowed: Windowed, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with the mean of its character trigram embeddings."""
        word_buckets, trigrams, counts = windowed.buckets(word_ids)
        trigram_sums = np.add.reduceat(
            self.trigram_vectors.take(trigrams, axis=0), np.cumsum(counts) - counts
        )
        return np.hstack(
            [
                self.word_vectors[word_buckets],
                trigram_sums / counts[:, None].astype(np.float32),
            ]
        )

    def logits(
        self, windowed: Windowed, evidence: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Compute the logit of each window in ``window_ids``."""
        inputs = np.hstack([self.embed(windowed, np.arange(len(evidence))), evidence])
        logits = np.empty(len(window_ids))
        for start in range(0, len(window_ids), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            word_ids, mask = windowed.windows(window_ids[batch_slice])
            logits[batch_slice], _ = forward(
                self.weights, inputs.take(word_ids, axis=0), mask, training=False
            )
        return logits

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words score zero."""
        windowed = Windowed.of(texts, self.settings.window, self.settings.stride)
        logits = self.logits(
            windowed, self.evidence.of(windowed.traits), np.arange(len(windowed.starts))
        )
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windowed.text_of, sigmoid(logits + self.shift))
        return scores


@dataclass(frozen=True)
class ConstantClassifier:
    """Fallback for training data that lacks a class. Always predicts the toxic rate of the labelled corpus."""

    share: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the same probability for every text."""
        return np.full(len(texts), self.share)


Classifier = NeuralClassifier | ConstantClassifier


def _deduplicate_texts(texts: list[bytes]) -> list[bytes]:
    """Drop texts without words and near-duplicates of earlier texts, which would double-count word evidence."""
    seen_hashes, unique_texts = set(), []
    for text in texts:
        if len(hashes := Words.split([text], NON_ALPHANUMERIC).hashes()):
            sketch = np.sort(
                hash_columns(shifted(hashes, min(_SHINGLE_WORDS, len(hashes))))
            )[:_SKETCH_SIZE].tolist()
            if 2 * sum(shingle_hash in seen_hashes for shingle_hash in sketch) < len(
                sketch
            ):
                unique_texts.append(text)
            seen_hashes.update(sketch)
    return unique_texts


def _select_top_windows(
    windowed: Windowed, window_ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring window of each text among ``window_ids``."""
    sorted_ids = window_ids[np.lexsort((-scores, windowed.text_of[window_ids]))]
    return sorted_ids[find_run_boundaries(windowed.text_of[sorted_ids])[:-1]]


def _learn(
    network: NeuralClassifier,
    optimizer: Adam,
    windowed: Windowed,
    evidence: np.ndarray,
    batch: np.ndarray,
    targets: np.ndarray,
    lr_scale: float,
) -> None:
    """Run one gradient step on the cross-entropy loss for the window ids in ``batch``."""
    word_ids, mask = windowed.windows(batch)
    embeddings = network.embed(windowed, word_ids.ravel()).reshape(*word_ids.shape, -1)
    inputs = np.concatenate([embeddings, evidence[targets, word_ids]], axis=-1)
    logits, backward = forward(network.weights, inputs, mask, training=True)
    gradients, d_inputs = backward(
        ((sigmoid(logits) - targets) / len(batch)).astype(np.float32)
    )
    optimizer.step(gradients, lr_scale * network.settings.learning_rate)

    dim = network.settings.embedding
    updates = d_inputs[mask] * np.float32(lr_scale * network.settings.embedding_rate)
    word_buckets, trigrams, counts = windowed.buckets(word_ids[mask])
    np.subtract.at(network.word_vectors, word_buckets, updates[:, :dim])
    trigram_updates = updates[:, dim : 2 * dim] / counts[:, None].astype(np.float32)
    np.subtract.at(
        network.trigram_vectors, trigrams, np.repeat(trigram_updates, counts, axis=0)
    )


def fit(
    clean: list[bytes],
    toxic: list[bytes],
    toxic_rate: float,
    settings: ClassifierSettings,
) -> Classifier:
    """Fit a classifier on texts sampled from a corpus whose fraction of toxic texts is ``toxic_rate``.

    Each batch draws equally from the top-scoring windows of toxic texts, the top-scoring windows of clean texts (hard
    negatives), and all windows of clean texts. In the first round, windows are ranked by their strongest word evidence.
    """
    clean = _deduplicate_texts(clean)
    toxic = _deduplicate_texts(toxic)
    if not clean or not toxic:
        return ConstantClassifier(toxic_rate)
    windowed = Windowed.of(clean + toxic, settings.window, settings.stride)
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    rng = np.random.default_rng(settings.seed)
    feature_stats = Evidence.count(windowed, labels)
    vectors = [
        np.zeros((n_buckets, settings.embedding), np.float32)
        for n_buckets in (WORD_BUCKETS, TRIGRAM_BUCKETS)
    ]
    weights = initial_weights(
        2 * settings.embedding + N_WORD_FEATURES, settings.hidden, rng
    )
    network = NeuralClassifier(
        settings,
        feature_stats,
        weights,
        *vectors,
        float(np.log(toxic_rate / (1 - toxic_rate))),
    )

    evidence = np.array(
        [feature_stats.of(windowed.traits, held_out_label) for held_out_label in (0, 1)]
    )
    windows = [np.flatnonzero(labels[windowed.text_of] == label) for label in (0, 1)]
    optimizer = Adam(weights)
    samples_per_pool = settings.batch // 3
    n_steps = settings.rounds * settings.steps_per_round
    for step in range(n_steps):
        if step == 0:
            scores = [
                _max_evidence(windowed, evidence[label], windows[label])
                for label in (0, 1)
            ]
        elif step % settings.steps_per_round == 0:
            scores = [
                network.logits(windowed, evidence[label], windows[label])
                for label in (0, 1)
            ]
        if step % settings.steps_per_round == 0:
            pools = [
                windows[0],
                *(
                    _select_top_windows(windowed, windows[label], scores[label])
                    for label in (0, 1)
                ),
            ]
        batch = np.concatenate([rng.choice(pool, samples_per_pool) for pool in pools])
        _learn(
            network,
            optimizer,
            windowed,
            evidence,
            batch,
            np.repeat([0, 0, 1], samples_per_pool),
            1 - step / n_steps,
        )
    return network


def _max_evidence(
    windowed: Windowed, evidence: np.ndarray, window_ids: np.ndarray
) -> np.ndarray:
    word_ids, mask = windowed.windows(window_ids)
    return np.max((evidence**2).sum(axis=1)[word_ids], axis=0, where=mask, initial=0)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> pa.Table:
    """Sample whole labelled texts in hash order, up to the document and byte limits in ``settings``."""
    sort_key = xxhash64("doc_id", lit(settings.seed))
    strata = [
        labels.where(f"toxic = {label}")
        .orderBy(sort_key)
        .limit(settings.sample_documents)
        for label in (0, 1)
    ]
    sampled = docs.select("doc_id", "text").join(
        broadcast(functools.reduce(DataFrame.union, strata)), "doc_id"
    )
    byte_budget = lit(settings.sample_bytes) / (1 + col("toxic"))
    within_budget = sampled.withColumn("size", octet_length("text")).where(
        col("size") <= byte_budget
    )
    candidates = materialize(get_top_n_per_group(within_budget, ["doc_id"], ["text"]))
    sizes = candidates.select(
        "doc_id",
        "toxic",
        sort_key.alias("luck"),
        (col("size") / byte_budget).alias("share"),
    )
    sorted_sizes = sizes.toArrow().to_pandas().sort_values("luck")
    selected_ids = sorted_sizes["doc_id"][
        sorted_sizes.groupby("toxic")["share"].cumsum() <= 1
    ]
    ids_df = create_small_dataframe(
        docs.sparkSession,
        [{"doc_id": doc_id} for doc_id in selected_ids],
        "doc_id long",
    )
    return candidates.join(broadcast(ids_df), "doc_id").toArrow().sort_by("doc_id")


def train(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> Classifier:
    """Train a classifier on the documents in ``labels`` (``doc_id``, ``toxic`` 0 or 1), using only their text as input.

    Null labels and ids are ignored, and a document with conflicting labels counts as toxic.
    """
    require(
        1 <= settings.stride <= settings.window,
        "the stride must lie between 1 and the window",
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .dropna()
    )
    matched_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    toxic_rate = matched_labels.agg(avg("toxic")).first()[0] or 0.0
    sample = _sample_labelled_texts(docs, matched_labels, settings)
    clean, toxic = (
        to_utf8_bytes(sample["text"].filter(sample["toxic"].to_numpy() == label))
        for label in (0, 1)
    )
    classifier = fit(clean, toxic, toxic_rate, settings)
    # Arrow's memory pools would otherwise retain the training memory for the lifetime of the application.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return classifier


def _serialize_array(array: np.ndarray) -> bytes:
    np.save(buffer := io.BytesIO(), array)
    return buffer.getvalue()


def save(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Save a classifier to the new directory ``path``. It cannot be loaded until the write completes."""
    require(not files.exists(spark, path), f"{path} exists already")
    if isinstance(classifier, ConstantClassifier):
        metadata = asdict(classifier)
    else:
        evidence = classifier.evidence
        arrays = {
            "words": classifier.word_vectors,
            "trigrams": classifier.trigram_vectors,
            **classifier.weights,
        }
        for i, (hashes, counts) in enumerate(zip(evidence.hashes, evidence.counts)):
            arrays |= {f"hashes{i}": hashes, f"counts{i}": counts}
        rows = [
            {"name": name, "array": _serialize_array(array)}
            for name, array in arrays.items()
        ]
        create_small_dataframe(spark, rows, "name string, array binary").write.parquet(
            f"{path}/arrays"
        )
        metadata = {
            "settings": asdict(classifier.settings),
            "base_rate": evidence.base_rate,
            "shift": classifier.shift,
        }
    files.publish_document(spark, f"{path}/classifier.json", metadata)


def load(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier that ``save`` wrote to ``path``."""
    metadata = files.read_json_file(spark, f"{path}/classifier.json")
    if "settings" not in metadata:
        return ConstantClassifier(**metadata)
    arrays = {
        name: np.load(io.BytesIO(array))
        for name, array in spark.read.parquet(f"{path}/arrays").collect()
    }
    feature_stats = (
        [arrays.pop(f"{prefix}{i}") for i in range(N_WORD_FEATURES)]
        for prefix in ("hashes", "counts")
    )
    evidence = Evidence(*feature_stats, metadata["base_rate"])
    vectors = [arrays.pop("words"), arrays.pop("trigrams")]
    return NeuralClassifier(
        ClassifierSettings(**metadata["settings"]),
        evidence,
        arrays,
        *vectors,
        metadata["shift"],
    )


def toxicity(classifier: Classifier) -> Column:
    """Return the toxicity probability of the ``text`` column. Nulls are treated as empty strings."""
    return text_udf(
        lambda: lambda texts: pa.array(classifier.scores(texts)),
        "double",
        _SCORING_BATCH_BYTES,
    )


def drop_toxic(
    docs: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving duplicates and all columns."""
    return docs.where(toxicity(classifier) < threshold)
