"""Inputs for a recurrent classifier: overlapping word windows with word-level and character-level features.

Each word is represented by its embedding, the mean embedding of its character trigrams, and evidence scores that
measure how strongly the word and its affixes indicate the positive class. These scores let the model learn from a few
hundred labels where embeddings alone would need many thousands. Character features generalize to unseen inflections.
"""

from dataclasses import dataclass

import numpy as np

from skyloom.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    hash_columns,
    mix64,
    concat_ranges,
)

PREFIX_BYTES = (4, 5, 6, 7, 8)
SUFFIX_BYTES = (4, 6)
N_WORD_FEATURES = 1 + len(PREFIX_BYTES) + len(SUFFIX_BYTES)

WORD_BUCKETS = 1 << 16
TRIGRAM_BUCKETS = 1 << 14

_CONFIDENCE = 2.0
_EVIDENCE_SCALE = 4.0
_NON_ALPHANUMERIC_TO_SPACE = bytes.maketrans(
    NON_ALPHANUMERIC, b" " * len(NON_ALPHANUMERIC)
)


@dataclass(frozen=True)
class Windowed:
    """Tokenized texts split into sliding windows. Features are stored once per distinct word, indexed by ``tokens``.

    ``traits`` holds the hashes of each word and its affixes. Word ``i`` has ``n_trigrams[i]`` entries in ``trigrams``,
    starting at ``first_trigram[i]``. Window ``j`` spans ``lengths[j]`` tokens starting at ``starts[j]`` and belongs to
    text ``text_of[j]``.
    """

    tokens: np.ndarray
    words_per_text: np.ndarray
    traits: np.ndarray
    trigrams: np.ndarray
    first_trigram: np.ndarray
    n_trigrams: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_of: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], window: int, stride: int) -> "Windowed":
        """Build windows of up to ``window`` words that start every ``stride`` words and fully cover each text."""
        words = Words.split(texts, NON_ALPHANUMERIC)
        hashes, tokens = np.unique(words.hashes(), return_inverse=True)
        occurrence_indices = np.empty(len(hashes), np.int64)
        occurrence_indices[tokens] = np.arange(len(tokens))
        offsets = words.starts[occurrence_indices]
        sizes = words.lengths[occurrence_indices]
        affixes = [
            words.read(offsets, np.minimum(sizes, size)) for size in PREFIX_BYTES
        ]
        affixes += [
            words.read(offsets + np.maximum(sizes - size, 0), np.minimum(sizes, size))
            for size in SUFFIX_BYTES
        ]
        normalized = Words(
            words.data.translate(_NON_ALPHANUMERIC_TO_SPACE),
            words.starts,
            words.lengths,
            words.bounds,
        )
        trigrams = (
            mix64(normalized.read(concat_ranges(offsets - 1, sizes), 3))
            % TRIGRAM_BUCKETS
        ).astype(np.uint16)

        n_windows = np.where(
            words.counts > 0,
            1 + (np.maximum(words.counts - window, 0) + stride - 1) // stride,
            0,
        )
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        starts = words.bounds[text_ids] + stride * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        lengths = np.minimum(words.bounds[text_ids + 1] - starts, window)
        features = np.array([hashes, *(hash_columns([affix]) for affix in affixes)])
        return cls(
            tokens,
            words.counts,
            features,
            trigrams,
            np.cumsum(sizes) - sizes,
            sizes,
            starts,
            lengths,
            text_ids,
        )

    def windows(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids of the given windows, shaped (steps, windows), and a mask that is false for padding."""
        steps = np.arange(self.lengths[window_ids].max())[:, None]
        return (
            self.tokens.take(self.starts[window_ids] + steps, mode="clip"),
            steps < self.lengths[window_ids],
        )

    def buckets(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word embedding indices, flattened trigram embedding indices, and trigram count per word."""
        counts = self.n_trigrams[word_ids]
        return (
            self.traits[0, word_ids] % WORD_BUCKETS,
            self.trigrams[concat_ranges(self.first_trigram[word_ids], counts)],
            counts,
        )


@dataclass(frozen=True)
class Evidence:
    """Sorted feature hashes and their per-class document frequencies in the labelled texts, for each feature type."""

    hashes: list[np.ndarray]
    counts: list[np.ndarray]
    base_rate: float

    @classmethod
    def count(cls, windowed: Windowed, labels: np.ndarray) -> "Evidence":
        """Compute per-class document frequencies, counting each feature once per text."""
        token_text_ids = np.repeat(np.arange(len(labels)), windowed.words_per_text)
        hashes, counts = [], []
        for feature_hashes in windowed.traits:
            unique_hashes, word_feature_ids = np.unique(
                feature_hashes, return_inverse=True
            )
            pair_keys = np.sort(
                word_feature_ids[windowed.tokens] * len(labels) + token_text_ids
            )
            feature_ids, text_ids = np.divmod(
                pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(labels)
            )
            hashes.append(unique_hashes)
            class_counts = np.bincount(
                2 * feature_ids + labels[text_ids], minlength=2 * len(unique_hashes)
            )
            counts.append(class_counts.reshape(-1, 2).astype(np.int32))
        return cls(hashes, counts, float(counts[0][:, 1].sum() / counts[0].sum()))

    def of(
        self, feature_hashes: np.ndarray, held_out_label: int | None = None
    ) -> np.ndarray:
        """Score each word feature by how far the Wilson lower bound of its positive rate exceeds the base rate.

        For words from a training text, pass its label as ``held_out_label`` to exclude that text from the counts
        (leave-one-out). This avoids target leakage, so training evidence is no stronger than it is for unseen texts.
        """
        evidence = np.zeros(feature_hashes.shape[::-1], np.float32)
        for i, (query_hashes, known_hashes, counts) in enumerate(
            zip(feature_hashes, self.hashes, self.counts)
        ):
            indices = np.minimum(
                np.searchsorted(known_hashes, query_hashes), len(known_hashes) - 1
            )
            matched_counts = (
                counts[indices] * (known_hashes[indices] == query_hashes)[:, None]
            )
            negative, positive = np.maximum(
                matched_counts - (np.arange(2) == held_out_label), 0
            ).T.astype(np.float32)
            total = negative + positive
            z_squared = _CONFIDENCE**2
            margin = _CONFIDENCE * np.sqrt(
                positive * negative / np.maximum(total, 1) + z_squared / 4
            )
            evidence[:, i] = np.maximum(
                (positive + z_squared / 2 - margin) / (total + z_squared)
                - self.base_rate,
                0,
            )
        return evidence * np.float32(_EVIDENCE_SCALE / (1 - self.base_rate))
