"""Splitting and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the constants of the SplitMix64 finalizer."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row of some equally long uint64 columns. Their order matters."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column)
    return hashes


def shifted(values: np.ndarray, length: int) -> list[np.ndarray]:
    """All runs of ``length`` consecutive values, as one column per place in the run."""
    runs = max(len(values) - length + 1, 0)
    return [values[place : place + runs] for place in range(length)]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text; null is empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of ``text`` besides its last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(sizes) - sizes) // max_bytes)
        ):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """The words of several texts as byte ranges of ``data``. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes) -> "Words":
        """Lower-case A to Z and split at the ``separators``, which must include the space."""
        data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).lower()
        is_letter = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        starts = edges[::2].copy()
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return cls(data, starts, edges[1::2] - starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Up to eight bytes from each of these places, as one number."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]

    def spelled(self, first: int, end: int) -> list[bytes]:
        """The words numbered from ``first`` up to ``end``."""
        places = zip(self.starts[first:end].tolist(), self.lengths[first:end].tolist())
        return [self.data[start : start + length] for start, length in places]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each word."""
        hashes = hash_columns(
            [self.lengths.view(np.uint64), self.read(self.starts, self.lengths)]
        )
        longer = np.flatnonzero(self.lengths > _LANE_BYTES)
        for done in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            left = self.lengths[longer] - done
            hashes[longer] = mix64(
                hashes[longer] ^ self.read(self.starts[longer] + done, left)
            )
            longer = longer[left > _LANE_BYTES]
        for word in longer:
            hashes[word] = xxhash.xxh64_intdigest(*self.spelled(word, word + 1))
        return hashes
