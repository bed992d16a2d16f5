"""Integer records keyed by 64-bit hash, shuffled in blocks, stored as sorted arrays and memory-mapped for lookup."""

import functools
import uuid
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from skyloom.llm.task_files import resolve_filesystem
from skyloom.llm.words import hash_columns, find_run_boundaries

Columns = list[np.ndarray]

_HALF_HASH_BITS = np.uint64(32)
_KEYS_PER_BUCKET = 16
_OVERFLOW_MARKER = 255
_MAX_MAPPED_FILES = 8192


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def get_shard_ids(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Return the shard id of each hash, using only its upper 32 bits."""
    return downcast_unsigned(
        (hashes >> _HALF_HASH_BITS).astype(np.uint32) % np.uint32(shards)
    )


def group_by_shard(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the id of each non-empty shard and the indices of its hashes in ascending order."""
    shard_ids = get_shard_ids(hashes, shards)
    order = np.argsort(shard_ids, kind="stable")
    for start, end in pairwise(find_run_boundaries(shard_ids[order])):
        yield int(shard_ids[order[start]]), order[start:end]


def sum_by_key(keys: Columns, values: Columns) -> tuple[np.ndarray, Columns, Columns]:
    """Return the hash, key columns and summed values for each distinct key."""
    hashes = hash_columns(keys)
    order = np.argsort(hashes)
    starts = find_run_boundaries(hashes[order])[:-1]
    first_indices = order[starts]
    sums = [
        downcast_unsigned(np.add.reduceat(column[order], starts, dtype=np.uint64))
        for column in values
    ]
    return hashes[first_indices], [key[first_indices] for key in keys], sums


def _compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, splitting it into byte planes first so that small integers compress better."""
    values = downcast_unsigned(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([values.itemsize]), *blocks, stream.flush()])


def _decompress_array(compressed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    return planes.T.copy().view(f"u{compressed[0]}").ravel()


def to_blocks(
    keys: Columns, values: Columns, shards: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Sum the values by key and yield one compressed columnar block per shard, delta-encoding the first key column."""
    hashes, keys, values = sum_by_key(keys, values)
    for shard, rows in group_by_shard(hashes, shards):
        rows = rows[np.argsort(keys[0][rows])]
        deltas = np.diff(keys[0][rows], prepend=keys[0].dtype.type(0))
        yield shard, [
            _compress_array(deltas),
            *(_compress_array(column[rows]) for column in [*keys[1:], *values]),
        ]


def from_blocks(
    blocks: Sequence[Sequence[bytes]], n_keys: int
) -> tuple[np.ndarray, Columns, Columns]:
    """Decode the blocks and aggregate them with ``sum_by_key``, using the first ``n_keys`` columns as the key."""
    first_col, *other_cols = zip(*blocks)
    columns = [
        np.concatenate(
            [
                downcast_unsigned(np.cumsum(_decompress_array(deltas), dtype=np.uint64))
                for deltas in first_col
            ]
        )
    ]
    columns += [
        np.concatenate([_decompress_array(chunk) for chunk in chunks])
        for chunks in other_cols
    ]
    return sum_by_key(columns[:n_keys], columns[n_keys:])


def _get_bucket_ids(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(n_buckets) >> _HALF_HASH_BITS).view(
        np.int64
    )


def write_shard(
    folder: str,
    shard: int,
    hashes: np.ndarray,
    values: Columns,
    whole_hashes: bool = False,
) -> None:
    """Write one shard file atomically, so that task retries are safe.

    The upper 32 bits of a hash select a bucket, and keys are sorted within each bucket. Unless ``whole_hashes`` is set,
    the key is only the lower 32 bits, giving a false positive rate of about 1 in 2^28 lookups. The few distinct rows of
    ``values`` are dictionary-encoded with a one-byte code per key; rare codes that overflow are stored separately.
    """
    n_buckets = len(hashes) // _KEYS_PER_BUCKET + 1
    buckets = _get_bucket_ids(hashes, n_buckets)
    keys = hashes if whole_hashes else hashes.astype(np.uint32)
    order = np.argsort(keys if whole_hashes else buckets << 32 | keys)
    _, first_indices, inverse_indices, counts = np.unique_all(hash_columns(values))
    frequency_order = np.argsort(-counts, kind="stable")
    codes = np.argsort(frequency_order)[inverse_indices[order]]
    overflow_pos = np.flatnonzero(codes >= _OVERFLOW_MARKER)
    bucket_starts = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    arrays = [
        downcast_unsigned(bucket_starts),
        keys[order],
        np.minimum(codes, _OVERFLOW_MARKER).astype(np.uint8),
    ]
    arrays += [downcast_unsigned(overflow_pos), downcast_unsigned(codes[overflow_pos])]
    arrays += [column[first_indices[frequency_order]] for column in values]
    batch = pa.record_batch(
        {
            str(index): pa.LargeListArray.from_arrays([0, len(array)], array)
            for index, array in enumerate(arrays)
        }
    )
    fs, dir_path = resolve_filesystem(folder)
    fs.create_dir(dir_path)
    temp_path = f"{dir_path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, f"{dir_path}/{shard}.arrow")


class MemoryMappedHashTable:
    """Hash table backed by the shard files in a mounted ``folder``. Workers on the same host share the mapped pages."""

    def __init__(
        self, folder: str, shards: int, empty_shards: Sequence[int], n_values: int
    ) -> None:
        self._folder = folder
        self._shards = shards
        self._empty = set(empty_shards)
        self._n_values = n_values
        self._arrays = functools.lru_cache(_MAX_MAPPED_FILES)(self._map)

    def _map(self, shard: int) -> Columns:
        with pa.memory_map(f"{self._folder}/{shard}.arrow") as file:
            return [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0).columns
            ]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the stored values with one column per hash, or zeros for missing hashes."""
        result = np.zeros((self._n_values, len(hashes)), np.int64)
        for shard, rows in group_by_shard(hashes, self._shards):
            if shard in self._empty:
                continue
            bucket_starts, keys, codes, overflow_pos, overflow_codes, *values = (
                self._arrays(shard)
            )
            buckets = _get_bucket_ids(hashes[rows], len(bucket_starts) - 1)
            probe_keys = hashes[rows].astype(keys.dtype)
            pos = bucket_starts[buckets].astype(np.int64)
            ends = bucket_starts[buckets + 1].astype(np.int64)
            for power in reversed(range(int((ends - pos).max()).bit_length())):
                next_pos = pos + (1 << power)
                pos = np.where(
                    (next_pos < ends)
                    & (keys.take(next_pos, mode="clip") <= probe_keys),
                    next_pos,
                    pos,
                )
            is_found = (pos < ends) & (keys.take(pos, mode="clip") == probe_keys)
            rows, pos = rows[is_found], pos[is_found]
            row_codes = codes[pos].astype(np.int64)
            is_overflow = row_codes == _OVERFLOW_MARKER
            row_codes[is_overflow] = overflow_codes[
                np.searchsorted(
                    overflow_pos, pos[is_overflow].astype(overflow_pos.dtype)
                )
            ]
            for column, dictionary in zip(result, values):
                column[rows] = dictionary[row_codes]
        return result
