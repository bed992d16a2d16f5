"""Exact deduplication using Grace hash partitioning.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Among duplicates, the row
with the largest ``doc_id`` is kept, with null ids ranking lowest.

The shuffle is the first level of partitioning. A partition that exceeds the task's memory budget is recursively split
into spill files, with a different hash seed at each level, until every bucket fits in an open-addressing hash table.
The table compares full contents, so hash collisions cannot merge distinct texts. The same deduplication runs map-side
before the shuffle, so each distinct text is shuffled only once per batch.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from skyloom.errors import require
from skyloom.functions.basics import quoted
from skyloom.llm.rows import tiebreaker_hash, text_udf
from skyloom.llm.task_files import resolve_filesystem
from skyloom.llm.words import split_text_batches, to_utf8_bytes
from skyloom.operators.groups import join_skewed_groups
from skyloom.workspace import get_shared_dir

BUCKET_BYTES = 32 << 20
FAN_OUT = 16

_EMPTY_SLOT = -1


def _normalize_texts(records: pa.Table) -> list[bytes]:
    return [text.lower() for text in to_utf8_bytes(records["text"])]


def _hash_records(records: pa.Table, level: int) -> np.ndarray:
    return np.array(
        [
            xxhash.xxh64_intdigest(content, level)
            for content in _normalize_texts(records)
        ],
        np.uint64,
    )


def _compute_digests(texts: list[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(text.lower()).hexdigest() for text in texts], pa.string()
    )


def find_first_occurrences(
    contents: Sequence[bytes], hashes: Iterable[int]
) -> np.ndarray:
    """Return the index of each value's first occurrence, using linear probing with a load factor of at most 0.5."""
    slots = [_EMPTY_SLOT] * (2 * len(contents) + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, (content, hash_value) in enumerate(zip(contents, hashes)):
        slot = hash_value % len(slots)
        while slots[slot] != _EMPTY_SLOT and contents[slots[slot]] != content:
            slot = (slot + 1) % len(slots)
        if slots[slot] == _EMPTY_SLOT:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Keep one record per normalized text, with ``copies`` summed over its duplicates."""
    contents = _normalize_texts(records)
    group_ids = find_first_occurrences(
        contents, map(xxhash.xxh3_64_intdigest, contents)
    )
    copies = np.zeros(len(group_ids), np.int64)
    np.add.at(copies, group_ids, records["copies"].to_numpy())
    priority_order = pc.sort_indices(
        records, [("doc_id", "descending"), ("tie", "ascending")]
    ).to_numpy()
    unique_group_ids, first_indices = np.unique(
        group_ids[priority_order], return_index=True
    )
    return _replace_column(
        records.take(priority_order[first_indices]), "copies", copies[unique_group_ids]
    )


def _replace_column(records: pa.Table, name: str, values: np.ndarray) -> pa.Table:
    return records.set_column(
        records.schema.get_field_index(name), records.field(name), pa.array(values)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, BUCKET_BYTES // 4):
        merged = _merge_duplicates(pa.table(batch))
        yield from _replace_column(
            merged, "bucket", _hash_records(merged, level=0).view(np.int64)
        ).to_batches()


@dataclass(frozen=True)
class GraceHashDeduplicator:
    """Deduplicates a stream of records while buffering about ``bucket_bytes`` in memory.

    Each task attempt spills to its own subdirectory of ``folder`` and deletes it when done.
    """

    folder: str
    bucket_bytes: int

    def merged(self, tables: Iterator[pa.Table], level: int = 1) -> Iterator[pa.Table]:
        """Yield tables with one record per normalized text, spilling if needed."""
        buffered, buffered_bytes = [], 0
        for table in tables:
            buffered.append(table)
            buffered_bytes += table.nbytes
            if buffered_bytes > self.bucket_bytes:
                buffered = [_merge_duplicates(pa.concat_tables(buffered))]
                buffered_bytes = buffered[0].nbytes
                if buffered_bytes > self.bucket_bytes / 2 and len(buffered[0]) > 1:
                    yield from self._partitioned(chain([buffered.pop()], tables), level)
        if buffered:
            yield _merge_duplicates(pa.concat_tables(buffered))

    def _partitioned(
        self, tables: Iterator[pa.Table], level: int
    ) -> Iterator[pa.Table]:
        fs, spill_dir = resolve_filesystem(f"{self.folder}/grace-{uuid.uuid4().hex}")
        fs.create_dir(spill_dir)
        try:
            writers = {}
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with ExitStack() as stack:
                for table in tables:
                    buckets = _hash_records(table, level) % FAN_OUT
                    for bucket in np.unique(buckets):
                        if bucket not in writers:
                            file = stack.enter_context(
                                fs.open_output_stream(f"{spill_dir}/{bucket}")
                            )
                            writer = pa.ipc.new_stream(
                                file, table.schema, options=options
                            )
                            writers[bucket] = stack.enter_context(writer)
                        writers[bucket].write_table(table.filter(buckets == bucket))
            for bucket in writers:
                with fs.open_input_stream(f"{spill_dir}/{bucket}") as file:
                    yield from self.merged(
                        map(pa.table, pa.ipc.open_stream(file)), level + 1
                    )
        finally:
            fs.delete_dir(spill_dir)

    def survivors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the deduplicated records with all their columns."""
        for table in self.merged(map(pa.table, batches)):
            yield from table.to_batches()

    def repeated(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the digest, retained id and size of each group with more than one row."""
        for table in self.merged(map(pa.table, batches)):
            groups = table.filter(pc.greater(table["copies"], 1))
            columns = [
                _compute_digests(to_utf8_bytes(groups["text"])),
                groups["doc_id"],
                groups["copies"],
            ]
            yield from pa.table(
                columns, ["text_sha256", "keep_id", "group_size"]
            ).to_batches()


def _partition_by_content_hash(
    docs: DataFrame,
    tiebreaker: Column,
    passthrough_cols: Sequence[Column],
    bucket_bytes: int,
) -> tuple[DataFrame, GraceHashDeduplicator]:
    require(bucket_bytes > 0, "bucket_bytes must be positive")
    helper_cols = [lit(1).cast("long").alias(name) for name in ("copies", "bucket")]
    dedup_cols = [
        col("doc_id").cast("long"),
        col("text").cast("string"),
        tiebreaker.alias("tie"),
    ]
    records = docs.select(*dedup_cols, *helper_cols, *passthrough_cols)
    combined = records.mapInArrow(_deduplicate_batches, records.schema)
    return combined.repartition("bucket"), GraceHashDeduplicator(
        get_shared_dir(docs.sparkSession), bucket_bytes
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return one row per normalized text, with all columns unchanged. Fully identical rows are deduplicated too."""
    aliases = {
        name: "text" if name == "text" else f"column{index}"
        for index, name in enumerate(docs.columns)
    }
    passthrough_cols = [
        col(quoted(name)).alias(alias)
        for name, alias in aliases.items()
        if name != "text"
    ]
    records, deduplicator = _partition_by_content_hash(
        docs, tiebreaker_hash(docs), passthrough_cols, bucket_bytes
    )
    return (
        records.mapInArrow(deduplicator.survivors, records.schema)
        .select(*aliases.values())
        .toDF(*aliases)
    )


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Rows are grouped by full content. The digest of the lowercased text is only the join key from each row to its group,
    so no task has to collect a whole group. Repeated rows all count toward ``group_size`` and get the same result.
    """
    records, deduplicator = _partition_by_content_hash(docs, lit(0), [], bucket_bytes)
    groups = records.mapInArrow(
        deduplicator.repeated, "text_sha256 string, keep_id long, group_size long"
    )
    members = docs.select(
        col("doc_id").cast("long"),
        text_udf(lambda: _compute_digests, "string").alias("text_sha256"),
    )
    keep_id = coalesce("keep_id", "doc_id")
    return join_skewed_groups(members, groups, ["text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )
