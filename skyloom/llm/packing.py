"""Pack document pieces into training sequences using bounded-space online best fit (Csirik and Johnson, 2001)."""

import functools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from skyloom.errors import require
from skyloom.llm.rows import get_num_partitions
from skyloom.workspace import materialize

SEQUENCE_TOKENS = 4096
MAX_OPEN_BINS = 1024
PIECES_PER_GROUP = 50_000


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class BestFitPacker:
    """Online bin packer that assigns each item to the open bin with the tightest fit.

    At most ``open_bins`` bins are open; at the limit, opening a new bin closes the fullest one. Bit ``n`` of a bitset
    marks whether any open bin has remaining capacity ``n``, so both lookups reduce to finding the lowest set bit.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._may_open = open_bins
        self._by_free_space: defaultdict[int, list[int]] = defaultdict(list)
        self._free_spaces = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if candidate_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._started
            self._started += 1
        if free_space > length:
            if not self._may_open:
                self._take(_lowest_set_bit(self._free_spaces))
            self._put(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._may_open += 1
        return bins.pop()

    def _put(self, bin_id: int, free_space: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._may_open -= 1


def _pack_groups(
    capacity: int, open_bins: int, lanes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group_id, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for group_id, length in zip(
            batch["lane"].to_pylist(), batch["row"].field("length").to_pylist()
        ):
            if group_id != current_group_id:
                current_group_id = group_id
                packer = BestFitPacker(capacity, open_bins)
            bin_id, offset = packer.place(length)
            sequence_ids.append(bin_id * lanes + group_id)
            offsets.append(offset)
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_lane: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and a contiguous ``offset`` within it.

    Pieces are hash-partitioned by id, or by row position if the id is null, into groups (lanes) that are packed
    independently. Each group is processed in batches (waves) of about ``open_bins`` pieces, longest first, so that
    short pieces fill the remaining gaps. Duplicate pieces are each packed. Other columns are passed through, but any
    existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    require(
        min(open_bins, pieces_per_lane) >= 1,
        "need at least one open bin and one piece per lane",
    )
    input_df = materialize(pieces.drop("sequence_id", "offset"))
    n_pieces, n_valid = input_df.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    require(n_pieces == n_valid, f"every piece must have 1 to {capacity} tokens")
    n_groups = get_num_partitions(n_pieces, pieces_per_lane)
    piece_hash = xxhash64(
        coalesce("doc_id", monotonically_increasing_id()), "piece", "length"
    )
    batch_id = pmod(
        "luck", lit(n_groups * get_num_partitions(n_pieces, n_groups * open_bins))
    )
    grouping_cols = {"lane": (batch_id % n_groups).cast("int"), "wave": batch_id}
    keyed_df = input_df.select(
        piece_hash.alias("luck"), struct("*").alias("row")
    ).withColumns(grouping_cols)
    sorted_df = keyed_df.repartitionById(n_groups, "lane").sortWithinPartitions(
        "lane", "wave", desc("row.length"), "luck"
    )
    schema = (
        StructType([keyed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = sorted_df.mapInArrow(
        functools.partial(_pack_groups, capacity, open_bins, n_groups), schema
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_documents`` output into one row per sequence with ``length``, ``ids`` and ``pieces``.

    Pieces are ordered by offset and mark the boundaries that attention should not cross.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) as ids",
            "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) as pieces",
        )
    )
