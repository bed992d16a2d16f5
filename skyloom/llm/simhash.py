"""Near-duplicate clustering with SimHash, using deletion-variant signatures to generate candidates.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs by at
most one bit. Each distinct segment value is indexed once per bit, with that bit masked out, and an equi-join on these
variants finds the values that are one bit apart. A variant matches at most two values, so the join has no hot keys.

Fingerprints that share a segment value, or have either value of a joined pair, form a bucket (the ``cell`` column).
Each bucket is verified by exact Hamming distance and emits a spanning forest instead of all pairs. Oversized buckets
are split recursively on the remaining bits, so no match is missed regardless of the number of near-duplicates.
"""

import functools
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    nvl,
    struct,
    xxhash64,
)

from skyloom.errors import require
from skyloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from skyloom.llm.rows import identity, select_distinct_by_identity, text_udf
from skyloom.operators.groups import join_skewed_groups
from skyloom.operators.reshape import create_small_dataframe
from skyloom.workspace import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
MAX_BUCKET_SIZE = 2048

_ALL_BITS_MASK = -1
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a column expression that computes the ``simhash`` of ``text``."""
    require(shingle_words >= 1, "a shingle needs at least one word")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array([simhash(text, shingle_words) for text in texts], pa.int64())

    return text_udf(lambda: compute_fingerprints, "long")


def _split_bit_masks(remaining_masks: list[int], n_segments: int) -> Iterator[dict]:
    """Split each mask of remaining bits into near-equal segments, yielding each segment with its single-bit masks."""
    single_bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    for mask in remaining_masks:
        for bits in np.array_split(single_bits[single_bits & mask != 0], n_segments):
            yield {
                "open": mask,
                "segment": int(np.bitwise_or.reduce(bits)),
                "bits": bits.tolist(),
            }


def _split_buckets(
    members: DataFrame, remaining_masks: list[int], n_segments: int
) -> DataFrame:
    """Split buckets so that any two near-duplicate fingerprints in a bucket share at least one sub-bucket.

    Each member has a bucket id (``cell``), a ``fingerprint`` and a mask of the bucket's remaining bits (``open``).
    Buckets and segment values are identified by hashes; a collision only adds candidates.
    """
    segment_masks = create_small_dataframe(
        members.sparkSession,
        _split_bit_masks(remaining_masks, n_segments),
        "open long, segment long, bits array<long>",
    )
    segments = members.join(broadcast(segment_masks.drop("bits")), "open").withColumn(
        "value", expr("fingerprint & segment")
    )
    value_id = xxhash64("cell", "segment", "value").alias("value_id")
    value_counts = materialize(
        segments.groupBy("cell", "open", "segment", "value").count()
    )

    variants = value_counts.join(
        broadcast(segment_masks), ["open", "segment"]
    ).withColumn("bit", explode("bits"))
    variant_key = xxhash64("cell", "bit", expr("value & ~bit")).alias("cell")
    zero_bit_variants = variants.filter("value & bit = 0").select(
        variant_key, value_id.alias("with_zero")
    )
    one_bit_variants = variants.filter("value & bit != 0").select(
        variant_key, value_id.alias("with_one")
    )
    value_pairs = zero_bit_variants.join(one_bit_variants.hint("merge"), "cell")
    buckets = value_pairs.select(
        "cell", explode(array("with_zero", "with_one")).alias("value_id")
    )
    buckets = buckets.union(
        value_counts.filter("count > 1").select(value_id.alias("cell"), value_id)
    )

    fingerprints_by_value = segments.select(
        value_id, expr("open & ~segment").alias("open"), "fingerprint"
    )
    return fingerprints_by_value.join(buckets, "value_id").drop("value_id")


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over same-bucket fingerprint pairs within ``max_distance``."""
    for batch in batches:
        buckets = batch["fingerprints"]
        fingerprints = buckets.flatten().to_numpy()
        sizes = buckets.value_lengths().to_numpy()
        union_find = UnionFind(fingerprints)
        unsigned = fingerprints.view(np.uint64)
        indices = np.arange(len(fingerprints))
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        for offset in range(1, sizes.max()):
            indices = indices[indices + offset < bucket_ends[indices]]
            matches = indices[
                np.bitwise_count(unsigned[indices] ^ unsigned[indices + offset])
                <= max_distance
            ]
            union_find.join(matches, matches + offset)
        yield union_find.stars()


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Build edges (``node``, ``root``) that connect ``fingerprint`` values within Hamming distance ``max_distance``.

    The fingerprints must be distinct. ``max_bucket_size`` bounds the work per task and does not affect the result.
    """
    require(
        0 <= max_distance < FINGERPRINT_BITS and max_bucket_size >= 2,
        f"need 0 <= max_distance < {FINGERPRINT_BITS} and cell_size >= 2",
    )
    n_segments = max_distance // 2 + 1
    bucket_keys = ["cell", "open"]
    members = fingerprints.selectExpr(
        "0L as cell", f"{_ALL_BITS_MASK}L as open", "fingerprint"
    )
    remaining_masks = [_ALL_BITS_MASK]
    leaf_members = []
    while remaining_masks:
        members = materialize(_split_buckets(members, remaining_masks, n_segments))
        should_split = (col("count") > max_bucket_size) & (
            bit_count("open") >= n_segments
        )
        oversized_buckets = materialize(
            members.groupBy(bucket_keys)
            .count()
            .filter(should_split)
            .select(bucket_keys)
        )
        remaining_masks = [
            row.open for row in oversized_buckets.select("open").distinct().collect()
        ]
        leaf_members.append(
            join_skewed_groups(members, oversized_buckets, bucket_keys, "left_anti")
            if remaining_masks
            else members
        )
        members = join_skewed_groups(
            members, oversized_buckets, bucket_keys, "left_semi"
        )
    buckets = functools.reduce(DataFrame.unionByName, leaf_members).groupBy(bucket_keys)
    candidates = buckets.agg(collect_list("fingerprint").alias("fingerprints")).select(
        "fingerprints"
    )
    return candidates.mapInArrow(
        functools.partial(_verify_candidates, max_distance), EDGE_SCHEMA
    )


def _find_cluster_representatives(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each ``fingerprint`` with its lowest-id document (``own``) and that of its cluster (``leader``)."""
    nulls_last_key = struct(
        col("identity.doc_id").isNull().alias("has_no_id"), "identity"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last_key).alias("own"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance, max_bucket_size)
    ).toDF("fingerprint", "root")
    clustered = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )
    return join_skewed_groups(
        clustered, clustered.groupBy("root").agg(F.min("own").alias("leader")), ["root"]
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in its connected component).

    Null and blank texts have fingerprint zero and are clustered like any other text. Duplicate rows are preserved.
    Rows with a null id are clustered too; a cluster containing only such rows has a null ``component_id``.
    """
    fingerprints = materialize(
        docs.select(identity(), fingerprint(shingle_words).alias("fingerprint"))
    )
    labelled = join_skewed_groups(
        fingerprints,
        _find_cluster_representatives(fingerprints, max_distance, max_bucket_size),
        ["fingerprint"],
    )
    return labelled.selectExpr(
        "identity.doc_id", "fingerprint", "leader.identity.doc_id as component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, choosing the lowest id and preserving all columns."""
    fingerprints = docs.select(
        identity(), fingerprint(shingle_words).alias("fingerprint")
    )
    return select_distinct_by_identity(
        docs,
        _find_cluster_representatives(fingerprints, max_distance, max_bucket_size)
        .filter("own = leader")
        .select("leader.identity"),
    )
