"""Shared helpers for document DataFrames.

A document DataFrame has an integer ``doc_id`` column and a ``text`` column. Both may contain nulls or duplicates, and
additional columns with any name are allowed.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, lit, struct, xxhash64

from skyloom.functions.basics import quoted
from skyloom.llm.words import split_text_batches, to_utf8_bytes
from skyloom.operators.groups import broadcast_if_small, get_top_n_per_group
from skyloom.workspace import materialize

BATCH_BYTES = 1 << 20
NARROW_ROWS_PER_TASK = 100_000

TextFunction = Callable[[list[bytes]], pa.Array]


def text_udf(
    make_batch_fn: Callable[[], TextFunction],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply an Arrow UDF to ``text`` in batches of about ``batch_bytes``. Nulls are passed as empty text.

    ``make_batch_fn`` is called once per task, so the function it returns can reuse a model or cache across batches.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            sub_batches = split_text_batches(
                [pa.record_batch({"text": texts})], batch_bytes
            )
            yield pa.concat_arrays(
                [
                    batch_fn(to_utf8_bytes(sub_batch["text"]))
                    for sub_batch in sub_batches
                ]
            )

    return arrow_udf(process_batches, return_type)(col("text").cast("string"))


def identity() -> Column:
    """Return a composite document key of ``doc_id`` and a text hash, since ids may be duplicated or null."""
    text_hash = xxhash64(coalesce("text", lit("")))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_key")
    ).alias("identity")


def tiebreaker_hash(docs: DataFrame) -> Column:
    """Hash everything except the text content to break ties between duplicate documents deterministically."""
    other_cols = [
        col(quoted(name)).cast("string") for name in docs.columns if name != "text"
    ]
    return xxhash64(
        array(*other_cols, col("text").isNull().cast("string")).cast("string")
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, returning each ``identity`` with the original columns in a ``row`` struct."""
    keyed_docs = docs.select(
        identity(), tiebreaker_hash(docs).alias("tie"), struct("*").alias("row")
    )
    return get_top_n_per_group(keyed_docs, ["identity"], ["tie"]).drop("tie")


def select_distinct_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row for each document whose ``identity`` is in ``identities``."""
    return (
        distinct_documents(docs)
        .join(identities, "identity", "left_semi")
        .select("row.*")
    )


def exclude_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``identity``. Avoids shuffling text if ``identities`` is small enough to broadcast."""
    excluded_keys = materialize(identities)
    keyed_docs = docs.select(identity(), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(excluded_keys, excluded_keys.count()),
        "identity",
        "left_anti",
    ).select("row.*")


def compact_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce to the partitions needed for up to ``max_rows`` narrow rows and materialize, to keep loops cheap."""
    return materialize(df.coalesce(get_num_partitions(max_rows, NARROW_ROWS_PER_TASK)))


def get_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed to hold ``total_size`` (at least one)."""
    return max(1, math.ceil(total_size / partition_size))
