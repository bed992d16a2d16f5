"""Detect benchmark contamination in training documents using winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is its minimum k-gram hash. Adjacent windows usually share a fingerprint, so a
text has far fewer fingerprints than words, but two texts that share a window always share a fingerprint.
Training and benchmark data are joined on fingerprint, each candidate is expanded into its windows and verified by
exact word match, and overlapping windows are merged into spans.
"""

import functools
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    inline_outer,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    zip_with,
)

from skyloom.errors import require
from skyloom.llm.rows import identity, text_udf, exclude_by_identity
from skyloom.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    hash_columns,
    find_run_boundaries,
    shifted,
)
from skyloom.operators.groups import broadcast_if_small, join_skewed_groups
from skyloom.workspace import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5

_FILTER_CELLS_PER_FINGERPRINT = 64
_MAX_FILTER_CELLS = 1 << 22

# A fingerprint represents consecutive windows of ``width`` words. ``context`` is their text, at word offset ``start``.
_WINNOWED_SCHEMA = "n_words long, prints array<struct<fingerprint: long, width: int, start: long, context: binary>>"
_ARROW_FINGERPRINT_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "width": pa.int32(),
        "start": pa.int64(),
        "context": pa.binary(),
    }
)


def _winnow(
    words: Words,
    hashes: np.ndarray,
    width: int,
    gram: int,
    bitmap: np.ndarray | None = None,
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, fingerprint row) for windows of ``width`` words, optionally prefiltered by ``bitmap``."""
    gram = min(gram, width)
    gram_hashes = hash_columns(shifted(hashes, gram)).view(np.int64)
    min_hashes = functools.reduce(np.minimum, shifted(gram_hashes, width - gram + 1))
    if bitmap is None:
        starts = np.arange(len(min_hashes))
    else:
        starts = np.flatnonzero(
            bitmap[(min_hashes >> 6) & (len(bitmap) - 1)] >> (min_hashes & 63) & 1
        )
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    in_bounds = starts + width <= words.bounds[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    run_boundaries = [
        find_run_boundaries(min_hashes[starts]),
        find_run_boundaries(text_indices),
        find_run_boundaries(starts - np.arange(len(starts))),
    ]
    for run_start, run_end in pairwise(np.unique(np.concatenate(run_boundaries))):
        start = starts[run_start]
        text_index = text_indices[run_start]
        context = b" ".join(words.spelled(start, starts[run_end - 1] + width))
        yield text_index, (
            min_hashes[start],
            width,
            start - words.bounds[text_index],
            context,
        )


def _build_winnowed_array(words: Words, fingerprints: list[list[tuple]]) -> pa.Array:
    return pa.StructArray.from_arrays(
        [words.counts, pa.array(fingerprints, pa.list_(_ARROW_FINGERPRINT_TYPE))],
        ["n_words", "prints"],
    )


def _winnow_benchmark_items(window: int, gram: int, texts: list[bytes]) -> pa.Array:
    words = Words.split(texts, NON_ALPHANUMERIC)
    hashes = words.hashes()
    widths = np.minimum(words.counts, window)
    fingerprints = [[] for _ in texts]
    for width in set(widths.tolist()) - {0}:
        for text_index, row in _winnow(words, hashes, width, gram):
            if widths[text_index] == width:
                fingerprints[text_index].append(row)
    return _build_winnowed_array(words, fingerprints)


def _winnow_documents(
    widths: Sequence[int], gram: int, bitmap: np.ndarray, texts: list[bytes]
) -> pa.Array:
    words = Words.split(texts, NON_ALPHANUMERIC)
    hashes = words.hashes()
    fingerprints = [[] for _ in texts]
    for width in widths:
        for text_index, row in _winnow(words, hashes, width, gram, bitmap):
            fingerprints[text_index].append(row)
    return _build_winnowed_array(words, fingerprints)


def _build_bitmap_filter(fingerprints_df: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a fingerprint bitmap (at most 32 MiB) so tasks can drop non-matching fingerprints before the join."""
    bitmap = np.zeros(
        min(
            _MAX_FILTER_CELLS,
            1 << (n_fingerprints * _FILTER_CELLS_PER_FINGERPRINT).bit_length(),
        ),
        np.int64,
    )
    grouped_by_cell = fingerprints_df.groupBy(
        expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1}").alias("cell")
    )
    cell_masks = grouped_by_cell.agg(
        expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    ).toArrow()
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _expand_windows(fingerprints_df: DataFrame, id_col: str) -> DataFrame:
    """Explode each fingerprint into one row per window, with the window's text."""
    windows_sql = "transform(sequence(1, size(words) - width + 1), place -> array_join(slice(words, place, width), ' '))"
    windows_df = fingerprints_df.withColumn(
        "words", split(col("context").cast("string"), " ")
    ).select(
        id_col,
        "fingerprint",
        "width",
        "start",
        posexplode(expr(windows_sql)).alias("step", "window"),
    )
    return windows_df.select(
        id_col, "fingerprint", "window", "width", expr("start + step").alias("start")
    )


def _positions_to_ranges(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous ranges from ``start`` to ``end`` (exclusive)."""
    starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all rows and matches for contaminated documents, both keyed by ``identity``."""
    require(min(window, gram) >= 1, "windows and k-grams need at least one word")
    items_df = benchmark_df.select(
        "item_id",
        text_udf(
            lambda: functools.partial(_winnow_benchmark_items, window, gram),
            _WINNOWED_SCHEMA,
        ),
    )
    item_fingerprints_df = materialize(
        items_df.toDF("item_id", "found").select(
            "item_id", inline_outer("found.prints")
        )
    )
    item_fingerprints_df = item_fingerprints_df.filter("fingerprint is not null")
    n_fingerprints, widths = item_fingerprints_df.agg(
        count("*"), collect_set("width")
    ).first()
    bitmap = docs_df.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(item_fingerprints_df, n_fingerprints)
    )

    winnowed_col = text_udf(
        lambda: functools.partial(_winnow_documents, widths, gram, bitmap.value),
        _WINNOWED_SCHEMA,
    )
    winnowed_df = materialize(docs_df.select(identity(), winnowed_col.alias("found")))
    doc_fingerprints_df = winnowed_df.select("identity", inline("found.prints"))
    candidates_df = join_skewed_groups(
        doc_fingerprints_df,
        broadcast_if_small(
            item_fingerprints_df.select("fingerprint").distinct(), n_fingerprints
        ),
        ["fingerprint"],
    )
    item_windows_df = (
        _expand_windows(item_fingerprints_df, "item_id")
        .select("fingerprint", "window", "item_id")
        .distinct()
    )
    matched_windows_df = join_skewed_groups(
        _expand_windows(candidates_df, "identity"),
        item_windows_df,
        ["fingerprint", "window"],
    )

    positions_sql = "flatten(transform(collect_set(struct(start, width)), at -> sequence(at.start, at.start + at.width - 1)))"
    matches_df = matched_windows_df.groupBy("identity").agg(
        sort_array(array_distinct(expr(positions_sql))).alias("places"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return winnowed_df.select("identity", "found.n_words"), matches_df


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Report the overlap between each row of ``docs_df`` and the benchmark items (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric or non-ASCII characters, with A to Z lowercased. A word is a hit if it is
    part of an exact match of ``window`` consecutive words of an item, or of an entire shorter item. ``gram`` is the
    k-gram size; it affects performance but never the result.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the maximal ``spans`` of hits (start, exclusive end) and the sorted
    ``item_ids``. Null texts have no words. Duplicate rows are preserved and duplicate items count once. Items with
    a null id produce hits but are omitted from ``item_ids``.
    """
    word_counts_df, matches_df = _find_benchmark_matches(
        docs_df, benchmark_df, window, gram
    )
    summary_df = matches_df.select(
        "identity",
        size("places").cast("long").alias("n_hit"),
        _positions_to_ranges(col("places")).alias("spans"),
        "item_ids",
    )
    return join_skewed_groups(
        word_counts_df, summary_df, ["identity"], "left"
    ).selectExpr(
        "identity.doc_id",
        "n_words",
        "nvl(n_hit, 0) as n_hit",
        "nvl(spans, array()) as spans",
        "nvl(item_ids, array()) as item_ids",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
) -> DataFrame:
    """Drop rows of ``docs_df`` for which ``find_contamination`` reports any hit, leaving all columns unchanged."""
    return exclude_by_identity(
        docs_df,
        _find_benchmark_matches(docs_df, benchmark_df, window, gram)[1].select(
            "identity"
        ),
    )
