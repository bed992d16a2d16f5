"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained on Spark without pruning.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token; null is treated as empty.

A first pass assigns word ids by frequency, so that n-grams compress well. The highest order is then counted, and each
order passes its continuation counts and context totals to the next lower order. Every order is sharded by the hash of
the full n-gram and pre-aggregated before each shuffle, so frequent words and contexts do not cause skew.
"""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from skyloom.errors import require
from skyloom.llm.hash_arrays import (
    MemoryMappedHashTable,
    from_blocks,
    downcast_unsigned,
    to_blocks,
    write_shard,
)
from skyloom.llm.rows import get_num_partitions, text_udf
from skyloom.llm.task_files import is_mounted, resolve_filesystem
from skyloom.llm.words import (
    WHITESPACE,
    Words,
    hash_columns,
    concat_ranges,
    shifted,
    split_text_batches,
    to_utf8_bytes,
)
from skyloom.sources import files
from skyloom.workspace import resolve_output_dir

ORDER = 3
TOKENS_PER_SHARD = 1_500_000
# Used when an order has too few n-grams to estimate its discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_UNKNOWN, _START, _END, _FIRST_WORD = range(4)
_COUNTING_BATCH_BYTES = 6 << 20
_SCORING_BATCH_BYTES = 3 << 20
_TEXT_BYTES_PER_WORD_RECORD = 24

# Records are shuffled in blocks. After writing a shard, a task emits a separate report row that later stages pass
# through: the level, the number of entries, the sum of their counts, and the counts of counts from 1 to 4.
_EXCHANGE_SCHEMA = "shard int, block array<binary>, report array<long>"
_ARROW_EXCHANGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.list_(pa.binary()),
        "report": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class NgramLevel:
    """Metadata for one model table. Level 0 is the vocabulary, and level ``n`` holds the n-grams."""

    shards: int
    empty_shards: list[int]
    entries: int
    total: int
    counts_of_counts: list[int]

    @property
    def discounts(self) -> np.ndarray:
        """The discounts for counts of 0, 1, 2, and 3 or more."""
        freqs = np.array(self.counts_of_counts, float)
        counts = np.arange(1, 4)
        if freqs.all():
            estimated = (
                counts
                - (counts + 1)
                * freqs[0]
                / (freqs[0] + 2 * freqs[1])
                * freqs[1:]
                / freqs[:-1]
            )
            if (estimated > 0).all():
                return np.array([0, *estimated])
        return np.array([0, *FALLBACK_DISCOUNTS])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, described by the ``folder`` containing its arrays and the metadata for each level."""

    folder: str
    levels: list[NgramLevel]
    n_documents: int

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.levels[0].total + self.n_documents

    @property
    def distinct_tokens(self) -> int:
        """The number of distinct training tokens, including the end token."""
        return self.levels[0].entries + (self.n_documents > 0)


def _level_folder(folder: str, level_index: int) -> str:
    """Return a level's directory. Spark identifies added directories by basename, so it must be unique per model."""
    return f"{folder}/{folder.rpartition('/')[2]}-level{level_index}"


def _open_level_table(
    folder: str, level_index: int, level: NgramLevel, n_values: int
) -> MemoryMappedHashTable:
    path = _level_folder(folder, level_index)
    local_path = (
        resolve_filesystem(path)[1]
        if is_mounted(path)
        else SparkFiles.get(path.rpartition("/")[2])
    )
    return MemoryMappedHashTable(local_path, level.shards, level.empty_shards, n_values)


def _build_exchange_table(
    blocks: Iterable[tuple[int, list[bytes]]], reports: Iterable[dict] = ()
) -> pa.Table:
    rows = [{"shard": shard, "block": block} for shard, block in blocks]
    return pa.Table.from_pylist([*rows, *reports], _ARROW_EXCHANGE_SCHEMA)


def _build_shard_report(level_index: int, shard: int, counts: np.ndarray) -> dict:
    stats = [
        np.count_nonzero(counts),
        counts.sum(),
        *(np.count_nonzero(counts == count) for count in (1, 2, 3, 4)),
    ]
    return {"shard": shard, "report": [level_index, *map(int, stats)]}


def _count_words(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _COUNTING_BATCH_BYTES):
        words, counts = np.unique(
            Words.split(to_utf8_bytes(batch["text"]), WHITESPACE).hashes(),
            return_counts=True,
        )
        yield from _build_exchange_table(
            to_blocks([words], [counts], shards)
        ).to_batches()


def _store_words(folder: str, shards: int, rows: pa.Table) -> pa.Table:
    """Write each word's id and count. Ids are interleaved across shards, by descending frequency within each."""
    shard = rows["shard"][0].as_py()
    hashes, _, (counts,) = from_blocks(rows["block"].to_pylist(), 1)
    order = np.argsort(counts, kind="stable")[::-1]
    ids = downcast_unsigned(_FIRST_WORD + shard + shards * np.arange(len(order)))
    write_shard(
        _level_folder(folder, 0),
        shard,
        hashes[order],
        [ids, counts[order]],
        whole_hashes=True,
    )
    return _build_exchange_table([], [_build_shard_report(0, shard, counts)])


@dataclass(frozen=True)
class _Tokens:
    """A tokenized batch of texts: the ids of the n-gram ending at each token, and each word's training count."""

    ngrams: list[np.ndarray]
    word_counts: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(
        cls, texts: list[bytes], vocabulary: MemoryMappedHashTable, order: int
    ) -> "_Tokens":
        words = Words.split(texts, WHITESPACE)
        unique_hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        ids, counts = vocabulary.lookup(hash_columns([unique_hashes]))
        text_starts = words.bounds[:-1] + np.arange(len(texts)) * order
        padded = np.full(len(inverse) + len(texts) * order, _START)
        padded[concat_ranges(text_starts + order - 1, words.counts)] = ids[inverse]
        padded[text_starts + order - 1 + words.counts] = _END
        positions = concat_ranges(text_starts, words.counts + 1)
        return cls(
            [ids[positions] for ids in shifted(downcast_unsigned(padded), order)],
            counts[inverse],
            words.counts + 1,
        )


def _count_ngrams(
    folder: str,
    words: NgramLevel,
    order: int,
    shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary = _open_level_table(folder, 0, words, 2)
    for batch in split_text_batches(batches, _COUNTING_BATCH_BYTES):
        ngrams = _Tokens.of(to_utf8_bytes(batch["text"]), vocabulary, order).ngrams
        yield from _build_exchange_table(
            to_blocks(ngrams, [np.ones(len(ngrams[0]), np.uint8)], shards)
        ).to_batches()


def _store_ngrams(
    folder: str, order: int, lower_shards: int, rows: pa.Table
) -> pa.Table:
    """Write one n-gram shard and emit its partial counts for the next lower order.

    Below the highest order, each entry stores its own count and its context statistics: the total count of its
    successors and the number of successors with a count of 1, 2, and 3 or more.
    """
    shard = rows["shard"][0].as_py()
    reports = rows.filter(rows["report"].is_valid()).to_pylist()
    if len(reports) == len(rows):
        return _build_exchange_table([], reports)
    hashes, ids, values = from_blocks(rows["block"].drop_null().to_pylist(), order)
    # An n-gram with two start tokens is a padded shorter n-gram, which keeps its raw count since nothing precedes it.
    is_full_order = ids[1] != _START if order > 1 else np.ones(len(hashes), bool)
    counts = values[0] * is_full_order
    continuations = np.where(is_full_order, 1, values[0])
    write_shard(_level_folder(folder, order), shard, hashes, [counts, *values[1:]])
    reports.append(_build_shard_report(order, shard, counts))
    if order == 1:
        return _build_exchange_table([], reports)
    zeros = np.zeros(len(counts), np.uint8)
    suffix_cols = [*ids[1:], continuations, zeros, zeros, zeros, zeros]
    context_cols = [*ids[:-1], zeros, counts, counts == 1, counts == 2, counts > 2]
    lower_cols = [np.concatenate(parts) for parts in zip(suffix_cols, context_cols)]
    return _build_exchange_table(
        to_blocks(lower_cols[: order - 1], lower_cols[order - 1 :], lower_shards),
        reports,
    )


def _apply_per_shard(exchange_df: DataFrame, store_fn: functools.partial) -> DataFrame:
    return exchange_df.groupBy("shard").applyInArrow(
        lambda rows: store_fn(rows), _EXCHANGE_SCHEMA
    )


def _collect_level_stats(
    reports: DataFrame, shards: dict[int, int]
) -> list[NgramLevel]:
    """Trigger the counting job and aggregate the per-shard reports for each level in ``shards``."""
    rows = np.array(
        [[row.shard, *row.report] for row in reports.collect()], np.int64
    ).reshape(-1, 8)
    levels = []
    for level_index, n_shards in shards.items():
        level_rows = rows[rows[:, 1] == level_index]
        entries, total, *counts_of_counts = level_rows[:, 2:].sum(axis=0).tolist()
        empty_shards = np.setdiff1d(np.arange(n_shards), level_rows[:, 0]).tolist()
        levels.append(
            NgramLevel(n_shards, empty_shards, entries, total, counts_of_counts)
        )
    return levels


def _distribute_model_files(
    spark: SparkSession, folder: str, levels: list[NgramLevel]
) -> None:
    """Copy model files from remote storage to each executor, since remote files cannot be memory-mapped."""
    for level_index, level in enumerate(levels):
        if not is_mounted(folder) and len(level.empty_shards) < level.shards:
            spark.sparkContext.addFile(
                _level_folder(folder, level_index), recursive=True
            )


def train(
    docs: DataFrame,
    folder: str | None = None,
    order: int = ORDER,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> LanguageModel:
    """Train a model on all of ``docs``, including duplicates, and save it to a new ``folder`` (shared by default).

    Each n-gram takes about five bytes. A model trained on no documents assigns probability 1 to every token.
    """
    require(order >= 1, "the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    folder = resolve_output_dir(spark, folder, "language-model")
    require(not files.exists(spark, folder), f"{folder} exists already")
    n_documents, n_bytes = texts.agg(F.count("*"), F.sum(octet_length("text"))).first()

    word_shards = get_num_partitions(
        n_bytes or 0, tokens_per_shard * _TEXT_BYTES_PER_WORD_RECORD
    )
    counts = texts.mapInArrow(
        functools.partial(_count_words, word_shards), _EXCHANGE_SCHEMA
    )
    (vocab,) = _collect_level_stats(
        _apply_per_shard(counts, functools.partial(_store_words, folder, word_shards)),
        {0: word_shards},
    )
    _distribute_model_files(spark, folder, [vocab])

    ngram_shards = get_num_partitions(vocab.total + n_documents, tokens_per_shard)
    shards = {n: word_shards if n == 1 else ngram_shards for n in range(1, order + 1)}
    counts = texts.mapInArrow(
        functools.partial(_count_ngrams, folder, vocab, order, shards[order]),
        _EXCHANGE_SCHEMA,
    )
    for n in reversed(shards):
        counts = _apply_per_shard(
            counts, functools.partial(_store_ngrams, folder, n, shards.get(n - 1, 0))
        )
    model = LanguageModel(
        folder, [vocab, *_collect_level_stats(counts, shards)], n_documents
    )
    files.publish_document(spark, f"{folder}/model.json", asdict(model))
    return model


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``train`` saved to ``folder``."""
    metadata = files.read_json_file(spark, f"{folder}/model.json")
    return LanguageModel(
        folder.rstrip("/"),
        [NgramLevel(**level) for level in metadata["levels"]],
        metadata["n_documents"],
    )


class Scorer:
    """Scores texts on an executor using the model's memory-mapped arrays."""

    def __init__(self, model: LanguageModel) -> None:
        self._model = model
        self._order = len(model.levels) - 1
        widths = [2, *[5] * (self._order - 1), 1]
        self._tables = [
            _open_level_table(model.folder, n, level, widths[n])
            for n, level in enumerate(model.levels)
        ]

    def __call__(self, texts: list[bytes]) -> pa.Array:
        model = self._model
        tokens = _Tokens.of(texts, self._tables[0], self._order)
        counts = np.full(tokens.per_text.sum(), model.n_documents)
        counts[tokens.ngrams[-1] != _END] = tokens.word_counts
        add_one = (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
        per_token = [
            (counts > 0).astype(np.int64),
            np.log10(add_one),
            np.log10(self._probabilities(tokens.ngrams)),
        ]
        sums = [
            np.add.reduceat(values, np.cumsum(tokens.per_text) - tokens.per_text)
            for values in per_token
        ]
        return pa.StructArray.from_arrays(
            [tokens.per_text, *sums], ["n_tokens", "n_known", "base_score", "score"]
        )

    def _probabilities(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Interpolate each order in turn, starting from a uniform distribution over known tokens plus one unknown."""
        unigrams = self._model.levels[1]
        n1, n2, _, _ = unigrams.counts_of_counts
        total, *successor_counts = unigrams.total, n1, n2, unigrams.entries - n1 - n2
        probs = np.full(len(ngrams[0]), 1 / (self._model.distinct_tokens + 1))
        is_first = np.roll(ngrams[-1] == _END, 1)
        for order in range(1, self._order + 1):
            table, discounts = self._tables[order], self._model.levels[order].discounts
            stats = table.lookup(hash_columns(ngrams[-order:]))
            backoff_mass = sum(
                discount * count
                for discount, count in zip(discounts[1:], successor_counts)
            )
            discounted_counts = np.maximum(
                stats[0] - discounts[np.minimum(stats[0], 3)], 0
            )
            probs = np.where(
                total > 0,
                (discounted_counts + backoff_mass * probs) / np.maximum(total, 1),
                probs,
            )
            if order < self._order:
                # A token's context at the next order is the n-gram ending at the previous token.
                contexts = np.roll(stats[1:], 1, axis=1)
                contexts[:, is_first] = table.lookup(
                    hash_columns([np.array([_START], np.uint8)] * order)
                )[1:]
                total, *successor_counts = contexts
        return probs


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``score`` and ``perplexity``.

    ``score`` is the log10 probability of the full text. ``base_score`` is the same under a unigram baseline with
    add-one smoothing. A null or empty text is scored as a single end token.
    """
    _distribute_model_files(docs.sparkSession, model.folder, model.levels)
    schema = "n_tokens long, n_known long, base_score double, score double"
    scored = docs.select(
        "doc_id",
        text_udf(lambda: Scorer(model), schema, _SCORING_BATCH_BYTES).alias("scored"),
    )
    return scored.select("doc_id", "scored.*").withColumn(
        "perplexity", expr("pow(10, -score / n_tokens)")
    )
