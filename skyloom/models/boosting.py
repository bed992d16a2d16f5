"""Train many gradient-boosted models on one dataset.

A hyperparameter search fits a model for each trial, fold and horizon. All models read the same features, so these are
stored once, at one byte per value, and each fold is a filter. Spark ML's GBT would rescan them for every level of every
tree of every model; here a single pass computes one level for many models.
"""

import functools
import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import asdict, dataclass
from itertools import accumulate, batched, chain, groupby
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from skyloom.concurrency import parallel_map, run_concurrently
from skyloom.functions.basics import double_array
from skyloom.models.learners import TreeSettings
from skyloom.models.passes import CachedBlocks, grow_together, spill_block
from skyloom.models.resident import barrier_slots, grow_resident
from skyloom.models.trees import (
    NUM_BINS,
    TRAIN,
    UNUSED,
    VAL,
    Answer,
    Block,
    BoostingResult,
    Question,
    BlockAggregator,
    Tree,
    binned,
    train_boosted_trees,
    lists_to_matrix,
    compute_residuals,
)
from skyloom.operators import groups
from skyloom.workspace import materialize, mounted_folder

# Bin edges are quantiles of this many rows, sampled by key hash. Splits and leaves are learned from all rows.
EDGE_ROWS = 10_000
FITS_PER_PASS = 25

# While one pass's histograms are collected and turned into splits, the other passes keep the executors busy.
MAX_CONCURRENT_PASSES = 3

# Cached residuals are updated once they are TREES_PER_UPDATE trees behind, and recomputed from the source every
# UPDATES_IN_A_ROW updates to bound lineage.
TREES_PER_UPDATE = 6
UPDATES_IN_A_ROW = 32

# Fits with more tree levels than this justify a barrier stage, which has to wait for all cores to be free.
MAX_LEVELS_IN_PASSES = 50

# A barrier task uses several times the size of its binned rows per fold in memory. Above this size, the overhead of
# one job per pass is acceptable.
MAX_RESIDENT_BYTES = 128 << 20

_BYTES_PER_TASK = 512 << 20
_BATCHES_PER_BLOCK = 10
_IDS_PER_PARTITION = 1 << 33
_BLOCK_SCHEMA = "block binary, fold_bytes array<bigint>"


def _feature_array(df: DataFrame) -> Column:
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return col("features") if is_array else vector_to_array(col("features"))


@dataclass
class Ensemble:
    """A fitted tree ensemble: per-feature bin ``edges``, and ``trees`` whose outputs sum to the prediction."""

    edges: list[list[float]]
    trees: list[Tree]
    saved_apart = True

    @property
    def importances(self) -> list[float]:
        """Each feature's fraction of the total reduction in squared error."""
        gains = sum(
            np.bincount(tree.feature, tree.gain, len(self.edges)) for tree in self.trees
        )
        return (gains / (gains.sum() or 1)).tolist()

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return predictions for binned rows."""
        return sum(tree.predict(bins) for tree in self.trees)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, as Spark ML models do."""
        return df.withColumn(
            "prediction", get(predict_ensembles([self], _feature_array(df)), 0)
        )


def predict_ensembles(models: Sequence[Ensemble], features: Column) -> Column:
    """Return an array with each model's prediction for ``features``. Adjacent models with equal edges share binning."""

    def predict(feature_arrays: pa.Array) -> pa.Array:
        predictions = []
        for edges, model_group in groupby(models, lambda model: model.edges):
            bins = binned(lists_to_matrix(feature_arrays), edges)
            predictions += [model.values(bins) for model in model_group]
        offsets = np.arange(len(feature_arrays) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(offsets, np.transpose(predictions).ravel())

    return arrow_udf(predict, "array<double>")(features)


@dataclass
class Booster(Ensemble):
    """A gradient-boosted ensemble whose first tree predicts the mean label."""

    @property
    def n_trees(self) -> int:
        """The number of boosting rounds."""
        return len(self.trees) - 1


class FitSpec(NamedTuple):
    """One model to fit: its hyperparameters, label column and zero-based fold index."""

    settings: TreeSettings
    label: str
    fold: int = 0


class _TaskFitSpec(NamedTuple):
    """A ``FitSpec`` as sent to tasks, with the label given by index."""

    settings: SimpleNamespace
    label: int
    fold: int

    @property
    def work_per_byte(self) -> float:
        """A rough estimate of the relative training cost per byte of input."""
        settings = self.settings
        return (
            settings.max_trees
            * settings.max_depth
            * settings.subsample
            * settings.feature_share
        )


class FitResult(NamedTuple):
    """A fitted model and the validation sum of squared errors after each round, including discarded rounds."""

    model: Booster
    val_errors: list[float]


def _serialize_block(
    bins: np.ndarray, labels: np.ndarray, roles: np.ndarray, row_hashes: np.ndarray
) -> pa.RecordBatch:
    block = pickle.dumps((bins, labels, roles, row_hashes))
    fold_bytes = (
        np.count_nonzero(roles != UNUSED, axis=1) * len(block) // len(row_hashes)
    )
    return pa.record_batch({"block": [block], "fold_bytes": [fold_bytes]})


def _bin_batches(
    edges: list[list[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels, roles = (
            lists_to_matrix(batch[name]) for name in ("features", "labels", "roles")
        )
        yield _serialize_block(
            binned(features, edges), labels.T, roles.T, batch["luck"].to_numpy()
        )


def _filter_blocks_by_folds(
    folds: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for serialized in (block.as_py() for batch in batches for block in batch["block"]):
        arrays = pickle.loads(serialized)
        row_indices = np.flatnonzero(
            (Block(*arrays).roles[folds] != UNUSED).any(axis=0)
        )
        if len(row_indices):
            yield _serialize_block(
                *(array.take(row_indices, axis=-1) for array in arrays)
            )


def _block(serialized_blocks: Iterable[bytes]) -> Block:
    return Block.joined(list(map(pickle.loads, serialized_blocks)))


def _merge_and_store_blocks(
    folder: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    serialized_blocks = (block.as_py() for batch in batches for block in batch["block"])
    for chunk in batched(serialized_blocks, _BATCHES_PER_BLOCK):
        yield pa.record_batch(
            {"block": [pickle.dumps(spill_block(folder, _block(chunk)))]}
        )


def _with_residuals(fits: Sequence[tuple[int, list[Tree]]], block: Block) -> Block:
    residuals = [
        compute_residuals(block.labels[label], trees, block.bins)
        for label, trees in fits
    ]
    return block._replace(labels=np.array(residuals))


class _ResidualEvaluator:
    """Computes aggregates from residuals cached in place of the labels, so each pass reapplies only a few trees."""

    def __init__(
        self, blocks: CachedBlocks, labels: Sequence[int], folds: Sequence[int]
    ) -> None:
        self._blocks = blocks
        self._folds = folds
        self._updates = 0
        # Per fit: its index in the label matrix and the number of trees already subtracted from that label.
        self._states = self._untouched = {
            fit_id: (label, 0) for fit_id, label in enumerate(labels)
        }

    def answers(self, requests: dict[int, Question]) -> dict[int, Answer]:
        """Run one aggregation pass. ``requests`` must include every fit that is still training."""
        if any(
            len(request.finished) >= TREES_PER_UPDATE
            for _, _, request in self._addressed(requests).values()
        ):
            self._update(requests)
        return self._blocks.answers(self._addressed(requests))

    def _addressed(
        self, requests: dict[int, Question]
    ) -> dict[int, tuple[int, int, Question]]:
        resolved = {}
        for fit_id, request in requests.items():
            label_idx, n_applied = self._states[fit_id]
            resolved[fit_id] = (
                label_idx,
                self._folds[fit_id],
                request._replace(finished=request.finished[n_applied:]),
            )
        return resolved

    def _update(self, requests: dict[int, Question]) -> None:
        self._updates += 1
        if from_source := self._updates % UPDATES_IN_A_ROW == 0:
            self._states = self._untouched
        fits = [
            (label_idx, request.finished)
            for label_idx, _, request in self._addressed(requests).values()
        ]
        self._blocks.update(functools.partial(_with_residuals, fits), from_source)
        self._states = {
            fit_id: (i, len(request.finished))
            for i, (fit_id, request) in enumerate(requests.items())
        }


def _fit_locally(
    folds: Mapping[int, Broadcast], patience: int | None, order: _TaskFitSpec
) -> BoostingResult:
    settings, label, fold = order
    block = _block(folds[fold].value)
    aggregator = BlockAggregator(block, label, fold)
    trainer = train_boosted_trees(settings, len(block.bins), patience)
    aggregate = None
    try:
        while True:
            aggregate = aggregator.answer(trainer.send(aggregate))
    except StopIteration as stop:
        return stop.value


def _sample_for_bin_edges(train_df: DataFrame, n_train: int) -> pa.ChunkedArray:
    """Return the features of the ``EDGE_ROWS`` rows with the lowest key hash (the ``luck`` column).

    Hashes are uniform, so ``n_train`` gives a threshold for prefiltering. Without it, every task would compute the
    features of all its rows and shuffle a full-size sample.
    """
    if n_train > 2 * EDGE_ROWS:
        sample = _sample_for_bin_edges(
            train_df.filter(col("luck") < 2**64 * 2 * EDGE_ROWS // n_train - 2**63), 0
        )
        if len(sample) == EDGE_ROWS:
            return sample
    return train_df.orderBy("luck").limit(EDGE_ROWS).toArrow()["features"]


class BinnedDataset:
    """A dataset of ``features`` (vector or array) and ``labels``, binned and stored in the shared folder.

    ``roles`` names an array column holding 'train', 'val' or null for each fold. If omitted, all rows form a single
    training fold. ``df`` is scanned twice. ``n_train``, the approximate training row count, is only a performance hint.
    """

    def __init__(
        self,
        df: DataFrame,
        row_key: Sequence[str],
        labels: Sequence[str],
        roles: str | None = None,
        n_train: int = 0,
    ):
        self.rows = df
        self._labels = list(labels)
        self._context = df.sparkSession.sparkContext
        role_codes = F.transform(
            col(roles) if roles else lit(["train"]),
            lambda role: when(role == "train", TRAIN)
            .when(role == "val", VAL)
            .otherwise(UNUSED)
            .cast("byte"),
        )
        columns = [
            _feature_array(df),
            double_array(labels),
            role_codes,
            xxhash64(*row_key),
        ]
        examples_df = df.select(*columns).toDF("features", "labels", "roles", "luck")
        sampled_features = _sample_for_bin_edges(
            examples_df.filter(array_contains("roles", TRAIN)), n_train
        )
        if len(sampled_features):
            sample = lists_to_matrix(sampled_features.combine_chunks())
        else:
            sample = np.zeros(
                (1, df.schema["features"].metadata["ml_attr"]["num_attrs"])
            )
        quantiles = np.quantile(
            sample, np.arange(1, NUM_BINS) / NUM_BINS, axis=0, method="lower"
        )
        self.edges = [np.unique(edges).tolist() for edges in quantiles.T]
        self._blocks = materialize(
            examples_df.mapInArrow(
                functools.partial(_bin_batches, self.edges), _BLOCK_SCHEMA
            )
        )
        sizes_df = self._blocks.select(
            posexplode("fold_bytes").alias("fold", "size")
        ).filter("size > 0")
        self._fold_bytes = dict(sizes_df.groupBy("fold").sum("size").collect())
        self._broadcasts: dict[int, Broadcast] = {}
        self._spreads: dict[frozenset[int], RDD] = {}

    def fit(
        self, specs: Sequence[FitSpec], patience: int | None = None
    ) -> list[FitResult]:
        """Fit one model per spec. With ``patience``, each model is truncated at its lowest validation error.

        Folds that are small enough are broadcast, and their fits run in parallel with no further passes. Larger folds
        stay partitioned and use distributed aggregation. All strategies produce the same trees.
        """
        local_specs, distributed_specs = {}, {}
        for fit_id, (settings, label, fold) in enumerate(specs):
            if fold in self._fold_bytes:
                group = (
                    local_specs
                    if self._fold_bytes[fold] <= groups.MAX_BROADCAST_BYTES
                    else distributed_specs
                )
                group[fit_id] = _TaskFitSpec(
                    SimpleNamespace(**asdict(settings)), self._labels.index(label), fold
                )
        results = {
            fit_id: BoostingResult([Tree.leaf(0.0)], []) for fit_id in range(len(specs))
        }
        strategies = (self._side_by_side, local_specs), (
            self._in_place,
            distributed_specs,
        )
        jobs = [
            functools.partial(strategy, fit_specs, patience)
            for strategy, fit_specs in strategies
            if fit_specs
        ]
        for job_results in run_concurrently(self.rows.sparkSession, *jobs):
            results |= job_results
        return [
            FitResult(
                Booster(
                    self.edges,
                    trees[: np.argmin(errors) + 2] if patience and errors else trees,
                ),
                errors,
            )
            for trees, errors in results.values()
        ]

    def cached(self, folds: Iterable[int] = (0,)) -> CachedBlocks:
        """Return the binned rows used by ``folds``, partitioned evenly across the executors."""
        return CachedBlocks(self._spread_of(frozenset(folds)))

    def _spread_of(self, folds: frozenset[int]) -> RDD:
        if folds not in self._spreads:
            self._spreads[folds] = self._spread(self._blocks_of(folds))
        return self._spreads[folds]

    def _blocks_of(self, folds: Set[int]) -> DataFrame:
        if folds >= self._fold_bytes.keys():
            return self._blocks
        return self._blocks.mapInArrow(
            functools.partial(_filter_blocks_by_folds, list(folds)), _BLOCK_SCHEMA
        )

    def _spread(self, df: DataFrame) -> RDD:
        n_cores = self._context.defaultParallelism
        partition_stats = (
            df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.sum(length("block")))
            .collect()
        )
        n_tasks = n_cores * math.ceil(
            sum(size for _, _, size in partition_stats) / (n_cores * _BYTES_PER_TASK)
        )
        # Every pass waits for its slowest task, so number the batches and assign them round-robin to avoid skew.
        counts = {partition: count for partition, count, _ in partition_stats}
        offsets = list(
            accumulate(
                (counts.get(partition, 0) for partition in range(max(counts))),
                initial=0,
            )
        )
        batch_idx = (
            lit(offsets)[spark_partition_id()]
            + monotonically_increasing_id() % _IDS_PER_PARTITION
        )
        balanced_df = df.withColumn(
            "task", (batch_idx % n_tasks).cast("int")
        ).repartitionById(n_tasks, col("task"))
        merge_blocks = functools.partial(
            _merge_and_store_blocks, mounted_folder(balanced_df.sparkSession, "binned")
        )
        merged_df = materialize(
            balanced_df.select("block").mapInArrow(merge_blocks, "block binary")
        )
        return merged_df.rdd.map(lambda row: pickle.loads(row.block))

    def _side_by_side(
        self, specs: Mapping[int, _TaskFitSpec], patience: int | None
    ) -> dict[int, BoostingResult]:
        folds = {spec.fold for spec in specs.values()}
        for fold in folds - self._broadcasts.keys():
            self._broadcasts[fold] = self._context.broadcast(
                self._blocks_of({fold}).toArrow()["block"].to_pylist()
            )
        fit_model = functools.partial(
            _fit_locally, {fold: self._broadcasts[fold] for fold in folds}, patience
        )
        # Schedule the longest fits first to avoid stragglers.
        fit_ids = sorted(
            specs,
            key=lambda fit_id: -specs[fit_id].work_per_byte
            * self._fold_bytes[specs[fit_id].fold],
        )
        specs_rdd = self._context.parallelize(
            [specs[fit_id] for fit_id in fit_ids], len(specs)
        )
        return dict(zip(fit_ids, specs_rdd.map(fit_model).collect()))

    def _in_place(
        self, specs: Mapping[int, _TaskFitSpec], patience: int | None
    ) -> dict[int, BoostingResult]:
        """Run long fits in one barrier stage if the cluster and task memory allow it; otherwise train in passes."""
        folds = frozenset(spec.fold for spec in specs.values())
        slots = barrier_slots(self._context)
        max_levels = max(
            spec.settings.max_trees * spec.settings.max_depth for spec in specs.values()
        )
        memory_budget = (
            min(slots, self._context.defaultParallelism) * MAX_RESIDENT_BYTES
        )
        folder = mounted_folder(self.rows.sparkSession, "sums")
        if (
            folder
            and max_levels > MAX_LEVELS_IN_PASSES
            and sum(map(self._fold_bytes.get, folds)) <= memory_budget
        ):
            # Tasks filter by fold themselves, so all trials and the final fit share one partitioned RDD.
            blocks_rdd = self._spread_of(frozenset(self._fold_bytes))
            spec_tuples = list(map(tuple, specs.values()))
            if results := grow_resident(
                blocks_rdd,
                slots,
                folder,
                spec_tuples,
                FITS_PER_PASS,
                len(self.edges),
                patience,
            ):
                return dict(zip(specs, results))
        return self._in_passes(specs, patience)

    def _in_passes(
        self, specs: Mapping[int, _TaskFitSpec], patience: int | None
    ) -> dict[int, BoostingResult]:
        """Train with one Spark job per pass. Tasks hold no state outside Spark's cache, so they are safe to retry."""

        def train_batch(batch: tuple[int, ...]) -> list[BoostingResult]:
            settings, labels, folds = zip(*map(specs.get, batch))
            with batches[batch] as blocks:
                trainers = [
                    train_boosted_trees(fit_settings, len(self.edges), patience)
                    for fit_settings in settings
                ]
                return grow_together(
                    trainers, _ResidualEvaluator(blocks, labels, folds).answers
                )

        fit_ids = sorted(specs, key=lambda fit_id: specs[fit_id].fold)
        batches = {
            ids: self.cached(specs[fit_id].fold for fit_id in ids)
            for ids in batched(fit_ids, FITS_PER_PASS)
        }
        return dict(
            zip(
                fit_ids,
                chain(
                    *parallel_map(
                        self.rows.sparkSession,
                        train_batch,
                        batches,
                        MAX_CONCURRENT_PASSES,
                    )
                ),
            )
        )


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
