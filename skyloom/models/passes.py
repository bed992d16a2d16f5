"""Train many trees at once over blocks of rows cached on the executors, with one Spark job per tree level."""

import functools
import pickle
import sys
import uuid
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Self

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle

from skyloom.models.trees import Answer, Block, CachedBins, Question, BlockAggregator

# Size limit for the histograms requested in one pass. Requests beyond it are deferred to the next pass.
ANSWER_BYTES = 32 << 20


def spill_block(folder: str | None, block: Block) -> tuple:
    """Return the block as a tuple for caching. With a mounted ``folder``, arrays are saved there and replaced by paths.

    Data in Spark's cache is deserialized and piped to Python on every pass, whereas a file is only memory-mapped.
    """
    if folder is None:
        return tuple(block)
    Path(folder).mkdir(parents=True, exist_ok=True)

    def save_array(array: np.ndarray) -> str:
        np.save(path := f"{folder}/{uuid.uuid4().hex}.npy", array)
        return path

    return tuple(
        save_array(field) if isinstance(field, np.ndarray) else field for field in block
    )


def opened(stored: tuple) -> Block:
    """Load a block returned by ``spill_block``, memory-mapping any spilled arrays."""
    return Block(
        *(
            (
                np.asarray(np.load(field, mmap_mode="r"))
                if isinstance(field, str)
                else field
            )
            for field in stored
        )
    )


def _merge_partial_aggregates(this: tuple, that: tuple) -> tuple:
    return tuple(Answer(*this).plus(Answer(*that)))


def _answers(
    questions: Mapping[int, tuple], blocks: Iterable[tuple]
) -> Iterator[tuple[int, tuple]]:
    totals = {}
    for block in map(opened, blocks):
        create_aggregator = functools.partial(
            BlockAggregator, block, lines=CachedBins(block.bins)
        )
        # All trees in a forest fit the same residuals, so they can share an aggregator.
        get_shared_aggregator = functools.cache(create_aggregator)
        for fit_id, (label, fold, payload) in questions.items():
            request = Question.of(*payload)
            aggregate = tuple(
                (get_shared_aggregator if request.bagged else create_aggregator)(
                    label, fold
                ).answer(request)
            )
            totals[fit_id] = (
                _merge_partial_aggregates(totals[fit_id], aggregate)
                if fit_id in totals
                else aggregate
            )
    yield from totals.items()


def _call_pickled(code: bytes, *arguments: object) -> object:
    return pickle.loads(code)(*arguments)


def _transform_blocks(change: Broadcast, blocks: Iterable[tuple]) -> Iterator[tuple]:
    transform = pickle.loads(change.value)
    for stored in blocks:
        block = opened(stored)
        yield tuple(
            stored_field if new is old else new
            for stored_field, old, new in zip(stored, block, transform(block))
        )


class CachedBlocks:
    """Context manager that persists blocks in Spark's cache. Lost blocks are recomputed from lineage."""

    def __init__(self, source: RDD) -> None:
        self._source = source
        self._context = source.context
        self._cached: list[RDD] = []
        self._changes: list[Broadcast] = []
        # Pickle the function once: repeating it would slow down each of thousands of passes.
        self._answers = cloudpickle.dumps(_answers)

    def __enter__(self) -> Self:
        self._keep(self._source.map(tuple))
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in self._cached:
            blocks.unpersist()
        for broadcast in self._changes:
            broadcast.destroy()

    def update(
        self, change: Callable[[Block], Block], from_source: bool = False
    ) -> None:
        """Apply ``change`` to each block on the next pass. ``from_source`` drops earlier changes and their lineage."""
        self._changes.append(self._context.broadcast(cloudpickle.dumps(change)))
        parent_rdd = self._source if from_source else self._cached[-1]
        self._keep(
            parent_rdd.mapPartitions(
                functools.partial(_transform_blocks, self._changes[-1])
            )
        )

    def total[Figure](self, metric_fn: Callable[[Block], Figure]) -> Figure:
        """Return the sum of ``metric_fn`` over all blocks."""
        return self._cached[-1].map(lambda block: metric_fn(opened(block))).sum()

    def answers(
        self, questions: Mapping[int, tuple[int, int, Question]]
    ) -> dict[int, Answer]:
        """Compute aggregates for as many (label, fold, request) entries as fit in one pass, and at least one."""
        batch, batch_bytes = {}, 0
        for fit_id, (label, fold, request) in questions.items():
            if not batch or batch_bytes + request.answer_bytes <= ANSWER_BYTES:
                batch[fit_id], batch_bytes = (
                    label,
                    fold,
                    request.plain(),
                ), batch_bytes + request.answer_bytes
        partials = self._cached[-1].mapPartitions(
            functools.partial(_call_pickled, self._answers, batch)
        )
        if batch_bytes * partials.getNumPartitions() <= 2 * ANSWER_BYTES:
            totals = partials.reduceByKeyLocally(_merge_partial_aggregates)
        else:
            shuffled = partials.reduceByKey(
                _merge_partial_aggregates,
                min(len(batch), self._context.defaultParallelism),
                int,
            )
            totals = shuffled.collectAsMap()
            # Clean up now; otherwise shuffle files from every pass accumulate until garbage collection.
            shuffled.cleanShuffleDependencies(blocking=True)
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return {fit_id: Answer(*aggregate) for fit_id, aggregate in totals.items()}

    def _keep(self, blocks: RDD) -> None:
        self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))


def grow_together[Result](
    trainers: Sequence[Generator[Question, Answer, Result]],
    run_pass: Callable[[dict[int, Question]], dict[int, Answer]],
) -> list[Result]:
    """Run all ``trainers`` to completion and return their results.

    ``run_pass`` receives the pending requests, keyed by trainer index, and returns aggregates for some or all of them.
    """
    requests = dict(enumerate(map(next, trainers)))
    results = [None] * len(trainers)
    while requests:
        for fit_id, aggregate in run_pass(requests).items():
            try:
                requests[fit_id] = trainers[fit_id].send(aggregate)
            except StopIteration as stop:
                results[fit_id] = stop.value
                del requests[fit_id]
    return results


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
