"""Gradient boosting in a single barrier stage, whose tasks keep their rows in memory throughout training.

One Spark job per tree level costs over 100 ms regardless of data size, and a hyperparameter search has thousands of
levels. Here every task computes partial aggregates over its own blocks for all fits, and coordinates a subset of the
fits by merging their histograms and choosing their splits. Tasks exchange only requests and histograms. These go
through the shared folder, because each call to Spark's ``allGather`` takes a second. If a task is lost, the whole
stage fails.
"""

import functools
import logging
import os
import pickle
import sys
import time
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched, chain

from py4j.protocol import Py4JJavaError
from pyspark import RDD, SparkContext, TaskContext, cloudpickle

from skyloom.models.passes import opened
from skyloom.models.trees import (
    Answer,
    Block,
    BoostingResult,
    CachedBins,
    Question,
    BlockAggregator,
    train_boosted_trees,
)

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 0.0005


def barrier_slots(sc: SparkContext) -> int:
    """Return the maximum number of concurrent tasks, or 0 under dynamic allocation, which rules out barrier stages."""
    if sc.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return 0
    jvm_sc = sc._jsc.sc()
    return jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )


class _FileMailbox:
    """Passes messages between the tasks of a stage. Each message is a file that is deleted once read."""

    def __init__(self, folder: str, n_tasks: int) -> None:
        self.task = TaskContext.get().partitionId()
        self.n_tasks = n_tasks
        self._sent = 0
        self._boxes = [f"{folder}/{task_id}" for task_id in range(n_tasks)]
        for inbox in self._boxes:
            os.makedirs(inbox, exist_ok=True)

    def send(self, task_ids: Iterable[int], message: tuple) -> None:
        """Write a message atomically to the inbox of each given task."""
        payload, self._sent = (
            pickle.dumps(message, pickle.HIGHEST_PROTOCOL),
            self._sent + 1,
        )
        for task_id in task_ids:
            path = f"{self._boxes[task_id]}/{self.task}-{self._sent}"
            with open(f"{path}.part", "xb") as file:
                file.write(payload)
            os.rename(f"{path}.part", f"{path}.message")

    def receive(self) -> list[tuple]:
        """Return the messages received since the last call, in arbitrary order."""
        inbox, messages = self._boxes[self.task], []
        for path in [
            f"{inbox}/{name}" for name in os.listdir(inbox) if name.endswith(".message")
        ]:
            with open(path, "rb") as file:
                messages.append(pickle.load(file))
            os.remove(path)
        return messages


class _FitCoordinator:
    """Trains one model from the partial aggregates of all tasks. Sends None instead of a request when finished."""

    def __init__(
        self, mailbox: _FileMailbox, fit_id: int, *trainer_args: object
    ) -> None:
        self._mail = mailbox
        self._number = fit_id
        self._growing = train_boosted_trees(*trainer_args)
        self._trees_told, self.growth = 0, None
        self._ask(None)

    def add(self, aggregate: Answer) -> None:
        """Merge one task's partial aggregate, and advance training once all tasks have reported."""
        self._sum, self._missing = (
            self._sum.plus(aggregate) if self._sum else aggregate
        ), self._missing - 1
        if not self._missing:
            self._ask(self._sum)

    def _ask(self, aggregate: Answer | None) -> None:
        try:
            request = self._growing.send(aggregate)
            payload = request._replace(
                finished=request.finished[self._trees_told :]
            ).plain()
            self._trees_told = len(request.finished)
        except StopIteration as stop:
            self.growth, payload = stop.value, None
        self._sum, self._missing = None, self._mail.n_tasks
        self._mail.send(range(self._mail.n_tasks), ("question", self._number, payload))


def _train_batch(
    mailbox: _FileMailbox,
    blocks: Sequence[Block],
    orders: Mapping[int, tuple],
    n_features: int,
    patience: int | None,
) -> dict[int, BoostingResult]:
    """Train a batch of models and return the results of those coordinated by this task.

    Fits are served round-robin, so communication for one overlaps with computation for the others.
    """
    coordinators = {}
    active_fits = {}
    bin_caches = {}
    pending_requests = {}
    fold_blocks = {
        fold: [block.of_fold(fold) for block in blocks]
        for fold in {fold for _, _, fold in orders.values()}
    }
    for fit_id, (settings, label, fold) in orders.items():
        # Fits with the same seed and feature fraction sample the same features for each tree.
        cache_key = fold, settings.seed, settings.feature_share
        caches = bin_caches.setdefault(
            cache_key, [CachedBins(block.bins) for block in fold_blocks[fold]]
        )
        active_fits[fit_id] = [], [
            BlockAggregator(block, label, fold, cache)
            for block, cache in zip(fold_blocks[fold], caches)
        ]
        if fit_id % mailbox.n_tasks == mailbox.task:
            coordinators[fit_id] = _FitCoordinator(
                mailbox, fit_id, settings, n_features, patience
            )

    def wait_for_request(target_fit_id: int) -> tuple | None:
        while True:
            for message_type, fit_id, body in mailbox.receive():
                if message_type == "question":
                    pending_requests[fit_id] = body
                else:
                    coordinators[fit_id].add(Answer(*body))
            if target_fit_id in pending_requests:
                return pending_requests.pop(target_fit_id)
            time.sleep(_POLL_INTERVAL_SECONDS)

    while active_fits:
        for fit_id, (trees, aggregators) in list(active_fits.items()):
            if payload := wait_for_request(fit_id):
                request = Question.of(*payload)
                trees += request.finished
                partials = (
                    aggregator.answer(request._replace(finished=trees))
                    for aggregator in aggregators
                )
                mailbox.send(
                    [fit_id % mailbox.n_tasks],
                    ("answer", fit_id, tuple(functools.reduce(Answer.plus, partials))),
                )
            else:
                del active_fits[fit_id]
    return {fit_id: coordinator.growth for fit_id, coordinator in coordinators.items()}


def grow_resident(
    stored: RDD,
    slots: int,
    folder: str,
    orders: Sequence[tuple],
    at_once: int,
    n_features: int,
    patience: int | None,
) -> list[BoostingResult] | None:
    """Fit each (settings, label, fold) in ``orders``, in batches of ``at_once``, on the spilled blocks in ``stored``.

    ``folder`` must be new and mounted on all executors. Returns None if the barrier stage fails, since Spark does not
    retry it.
    """
    partitions = list(filter(None, stored.glom().collect()))
    n_tasks = min(slots, len(partitions))

    def train_partition(
        block_groups: Iterable[list[tuple]],
    ) -> Iterable[tuple[int, BoostingResult]]:
        mailbox = _FileMailbox(folder, n_tasks)
        blocks = list(map(opened, chain(*block_groups)))
        for batch in batched(enumerate(orders), at_once):
            yield from _train_batch(
                mailbox, blocks, dict(batch), n_features, patience
            ).items()

    try:
        results = (
            stored.context.parallelize(partitions, n_tasks)
            .barrier()
            .mapPartitions(train_partition)
            .collectAsMap()
        )
    except Py4JJavaError as error:
        # Non-barrier failures, such as a cancelled job, should abort training.
        if "barrier" not in (reason := str(error.java_exception)).lower():
            raise
        log.warning("the fits could not be grown in a single stage: %s", reason)
        return None
    return [results[fit_id] for fit_id in range(len(orders))]


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
