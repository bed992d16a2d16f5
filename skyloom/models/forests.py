"""Histogram-based random forests for large tables.

Spark ML stores a bootstrap weight per row and tree, and shuffles the statistics of every node from every partition.
Here the weights are derived from the row key hash, only the smaller child of a split is aggregated, and each task sends
one aggregate for all its rows. The algorithm is the same: each tree trains on a bootstrap sample of all rows, and each
node considers a subset of the features.
"""

import functools
import sys
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import batched
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

from skyloom.models.boosting import Ensemble
from skyloom.models.learners import TreeSettings
from skyloom.models.passes import CachedBlocks, grow_together
from skyloom.models.trees import Answer, Question, train_bagged_tree

# Up to this many rows, forests are trained with Spark ML.
MAX_UNBINNED_ROWS = 300_000

# Number of (row, tree) pairs traversed per batch. Larger batches would not fit in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 12_000


def should_use_binned_training(n_rows: int) -> bool:
    """Return whether a table is large enough to use binned training instead of Spark ML."""
    return n_rows > MAX_UNBINNED_ROWS


@dataclass
class Forest(Ensemble):
    """A fitted random forest. Leaf values are already divided by the number of ``trees``."""

    def values(self, bins: np.ndarray) -> np.ndarray:
        """Return predictions for binned rows. Traversal is vectorized across trees, so it is fast even for few rows."""
        n_chunks = 1 + bins.shape[1] * len(self.trees) // _TRAVERSAL_BATCH_SIZE
        return np.concatenate(
            [
                self._values_at_once(chunk.copy())
                for chunk in np.array_split(bins, n_chunks, axis=1)
            ]
        )

    def _values_at_once(self, bins: np.ndarray) -> np.ndarray:
        roots, feature, threshold, left, value = self._side_by_side
        row_indices = np.arange(bins.shape[1])
        nodes = roots[:, None].repeat(len(row_indices), axis=1)
        feature_offsets = feature * len(row_indices)
        for _ in range(max(tree.depth for tree in self.trees)):
            nodes = left[nodes] + (
                bins.take(feature_offsets[nodes] + row_indices) > threshold[nodes]
            )
        return sum(value[nodes])

    @functools.cached_property
    def _side_by_side(self) -> tuple[np.ndarray, ...]:
        roots = np.cumsum([0, *(len(tree.left) for tree in self.trees[:-1])])
        tree_arrays = [
            (tree.feature, tree.limit, root + tree.left, tree.value)
            for root, tree in zip(roots, self.trees)
        ]
        return roots, *map(np.concatenate, zip(*tree_arrays))


def train_forests(
    blocks: CachedBlocks,
    edges: list[list[float]],
    settings: TreeSettings,
    features: Mapping[int, Sequence[int]],
) -> dict[int, Forest]:
    """Train one forest for each label in ``features``, sharing the same passes over fold 0."""
    params = SimpleNamespace(**asdict(settings))
    tree_specs = [(label, i) for label in features for i in range(settings.max_trees)]

    def run_pass(requests: dict[int, Question]) -> dict[int, Answer]:
        return blocks.answers(
            {
                tree_id: (tree_specs[tree_id][0], 0, request)
                for tree_id, request in requests.items()
            }
        )

    trees = grow_together(
        [
            train_bagged_tree(params, np.array(features[label]), i)
            for label, i in tree_specs
        ],
        run_pass,
    )
    return {
        label: Forest(edges, list(group))
        for label, group in zip(features, batched(trees, settings.max_trees))
    }


# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
