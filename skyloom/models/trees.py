"""Gradient boosting and bagging for squared error, expressed as sums over rows so that Spark can distribute them.

``train_boosted_trees`` never reads rows directly. It requests residual histograms for a set of nodes, which are
computed independently for each ``Block`` of rows and then summed. Residuals are quantized to fixed point and rows are
sampled by a hash of their key, so the sums, and therefore the trees, do not depend on how the rows are partitioned.
"""

import functools
import math
import sys
from collections.abc import Callable, Generator, Sequence
from dataclasses import dataclass
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

NUM_BINS = 32
UNUSED, TRAIN, VAL = range(3)

_QUANTIZATION_SCALE = 2.0**16
_CELLS_PER_BATCH = 32_768
_MAX_EXACT_SUM = 2.0**53
_MAX_MASKED_SPLITS = 32
_ROWS_PER_MASKED_SPLIT = 1000
_MAX_SAMPLE_WEIGHT = 10
_SAMPLING_BITS = 16
_SPLIT_CACHE_SIZE = 512
_MAX_SELECTED_FRACTION = 0.7


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix, replacing nulls with NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def binned(features: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Return each value's bin index (the number of its column's ``edges`` below it), shaped (features, rows)."""
    bins = np.empty((len(edges), len(features)), np.uint8)
    for feature_bins, feature_edges, values in zip(bins, edges, features.T):
        # With so few edges, comparing with all of them is faster than a binary search.
        is_within = np.ascontiguousarray(values) <= np.array(feature_edges)[:, None]
        feature_bins[:] = len(feature_edges) - is_within.view(np.uint8).sum(
            axis=0, dtype=np.uint8
        )
    return bins


@dataclass
class Tree:
    """A regression tree stored as parallel lists, with node 0 as the root.

    A row goes to node ``left`` if its ``feature`` bin is at most ``limit``, and to ``left + 1`` otherwise.
    For a leaf, ``left`` points to the leaf itself.
    """

    feature: list[int]
    limit: list[int]
    left: list[int]
    value: list[float]
    gain: list[float]
    depth: int = 0

    @classmethod
    def leaf(cls, value: float) -> "Tree":
        """Create a single-leaf tree that always predicts ``value``."""
        return cls([0], [NUM_BINS], [0], [value], [0.0])

    def split(
        self,
        node: int,
        feature: int,
        limit: int,
        gain: float,
        child_values: list[float],
    ) -> list[int]:
        """Split a leaf into two children with the given values and return their node IDs."""
        children = [len(self.left), len(self.left) + 1]
        self.feature[node], self.limit[node], self.left[node], self.gain[node] = (
            feature,
            limit,
            children[0],
            gain,
        )
        self.feature += [0, 0]
        self.limit += [NUM_BINS, NUM_BINS]
        self.left += children
        self.value += child_values
        self.gain += [0.0, 0.0]
        return children

    def descend(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf node ID for each row."""
        n_rows, level_nodes = bins.shape[1], [0]
        nodes = np.zeros(n_rows, np.uint8)
        max_masked_splits = min(_MAX_MASKED_SPLITS, n_rows // _ROWS_PER_MASKED_SPLIT)
        for _ in range(self.depth):
            split_nodes = [node for node in level_nodes if self.left[node] != node]
            level_nodes = [
                self.left[node] + side for node in split_nodes for side in (0, 1)
            ]
            if (
                len(split_nodes) <= max_masked_splits
                and nodes.dtype == np.uint8
                and max(level_nodes) < 2**8
            ):
                # With few splits, masked comparisons over whole byte arrays are faster than per-row lookups.
                for node in split_nodes:
                    offset = (bins[self.feature[node]] > self.limit[node]).view(
                        np.uint8
                    ) + (self.left[node] - node)
                    nodes = nodes + offset * (nodes == node).view(np.uint8)
            else:
                (feature, limit, left), nodes = np.array(
                    [self.feature, self.limit, self.left]
                ), nodes.astype(np.intp)
                nodes = left[nodes] + (
                    bins.take((feature * n_rows)[nodes] + np.arange(n_rows))
                    > limit[nodes]
                )
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return np.take(self.value, self.descend(bins))

    def members(
        self,
        nodes: Sequence[int],
        among: np.ndarray,
        split_mask: Callable[[int, int], np.ndarray],
    ) -> np.ndarray:
        """Return, for each leaf in ``nodes``, a mask of the rows in ``among`` that reach it. All masks are bit-packed.

        ``split_mask`` returns the mask of rows whose feature exceeds a threshold.
        """
        masks = {0: among}
        for node, left in enumerate(self.left):
            if left != node:
                masks[left + 1] = masks[node] & split_mask(
                    self.feature[node], self.limit[node]
                )
                masks[left] = masks.pop(node) ^ masks[left + 1]
        return np.array([masks[node] for node in nodes])


class Question(NamedTuple):
    """A histogram request for ``nodes`` of the ``growing`` tree, over the residuals of the ``finished`` trees.

    If ``bagged`` is true, rows are sampled with replacement.
    """

    finished: list[Tree]
    growing: Tree
    nodes: list[int]
    features: np.ndarray
    subsample: float
    draw: int
    bagged: bool = False

    def plain(self) -> tuple:
        """Convert the request to built-in values so it can be pickled without class definitions."""
        return list(map(vars, self.finished)), vars(self.growing), *self[2:]

    @classmethod
    def of(
        cls, finished: list[dict], growing: dict, *other_fields: object
    ) -> "Question":
        """Rebuild a request from the output of ``plain``."""
        return cls(
            [Tree(**fields) for fields in finished], Tree(**growing), *other_fields
        )

    @property
    def answer_bytes(self) -> int:
        """The size of the requested histograms in bytes."""
        return (
            len(self.nodes) * len(self.features) * NUM_BINS * np.dtype(complex).itemsize
        )


class Answer(NamedTuple):
    """Row counts and residual sums by node, feature and bin, plus the validation sum of squared errors."""

    histograms: np.ndarray
    val_error: float

    def plus(self, other: "Answer") -> "Answer":
        """Merge two partial aggregates."""
        return Answer(
            self.histograms + other.histograms, self.val_error + other.val_error
        )


class Block(NamedTuple):
    """A columnar batch of rows: binned features, labels, per-fold train/validation roles and key hashes (``luck``).

    During imputation, ``estimates`` holds the last two estimates of each label's missing values.
    """

    bins: np.ndarray
    labels: np.ndarray
    roles: np.ndarray
    luck: np.ndarray
    estimates: dict[int, tuple] | None = None

    @classmethod
    def joined(cls, batches: Sequence[Sequence[np.ndarray]]) -> "Block":
        """Concatenate batches of bins, labels, roles and key hashes into one block."""
        return cls(
            *(
                np.ascontiguousarray(np.concatenate(arrays, axis=-1))
                for arrays in zip(*batches)
            )
        )

    def of_fold(self, fold: int) -> "Block":
        """Return a fold's training rows followed by its validation rows."""
        if (self.roles[fold] == TRAIN).all():
            return self
        rows = np.concatenate(
            [np.flatnonzero(self.roles[fold] == role) for role in (TRAIN, VAL)]
        )
        return Block(
            *(
                array.take(rows, axis=-1)
                for array in (self.bins, self.labels, self.roles, self.luck)
            )
        )


def _compute_split_mask(bins: np.ndarray, feature: int, limit: int) -> np.ndarray:
    return np.packbits(bins[feature] > limit)


def _crossed(bins: np.ndarray, first: int, second: int) -> np.ndarray:
    return bins[first].astype(np.uint16) * NUM_BINS + bins[second]


class CachedBins:
    """A block's ``bins`` with LRU caches of derived arrays, which all fits on that block can share.

    ``above`` returns a bit-packed mask of the rows above a split threshold. ``crossed`` returns each row's joint
    bin index for a pair of features.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self.bins = bins
        self.above = functools.lru_cache(_SPLIT_CACHE_SIZE)(
            functools.partial(_compute_split_mask, bins)
        )
        self.crossed = functools.lru_cache(len(bins) // 2)(
            functools.partial(_crossed, bins)
        )


def _unpack_row_masks(row_masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack disjoint bit-packed masks into the selected row indices and the mask index (slot) of each row."""

    def unpack_union(masks: np.ndarray) -> np.ndarray:
        return np.unpackbits(np.bitwise_or.reduce(masks))

    mask_ids = np.arange(len(row_masks), dtype=np.min_scalar_type(len(row_masks)))
    rows = np.flatnonzero(unpack_union(row_masks).view(bool))
    slots = np.zeros(row_masks.shape[1] * 8, mask_ids.dtype)
    for bit in range((len(row_masks) - 1).bit_length()):
        slots += unpack_union(row_masks[mask_ids & (1 << bit) > 0]) * mask_ids[1 << bit]
    return rows, slots.take(rows)


def _compute_paired_histograms(
    lines: CachedBins,
    features: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    n_slots: int,
    amounts: np.ndarray,
) -> np.ndarray:
    """Compute histograms two features at a time as the marginals of a joint histogram, halving the additions."""
    totals = np.empty((len(amounts), len(features), n_slots, NUM_BINS))
    n_rows = rows[-1] + 1
    offsets = slots.astype(np.min_scalar_type(n_slots * NUM_BINS**2 - 1)) * NUM_BINS**2
    if use_dense := n_slots == 1 and len(rows) > _MAX_SELECTED_FRACTION * n_rows:
        # Zero-weighting the few excluded rows is faster than gathering the selected rows for every feature pair.
        selected_amounts = amounts
        amounts = np.zeros((len(amounts), n_rows))
        amounts[:, rows] = selected_amounts
    for i in range(0, len(features), 2):
        cells = lines.crossed(features[i], features[i + 1])
        cells = (cells[:n_rows] if use_dense else offsets + cells.take(rows)).astype(
            np.intp
        )
        for histograms, weights in zip(totals, amounts):
            joint = np.bincount(cells, weights, n_slots * NUM_BINS**2).reshape(
                n_slots, NUM_BINS, NUM_BINS
            )
            histograms[i], histograms[i + 1] = np.einsum("sab->sa", joint), np.einsum(
                "sab->sb", joint
            )
    return totals


def _totals(
    lines: CachedBins,
    features: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    n_slots: int,
    amounts: np.ndarray,
) -> np.ndarray:
    """Sum each array in ``amounts`` by slot, feature and bin. ``rows`` must be sorted in ascending order."""
    totals = np.zeros((len(amounts), len(features), n_slots, NUM_BINS))
    n_paired = 0
    if len(features) > 1 and len(rows) >= n_slots * NUM_BINS**2:
        n_paired = len(features) // 2 * 2
        totals[:, :n_paired] = _compute_paired_histograms(
            lines, features[:n_paired], rows, slots, n_slots, amounts
        )
    if len(rows) and n_paired < len(features):
        batch_size = min(
            len(features) - n_paired, math.ceil(_CELLS_PER_BATCH / len(rows))
        )
        offsets = (np.arange(batch_size)[:, None] * n_slots + slots) * NUM_BINS
        tiled = np.tile(amounts, batch_size)
        for start in range(n_paired, len(features), batch_size):
            batch_features = features[start : start + batch_size]
            cells = (
                offsets[: len(batch_features)]
                + lines.bins[batch_features].take(rows, axis=1)
            ).ravel()
            for histograms, weights in zip(
                totals[:, start : start + batch_size], tiled
            ):
                histograms[:] = np.bincount(
                    cells, weights[: len(cells)], histograms.size
                ).reshape(histograms.shape)
    return totals.swapaxes(1, 2)


def _compute_counts_and_sums(
    aggregate: Callable[[np.ndarray], np.ndarray],
    copies: np.ndarray,
    residuals: np.ndarray,
) -> Sequence[np.ndarray]:
    """Aggregate the sample weights (``copies``) and quantized ``residuals``, both of which are integer-valued.

    When no precision can be lost, the weights are packed into the fractional part so that one pass sums both.
    """
    scale = 2.0 ** int(copies.sum()).bit_length()
    if (np.abs(residuals).sum() + 1) * scale < _MAX_EXACT_SUM:
        (packed,) = aggregate((residuals + copies * (1 / scale))[None])
        sums = np.floor(packed)
        return (packed - sums) * scale, sums
    return aggregate(np.array([copies, residuals]))


def _copies_by_chance(mean: float) -> np.ndarray:
    """Build an ascending lookup table that maps a uniform random index to a Poisson-distributed sample weight."""
    cdf = np.cumsum(
        [
            math.exp(-mean) * mean**k / math.factorial(k)
            for k in range(_MAX_SAMPLE_WEIGHT)
        ]
    )
    boundaries = np.rint(cdf * 2**_SAMPLING_BITS).astype(int)
    return np.arange(_MAX_SAMPLE_WEIGHT, dtype=np.uint8).repeat(
        np.diff(boundaries, prepend=0)
    )


class BlockAggregator:
    """Computes one block's histograms for a single fit. Rows with a missing label are ignored."""

    def __init__(
        self, block: Block, label: int, fold: int, lines: CachedBins | None = None
    ) -> None:
        self._bins = block.bins
        self._luck = block.luck.view(np.uint64)
        self._residuals = block.labels[label]
        has_label = ~np.isnan(self._residuals)
        self._is_train, self._is_val = (
            has_label & (block.roles[fold] == role) for role in (TRAIN, VAL)
        )
        self._trees_applied = 0
        self._draw = self._steps = None
        self._copies_by_chance = functools.cache(_copies_by_chance)
        self._lines = lines or CachedBins(block.bins)

    def answer(self, request: Question) -> Answer:
        """Compute this block's partial aggregates. The validation error is only computed for a tree's root."""
        if (len(request.finished), request.draw) != (self._trees_applied, self._draw):
            self._start_tree(request)
        tree = request.growing
        n_slots = len(request.nodes)
        rows, slots = _unpack_row_masks(
            tree.members(request.nodes, self._sampled, self._lines.above)
        )
        if request.bagged:
            weights = self._copies.take(
                (self._chances[rows] >> 64 - _SAMPLING_BITS).view(np.int64)
            ).astype(float)
        else:
            weights = np.ones(len(rows))
        aggregate = functools.partial(
            _totals, self._lines, request.features, rows, slots, n_slots
        )
        counts, sums = _compute_counts_and_sums(
            aggregate, weights, self._steps[rows] * weights
        )
        histograms = np.stack(
            [counts, (sums + counts * self._centre) * (1 / _QUANTIZATION_SCALE)], axis=1
        )
        val_error = (
            0.0
            if tree.depth
            else np.rint(self._residuals[self._is_val] ** 2 * _QUANTIZATION_SCALE).sum()
            / _QUANTIZATION_SCALE
        )
        return Answer(histograms, val_error)

    def _start_tree(self, request: Question) -> None:
        if self._steps is None or len(request.finished) > self._trees_applied:
            self._residuals = compute_residuals(
                self._residuals, request.finished[self._trees_applied :], self._bins
            )
            # Centre the quantized residuals on their mean to keep their sums small.
            quantized = np.rint(
                np.where(self._is_train, self._residuals, 0.0) * _QUANTIZATION_SCALE
            )
            self._centre = np.rint(
                quantized.sum() / max(np.count_nonzero(self._is_train), 1)
            )
            self._steps = quantized - self._centre
        self._trees_applied, self._draw = len(request.finished), request.draw
        self._chances = self._luck * np.uint64(request.draw)
        if request.bagged:
            self._copies = self._copies_by_chance(request.subsample)
            is_sampled = (
                self._chances
                >= int(self._copies.searchsorted(np.uint8(1))) << 64 - _SAMPLING_BITS
            )
        else:
            is_sampled = self._chances <= int(request.subsample * 2**64)
        self._sampled = np.packbits(self._is_train & is_sampled)


def compute_residuals(
    labels: np.ndarray, trees: Sequence[Tree], bins: np.ndarray
) -> np.ndarray:
    """Subtract each tree's predictions from ``labels`` in turn and return the residuals."""
    for tree in trees:
        labels = labels - tree.predict(bins)
    return labels


def _find_best_splits(
    histograms: np.ndarray, settings: SimpleNamespace
) -> tuple[np.ndarray, ...]:
    """Return each node's best split: its flat (feature, bin) index, gain, and both children's row counts and values."""

    def soft_threshold(sums: np.ndarray) -> np.ndarray:
        return sums - sums.clip(-settings.l1, settings.l1)

    def score_leaf(totals: np.ndarray) -> np.ndarray:
        return soft_threshold(totals[:, 1]) ** 2 / np.maximum(
            totals[:, 0] + settings.l2, 1
        )

    left = histograms.cumsum(axis=-1).reshape(len(histograms), 2, -1)
    parent = left[..., -1:]
    right = parent - left
    gains = (score_leaf(left) + score_leaf(right)) * (
        np.minimum(left[:, 0], right[:, 0]) >= settings.min_leaf_rows
    )
    nodes = np.arange(len(gains))
    best_splits = gains.argmax(axis=1)
    counts, sums = np.array(
        [left[nodes, :, best_splits], right[nodes, :, best_splits]]
    ).T
    values = (
        settings.learning_rate
        * soft_threshold(sums)
        / np.maximum(counts + settings.l2, 1)
    )
    return (
        best_splits,
        gains[nodes, best_splits] - score_leaf(parent)[:, 0],
        counts,
        values,
    )


def _grow_tree(
    request: Question,
    histograms: np.ndarray,
    settings: SimpleNamespace,
    sampler: Callable[[int], np.ndarray] | None = None,
) -> Generator[Question, Answer, None]:
    """Grow a tree level by level, requesting only the smaller child's histogram and deriving the other by subtraction.

    ``sampler`` takes a node count and returns each node's candidate features as indices into ``request.features``.
    If it is omitted, all features are candidates.
    """
    tree, nodes = request.growing, [0]
    while True:
        candidates = (
            sampler(len(nodes))
            if sampler
            else np.tile(np.arange(len(request.features)), (len(nodes), 1))
        )
        selected = (
            histograms[np.arange(len(nodes))[:, None], :, candidates].swapaxes(1, 2)
            if sampler
            else histograms
        )
        best_splits, gains, counts, values = _find_best_splits(
            np.ascontiguousarray(selected), settings
        )
        # As in Spark ML, a random forest's minimum gain is specified per row.
        min_gain = settings.min_gain * (counts.sum(axis=1) if request.bagged else 1)
        parents = np.flatnonzero(gains > min_gain)
        smaller = []
        larger = []
        for i in parents:
            candidate_index, threshold = divmod(int(best_splits[i]), NUM_BINS)
            feature = int(request.features[candidates[i, candidate_index]])
            children = tree.split(
                nodes[i], feature, threshold, float(gains[i]), values[i].tolist()
            )
            smaller.append(children.pop(counts[i].argmin()))
            larger += children
        tree.depth += bool(smaller)
        if not smaller or tree.depth == settings.max_depth:
            return
        smaller_hists = (yield request._replace(nodes=smaller)).histograms
        nodes = smaller + larger
        histograms = np.concatenate(
            [smaller_hists, histograms[parents] - smaller_hists]
        )


class BoostingResult(NamedTuple):
    """A base leaf predicting the mean label followed by the boosted trees, and the validation SSE after each round."""

    trees: list[Tree]
    val_errors: list[float]


def train_boosted_trees(
    settings: SimpleNamespace, n_features: int, patience: int | None
) -> Generator[Question, Answer, BoostingResult]:
    """Train up to ``max_trees`` trees, stopping early after ``patience`` rounds without a new best validation error."""
    rng = np.random.default_rng(settings.seed)
    global_stats = yield Question([], Tree.leaf(0.0), [0], np.arange(1), 1.0, 1)
    count, total = global_stats.histograms.sum(axis=(0, 2, 3))
    trees = [Tree.leaf(total / max(count, 1))]
    errors = []
    while count:
        features = np.sort(
            rng.choice(
                n_features,
                max(1, round(n_features * settings.feature_share)),
                replace=False,
            )
        )
        request = Question(
            trees,
            Tree.leaf(0.0),
            [0],
            features,
            settings.subsample,
            int(rng.integers(2**63)) | 1,
        )
        root_stats = yield request
        if len(trees) > 1:
            errors.append(root_stats.val_error)
            if len(errors) == settings.max_trees or (
                patience and len(errors) > np.argmin(errors) + patience
            ):
                break
        yield from _grow_tree(request, root_stats.histograms, settings)
        trees.append(request.growing)
    return BoostingResult(trees, errors)


def train_bagged_tree(
    settings: SimpleNamespace, features: np.ndarray, tree_index: int
) -> Generator[Question, Answer, Tree]:
    """Train one tree of a random forest. Each leaf value is the leaf's mean label divided by ``max_trees``."""
    rng = np.random.default_rng([settings.seed, tree_index])
    weight = 1 / settings.max_trees
    unregularized_settings = SimpleNamespace(
        **vars(settings) | {"learning_rate": weight, "l1": 0.0, "l2": 0.0}
    )

    def sample_features(n_nodes: int) -> np.ndarray:
        shuffled = rng.random((n_nodes, len(features))).argsort()
        return np.sort(shuffled[:, : math.ceil(len(features) * settings.feature_share)])

    sampling_seed = int(rng.integers(2**63)) | 1
    request = Question(
        [],
        Tree.leaf(0.0),
        [0],
        features,
        settings.subsample,
        sampling_seed,
        bagged=True,
    )
    root_stats = yield request
    count, total = root_stats.histograms[0, :, 0].sum(axis=1)
    request.growing.value[0] = float(weight * total / max(count, 1))
    yield from _grow_tree(
        request, root_stats.histograms, unregularized_settings, sample_features
    )
    return request.growing


# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
