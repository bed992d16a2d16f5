"""Test long training runs in a single barrier stage, using small synthetic tables treated as large."""

from pathlib import Path

import numpy as np
import pytest

from skyloom.models import boosting, passes, trees
from skyloom.models.boosting import BinnedDataset, FitSpec
from skyloom.models.learners import TreeSettings
from skyloom.operators import groups

ONE_STUMP = [FitSpec(TreeSettings(1, max_depth=1), "wave")]


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(0, 3000, 1, 5).selectExpr(
        "id",
        "array(id * 7 % 13, id * 11 % 5, sin(id)) as features",
        "sin(features[0]) + 2 * int(features[1] > 2) + cos(id) / 9 as wave",
        "if(id % 9 = 0, null, hash(id) / 1e9) as noise",
        "array('train', if(id % 4 = 0, 'val', 'train'), if(id < 900, if(id < 700, 'train', 'val'), null)) as roles",
    )
    return BinnedDataset(df, ["id"], ["wave", "noise"], "roles")


@pytest.mark.parametrize("patience, slots", [(None, 8), (3, 2)])
def test_barrier_training_matches_broadcast_without_per_level_jobs(
    spark, examples, monkeypatch, patience, slots
):
    configs = TreeSettings(20, max_depth=3, subsample=0.7), TreeSettings(
        9, max_depth=5, feature_share=0.7
    )
    specs = [
        FitSpec(config, label, fold)
        for config in configs
        for fold in (1, 2)
        for label in ("wave", "noise")
    ]
    expected = examples.fit(specs, patience)
    available_slots = spark.sparkContext.defaultParallelism
    assert boosting.barrier_slots(spark.sparkContext) == available_slots
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(boosting, "FITS_PER_PASS", 5)
    monkeypatch.setattr(
        boosting, "barrier_slots", lambda _: min(slots, available_slots)
    )
    monkeypatch.delattr(passes.CachedBlocks, "answers")
    assert examples.fit(specs, patience) == expected
    exchange_dirs = list(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob(
            "sums-*/*"
        )
    )
    assert exchange_dirs and not any(
        any(directory.iterdir()) for directory in exchange_dirs
    )


def test_falls_back_to_passes_when_barrier_stage_fails(
    examples, monkeypatch, tmp_path, caplog
):
    expected = examples.fit(ONE_STUMP)
    original_grow = boosting.grow_resident
    invalid_dir = tmp_path / "file"
    invalid_dir.touch()
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(boosting, "MAX_LEVELS_IN_PASSES", 0)
    monkeypatch.setattr(
        boosting,
        "grow_resident",
        lambda *args: original_grow(*args[:2], str(invalid_dir), *args[3:]),
    )
    assert (
        examples.fit(ONE_STUMP) == expected
        and "could not be grown in a single stage" in caplog.text
    )


@pytest.mark.parametrize(
    "name, value", [("MAX_RESIDENT_BYTES", 1), ("barrier_slots", lambda _: 0)]
)
def test_falls_back_to_passes_without_enough_memory_or_barrier_slots(
    examples, monkeypatch, name, value
):
    expected = examples.fit(ONE_STUMP)
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(boosting, "MAX_LEVELS_IN_PASSES", 0)
    monkeypatch.setattr(boosting, name, value)
    monkeypatch.delattr(boosting, "grow_resident")
    assert examples.fit(ONE_STUMP) == expected


def make_mixed_role_block(n_rows: int = 9000) -> trees.Block:
    rng = np.random.default_rng(0)
    bins = rng.integers(0, trees.NUM_BINS, (4, n_rows), np.uint8)
    labels = rng.normal(size=(5, n_rows))
    return trees.Block(
        bins, labels, rng.integers(0, 3, (1, n_rows)), rng.integers(2**63, size=n_rows)
    )


@pytest.fixture
def picks(monkeypatch):
    """Record the number of rows gathered by each ``take`` call on a feature cross array."""
    row_counts, original_crossed = [], trees._crossed

    class SpyArray(np.ndarray):
        def take(self, indices):
            row_counts.append(len(indices))
            return np.asarray(self).take(indices)

    monkeypatch.setattr(
        trees, "_crossed", lambda *args: original_crossed(*args).view(SpyArray)
    )
    return row_counts


def test_compacted_fold_aggregates_training_rows_without_gather(picks):
    block = make_mixed_role_block()
    root_request = trees.Question([], trees.Tree.leaf(0.0), [0], np.arange(4), 1.0, 1)
    compact = trees.BlockAggregator(block.of_fold(0), 0, 0).answer(root_request)
    assert not picks and len(block.of_fold(0).luck) == np.count_nonzero(block.roles)
    scattered = trees.BlockAggregator(block, 0, 0).answer(root_request)
    assert picks and np.array_equal(compact.histograms, scattered.histograms)
    assert compact.val_error == scattered.val_error


def test_tuning_trials_and_final_fit_repartition_only_once(examples, monkeypatch):
    spec_batches = [
        [FitSpec(TreeSettings(18, max_depth=3), "wave", fold)] for fold in (2, 1, 0)
    ]
    expected = list(map(examples.fit, spec_batches))
    calls = []
    original_spread = BinnedDataset._spread
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(examples, "_spreads", {})
    monkeypatch.setattr(
        BinnedDataset,
        "_spread",
        lambda *args: calls.append(args) or original_spread(*args),
    )
    assert list(map(examples.fit, spec_batches)) == expected and len(calls) == 1
