"""Test the large-table tree training strategies on small synthetic datasets."""

import functools
import pickle
import threading
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr

from skyloom.cleaning.chained import ChainedImputer
from skyloom.models import boosting, forests, passes, trees
from skyloom.models.boosting import BinnedDataset, FitSpec
from skyloom.models.learners import FeatureVectorizer, TreeSettings
from skyloom.operators import groups
from skyloom.plans import imputation
from tests.comparison import assert_same_rows
from tests.jobs.test_imputation import assert_imputes_remaining_nulls


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(0, 3000, 1, 3).selectExpr(
        "id",
        "id * 7 % 13 as a",
        "id * 11 % 5 as b",
        "sin(id) as c",
        "sin(a) + 2 * int(b > 2) + cos(id) / 9 as label",
    )
    return BinnedDataset(
        FeatureVectorizer(["a", "b", "c"], "label")
        .fit(df)
        .transform(df, "id", "label"),
        ["id"],
        ["label"],
    )


def fit_test_forest(examples: BinnedDataset, settings: TreeSettings) -> forests.Forest:
    with examples.cached() as blocks:
        return forests.train_forests(blocks, examples.edges, settings, {0: range(3)})[0]


def test_binned_forest_is_comparable_to_spark_ml_in_rmse_and_feature_importances(
    examples,
):
    settings = TreeSettings(20, max_depth=5)
    binned = fit_test_forest(examples, settings)
    baseline = settings.forest().fit(examples.rows)
    rmse = expr("sqrt(avg(pow(label - prediction, 2)))")
    errors = [
        model.transform(examples.rows).agg(rmse).first()[0]
        for model in (binned, baseline)
    ]
    assert errors[0] < 1.1 * errors[1]
    assert binned.importances == pytest.approx(
        list(baseline.featureImportances.toArray()), abs=0.02
    )


def test_forest_is_unchanged_when_histograms_are_shuffled_in_small_passes(
    examples, monkeypatch
):
    settings = TreeSettings(3, max_depth=2, feature_share=0.5)
    expected = fit_test_forest(examples, settings)
    monkeypatch.setattr(passes, "ANSWER_BYTES", 4000)
    assert (
        fit_test_forest(examples, settings) == expected
        and expected.trees[0] != expected.trees[1]
    )


@pytest.mark.parametrize("bagged", [False, True])
def test_trees_are_independent_of_block_size(bagged):
    rng, n_rows = np.random.default_rng(0), 40_000
    bins = rng.integers(0, trees.NUM_BINS, (5, n_rows), np.uint8)
    labels = np.sin(bins[:1] / 3) + bins[3] / 9 + rng.normal(size=n_rows)
    arrays = (
        bins,
        labels,
        rng.integers(0, 3, (1, n_rows)),
        rng.integers(2**63, size=n_rows),
    )
    settings = SimpleNamespace(
        **vars(TreeSettings(2, max_depth=9, min_leaf_rows=1, feature_share=0.6))
    )

    def train(block_size: int):
        chunks = [
            [array[..., i : i + block_size] for array in arrays]
            for i in range(0, n_rows, block_size)
        ]
        aggregators = [
            trees.BlockAggregator(trees.Block.joined([chunk]), 0, 0) for chunk in chunks
        ]
        trainer = (
            trees.train_bagged_tree(settings, np.arange(5), 0)
            if bagged
            else trees.train_boosted_trees(settings, 5, None)
        )

        def aggregate(requests):
            return {
                0: trees.Answer(
                    *map(
                        sum,
                        zip(
                            *(
                                aggregator.answer(requests[0])
                                for aggregator in aggregators
                            )
                        ),
                    )
                )
            }

        return passes.grow_together([trainer], aggregate)

    assert train(n_rows) == train(800)


@pytest.fixture
def large(sample, monkeypatch):
    """Return the sample data path, with its tables treated as too large for Spark ML random forests."""
    monkeypatch.setattr(forests, "MAX_UNBINNED_ROWS", 0)
    monkeypatch.delattr(TreeSettings, "forest")
    return str(sample)


def test_binned_imputer_recovers_masked_values_across_partitionings_and_after_reload(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(forests, "MAX_UNBINNED_ROWS", 0)
    ground_truth = spark.range(2000).selectExpr(
        "id", "double(id * 37 % 1000) as hidden"
    )
    df = ground_truth.selectExpr(
        "id",
        "if(id % 7 = 0, null, hidden) as sun",
        "if(id % 45 = 1, null, hidden / 9) as heat",
        "double(null) as snow",
    )
    imputer = ChainedImputer(["sun", "snow"], ["heat"])
    filled = imputer.fit_transform(df.repartition(1))
    assert (
        isinstance(imputer.sweeps[0]["sun"], forests.Forest)
        and len(imputer.sweeps) == 2
    )
    assert_same_rows(
        filled,
        ChainedImputer(["sun", "snow"], ["heat"]).fit_transform(df.repartition(5)),
    )
    joined = filled.join(ground_truth, "id")
    assert (
        joined.where("id % 7 = 0").agg(expr("avg(abs(sun - hidden))")).first()[0] < 50
    )
    assert joined.where(
        "(id % 7 > 0 and sun != hidden) or sun is null or not snow <=> 0"
    ).isEmpty()
    imputer.save(spark, str(tmp_path))
    assert_same_rows(filled, ChainedImputer.load(spark, str(tmp_path)).transform(df))
    assert_same_rows(imputer.transform(df.fillna(1.0)), df.fillna(1.0))


def test_passes_replay_only_latest_trees_and_unpersist_blocks(examples, monkeypatch):
    specs = [
        FitSpec(TreeSettings(size, max_depth=depth, subsample=0.7), "label")
        for size, depth in ((3, 2), (12, 1))
    ]
    expected = examples.fit(specs)
    replay_counts = []
    cached_rdds = []
    original_answers = passes.CachedBlocks.answers

    def spy_answers(blocks, requests):
        replay_counts.extend(
            len(request.finished) for _, _, request in requests.values()
        )
        cached_rdds.extend(blocks._cached)
        return original_answers(blocks, requests)

    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(boosting, "TREES_PER_UPDATE", 3)
    monkeypatch.setattr(boosting, "UPDATES_IN_A_ROW", 3)
    monkeypatch.setattr(passes.CachedBlocks, "answers", spy_answers)
    assert examples.fit(specs) == expected
    assert max(replay_counts) == 2 and not any(rdd.is_cached for rdd in cached_rdds)


def test_binned_forests_impute_precipitation_on_large_table(spark, large):
    result = imputation.impute_precipitation(spark, large, trees=3, sweeps=1).toPandas()
    assert_imputes_remaining_nulls(result.precip_rule, result.precip_filled)


def test_binned_forests_impute_solar_radiation_on_large_table(spark, large):
    result = imputation.impute_solar_by_elevation(
        spark, large, trees=3, sweeps=1
    ).toPandas()
    assert_imputes_remaining_nulls(result.solar_rule, result.solar_filled)


def test_each_pass_cleans_up_shuffle_files(examples, monkeypatch):
    calls, cleanup = [], RDD.cleanShuffleDependencies
    monkeypatch.setattr(passes, "ANSWER_BYTES", 1)
    monkeypatch.setattr(
        RDD,
        "cleanShuffleDependencies",
        lambda rdd, **kwargs: calls.append(cleanup(rdd, **kwargs)),
    )
    fit_test_forest(examples, TreeSettings(1, max_depth=2))
    assert len(calls) == 2


@pytest.mark.parametrize("n_train", [3000, 1_000_000])
def test_row_count_hint_does_not_change_bin_edges(examples, monkeypatch, n_train):
    monkeypatch.setattr(boosting, "EDGE_ROWS", 100)
    hinted, unhinted = (
        BinnedDataset(examples.rows, ["id"], ["label"], n_train=count)
        for count in (n_train, 0)
    )
    assert hinted.edges == unhinted.edges != examples.edges


def test_bitset_leaf_assignment_matches_tree_traversal():
    rng = np.random.default_rng(0)
    tree = trees.Tree.leaf(0.0)
    bins = rng.integers(0, trees.NUM_BINS, (40, 5003), np.uint8)
    is_sampled = rng.random(5003) < 0.6
    for node in range(2**9 - 1):
        tree.split(
            node, int(rng.integers(40)), int(rng.integers(12, 20)), 1.0, [0.0, 0.0]
        )
    tree.depth, requested_nodes = 9, rng.permutation(range(2**9 - 1, 2**10 - 1))[:300]
    masks = tree.members(
        requested_nodes,
        np.packbits(is_sampled),
        lambda *split: trees._compute_split_mask(bins, *split),
    )
    (row_indices, node_indices), leaves = trees._unpack_row_masks(masks), tree.descend(
        bins
    )
    assert list(row_indices) == list(
        np.flatnonzero(is_sampled & np.isin(leaves, requested_nodes))
    )
    assert list(requested_nodes[node_indices]) == list(leaves[row_indices])


@pytest.mark.parametrize("scale, additions", [(1.0, 1), (2.0**14, 2)])
@pytest.mark.parametrize("unlabelled", [0.1, 0.6])
def test_counts_and_sums_share_one_aggregation_only_when_exact(
    monkeypatch, scale, additions, unlabelled
):
    summed_weights = []
    original_totals = trees._totals
    monkeypatch.setattr(
        trees,
        "_totals",
        lambda *args: summed_weights.extend(args[-1]) or original_totals(*args),
    )
    rng, n_rows = np.random.default_rng(0), 9000
    bins = rng.integers(0, trees.NUM_BINS, (3, n_rows), np.uint8)
    has_label = rng.random(n_rows) > unlabelled
    labels = np.where(has_label, rng.integers(-99, 99, n_rows) * scale / 4, np.nan)
    block = trees.Block(
        bins, labels[None], np.full((1, n_rows), trees.TRAIN), np.arange(n_rows)
    )
    result = trees.BlockAggregator(block, 0, 0).answer(
        trees.Question([], trees.Tree.leaf(0.0), [0], np.arange(3), 1.0, 1)
    )
    expected = [
        [np.bincount(feature[has_label], weights) for feature in bins]
        for weights in (None, labels[has_label])
    ]
    assert np.array_equal(result.histograms[0], expected)
    assert len(summed_weights) == additions


def test_passes_memory_map_binned_rows_and_fallback_gives_same_result(
    examples, monkeypatch
):
    def get_cached_bytes(dataset: BinnedDataset) -> int:
        return (
            dataset.cached()
            ._source.map(lambda block: len(pickle.dumps(tuple(block))))
            .sum()
        )

    specs = [FitSpec(TreeSettings(7, max_depth=1), "label")]
    expected = examples.fit(specs)
    bytes_with_mmap = get_cached_bytes(examples)
    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(boosting, "mounted_folder", lambda *_: None)
    without_mmap = BinnedDataset(examples.rows, ["id"], ["label"])
    assert (
        without_mmap.fit(specs) == expected
        and bytes_with_mmap < get_cached_bytes(without_mmap) / 10
    )


def test_binning_matches_searchsorted():
    values = np.array([-np.inf, -1.0, -0.0, 0.5, 2.0, 2.5, np.inf, np.nan])
    edges = [[-1.0, 0.0, 2.0], [0.5]]
    expected = [np.searchsorted(feature_edges, values) for feature_edges in edges]
    assert np.array_equal(trees.binned(np.array([values, values]).T, edges), expected)


def test_forest_predictions_match_for_array_and_vector_features(spark):
    df = spark.range(0, 500, 1, 2).selectExpr(
        "id", "sin(id) as a", "nullif(id % 5, 0) as b", "a + id % 5 as label"
    )
    vectorizer = FeatureVectorizer(["a", "b", "id"], "label").fit(df)
    predictions = []
    for as_array in (False, True):
        features_df = vectorizer.transform(df, "id", "label", as_array=as_array)
        forest = fit_test_forest(
            BinnedDataset(features_df, ["id"], ["label"]), TreeSettings(2, max_depth=2)
        )
        predictions.append(forest.transform(features_df).drop("features"))
    assert_same_rows(*predictions)


@pytest.fixture(scope="module")
def folded(examples):
    """Four-fold dataset: fold 0 trains on all rows, fold 1 uses 10%, fold 2 uses 50% and fold 3 is empty."""
    role = "if(id % 4 = 0, 'val', 'train')"
    roles = expr(
        f"array('train', if(id < 300, {role}, null), if(id % 2 = 0, {role}, null), null)"
    )
    return BinnedDataset(
        examples.rows.withColumn("roles", roles), ["id"], ["label"], "roles"
    )


def test_fit_reads_only_its_fold_and_small_folds_skip_distributed_passes(
    folded, monkeypatch
):
    specs = [
        FitSpec(TreeSettings(2, max_depth=2, subsample=0.8), "label", fold)
        for fold in (2, 3, 1)
    ]
    expected = folded.fit(specs)
    requested_folds = set()
    original_answers = passes.CachedBlocks.answers

    def spy_answers(blocks, requests):
        requested_folds.update(fold for _, fold, _ in requests.values())
        return original_answers(blocks, requests)

    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 15_000)
    monkeypatch.setattr(passes.CachedBlocks, "answers", spy_answers)
    assert folded.fit(specs) == expected and requested_folds == {2}
    assert [model.n_trees for model, _ in expected] == [2, 0, 2]
    with folded.cached([2]) as blocks:
        assert blocks.total(lambda block: len(block.luck)) == 1500


def test_forest_prediction_has_bounded_peak_memory(examples):
    forest = fit_test_forest(examples, TreeSettings(25, max_depth=3))
    bins = np.random.default_rng(0).integers(0, 13, (3, 50_000), np.uint8)
    tracemalloc.start()
    values, (_, peak) = forest.values(bins), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        np.array_equal(values, sum(tree.predict(bins) for tree in forest.trees))
        and peak < 5 * values.nbytes
    )
    assert not len(forest.values(bins[:, :0]))


def test_predict_ensembles_matches_individual_models_with_shared_or_distinct_bin_edges(
    examples,
):
    fitted = [
        model
        for model, _ in examples.fit(
            [FitSpec(TreeSettings(size), "label") for size in (1, 3)]
        )
    ]
    models = [
        *fitted,
        boosting.Booster(
            [[edge + 1 for edge in edges] for edges in examples.edges], fitted[1].trees
        ),
    ]
    features = vector_to_array(col("features"))
    inputs, predictions = zip(
        *examples.rows.select(
            features, boosting.predict_ensembles(models, features)
        ).collect()
    )
    expected = [
        model.values(trees.binned(np.array(inputs), model.edges)) for model in models
    ]
    assert np.array_equal(np.transpose(predictions), expected) and not np.array_equal(
        *expected[1:]
    )


def test_passes_for_different_folds_run_concurrently(folded, monkeypatch):
    specs = [FitSpec(TreeSettings(7, max_depth=1), "label", fold) for fold in (2, 1)]
    expected = folded.fit(specs)
    barrier = threading.Barrier(2, timeout=30)

    def train_after_barrier(*args):
        barrier.wait()
        return passes.grow_together(*args)

    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(boosting, "FITS_PER_PASS", 1)
    monkeypatch.setattr(boosting, "grow_together", train_after_barrier)
    assert folded.fit(specs) == expected


def test_feature_crosses_are_computed_once_per_pass_for_all_horizons(monkeypatch):
    rng = np.random.default_rng(0)
    n_rows = 3000
    pairs = []
    original_crossed = trees._crossed
    bins = rng.integers(0, trees.NUM_BINS, (4, n_rows), np.uint8)
    labels = rng.normal(size=(5, n_rows))
    block = trees.Block(
        bins, labels, np.full((1, n_rows), trees.TRAIN), np.arange(n_rows)
    )
    request = trees.Question([], trees.Tree.leaf(0.0), [0], np.arange(4), 1.0, 1)
    expected = [
        trees.BlockAggregator(block, label, 0).answer(request).histograms
        for label in range(5)
    ]
    monkeypatch.setattr(
        trees,
        "_crossed",
        lambda data, *pair: pairs.append(pair) or original_crossed(data, *pair),
    )
    results = passes._answers(
        {label: (label, 0, request.plain()) for label in range(5)}, [block]
    )
    assert np.array_equal(
        [histograms for _, (histograms, _) in results], expected
    ) and pairs == [(0, 1), (2, 3)]


def test_passes_do_not_repickle_tree_classes(examples, monkeypatch):
    tree_class_flags = []
    original_reducer = cloudpickle.Pickler.reducer_override

    def spy_reducer(pickler, value):
        tree_class_flags.append(value is trees.BlockAggregator or value is trees.Tree)
        return original_reducer(pickler, value)

    request = trees.Question(
        [trees.Tree.leaf(1.0)], trees.Tree.leaf(0.0), [0], np.arange(1), 1.0, 1
    )
    with examples.cached() as blocks:
        monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
        assert blocks.answers({0: (0, 0, request)})[0].histograms[0, 0].sum() == 3000
    assert tree_class_flags and not any(tree_class_flags)


def test_small_and_large_folds_train_concurrently(folded, monkeypatch):
    specs = [
        FitSpec(TreeSettings(size, max_depth=1), "label", fold)
        for size, fold in ((1, 1), (2, 2), (3, 1))
    ]
    expected = [folded.fit([spec])[0] for spec in specs]
    barrier = threading.Barrier(2, timeout=30)

    def train_after_barrier(dataset, fit_method, *args):
        barrier.wait()
        return fit_method(dataset, *args)

    monkeypatch.setattr(groups, "MAX_BROADCAST_BYTES", 15_000)
    for name in ("_side_by_side", "_in_passes"):
        monkeypatch.setattr(
            BinnedDataset,
            name,
            functools.partialmethod(train_after_barrier, getattr(BinnedDataset, name)),
        )
    assert folded.fit(specs) == expected
