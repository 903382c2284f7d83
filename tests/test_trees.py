"""Test the sparse tree learners against a dense brute-force reference and on thousands of synthetic properties."""

from dataclasses import replace
from datetime import date
from math import comb
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, concat, date_add, expr, get, lit, when

from nightledger.functions.arrays import mix64
from nightledger.functions.draws import uniform_draw
from nightledger.models import deepening, encoding
from nightledger.models.deepening import LEVEL_BITS, TreeGrower
from nightledger.models.features import Features, count_patterns
from nightledger.models.histograms import to_fixed_point
from nightledger.models.learners import BoostedTrees
from nightledger.models.occupancy import OccupancyModel, TrainingSet
from nightledger.models.tree_draws import (
    sample_bootstrap_counts,
    combine_hashes,
    is_position_sampled,
    hash_rows,
    sample_day_counts,
)
from nightledger.plans.modelling import datasets, training
from nightledger.sources.schemas import SCHEMAS
from nightledger.sources.tables import create_summary_df
from tests.support import (
    auc,
    read_input_pandas,
    baseline_auc,
    run_concurrently,
    to_pandas,
)

FEATURES = Features(("rating", "weekend"), ("town", "beds"))


@pytest.fixture(scope="module")
def days(spark):
    df = spark.range(4000).selectExpr(
        "id",
        "(id % 7 - 3) / 2 AS rating",
        "nullif(id % 3, 2) AS weekend",
        "nullif(id % 11, 0) town",
        "id % 5 AS beds",
    )
    occupancy_prob = expr(
        "0.4 + rating / 8 + if(town < 4, 0.2, 0) - if(weekend = 1 AND beds > 2, 0.2, 0)"
    )
    return df.withColumn(
        "occupied", (uniform_draw(1, "id") < occupancy_prob).cast("int")
    )


@pytest.fixture(scope="module")
def training_set(days):
    return TrainingSet.of_days(days, FEATURES)


def make_training_set_with_holdout(days):
    patterns = count_patterns(
        days.withColumn("is_test", col("id") >= 3000), FEATURES, "is_test"
    )
    return TrainingSet(
        patterns.where("NOT is_test"), FEATURES, patterns.where("is_test")
    )


@pytest.fixture
def jobs(monkeypatch):
    """Return a list that records one entry per tree-growing Spark job."""
    calls, original_run = [], TreeGrower.run
    monkeypatch.setattr(
        TreeGrower, "run", lambda *args: calls.append(1) or original_run(*args)
    )
    return calls


class DenseTree:
    """Reference tree that evaluates every split of every sampled column in a dense pattern matrix."""

    def __init__(self, patterns, learner, number):
        numeric_values = patterns[list(FEATURES.numeric)].to_numpy(float)
        levels = (
            patterns[list(FEATURES.categorical)]
            .rank(method="dense")
            .fillna(0)
            .to_numpy(int)
        )
        self.columns = {
            slot << LEVEL_BITS: column for slot, column in enumerate(numeric_values.T)
        }
        for slot, column in enumerate(levels.T, len(self.columns)):
            self.columns |= {
                slot << LEVEL_BITS | level: column == level
                for level in range(1, column.max() + 1)
            }
        self.hash = combine_hashes(np.array([learner.seed]), np.array([number]))
        self.chance = np.array(learner.position_chance(len(self.columns)))
        self.nodes = np.ones(len(patterns), int)
        self.depth = 0

        sampling_hashes = combine_hashes(
            self.hash,
            hash_rows(np.ascontiguousarray(np.column_stack([numeric_values, levels]))),
        )
        day_counts = np.array(
            [patterns.n_occupied, patterns.n_days - patterns.n_occupied], float
        )
        if learner.name == "rf":
            day_counts *= sample_bootstrap_counts(sampling_hashes)
        elif learner.row_share < 1:
            day_counts = sample_day_counts(
                day_counts,
                learner.row_share,
                np.array([sampling_hashes, mix64(sampling_hashes)]),
            )
        self.n_occupied = day_counts[0]
        self.n_days = day_counts.sum(axis=0)

    def deepen(self, gradients):
        def score_node(mask):
            return (
                to_fixed_point(gradients[mask]).sum() / to_fixed_point(1.0)
            ) ** 2 / (self.n_days[mask].sum() or 1)

        goes_right = np.zeros(len(self.nodes), bool)
        for node in np.unique(self.nodes):
            in_node = self.nodes == node
            feature_mask = is_position_sampled(
                combine_hashes(self.hash, np.array([node])),
                np.array(list(self.columns)),
                self.chance,
            )
            columns = [
                column
                for column, is_sampled in zip(self.columns.values(), feature_mask)
                if is_sampled
            ]
            splits = [
                in_node & (column >= threshold)
                for column in columns
                for threshold in np.unique(column[in_node & (self.n_days > 0)])
            ]
            gains = [
                round(
                    score_node(split)
                    + score_node(in_node & ~split)
                    - score_node(in_node),
                    9,
                )
                for split in splits
            ]
            goes_right |= splits[np.argmax(gains)] if any(gains) else False
        self.nodes, self.depth = 2 * self.nodes + goes_right, self.depth + 1

    def values(self, gradients, hessians):
        return (
            np.bincount(self.nodes, gradients)[self.nodes]
            / np.bincount(self.nodes, hessians)[self.nodes]
        )


def dense_forest_predictions(patterns, learner):
    """Return the predicted probability and out-of-bag flag for each tree and pattern."""
    forest = [
        DenseTree(patterns, learner, tree_index)
        for tree_index in range(learner.n_trees)
    ]
    for tree in forest * learner.max_depth:
        tree.deepen(tree.n_occupied)
    return np.array(
        [
            (tree.values(tree.n_occupied, tree.n_days), tree.n_days == 0)
            for tree in forest
        ]
    ).swapaxes(0, 1)


def dense_boosting_predictions(patterns, learner):
    probs = np.full(len(patterns), patterns.n_occupied.sum() / patterns.n_days.sum())
    pending_trees = [
        DenseTree(patterns, learner, tree_index)
        for tree_index in range(learner.n_trees)
    ]
    active_trees = []
    while pending_trees or active_trees:
        if pending_trees and (
            not active_trees or active_trees[-1].depth == learner.head_start
        ):
            active_trees.append(pending_trees.pop(0))
        for tree in active_trees:
            tree.deepen(tree.n_occupied - tree.n_days * probs)
        if active_trees[0].depth == learner.max_depth:
            tree = active_trees.pop(0)
            newton_steps = tree.values(
                tree.n_occupied - tree.n_days * probs, tree.n_days * probs * (1 - probs)
            )
            probs = 1 / (
                1
                + (1 / probs - 1)
                * np.exp(-(learner.learning_rate * newton_steps).clip(-1, 1))
            )
    return probs


def score_patterns(model, days):
    patterns = (
        to_pandas(model.score(days))
        .fillna({"weekend": 0})
        .groupby(list(FEATURES.names), dropna=False)
    )
    return patterns.agg(
        n_days=("id", "size"), n_occupied=("occupied", "sum"), prob=("prob", "max")
    ).reset_index()


def test_model_is_independent_of_row_and_histogram_partitioning(
    training_set, monkeypatch
):
    learner = BoostedTrees(3, 3, feature_sampling="all", row_share=0.5)
    single_task_classifier = training_set.fit(learner).classifier
    monkeypatch.setattr(encoding, "_MAX_PATTERNS_PER_TASK", 100)
    monkeypatch.setattr(deepening, "CELLS_AT_ONCE", 2000)
    with patch.object(
        TreeGrower, "_shares", autospec=True, side_effect=TreeGrower._shares
    ) as partitioning_spy:
        np.testing.assert_array_equal(
            training_set.fit(learner).classifier.nodes, single_task_classifier.nodes
        )
    assert min(TreeGrower._shares(*partitioning_spy.call_args.args)) > 2


@pytest.mark.parametrize(("few_cells", "n_shuffles"), [(1000, 0), (0, 4)])
def test_shuffles_only_when_actual_histogram_size_is_large(
    training_set, monkeypatch, few_cells, n_shuffles
):
    learner = BoostedTrees(3, 2)
    expected = training_set.fit(learner).classifier
    monkeypatch.setattr(deepening, "CELLS_AT_ONCE", 10)
    monkeypatch.setattr(deepening, "_FEW_CELLS", few_cells)
    with patch.object(
        RDD, "partitionBy", autospec=True, side_effect=RDD.partitionBy
    ) as shuffle_spy:
        np.testing.assert_array_equal(
            training_set.fit(learner).classifier.nodes, expected.nodes
        )
    assert shuffle_spy.call_count == n_shuffles


def test_task_histogram_size_is_independent_of_row_count(
    spark, training_set, monkeypatch
):
    n_cells = spark.sparkContext.accumulator(0)
    original_histogram = TreeGrower._histogram

    def count_cells(*args):
        (histogram,) = original_histogram(*args)
        n_cells.add(len(histogram.keys))
        return [histogram]

    monkeypatch.setattr(TreeGrower, "_histogram", count_cells)
    training_set.fit(BoostedTrees(1, 1, feature_sampling="all"))
    # One cell for the totals, one per numeric bin (excluding each feature's lowest), and one per categorical level.
    assert n_cells.value == 1 + 6 + 1 + 10 + 5


def test_pipelined_boosting_runs_one_job_per_tree_and_matches_sequential_loss(
    days, training_set, jobs
):
    learner = BoostedTrees(30, 4)
    patterns = score_patterns(training_set.fit(learner), days)
    assert len(jobs) == 30 + 3

    def log_loss(probs):
        n_vacant = patterns.n_days - patterns.n_occupied
        return (
            -(patterns.n_occupied @ np.log(probs) + n_vacant @ np.log(1 - probs))
            / patterns.n_days.sum()
        )

    sequential_probs = dense_boosting_predictions(
        patterns, replace(learner, head_start=4)
    )
    assert log_loss(patterns.prob) == pytest.approx(
        log_loss(sequential_probs), abs=1e-3
    )


def test_checkpoint_is_reused_only_for_same_data_and_hyperparameters(
    days, training_set, jobs, tmp_path
):
    other_training_set = TrainingSet.of_days(days.where("id > 0"), FEATURES)
    n_jobs = []
    for dataset, seed in [
        (training_set, 1),
        (training_set, 1),
        (training_set, 2),
        (other_training_set, 1),
    ]:
        dataset.fit(BoostedTrees(1, 1, seed), str(tmp_path))
        n_jobs.append(len(jobs))
    assert n_jobs == [1, 1, 2, 3]


@pytest.mark.parametrize("n_days", [1, 5, 256, 3000])
def test_sampled_day_counts_follow_binomial_distribution(n_days):
    sampled_counts = sample_day_counts(
        np.array(float(n_days)), 0.3, mix64(np.arange(1, 200_000, dtype=np.uint64))
    )
    assert (sampled_counts.mean(), sampled_counts.var()) == pytest.approx(
        (0.3 * n_days, 0.21 * n_days), rel=0.02
    )
    assert (sampled_counts == 1).mean() == pytest.approx(
        comb(n_days, 1) * 0.3 * 0.7 ** (n_days - 1), abs=0.005
    )


def test_nodes_sample_feature_positions_independently_at_given_rate():
    feature_mask = is_position_sampled(
        mix64(np.arange(1, 20_001, dtype=np.uint64))[:, None],
        np.arange(200),
        np.array(0.1),
    )
    np.testing.assert_allclose(feature_mask.mean(axis=0), 0.1, atol=0.01)
    assert np.abs(np.corrcoef(feature_mask.T) - np.eye(200)).max() < 0.05


@pytest.mark.parametrize(
    "pair", [(8192.0, 8193.0), (1.0, float(np.nextafter(1, 2))), (-1.7e308, 1.7e308)]
)
def test_split_separates_adjacent_numeric_values(spark, pair):
    df = spark.range(40).select((col("id") % 2).cast("int").alias("occupied"))
    df = df.withColumn("size", get(lit(list(pair)), "occupied"))
    model = TrainingSet.of_days(df, Features(("size",), ())).fit(BoostedTrees(1, 1))
    assert model.score(df).where("prediction <> occupied").count() == 0


@pytest.mark.parametrize("n_values", [64, 50_000])
def test_numeric_features_are_binned_by_distinct_value_or_quantile(spark, n_values):
    df = spark.range(n_values).selectExpr(
        "exp(id / 5000) AS size", f"int(id >= {n_values} / 4) AS occupied"
    )
    model = TrainingSet.of_days(df, Features(("size",), ())).fit(
        BoostedTrees(1, 1, learning_rate=1, max_bins=64)
    )
    bin_counts = np.bincount(
        model.classifier.bins.codes(np.exp(np.arange(n_values) / 5000)[:, None]).ravel()
    )
    np.testing.assert_allclose(bin_counts, np.full(64, n_values / 64), rtol=0.05)
    scored = to_pandas(model.score(df))
    assert auc(scored.occupied, scored.prob) > 0.998


@pytest.mark.parametrize(
    "fault",
    [{"n_trees": 0}, {"feature_sampling": "log"}, {"row_share": 0}, {"max_bins": 1}],
)
def test_rejects_invalid_hyperparameters(fault):
    with pytest.raises(ValueError):
        BoostedTrees(**fault)


def test_single_class_data_produces_model_without_splits(days):
    model = TrainingSet.of_days(days.withColumn("occupied", lit(1)), FEATURES).fit(
        BoostedTrees(2, 2)
    )
    assert set(model.importances().values()) == {0}
    assert to_pandas(model.score(days)).prob.min() > 0.999


def test_high_cardinality_encoding_keeps_one_indicator_per_property(spark, tmp_path):
    property_id = col("id") % 2400
    day_index = expr("int(id div 2400)")
    occupancy_prob = (
        0.15
        + 0.3 * (day_index % 2)
        + 0.2 * (day_index % 3 == 0).cast("int")
        + 0.1 * uniform_draw(1, property_id)
    )
    df = spark.range(2400 * 48).select(
        concat(lit("Home "), property_id).alias("property_code"),
        date_add(lit(date(2017, 1, 1)), day_index - 36).alias("day"),
        *(lit("same").alias(name) for name in ("property_zip", "series")),
        (day_index % 2).cast("double").alias("weekend"),
        when(day_index % 3 == 0, "High").otherwise("Low").alias("season"),
        (1 + day_index % 2).alias("min_nights"),
        (uniform_draw(2, "id") < occupancy_prob).cast("int").alias("occupied"),
    )
    property_days_df = create_summary_df(
        spark, [], SCHEMAS["property_days"]
    ).unionByName(df, allowMissingColumns=True)
    property_days_df.write.parquet(f"{tmp_path}/property_days.parquet")
    jobs = {
        "scores": lambda: training.fit_gbt(
            spark, tmp_path, tmp_path / "out", learner=BoostedTrees(n_trees=12)
        ),
        "ranking": lambda: training.feature_importance(
            spark, tmp_path, learner=BoostedTrees(n_trees=1)
        ),
        "encoded": lambda: datasets.one_hot_encode(spark, tmp_path)
        .select("width")
        .distinct(),
    }
    futures = run_concurrently(
        {name: lambda job=job: to_pandas(job()) for name, job in jobs.items()}
    )
    scores, ranking, encoded = (future.result() for future in futures.values())

    assert (
        OccupancyModel.load(spark, f"{tmp_path}/out/model").encoder.width
        == encoded.width.item()
        == 2410
    )
    assert ranking.n_positions.sum() == 2410
    assert ranking.set_index("feature").n_positions["property_code"] == 2400
    days = read_input_pandas(tmp_path, "property_days")
    is_test = days.day.dt.year == 2017
    assert (
        auc(scores.occupied, scores.prob)
        >= baseline_auc(days[~is_test], days[is_test]) - 0.05
    )
