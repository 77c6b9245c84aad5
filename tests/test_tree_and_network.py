"""Test held-out accuracy and invariants of the decision tree and neural network models."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col, monotonically_increasing_id

from tests.compare import assert_rows, assert_same_table, run_sql
from tests.faults import stopped_at_record
from tests.rows import make_df
from tickloom.models import network
from tickloom.models.features import build_examples, split
from tickloom.models.neural import Training, fit_neural
from tickloom.models.store import resume_training
from tickloom.models.tree import fit_tree, build_histogram
from tickloom.plans import models, sql
from tickloom.sources.tables import load

EXAMPLE_SCHEMA = (
    "row_id bigint, epoch_s bigint, dominance double, cap double, price double"
)
PREDICTIONS = [models.tree_price_predictions, models.neural_price_predictions]


def unexplained_variance_ratio(series):
    return ((series.price - series.predicted) ** 2).mean() / series.price.var(ddof=0)


@pytest.fixture
def train_and_test(spark, sample_dir):
    return split(build_examples(load(spark, sample_dir, "model_rows")))


@pytest.mark.parametrize("query", PREDICTIONS)
def test_held_out_predictions_are_accurate_and_reproducible(spark, sample_dir, query):
    predictions = query(spark, sample_dir).toArrow()
    assert unexplained_variance_ratio(predictions.to_pandas()) < 0.03
    assert_same_table(query(spark, sample_dir).toArrow(), predictions)


@pytest.mark.parametrize("query", PREDICTIONS)
def test_every_edge_case_test_row_has_finite_prediction(spark, odd_dir, query):
    predictions = query(spark, odd_dir).toArrow()
    statement = (
        f"WITH {sql.EXAMPLES} SELECT row_id, ts, price FROM examples WHERE is_test"
    )
    assert_same_table(
        predictions.drop_columns("predicted"), run_sql(statement, odd_dir)
    )
    assert np.isfinite(predictions["predicted"]).all()


@pytest.mark.parametrize("fit", [fit_tree, fit_neural])
def test_identical_features_give_identical_predictions(spark, fit):
    model = fit(make_df(spark, EXAMPLE_SCHEMA, [(1, 60, 50.0, 1e9, 640.1)]))
    df = make_df(
        spark, EXAMPLE_SCHEMA, [(n, 61, 50.3, 1e9 + 0.7, 0.0) for n in range(1_003)]
    )
    assert model.predict(df).select("predicted").distinct().count() == 1


@pytest.mark.parametrize("max_depth", [3, 30])
def test_leaf_predicts_mean_price_of_its_training_rows(train_and_test, max_depth):
    train, _ = train_and_test
    leaves = (
        fit_tree(train, max_depth)
        .predict(train)
        .groupBy("predicted")
        .avg("price")
        .toPandas()
    )
    assert 2**3 <= len(leaves) <= 2**max_depth
    np.testing.assert_allclose(leaves["predicted"], leaves["avg(price)"], rtol=1e-9)


def test_bin_edges_are_independent_of_partitioning(train_and_test):
    train, _ = train_and_test
    expected, actual = (
        build_histogram(train.repartition(n)).binning.stages[0] for n in (1, 13)
    )
    assert expected.getSplitsArray() == actual.getSplitsArray()


def test_root_split_maximizes_error_reduction(spark):
    rows = [
        (n, 60 * n, float(n % 4), 1e9, 100.0 * (n % 4 == 3) + n % 2) for n in range(40)
    ]
    df = make_df(spark, EXAMPLE_SCHEMA, rows)
    leaves = (
        fit_tree(df, max_depth=1)
        .predict(df)
        .select("dominance", "predicted")
        .distinct()
    )
    assert_rows(leaves, [(0, 1 / 3), (1, 1 / 3), (2, 1 / 3), (3, 101)])


@pytest.mark.parametrize(("bins", "leaf_width"), [(2, 150), (300, 1)])
def test_bin_count_determines_leaf_width(spark, bins, leaf_width):
    df = make_df(
        spark, EXAMPLE_SCHEMA, [(n, 10**9 + 60 * n, 1.0, 1.0, n) for n in range(300)]
    )
    leaves = fit_tree(df, bins=bins).predict(df).select("row_id", "predicted")
    assert_rows(
        leaves, [(n, n - n % leaf_width + (leaf_width - 1) / 2) for n in range(300)]
    )


def test_tree_and_neural_series_tails_track_latest_prices(spark, sample_dir):
    tails = models.tree_neural_series_tails(spark, sample_dir)
    expected = (
        models.prediction_series_tail(spark, sample_dir).drop("predicted").toArrow()
    )
    for name in ("tree", "neural"):
        tail = tails.where(col("model_name") == name).drop("model_name").toArrow()
        assert_same_table(tail.drop_columns("predicted"), expected)
        assert unexplained_variance_ratio(tail.to_pandas()) < 0.05


def test_depth_search_evaluates_only_best_tree_on_test_set(spark, sample_dir):
    trees = models.tree_depth_search(spark, sample_dir).orderBy("max_depth").collect()
    assert [tree.max_depth for tree in trees] == [2, 4, 8, 16]
    times = run_sql(f"WITH {sql.EXAMPLES} SELECT epoch_s FROM examples", sample_dir)[
        "epoch_s"
    ]
    sizes = np.bincount(times.to_numpy() // 300 % 5)
    assert {(tree.n_train, tree.n_validation) for tree in trees} == {
        (sizes[2:].sum(), sizes[1])
    }
    best = max(trees, key=lambda tree: tree.validation_r2)
    assert [tree for tree in trees if tree.chosen] == [best]
    assert [tree for tree in trees if tree.test_r2 is not None] == [best]
    assert best.test_r2 > 0.97


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 3))
    y = rng.normal(size=20)
    weights = network.initial_state(3, 7, seed=1)[0]

    def loss(params):
        return np.mean((network.forward(params, list(x.T)) - y) ** 2) / 2

    steps = 1e-6 * np.eye(len(weights))
    expected = [(loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps]
    gradient, squared_error = network.gradient(weights, x, y)
    np.testing.assert_allclose(gradient, expected, atol=1e-8)
    assert squared_error == pytest.approx(2 * len(y) * loss(weights))


def test_averaging_across_shards_preserves_accuracy(train_and_test):
    train, test = train_and_test
    model = fit_neural(train, Training(max_shard_rows=700))
    assert model.n_shards == 8
    assert unexplained_variance_ratio(model.predict(test).toPandas()) < 0.05


def test_neural_training_is_independent_of_parallelism(
    train_and_test, monkeypatch, sql_settings
):
    train, test = train_and_test
    predictions = []
    for cores in (1, 4, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(100 * cores)})
        input_df = train.repartition(cores).withColumn(
            "row_id", monotonically_increasing_id()
        )
        predictions.append(fit_neural(input_df).predict(test).toArrow())
    assert unexplained_variance_ratio(predictions[0].to_pandas()) < 0.05
    for actual in predictions[1:]:
        assert_same_table(actual, predictions[0], tolerance=0)


def test_resumed_training_matches_uninterrupted_training(train_and_test, tmp_path):
    train, _ = train_and_test
    config = Training(max_passes=4)
    with stopped_at_record(3):
        resume_training(train, config, str(tmp_path))
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*.json")
    }
    assert len(checkpoint_mtimes) == 2
    resumed = resume_training(train, config, str(tmp_path))
    baseline = fit_neural(train, config)
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in checkpoint_mtimes.items()
    )
    np.testing.assert_allclose(resumed.losses, baseline.losses)
    np.testing.assert_allclose(resumed.state, baseline.state)
    with pytest.raises(ValueError, match="other examples"):
        resume_training(
            train.withColumn("price", col("price") + 1), config, str(tmp_path)
        )


def test_training_history_records_each_pass_once(spark, sample_dir):
    passes = (
        models.neural_training_resume(spark, sample_dir).orderBy("pass_no").collect()
    )
    assert [row.pass_no for row in passes] == list(range(1, len(passes) + 1))
    assert [row.resumed for row in passes[:3]] == [False, False, True]
    assert passes[-1].loss < min(passes[0].loss, 0.03)
