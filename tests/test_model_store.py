"""Test that models produce identical predictions after a save/load round trip."""

import pytest

from tests.compare import assert_same_table
from tickloom.cli import main
from tickloom.jobs.prediction import estimate_missing_prices
from tickloom.models.features import FEATURES, build_examples
from tickloom.models.linear import LinearModel
from tickloom.models.neural import Training
from tickloom.models.regressors import REGRESSORS
from tickloom.models.store import load_model, resume_training, save_model
from tickloom.models.tree import fit_tree
from tickloom.plans import models
from tickloom.sources.tables import load, table_path


def test_load_model_returns_latest_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    for intercept in (0.1, 1 / 3):
        model = LinearModel(intercept, dict.fromkeys(FEATURES, 1e-17), 5)
        save_model(spark, model, str(tmp_path))
        assert load_model(spark, str(tmp_path)) == model


@pytest.mark.parametrize("kind", REGRESSORS)
def test_save_load_round_trip_preserves_predictions(spark, odd_dir, tmp_path, kind):
    df = build_examples(load(spark, odd_dir, "model_rows"))
    model = REGRESSORS[kind](df)
    save_model(spark, model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    assert loaded_model.n_train == model.n_train
    assert_same_table(
        loaded_model.predict(df).toArrow(), model.predict(df).toArrow(), 0
    )


def test_tree_and_linear_models_estimate_same_rows(spark, odd_dir):
    df = load(spark, odd_dir, "model_rows")
    tree_estimates = models.tree_missing_price_estimates(spark, odd_dir).toArrow()
    assert_same_table(
        tree_estimates,
        estimate_missing_prices(df, fit_tree(build_examples(df))).toArrow(),
    )
    linear_inputs = (
        models.missing_price_estimates(spark, odd_dir).drop("predicted").toArrow()
    )
    assert linear_inputs.num_rows
    assert_same_table(tree_estimates.drop_columns("predicted"), linear_inputs)


def test_partially_trained_network_estimates_missing_prices(spark, odd_dir, tmp_path):
    input_path = table_path(odd_dir, "model_rows")
    model_path = str(tmp_path / "model")
    result_path = str(tmp_path / "result")
    main(["train-neural", input_path, model_path, "--max-passes", "1"], spark)
    main(["estimate-missing", input_path, model_path, result_path], spark)
    expected = estimate_missing_prices(
        load(spark, odd_dir, "model_rows"), load_model(spark, model_path)
    )
    assert_same_table(spark.read.parquet(result_path).toArrow(), expected.toArrow(), 0)


def test_resume_training_rejects_non_neural_model(spark, odd_dir, tmp_path):
    main(["fit", "linear", table_path(odd_dir, "model_rows"), str(tmp_path)], spark)
    with pytest.raises(ValueError, match="not a network"):
        resume_training(
            build_examples(load(spark, odd_dir, "model_rows")),
            Training(),
            str(tmp_path),
        )
