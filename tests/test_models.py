import math
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from foldspar.functions.statistics import rmse
from foldspar.models import grouped, hooks
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.imputation import ChainedImpute
from foldspar.models.inputs import Inputs
from foldspar.models.learners import GaussianClassifier, LeastSquares, Logistic
from foldspar.models.mllib import MllibLearner
from foldspar.models.softmax import Curvature, minimise
from foldspar.models.validation import Model
from foldspar.operators.materialize import pin
from foldspar.operators.target_encoding import Smoothed, TargetEncoder
from foldspar.sources.saved import load_or_build
from tests import brute_force
from tests.support import assert_same_values, collect_column, to_pandas

NUMERIC_COLUMNS = ["a", "b", "c"]
LINEAR_MODEL = Model(LeastSquares(inputs=Inputs(NUMERIC_COLUMNS), label="y"))


@pytest.fixture(scope="module")
def data():
    rng, n = np.random.default_rng(9), 300
    pdf = pd.DataFrame(rng.normal(size=(n, 3)), columns=NUMERIC_COLUMNS).rename_axis(
        "id"
    )
    pdf["g"] = rng.choice(np.array(["p", "q", None]), n)
    pdf["fold"] = np.arange(n) % 3
    pdf["y"] = 2 * pdf.a - pdf.b + (pdf.g == "p") + rng.normal(size=n) / 2
    pdf["band"], pdf["high"] = np.digitize(pdf.y, [-1, 1]), (pdf.y > 0).astype(int)
    return pdf


@pytest.fixture(scope="module")
def rows(spark, data):
    return pin(spark.createDataFrame(data.reset_index()).coalesce(2))


def out_of_fold(model, df, training_hooks=()):
    predictor, prepared_df = model.fit_splits(df, range(3), training_hooks)
    return predictor.predict_out_of_fold(prepared_df)


def refit_per_fold(data, preprocess=lambda train: train):
    train_sets = {f: preprocess(data[data.fold != f]) for f in range(3)}
    weights = np.array(
        [
            brute_force.least_squares(train[NUMERIC_COLUMNS], train.y)
            for train in train_sets.values()
        ]
    )
    return (brute_force.add_intercept(data[NUMERIC_COLUMNS]) * weights[data.fold]).sum(
        axis=1
    )


def test_joint_fold_fit_matches_per_fold_refit(rows, data, as_if_large):
    assert_same_values(out_of_fold(LINEAR_MODEL, rows), prediction=refit_per_fold(data))


def test_hooks_change_only_training_rows(spark, rows, data):
    def filter_and_clip(train):
        filtered = train[train.index >= 40]
        return filtered.assign(y=filtered.y.clip(*filtered.y.quantile([0.1, 0.8])))

    actual = out_of_fold(
        LINEAR_MODEL,
        rows,
        [hooks.drop_rows(spark.range(40)), hooks.clip_to_quantiles("y", 0.1, 0.8)],
    )
    assert_same_values(actual, prediction=refit_per_fold(data, filter_and_clip))


def test_repeated_holdouts_support_train_only_rows(rows, data):
    flagged_df = rows.withColumn(
        "fold", F.expr("if(id < 200, array(id < 50, id % 2 = 0, false), null)")
    )
    actual = to_pandas(out_of_fold(LINEAR_MODEL, flagged_df), "split", "id").prediction
    assert actual.groupby("split").size().tolist() == [50, 100]
    weights = brute_force.least_squares(data[NUMERIC_COLUMNS][50:], data.y[50:])
    assert actual[0].to_numpy() == approx(
        brute_force.add_intercept(data[NUMERIC_COLUMNS][:50]) @ weights
    )


def test_rejects_encoder_that_is_not_cross_fitted(rows):
    with pytest.raises(ValueError, match="cross-fitted"):
        out_of_fold(
            Model(LINEAR_MODEL.learner, encoders=[TargetEncoder({"e": ["g"]}, "y")]),
            rows,
        )


def test_saved_predictor_handles_nulls_and_unseen_categories(
    rows, data, make, workspace
):
    inputs = Inputs(NUMERIC_COLUMNS, ["g"], interactions={"g": ["a"]})
    model = Model(
        LeastSquares(inputs=inputs, label="y / 10"),
        finish={"prediction": "prediction * 10"},
    )
    predictor = load_or_build(workspace, "predictor", lambda: model.fit(rows))
    test_df = make(
        "a double, b double, c double, g string",
        [None, 1],
        [None, 0],
        [None, 0],
        ["new", "p"],
    )
    assert collect_column(predictor.predict(test_df), "prediction") == approx(
        [data.y.mean(), 3], abs=0.2
    )


def test_logistic_regression_converges_to_optimum(rows, data, as_if_large):
    learner = Logistic(
        inputs=Inputs(NUMERIC_COLUMNS, standardise=False),
        label="band",
        classes=3,
        tolerance=1e-10,
    )
    actual = np.array(collect_column(learner.fit(rows).transform(rows), "prediction"))
    assert actual == approx(
        brute_force.fit_softmax(
            data[NUMERIC_COLUMNS].to_numpy(), data.band.to_numpy(), 1.0
        ),
        abs=1e-6,
    )


@pytest.mark.parametrize("learner", [Logistic, GaussianClassifier])
def test_unseen_class_gets_near_zero_probability(rows, learner):
    fitted = learner(
        inputs=Inputs(NUMERIC_COLUMNS, ["g"]), label="high", classes=3
    ).fit(rows)
    actual = np.array(collect_column(fitted.transform(rows), "prediction"))
    assert np.allclose(actual.sum(axis=1), 1) and actual[:, 2].max() < 0.01


def test_large_group_fit_matches_single_task_fit(rows, monkeypatch):
    monkeypatch.setattr(grouped, "_LARGE_GROUPS_PER_BATCH", 2)

    def predict_probabilities(max_task_rows):
        fitted = grouped.GroupLogistic(
            NUMERIC_COLUMNS, "band", max_task_rows=max_task_rows
        ).fit(rows, by=["g"])
        return pd.DataFrame(
            collect_column(fitted.transform(rows), "probabilities")
        ).to_numpy()

    assert predict_probabilities(10) == approx(predict_probabilities(1000), abs=1e-9)


@pytest.mark.parametrize(
    "settings",
    [
        {
            "estimator": "GBTClassifier",
            "params": {"maxIter": 3, "maxDepth": 3},
            "validation_fraction": 0.2,
        },
        {"estimator": "LinearSVC", "params": {"maxIter": 5}},
    ],
    ids=lambda settings: settings["estimator"],
)
def test_mllib_classifiers_predict_after_save_and_load(rows, data, workspace, settings):
    model = Model(
        MllibLearner(inputs=Inputs(NUMERIC_COLUMNS, ["g"]), label="high", **settings)
    )
    actual = np.array(
        collect_column(
            load_or_build(workspace, "model", lambda: model.fit(rows)).predict(rows),
            "prediction",
        )
    )
    assert (
        np.allclose(actual.sum(axis=1), 1)
        and brute_force.auc(data.high, actual[:, 1]) > 0.9
    )


def test_svm_converges_to_analytical_optimum():
    # Only the two inner points are within the margin, so the objective is 2 (1 - w)^2 + w^2 / 4, minimised at w = 8 / 9.
    matrix = np.array([[-5.0], [-1.0], [1.0], [9.0]])
    labels = np.array([0, 0, 1, 1])

    def evaluate(trials):
        return {
            key: Curvature.of_squared_hinge(matrix, labels, trial)
            for key, trial in trials.items()
        }

    negative_class_weights, positive_class_weights = minimise(
        evaluate, {"only": (2, 1)}, 1.0, 1e-12
    )["only"]
    assert positive_class_weights - negative_class_weights == approx(
        [0, 8 / 9], abs=1e-9
    )


@pytest.mark.parametrize("encoded", [False, True], ids=["indicators", "encoded"])
def test_learns_signal_from_rare_category_in_high_cardinality_column(spark, encoded):
    df = spark.range(4010).selectExpr(
        "id", "int(id % 3) AS fold", "string(if(id < 4000, id % 199, 199)) AS g"
    )
    encoders = [
        TargetEncoder({"by_g": ["g"]}, "int(g = '199')", Smoothed(0.1), folds=3)
    ] * encoded
    learner = LeastSquares(
        inputs=Inputs(["by_g"]) if encoded else Inputs([], ["g"]),
        label="int(g = '199')",
    )
    actual = to_pandas(out_of_fold(Model(learner, encoders=encoders), df), "id")
    assert actual.prediction.to_numpy() == approx(
        (actual.g == "199").astype(float), abs=0.05
    )


def test_one_hot_encoding_rejects_high_cardinality_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="TargetEncoder"):
        LeastSquares(inputs=Inputs([], ["id"]), label="id").fit(spark.range(3000))


def test_imputes_all_classes_from_rows_held_out_for_another_column(spark):
    df = spark.range(3000).selectExpr(
        "id", "string(id DIV 100) AS model", "double(id) AS hp"
    )
    df = df.withColumn(
        "fuel", F.expr("if(id % 10 = 0 AND id < 2950, concat('fuel ', model), null)")
    )
    fitted = ChainedImpute(
        ["hp"], ["fuel"], ["model"], "id", {"hp": "id % 10 = 0"}
    ).fit(df)
    actual = to_pandas(fitted.transform(df), "id")
    assert (actual.fuel == "fuel " + actual.model).all()
    errors = to_pandas(fitted.state["errors"], "column_name", "round_no").error
    assert errors["hp", 2] == approx(
        brute_force.rmse(actual.hp[::10], actual.hp_estimate[::10])
    )


def test_chained_imputation_recovers_correlated_columns(rows, data):
    sign = F.expr("if(id % 7 = 0, null, if(a > 0, 'plus', 'minus'))")
    df = rows.withColumns(
        {
            "twice": F.expr("if(id % 5 = 0, null, 2 * a)"),
            "sign": sign,
            "void": F.lit(None).cast("double"),
        }
    )
    actual = to_pandas(
        ChainedImpute(["twice", "a", "void"], ["sign"], ["g"], "id")
        .fit(df)
        .transform(df),
        "id",
    )
    assert actual.twice.to_numpy() == approx(2 * data.a, abs=0.1)
    assert (actual.twice_imputed == (data.index % 5 == 0)).all()
    assert ((actual.sign == "plus") == (data.a > 0))[actual.sign_imputed].mean() > 0.85
    assert actual.void.isna().all() and not actual.void_imputed.any()


def test_reuses_completed_experiment_and_reruns_incomplete_one(rows, workspace):
    def fail(_predictions):
        raise RuntimeError("stopped")

    columns, steps = ["id", "y", "prediction"], []
    with pytest.raises(RuntimeError, match="stopped"):
        Experiment(LINEAR_MODEL, range(3), columns, fail).run(
            workspace, rows, rows.limit(5)
        )
    experiment = Experiment(
        LINEAR_MODEL,
        range(3),
        columns,
        per_fold_scorer(rmse=rmse("y", "prediction")),
        progress=steps.append,
    )
    assert experiment.run(workspace, rows, rows.limit(5)).predictions.count() == 305
    assert (
        experiment.run(workspace, rows.limit(0), rows.limit(0)).predictions.count()
        == 305
    )
    assert sum(step.startswith("fitting") for step in steps) == 1
