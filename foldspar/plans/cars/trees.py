"""Gradient-boosted trees that use the listings' raw categorical columns without parsing or encoding them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.statistics import rmse
from foldspar.functions.text import DIGITS, parse_digits
from foldspar.models.diagnostics import store_boosting_report
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.inputs import Inputs
from foldspar.models.leafwise.growth import TreeGrower
from foldspar.models.leafwise.learner import LeafwiseTrees
from foldspar.models.tree_imputation import TreeImpute
from foldspar.models.validation import FINAL, Model
from foldspar.operators.splits import modulo_fold, early_stopping_condition
from foldspar.plans import job
from foldspar.plans.cars.jobs import (
    ENGINE_IMPUTER,
    PRICE_FOLDS,
    impute_engines,
    read_listings,
)
from foldspar.sources.tables import filter_by_source, train_rows
from foldspar.sources.workspace import Workspace

_CATEGORIES = "brand model_name fuel_type engine_text transmission ext_col int_col accident clean_title".split()
RAW_INPUTS = Inputs(["model_year", "milage"], _CATEGORIES)


@job
def leafwise_category_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    leaves: int = 15,
    rounds: int = 100,
    rate: float = 0.05,
    row_share: float = 0.5,
    column_share: float = 0.25,
    stop_share: float = 0.0,
    patience: int = 10,
) -> DataFrame:
    """Cross-validate a price model of leaf-wise trees with categorical splits, and return every fold's tree nodes.

    ``stop_share`` is the fraction of training rows held out for early stopping. The predictor, which includes a
    model fitted on all rows, is saved with its scores, training history, feature importances and test predictions.
    """
    workspace = Workspace(spark, out_dir)
    learner = LeafwiseTrees(
        inputs=RAW_INPUTS,
        label="price",
        growth=TreeGrower(leaves, min_leaf_rows=20, penalty=10.0),
        max_rounds=rounds,
        learning_rate=rate,
        row_share=row_share,
        column_share=column_share,
        bins=32,
        stop_on=early_stopping_condition(["id"], stop_share),
        patience=patience if stop_share else None,
    )
    model = Model(
        learner,
        derive={"milage": f"try_cast(regexp_substr(milage, r'{DIGITS}') AS int)"},
    )
    listings = read_listings(spark, data_dir).withColumn("price", parse_digits("price"))
    labelled = train_rows(listings, "price").withColumn(
        "fold", modulo_fold("id", PRICE_FOLDS)
    )
    scorer = per_fold_scorer(rmse=rmse("price", "prediction"))
    experiment = Experiment(
        model, range(PRICE_FOLDS), ["id", "price", "prediction"], scorer
    )
    result = experiment.run(workspace, labelled, filter_by_source(listings, "test"))
    store_boosting_report(result.predictor, workspace)
    workspace.write_csv(
        "submission", result.test_predictions.select("id", "prediction")
    )
    split_cols = [
        "feature",
        "gain",
        "threshold",
        "left_values",
        "null_left",
        "left_child",
    ]
    nodes = learner.export(result.predictor.learned).filter(F.col("split") != FINAL)
    return nodes.selectExpr(
        "split AS fold", "round_no", "node", *split_cols, "values[0] AS value"
    )


@job
def tree_model_impute(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    trees: int = 12,
    rate: float = 0.4,
) -> DataFrame:
    """Impute missing horsepower, displacement and fuel type like ``chained_model_impute``, using boosted trees."""
    grower = TreeGrower(leaves=8, min_leaf_rows=10, category_smoothing=1.0)
    learner_template = LeafwiseTrees(
        inputs=Inputs(), label="", growth=grower, max_rounds=trees, learning_rate=rate
    )
    column_groups = (
        ENGINE_IMPUTER.numeric,
        ENGINE_IMPUTER.categorical,
        ENGINE_IMPUTER.given,
    )
    imputer = TreeImpute(*column_groups, learner_template, ENGINE_IMPUTER.validate)
    return impute_engines(
        read_listings(spark, data_dir), imputer, Workspace(spark, out_dir)
    )
