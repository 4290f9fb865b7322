"""Forecasts and backtests for the sticker sales time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldspar.functions.numeric import expit, logit
from foldspar.functions.statistics import mape, r_squared
from foldspar.functions.vectors import vector_dot
from foldspar.models.experiment import Experiment, per_fold_scorer
from foldspar.models.inputs import Inputs
from foldspar.models.learners import LeastSquares
from foldspar.models.validation import Model
from foldspar.operators.encoders import GroupStatistic
from foldspar.operators.joins import lookup
from foldspar.operators.materialize import distinct_values, pin, spread
from foldspar.operators.moments import group_least_squares
from foldspar.operators.projections import Derive
from foldspar.operators.seasonal import RecurringShare, SeasonalTotal, with_share
from foldspar.operators.splits import cutoff_fold
from foldspar.operators.stages import Parallel
from foldspar.plans import job
from foldspar.plans.stickers.panel import (
    DATE,
    ORIGIN,
    SERIES,
    UNITS,
    calendar_of,
    enrich,
    read_sales,
)
from foldspar.sources.tables import filter_by_source, read_table, train_rows
from foldspar.sources.workspace import Workspace

PARITY_SHARE = RecurringShare(DATE, UNITS, SERIES, years=2)
TOP_DOWN = Parallel(
    [SeasonalTotal(DATE, UNITS, wave_days=2 * 365.25, wave_origin=ORIGIN), PARITY_SHARE]
)

_SLOW_WAVES = ["c1", "s1", "c2", "s2"]

# Effects are multiplicative, so the log ratio of daily sales to the series mean is approximately linear.
# Store cardinality grows with the data, so store effects use a lookup table instead of one-hot encoding.
DEMAND_MODEL = Model(
    LeastSquares(
        inputs=Inputs(
            [*_SLOW_WAVES, "relative_gdp", "store_effect"],
            ["country", "product", "weekday", "holiday"],
            interactions={"product": _SLOW_WAVES},
        ),
        label=f"ln({UNITS} / level)",
        ridge=1.0,
    ),
    stages=[
        Parallel(
            [
                GroupStatistic("level", f"avg({UNITS})", SERIES),
                GroupStatistic("usual_gdp", "avg(gdp)", ["country"]),
            ]
        ),
        Derive({"relative_gdp": "ln(try_divide(gdp, usual_gdp))"}),
        GroupStatistic("store_effect", f"avg(ln({UNITS} / level))", ["store"]),
    ],
    finish={"prediction": "exp(prediction) * level"},
)


@job
def sticker_topdown_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each test day's seasonal total and disaggregate it using shares from years of the same parity."""
    workspace = Workspace(spark, out_dir)
    sales = read_sales(spark, data_dir)
    fitted = TOP_DOWN.fit_stored(train_rows(sales), workspace, "effects_and_shares")
    forecast = fitted.transform(filter_by_source(sales, "test"))
    forecast = forecast.selectExpr(
        "id", "day_total", "share", "share * day_total AS forecast"
    )
    workspace.write_csv("submission", forecast.select("id", "forecast"))
    return forecast


@job
def sticker_share_backtest(
    spark: SparkSession, data_dir: str, *, cutoff: str = "2014-01-01"
) -> DataFrame:
    """Fit year-parity shares on data before ``cutoff`` and evaluate on the rest, per country and product."""
    sales = train_rows(read_sales(spark, data_dir)).filter(F.col(UNITS) > 0)
    is_train = F.col(DATE) < F.lit(cutoff).cast("date")
    df = PARITY_SHARE.fit(sales.filter(is_train)).transform(
        with_share(sales.filter(~is_train), UNITS, [DATE], "actual")
    )
    return df.groupBy("country", "product").agg(
        F.count("share").alias("n"),
        F.count_if(F.isnull("share")).alias("unmatched"),
        mape("actual", "share").alias("mape"),
        r_squared("actual", "share").alias("r2"),
    )


@job
def sticker_demand_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run leave-one-year-out cross-validation of ``DEMAND_MODEL`` and forecast the test period."""
    workspace = Workspace(spark, out_dir)
    sales = read_sales(spark, data_dir)
    countries = read_table(spark, data_dir, "countries")
    train_df = (
        train_rows(sales).filter(F.col(UNITS) > 0).withColumn("fold", F.year(DATE))
    )
    scorer = per_fold_scorer(
        mape=mape(UNITS, "prediction"), level_mape=mape(UNITS, "level")
    )
    experiment = Experiment(
        DEMAND_MODEL,
        distinct_values(train_df, "fold"),
        ["id", UNITS, "level", "prediction"],
        scorer,
    )
    result = experiment.run(
        workspace,
        enrich(spread(train_df), countries),
        enrich(filter_by_source(sales, "test"), countries),
    )
    workspace.write_csv(
        "submission", result.test_predictions.select("id", "prediction")
    )
    return result.predictions.select("id", "fold", "level", "prediction")


@job
def sticker_product_share_model(
    spark: SparkSession, data_dir: str, *, cutoff: str = "2015-01-01"
) -> DataFrame:
    """Regress the logit of each product's daily share on Fourier terms before ``cutoff`` and evaluate on the rest.

    The logit transform keeps predicted shares between 0 and 1.
    """
    sales = train_rows(read_sales(spark, data_dir)).filter(F.col(UNITS) > 0)
    daily = pin(sales.groupBy(DATE, "product").agg(F.sum(UNITS).alias(UNITS)))
    shares = lookup(
        with_share(daily, UNITS, [DATE]), calendar_of(daily), [DATE]
    ).withColumn("log_odds", logit("share"))
    is_holdout = cutoff_fold(DATE, date.fromisoformat(cutoff)).isNotNull()
    coefficients = group_least_squares(
        shares.filter(~is_holdout), _SLOW_WAVES, "log_odds", ["product"]
    ).drop("n")
    predicted_share = expit(
        F.col("intercept") + vector_dot("weights", F.array(*_SLOW_WAVES))
    )
    predictions = lookup(
        shares.filter(is_holdout), coefficients, ["product"]
    ).withColumn("estimate", predicted_share)
    return predictions.groupBy("product").agg(
        F.count("estimate").alias("n"),
        mape("share", "estimate").alias("mape"),
        r_squared("share", "estimate").alias("r2"),
    )
