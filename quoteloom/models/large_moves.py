"""Logistic regression, pooled across instruments, for the probability of a large daily move."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    ln,
)

from quoteloom.operators.daily import daily_window
from quoteloom.sources.scratch import materialize

LARGE_MOVE = 0.02
WARM_UP_RETURNS = 5
FEATURES = ("week_size", "month_size", "past_odds")

# Absolute returns are capped so that one bad tick does not look like a month of high volatility.
# The rolling average has a floor so that its logarithm is defined for a flat series.
_LARGEST_MOVE = 0.1
_SMALLEST_AVERAGE = 0.001

# Weak regularization keeps the weights finite when the classes are perfectly separable.
_PENALTY = 1e-4
_MAX_STEPS = 500


def predict_large_moves(returns: DataFrame, test_days: int = 90) -> DataFrame:
    """Hold out the last ``test_days``, train on the rest, and predict a ``probability`` per test row.

    Features use only the instrument's earlier returns; ``large`` is the observed label.
    """
    examples = materialize(build_training_examples(returns))
    (last_day,) = examples.select(F.max("day")).first()
    is_test = datediff(lit(last_day).cast("date"), "day") < test_days
    probability = fit(examples.filter(~is_test)).alias("probability")
    return examples.filter(is_test).select("instrument", "day", "large", probability)


def build_training_examples(returns: DataFrame) -> DataFrame:
    """Label each return after the warm-up period and compute its ``FEATURES`` from earlier returns."""
    window = daily_window()
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def log_mean_abs_return(lookback_rows: int) -> Column:
        return ln(
            avg("size").over(window.rowsBetween(-lookback_rows, -1)) + _SMALLEST_AVERAGE
        )

    return (
        returns.selectExpr(
            "instrument",
            "day",
            f"abs(log_return) > {LARGE_MOVE}D AS large",
            f"least(abs(log_return), {_LARGEST_MOVE}D) AS size",
        )
        .withColumns(
            {
                "n_past": count("*").over(prior_window),
                "n_large": count_if("large").over(prior_window),
                "week_size": log_mean_abs_return(5),
                "month_size": log_mean_abs_return(21),
            }
        )
        .filter(f"n_past >= {WARM_UP_RETURNS}")
        .withColumn("past_odds", expr("ln((n_large + 1) / (n_past - n_large + 4))"))
        .select("instrument", "day", "large", *FEATURES)
    )


def fit(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression over ``FEATURES``.

    If the training set is empty or has only one class, the probability is a constant.
    """
    n, n_large = train_df.select(count("*"), count_if("large")).first()
    if n_large in (0, n):
        return lit((n_large + 1) / (n + 2))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled_df = assembler.transform(
        train_df.withColumn("label", col("large").cast("double"))
    )
    model = LogisticRegression(regParam=_PENALTY, maxIter=_MAX_STEPS).fit(labelled_df)
    if model.summary.totalIterations >= _MAX_STEPS:
        raise RuntimeError(f"the fit did not settle within {_MAX_STEPS} steps")
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return 1 / (1 + exp(-model.intercept - sum(col(name) * w for name, w in weights)))
