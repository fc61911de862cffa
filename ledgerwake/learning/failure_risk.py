"""Logistic regression model for the failure probability of pending transactions.

Features use only the first pending row image and need no fitted vocabulary. A model therefore
consists of its coefficients and one learned amount cap, and can score unseen or null values.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, exp, expr, greatest, least, lit

from ledgerwake.banking import TRANSACTION_TYPES
from ledgerwake.operators.frames import create_literal_df

# Risk rises with the log amount. Amounts above a cap learned from the training data get a separate
# slope, so that a few extreme data-entry errors don't skew the fit for the other rows.
_AMOUNT_CAP = "usual_amount"
_AMOUNT_CAP_QUANTILE = 0.99
_FEATURES = {
    "log_amount": f"log1p(least(coalesce(abs(amount), 0), {_AMOUNT_CAP}))",
    "log_excess": f"greatest(log1p(abs(amount)) - log1p({_AMOUNT_CAP}), 0)",
    "no_amount": "amount is null",
    "is_credit": "amount > 0",
    "no_merchant": "coalesce(trim(merchant), '') = ''",
    "at_night": "hour(pending_at) < 6",
    **{
        f"is_{txn_type.lower()}": f"transaction_type = '{txn_type}'"
        for txn_type in TRANSACTION_TYPES
    },
}
_INTERCEPT = "intercept"
_MODEL_SCHEMA = "term string, weight double"

# L2 regularization strength, expressed as the equivalent sample size of a zero-mean prior.
_PRIOR_EXAMPLES = 5.0
_MAX_LOG_ODDS = 12.0


def train(resolved: DataFrame) -> DataFrame:
    """Fit on settlements whose ``outcome`` is COMPLETED or FAILED, and return one row per term.

    If either class is missing, the model predicts the smoothed failure rate for every row.
    """
    total_count, failed_count, amount_cap = resolved.selectExpr(
        "count(*)",
        "count_if(outcome = 'FAILED')",
        f"coalesce(approx_percentile(abs(amount), {_AMOUNT_CAP_QUANTILE}), 0)",
    ).first()
    if 0 < failed_count < total_count:
        training_df = resolved.withColumn(_AMOUNT_CAP, lit(amount_cap)).select(
            expr("double(outcome = 'FAILED') as label"),
            array_to_vector(array(*map(expr, map(_feature_expr, _FEATURES)))).alias(
                "features"
            ),
        )
        model = LogisticRegression(
            regParam=_PRIOR_EXAMPLES / total_count, tol=1e-5
        ).fit(training_df)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(_FEATURES, model.coefficients)),
        }
    else:
        weights = {
            _INTERCEPT: math.log((failed_count + 1) / (total_count - failed_count + 1))
        }
    weights[_AMOUNT_CAP] = amount_cap
    records = [
        {"term": term, "weight": float(weight)} for term, weight in weights.items()
    ]
    return create_literal_df(resolved.sparkSession, records, _MODEL_SCHEMA)


def score(pending: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``failure_probability``, which is never exactly 0 or 1."""
    weights = dict(model.select("term", "weight").collect())
    with_cap = pending.withColumn(_AMOUNT_CAP, lit(weights.pop(_AMOUNT_CAP)))
    log_odds = lit(weights.pop(_INTERCEPT))
    for term in sorted(weights):
        log_odds += weights[term] * expr(_feature_expr(term))
    clipped = greatest(lit(-_MAX_LOG_ODDS), least(log_odds, lit(_MAX_LOG_ODDS)))
    return with_cap.withColumn("failure_probability", 1 / (1 + exp(-clipped))).drop(
        _AMOUNT_CAP
    )


def _feature_expr(term: str) -> str:
    return f"coalesce(double({_FEATURES[term]}), 0)"
