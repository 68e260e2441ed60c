"""Propensity model for robo-advice adoption."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit

from adoptgauge.frames import cached, run_in_parallel
from adoptgauge.functions.numbers import finite_or_zero, sql, weighted_sum
from adoptgauge.functions.text import is_present
from adoptgauge.model.kmeans import DEFAULT_SEED
from adoptgauge.schemas import MODEL_FEATURES

TARGET = "robo_advice_flag"
PREDICTORS = tuple(name for name in MODEL_FEATURES if name != TARGET)
N_FOLDS = 5

# A small ridge penalty keeps the coefficients finite when a feature separates the classes perfectly.
RIDGE = 1e-4


def predict_advice_propensity(
    features: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each customer's out-of-fold probability of using robo-advice with logistic regression.

    Customers are assigned to folds by a seeded hash, and each fold is scored by a model trained on the other folds.
    """
    customers = (
        features.filter(is_present("customer_id"))
        .groupBy("customer_id")
        .agg(
            *[expr(f"max({finite_or_zero(name)}) AS {name}") for name in MODEL_FEATURES]
        )
        .selectExpr(
            "*",
            f"{TARGET} > 0 AS has_robo",
            f"pmod(xxhash64({seed}, customer_id), {N_FOLDS}) AS fold",
        )
    )
    with cached(customers.select("fold", "has_robo", *PREDICTORS)) as examples:
        sizes = {
            (fold, has_robo): n
            for fold, has_robo, n in examples.groupBy("fold", "has_robo")
            .count()
            .collect()
        }
        fit_tasks = [
            partial(_fit_out_of_fold_log_odds, fold, examples, sizes)
            for fold in range(N_FOLDS)
        ]
        log_odds = run_in_parallel(features.sparkSession, fit_tasks)
    fold_cases = " ".join(
        f"WHEN {fold} THEN {formula}" for fold, formula in enumerate(log_odds)
    )
    return customers.selectExpr(
        "customer_id",
        "has_robo",
        f"1 / (1 + exp(-(CASE fold {fold_cases} END))) AS propensity",
    )


def evaluate_out_of_fold_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, Brier score and calibration of `predict_advice_propensity` output."""
    outcomes = predictions.selectExpr("double(has_robo) AS label", "propensity")
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity").evaluate(
        outcomes
    )
    return outcomes.agg(
        count("*").alias("customers"),
        lit(auc).alias("area_under_roc"),
        expr("avg(pow(propensity - label, 2)) AS brier_score"),
        avg("label").alias("share_with_robo"),
        avg("propensity").alias("mean_propensity"),
    )


def _fit_out_of_fold_log_odds(
    fold: int, examples: DataFrame, sizes: dict[tuple[int, bool], int]
) -> str:
    """Train on all folds except `fold` and return the log odds as a SQL expression.

    Falls back to the smoothed base rate if either class is missing from the training folds.
    """
    n_positive, n_negative = (
        sum(n for (f, c), n in sizes.items() if f != fold and c == label)
        for label in (True, False)
    )
    if not n_positive or not n_negative:
        return sql(math.log((n_positive + 1) / (n_negative + 1)))
    training = examples.filter(col("fold") != fold).select(
        array_to_vector(array(*PREDICTORS)).alias("features"),
        col("has_robo").cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=RIDGE).fit(training)
    return f"{sql(model.intercept)} + {weighted_sum(model.coefficients.toArray(), PREDICTORS)}"
