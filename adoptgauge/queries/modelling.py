"""Queries that train the segmentation model and evaluate stored models."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from adoptgauge.days import ONE_DAY, Day, DayRange
from adoptgauge.frames import create_small_df
from adoptgauge.model import comparison, labelling, propensity, rules, scaling, training
from adoptgauge.model.geometry import (
    STANDARDISED_COLUMNS,
    select_model_inputs,
    standardise,
)
from adoptgauge.model.kmeans import DEFAULT_SEED
from adoptgauge.model.segment_model import (
    load_models,
    models_to_dataframe,
    load_latest_model,
)
from adoptgauge.model.training import DEFAULT_TRAINING_DAYS
from adoptgauge.operators.periods import get_trailing_day_range, filter_latest_day
from adoptgauge.plans import stages
from adoptgauge.queries.common import (
    resolve_start_day,
    scratch_store,
    load_training_window,
)
from adoptgauge.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    MODEL_FEATURES,
    TEXT,
    VECTOR,
    build_schema,
)
from adoptgauge.sources.dataset import open_dataset

SCALER_REPORT_SCHEMA = build_schema(
    feature=TEXT,
    position=INT,
    n_rows=LONG,
    first_dt=DATE,
    last_dt=DATE,
    mean=DOUBLE,
    scale=DOUBLE,
)
CORRELATION_REPORT_SCHEMA = build_schema(
    feature_a=TEXT, feature_b=TEXT, covariance=DOUBLE, correlation=DOUBLE
)
COMPONENT_REPORT_SCHEMA = build_schema(
    component=INT, variance=DOUBLE, variance_ratio=DOUBLE, loadings=VECTOR
)


def train_segment_model(
    spark: SparkSession,
    folder: str,
    as_of: Day | None = None,
    n_days: int = DEFAULT_TRAINING_DAYS,
) -> DataFrame:
    """Fit the model on the latest feature partitions, save it, and return its training record."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    store.features.write(dataset.features())
    stages.train(store, DayRange.of(resolve_start_day(dataset, as_of)), n_days)
    return store.training_records.read().drop("as_of")


def training_matrix(
    spark: SparkSession,
    folder: str,
    as_of: Day | None = None,
    n_days: int = DEFAULT_TRAINING_DAYS,
) -> DataFrame:
    """Return the standardised training vectors, reading only the partitions in the training window."""
    dataset = open_dataset(spark, folder)
    store = scratch_store(spark)
    store.features.write(dataset.features())
    training_df = store.features.read(
        get_trailing_day_range(
            store.features.finished(), resolve_start_day(dataset, as_of), n_days
        )
    )
    inputs_df = select_model_inputs(training_df, "customer_id", "dt")
    scaler = scaling.fit_scaler(inputs_df)
    standardised_df = standardise(inputs_df, scaler.means, scaler.scales)
    return standardised_df.selectExpr(
        "customer_id", "dt", f"array({', '.join(STANDARDISED_COLUMNS)}) AS z"
    )


def scaler_fit(spark: SparkSession, folder: str, as_of: Day | None = None) -> DataFrame:
    """Return the mean and population standard deviation of each model feature over the training window."""
    training_df, days = load_training_window(open_dataset(spark, folder), as_of)
    scaler = scaling.fit_scaler(select_model_inputs(training_df))
    rows = [
        (
            name,
            i,
            scaler.n_rows,
            days.first,
            days.last,
            scaler.means[i],
            scaler.scales[i],
        )
        for i, name in enumerate(MODEL_FEATURES)
    ]
    return create_small_df(spark, rows, SCALER_REPORT_SCHEMA)


def feature_correlation(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Compute pairwise covariance and correlation to identify redundant model features."""
    inputs_df = select_model_inputs(
        load_training_window(open_dataset(spark, folder), as_of)[0]
    )
    scaler = scaling.fit_scaler(inputs_df)
    matrix = scaler.covariance.tolist()
    rows = []
    for (i, feature_a), (j, feature_b) in product(enumerate(MODEL_FEATURES), repeat=2):
        correlation = None if scaler.constant[i] or scaler.constant[j] else matrix[i][j]
        rows.append(
            (
                feature_a,
                feature_b,
                matrix[i][j] * (scaler.scales[i] * scaler.scales[j]),
                correlation,
            )
        )
    return create_small_df(spark, rows, CORRELATION_REPORT_SCHEMA)


def pca_fit(spark: SparkSession, folder: str, as_of: Day | None = None) -> DataFrame:
    """Return the six principal components of the standardised features and their explained variance."""
    inputs_df = select_model_inputs(
        load_training_window(open_dataset(spark, folder), as_of)[0]
    )
    pca = scaling.compute_principal_components(scaling.fit_scaler(inputs_df).covariance)
    rows = [
        (
            component,
            variance,
            variance / pca.total_variance if pca.total_variance else None,
            loadings,
        )
        for component, (variance, loadings) in enumerate(
            zip(pca.variances, pca.loadings)
        )
    ]
    return create_small_df(spark, rows, COMPONENT_REPORT_SCHEMA)


def kmeans_warm_start(
    spark: SparkSession, folder: str, as_of: Day | None = None, iterations: int = 20
) -> DataFrame:
    """Refit the latest model's centroids on the training window and save the result as a new version."""
    dataset = open_dataset(spark, folder)
    model = load_latest_model(dataset.models())
    version = max(resolve_start_day(dataset, as_of), model.as_of + ONE_DAY)
    new_model, report_df = training.refresh_centroids(
        load_training_window(dataset, as_of)[0], model, version, iterations
    )
    scratch_store(spark).models.write(models_to_dataframe(spark, [model, new_model]))
    return report_df


def choose_segment_count(
    spark: SparkSession,
    folder: str,
    as_of: Day | None = None,
    counts: Sequence[int] = (2, 3, 4, 5, 6, 7, 8),
) -> DataFrame:
    """Fit and compare models with different segment counts to check that k=4 is still appropriate."""
    return training.compare_segment_counts(
        load_training_window(open_dataset(spark, folder), as_of)[0], counts
    )


def silhouette_estimate(
    spark: SparkSession, folder: str, as_of: Day | None = None
) -> DataFrame:
    """Estimate the latest model's Euclidean silhouette over the training window, per segment and overall."""
    dataset = open_dataset(spark, folder)
    return labelling.model_silhouette(
        load_training_window(dataset, as_of)[0], load_latest_model(dataset.models())
    )


def silhouette_squared_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest model's daily squared Euclidean silhouette to track cluster separation."""
    dataset = open_dataset(spark, folder)
    return labelling.daily_silhouette(
        dataset.features(), load_latest_model(dataset.models())
    )


def relabel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Project and label every stored feature row using the model version in effect on its date."""
    dataset = open_dataset(spark, folder)
    return labelling.relabel(dataset.features(), load_models(dataset.models()))


def align_segment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Map each stored model's segment IDs to those of the previous model."""
    dataset = open_dataset(spark, folder)
    return comparison.align_with_predecessors(
        dataset.features(), load_models(dataset.models())
    )


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well older models agree with the latest one on the latest features, to guide refit frequency."""
    dataset = open_dataset(spark, folder)
    return comparison.agreement_with_latest(
        filter_latest_day(dataset.features()), load_models(dataset.models())
    )


def segment_outliers(spark: SparkSession, folder: str, places: int = 20) -> DataFrame:
    """List the customers farthest from their segment's centroid on the latest day."""
    dataset = open_dataset(spark, folder)
    return labelling.find_outliers(
        filter_latest_day(dataset.features()),
        load_latest_model(dataset.models()),
        places,
    )


def segment_borders(spark: SparkSession, folder: str, margin: float = 0.1) -> DataFrame:
    """Count the latest rows near a segment boundary, where small changes cause label flips that hysteresis damps."""
    dataset = open_dataset(spark, folder)
    return labelling.summarise_boundaries(
        filter_latest_day(dataset.features()),
        load_latest_model(dataset.models()),
        margin,
    )


def segment_rules(
    spark: SparkSession, folder: str, max_conditions: int = 4
) -> DataFrame:
    """Learn a small set of interpretable feature rules that reproduce the latest model's segments."""
    dataset = open_dataset(spark, folder)
    return rules.learn_rules(
        filter_latest_day(dataset.features()),
        load_latest_model(dataset.models()),
        max_conditions,
    )


def robo_advice_propensity(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Save each customer's robo-advice propensity for the latest day, along with out-of-fold evaluation metrics."""
    store = scratch_store(spark)
    features_df = filter_latest_day(open_dataset(spark, folder).features())
    predictions_df = store.save_report(
        "advice_propensity", propensity.predict_advice_propensity(features_df, seed)
    )
    store.save_report(
        "advice_propensity_quality",
        propensity.evaluate_out_of_fold_predictions(predictions_df),
    )
    return predictions_df
