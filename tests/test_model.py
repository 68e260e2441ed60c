"""Tests for model training and reports, checked against brute-force implementations on the same data."""

from __future__ import annotations

import operator
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from adoptgauge.days import DayRange
from adoptgauge.errors import InvalidSettingError, MissingInputError, ConvergenceError
from adoptgauge.model import (
    kmeans,
    labelling,
    moments,
    propensity,
    rules,
    scaling,
    silhouette,
    training,
)
from adoptgauge.model.geometry import (
    POINT_COLUMNS,
    assign_clusters,
    select_model_inputs,
)
from adoptgauge.model.segment_model import (
    load_models,
    models_to_dataframe,
    load_latest_model,
)
from adoptgauge.plans import stages
from adoptgauge.queries import modelling
from adoptgauge.schemas import MODEL_FEATURES
from adoptgauge.sources.dataset import open_dataset
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import LOGIN_MODEL, make_features_df, march


def make_login_features(spark, login_counts, day: int = 1):
    rows = [
        {"customer_id": f"K{i}", "app_logins_30d": n, "dt": march(day)}
        for i, n in enumerate(login_counts)
    ]
    return make_features_df(spark, rows)


def test_training_matrix_matches_standardised_training_window(spark, dataset):
    window = brute.load_training_window(dataset)
    expected = pd.DataFrame(brute.standardise(brute.to_feature_matrix(window))).assign(
        dt=window.dt.to_numpy()
    )
    result = modelling.training_matrix(spark, dataset).toPandas()
    actual = pd.DataFrame(np.stack(result.z)).assign(dt=result.dt)
    assert len(actual) == len(expected)
    for statistic in ("mean", "min", "max"):
        assert np.allclose(
            actual.groupby("dt").agg(statistic), expected.groupby("dt").agg(statistic)
        )


def test_pca_components_match_svd(spark, dataset):
    variances, axes = brute.compute_principal_axes(
        brute.standardise(brute.to_feature_matrix(brute.load_training_window(dataset)))
    )
    result = modelling.pca_fit(spark, dataset).toPandas().sort_values("component")
    assert np.allclose(result.variance, variances[:6])
    assert np.allclose(result.variance_ratio, variances[:6] / variances.sum())
    assert np.allclose(np.stack(result.loadings), axes)


def test_scaler_uses_unit_scale_for_constant_feature_and_keeps_precision_with_large_mean(
    spark,
):
    rows = [
        {"e_statement_flag": 0.1, "avg_notional_90d": 1e12 + n, "webinars_90d": n}
        for n in range(7)
    ]
    inputs_df = select_model_inputs(make_features_df(spark, rows))
    scaler = scaling.fit_scaler(inputs_df)
    assert (scaler.means[2], scaler.scales[2], scaler.scales[6]) == (
        0.1,
        1.0,
        pytest.approx(2.0),
    )
    assert scaler.covariance[4, 6] == pytest.approx(1.0)


def test_scaler_from_merged_moments_depends_only_on_selected_days(spark):
    amounts = {
        1: [1.5e308, 1.5e308],
        2: [1.0, 3.0],
        3: [5.0, 7.0, 9.0],
        4: [0.0, 0.0],
        5: [4e-300, 4e-300],
    }
    rows = [
        {"avg_notional_90d": x, "webinars_90d": day, "dt": march(day)}
        for day in amounts
        for x in amounts[day]
    ]
    daily_moments = moments.compute_daily_moments(
        select_model_inputs(make_features_df(spark, rows), "dt")
    )

    def compute_amount_stats(*days):
        scaler = scaling.Scaler.of(
            moments.merge_moments([daily_moments[march(day)] for day in days])
        )
        return scaler.n_rows, scaler.means[6], scaler.scales[6], scaler.covariance[4, 6]

    assert compute_amount_stats(2, 3) == pytest.approx((5, 5.0, 8**0.5, 0.75**0.5))
    assert compute_amount_stats(1, 4) == pytest.approx((4, 0.75e308, 0.75e308, -1.0))
    assert compute_amount_stats(4, 5) == pytest.approx(
        (4, 2e-300, 2e-300, 1.0), rel=1e-9, abs=0
    )
    assert compute_amount_stats(1) == (2, 1.5e308, 1.0, 0.0)
    with pytest.raises(MissingInputError):
        compute_amount_stats()


def test_trained_model_is_comparable_to_best_of_ten_fits(spark, dataset):
    points = brute.project_onto_principal_axes(brute.load_training_window(dataset))
    result = (
        modelling.train_segment_model(spark, dataset).toPandas().sort_values("segment")
    )
    centroids = np.stack(result.centroid)
    labels = brute.assign_labels(points, centroids)
    distances = brute.sq_distances(points, centroids).min(axis=1)
    assert result.n_rows.tolist() == np.bincount(labels).tolist()
    assert np.allclose(result.within_ss, np.bincount(labels, distances))
    assert (
        np.linalg.norm(brute.run_lloyd(points, centroids, 1) - centroids, axis=1).max()
        < 0.1
    )
    assert distances.sum() <= 1.05 * brute.best_within_ss(points, 4)
    assert result.silhouette.tolist() == pytest.approx(
        [brute.silhouettes(points, labels).mean()] * 4, abs=0.01
    )


def test_fit_is_independent_of_partitioning(spark, odd):
    features_df = open_dataset(spark, odd).features()
    original_fit, repartitioned_fit = (
        training.fit_model(df, march(1))
        for df in (features_df, features_df.repartition(5, "webinars_90d"))
    )
    assert original_fit.n_rows == repartitioned_fit.n_rows
    assert np.allclose(original_fit.model.centroids, repartitioned_fit.model.centroids)


def test_overlapping_windows_share_one_arrow_pass_and_match_separate_fits(
    spark, monkeypatch
):
    values = (
        np.random.default_rng(1).integers(0, 40, (180, len(MODEL_FEATURES))).tolist()
    )
    rows = [
        dict(zip(MODEL_FEATURES, row), dt=march((1, 2, 4)[n % 3]))
        for n, row in enumerate(values)
    ]
    features_df = make_features_df(
        spark, rows + [{"app_logins_30d": 3, "dt": march(5)}] * 6
    )
    windows = {
        march(last): DayRange(march(first), march(last))
        for first, last in [(1, 2), (2, 4), (5, 5)]
    }
    separate_fits = [
        training.fit_model(features_df.where(days.covers()), as_of)
        for as_of, days in windows.items()
    ]

    arrow_calls = []
    map_in_arrow = type(features_df).mapInArrow
    monkeypatch.setattr(
        type(features_df),
        "mapInArrow",
        lambda *args: arrow_calls.append(args) or map_in_arrow(*args),
    )
    for fit, expected in zip(
        training.fit_models(features_df, windows), separate_fits, strict=True
    ):
        assert (fit.model.as_of, fit.n_rows) == (expected.model.as_of, expected.n_rows)
        assert np.allclose(fit.model.centroids, expected.model.centroids)
        assert fit.silhouette == pytest.approx(expected.silhouette)
    assert len(arrow_calls) == 1


def test_few_distinct_points_each_get_their_own_segment(spark):
    assert sorted(
        training.fit_model(
            make_login_features(spark, [0] * 50 + [1, 2, 10**6]), march(1)
        ).n_rows
    ) == [1, 1, 1, 50]
    assert (
        training.fit_model(make_login_features(spark, [3] * 6), march(1)).silhouette
        == -1
    )


def test_training_uses_latest_available_days_and_stored_model_reproduces_segment_sizes(
    spark, store
):
    for day, n_rows in {1: 20, 2: 7, 5: 9, 7: 30}.items():
        store.features.write(make_login_features(spark, range(n_rows), day))
    stages.train(store, DayRange.of(march(6)), training_days=2)
    labelled_df = assign_clusters(
        select_model_inputs(store.features.read([march(2), march(5)])),
        load_latest_model(store.models.read()),
    )
    recorded_sizes = collect_sorted_rows(
        store.training_records.read().select("segment", "n_rows")
    )
    assert collect_sorted_rows(labelled_df.groupBy("label").count()) == recorded_sizes
    assert sum(n_rows for _, n_rows in recorded_sizes) == 16


def test_training_rejects_insufficient_data_and_invalid_settings(spark, store):
    with pytest.raises(MissingInputError, match="no day on or before"):
        stages.train(store, DayRange.of(march(1)))
    store.features.write(make_login_features(spark, range(5)))
    with pytest.raises(MissingInputError, match="at least 6"):
        stages.train(store, DayRange.of(march(1)))
    with pytest.raises(InvalidSettingError):
        stages.train(store, DayRange.of(march(1)), training_days=0)


def test_retraining_preserves_previous_segment_ids(spark, store):
    permuted_model = replace(
        LOGIN_MODEL, centroids=[LOGIN_MODEL.centroids[i] for i in (2, 0, 3, 1)]
    )
    store.models.write(models_to_dataframe(spark, [permuted_model]))
    for day in (1, 2):
        store.features.write(
            make_login_features(spark, [0, 1, 10, 11, 20, 21, 30, 31], day)
        )
    stages.train(store, DayRange(march(1), march(2)))
    inputs_df = select_model_inputs(store.features.read([march(2)]), "customer_id")
    labels = [
        collect_sorted_rows(
            assign_clusters(inputs_df, m).select("customer_id", "label")
        )
        for m in load_models(store.models.read())
    ]
    assert labels[0] == labels[1] == labels[2]


def test_warm_start_matches_twenty_lloyd_iterations_from_stored_centroids(
    spark, dataset
):
    points, initial_centroids = brute.project_with_model(
        brute.load_training_window(dataset), brute.load_model(dataset)
    )
    expected = brute.run_lloyd(points, initial_centroids, 20)
    result = (
        modelling.kmeans_warm_start(spark, dataset).toPandas().sort_values("segment")
    )
    labels = brute.assign_labels(points, expected)
    assert np.allclose(np.stack(result.centroid), expected)
    assert result.n_rows.tolist() == np.bincount(labels, minlength=4).tolist()
    assert np.allclose(
        result.within_ss,
        np.bincount(labels, brute.sq_distances(points, expected).min(axis=1), 4),
    )
    assert np.allclose(
        result["shift"], np.linalg.norm(expected - initial_centroids, axis=1)
    )


def test_choose_segment_count_fits_each_k_and_selects_highest_silhouette(spark, odd):
    points = brute.project_onto_principal_axes(brute.load_training_window(odd))
    result = modelling.choose_segment_count(spark, odd).toPandas().sort_values("k")
    assert result.k.tolist() == [2, 3, 4, 5, 6, 7, 8]
    for fit in result.itertuples():
        centroids = np.stack(fit.centroids)
        labels = brute.assign_labels(points, centroids)
        assert len(set(labels)) == fit.k
        assert fit.within_ss == pytest.approx(
            brute.sq_distances(points, centroids).min(axis=1).sum()
        )
        assert fit.within_ss <= 1.05 * brute.best_within_ss(points, fit.k)
        assert fit.silhouette == pytest.approx(
            brute.silhouettes(points, labels, squared=True).mean()
        )
    assert (
        result.chosen.tolist()
        == (result.silhouette == result.silhouette.max()).tolist()
    )


def test_silhouette_estimate_approximates_pairwise_silhouette(spark, dataset):
    points, centroids = brute.project_with_model(
        brute.load_training_window(dataset), brute.load_model(dataset)
    )
    labels = brute.assign_labels(points, centroids)
    silhouettes = brute.silhouettes(points, labels)
    groups = {
        -1: silhouettes,
        **{label: silhouettes[labels == label] for label in set(labels)},
    }
    result = modelling.silhouette_estimate(spark, dataset).collect()
    assert {row.segment: row.n_rows for row in result} == {
        label: len(group) for label, group in groups.items()
    }
    expected = {label: group.mean() for label, group in groups.items()}
    assert {row.segment: row.silhouette for row in result} == pytest.approx(
        expected, abs=0.01
    )


def test_silhouette_finds_nearest_cluster_when_dispersed_cluster_has_closer_centroid(
    spark,
):
    points = np.outer(
        [-1.0, 1.0, -50.0, 50.0, 9.0, 11.0, 199.0, 201.0], np.eye(len(POINT_COLUMNS))[0]
    )
    labels = np.repeat(np.arange(4, dtype=np.int32), 2)
    rows = [(label, *point) for label, point in zip(labels.tolist(), points.tolist())]
    labelled_df = spark.createDataFrame(
        rows, ", ".join(["label int", *(f"{p} double" for p in POINT_COLUMNS)])
    )
    result = silhouette.compute_euclidean_silhouette(
        labelled_df, points.reshape(4, 2, -1).mean(axis=1)
    )
    silhouettes = brute.silhouettes(points, labels)
    assert [row[2] for row in collect_sorted_rows(result)] == pytest.approx(
        [silhouettes.mean(), *silhouettes.reshape(4, 2).mean(axis=1)]
    )


def test_silhouette_is_zero_for_singleton_and_minus_one_with_only_one_cluster(spark):
    assert collect_sorted_rows(
        labelling.model_silhouette(make_login_features(spark, [0, 1]), LOGIN_MODEL)
    ) == [(-1, 2, -1.0), (0, 2, -1.0)]
    singleton_result = labelling.model_silhouette(
        make_login_features(spark, [0, 0, 30]), LOGIN_MODEL
    )
    assert collect_sorted_rows(singleton_result) == [
        (-1, 3, pytest.approx(2 / 3)),
        (0, 2, pytest.approx(1.0)),
        (3, 1, 0.0),
    ]


def test_silhouette_handles_very_large_coordinates(spark):
    scaled_model = replace(
        LOGIN_MODEL,
        scales=[1e-20] * 7,
        centroids=np.array(LOGIN_MODEL.centroids) * 1e20,
    )
    result = labelling.model_silhouette(
        make_login_features(spark, [0, 0, 30]), scaled_model
    )
    assert collect_sorted_rows(result) == [
        (-1, 3, pytest.approx(2 / 3)),
        (0, 2, pytest.approx(1.0)),
        (3, 1, 0.0),
    ]


def test_cluster_assignment_breaks_ties_by_lowest_label(spark):
    labelled_df = assign_clusters(
        select_model_inputs(make_login_features(spark, [5, 15, 25, 26])), LOGIN_MODEL
    )
    assert sorted(row.label for row in labelled_df.collect()) == [0, 1, 2, 3]


def test_rule_accuracy_is_comparable_to_brute_force_decision_tree(spark, dataset):
    features_pdf = brute.filter_latest_day(brute.table(dataset, "feature_history"))
    values = brute.to_feature_matrix(features_pdf)
    labels = brute.assign_labels(
        *brute.project_with_model(features_pdf, brute.load_model(dataset))
    )
    learned_rules = modelling.segment_rules(spark, dataset).collect()
    match_counts = np.zeros(len(features_pdf))
    for rule in learned_rules:
        mask = np.ones(len(features_pdf), bool)
        for feature, op, threshold in rule.conditions:
            mask &= {"<=": operator.le, ">": operator.gt}[op](
                values[:, MODEL_FEATURES.index(feature)], threshold
            )
        counts = np.bincount(labels[mask])
        assert len(rule.conditions) <= 4
        assert (rule.n_rows, rule.segment, rule.n_correct) == (
            mask.sum(),
            counts.argmax(),
            counts.max(),
        )
        match_counts += mask
    assert (match_counts == 1).all()
    assert sum(
        rule.n_correct for rule in learned_rules
    ) >= brute.count_correct_by_greedy_tree(values, labels, 4) - 0.03 * len(
        features_pdf
    )


def test_single_label_yields_one_unconditional_rule(spark):
    assert collect_sorted_rows(
        rules.learn_rules(make_login_features(spark, [10, 11]), LOGIN_MODEL, 4)
    ) == [(0, [], 1, 2, 2)]


def test_out_of_fold_propensity_auc_is_comparable_to_cross_validated_regression(
    spark, sample
):
    features_pdf = brute.filter_latest_day(
        brute.table(sample, "feature_history")
    ).query("customer_id.str.len() > 0")
    customers_pdf = (
        pd.DataFrame(brute.to_feature_matrix(features_pdf), columns=MODEL_FEATURES)
        .groupby(features_pdf.customer_id.to_numpy())
        .max()
    )
    has_robo = (customers_pdf.pop("robo_advice_flag") > 0).to_numpy()
    scored_df = modelling.robo_advice_propensity(spark, sample)
    result = scored_df.toPandas().set_index("customer_id").loc[customers_pdf.index]
    auc = brute.area_under_roc(result.propensity.to_numpy(), has_robo)
    assert result.has_robo.tolist() == has_robo.tolist()
    assert (
        auc
        >= brute.area_under_roc(
            brute.cross_validated_log_odds(customers_pdf.to_numpy(), has_robo), has_robo
        )
        - 0.03
    )
    assert result.propensity.mean() == pytest.approx(has_robo.mean(), abs=0.02)
    assert propensity.evaluate_out_of_fold_predictions(
        scored_df
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_propensity_has_no_leakage_from_own_label(spark):
    def predict_first_customer_propensity(flag: float) -> float:
        flags = [flag, *(float(i % 3 == 0) for i in range(1, 30))]
        rows = [
            {
                "customer_id": f"K{i}",
                "app_logins_30d": i % 7,
                "robo_advice_flag": flags[i],
            }
            for i in range(30)
        ]
        return (
            propensity.predict_advice_propensity(make_features_df(spark, rows))
            .where("customer_id = 'K0'")
            .first()
            .propensity
        )

    assert predict_first_customer_propensity(0.0) == pytest.approx(
        predict_first_customer_propensity(1.0)
    )


def test_propensity_is_defined_without_positive_labels(spark):
    assert all(
        0 < row.propensity <= 0.5
        for row in propensity.predict_advice_propensity(
            make_login_features(spark, range(9))
        ).collect()
    )


def test_training_with_extreme_outlier_yields_finite_model(spark):
    rows = [
        {"app_logins_30d": n, "avg_notional_90d": 1e200 if n == 0 else 1.0}
        for n in range(10)
    ]
    model = training.fit_model(make_features_df(spark, rows), march(1)).model
    assert (model.means[-1], model.scales[-1]) == pytest.approx((1e199, 3e199))
    assert np.isfinite(model.components).all() and np.isfinite(model.centroids).all()


def test_fit_raises_when_kmeans_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 2)
    monkeypatch.setattr(kmeans, "SETTLED_SHIFT", -1.0)
    with pytest.raises(ConvergenceError):
        training.fit_model(make_login_features(spark, range(10)), march(1))


def test_warm_start_model_and_propensity_metrics_are_stored(
    spark, store, odd, monkeypatch
):
    monkeypatch.setattr(modelling, "scratch_store", lambda spark: store)
    report = (
        modelling.kmeans_warm_start(spark, odd, iterations=1)
        .orderBy("segment")
        .collect()
    )
    stored_model = load_latest_model(store.models.read())
    assert (stored_model.as_of, stored_model.centroids) == (
        march(1),
        [row.centroid for row in report],
    )
    metrics_df = propensity.evaluate_out_of_fold_predictions(
        modelling.robo_advice_propensity(spark, odd)
    )
    assert_same_rows(
        collect_sorted_rows(
            spark.read.parquet(store.path("advice_propensity_quality"))
        ),
        collect_sorted_rows(metrics_df),
    )
