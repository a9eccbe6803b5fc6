"""Test accuracy, reproducibility and persistence of naive Bayes, SVR, tree ensemble and clustering models."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests import brute_force
from tests.brute_force import (
    to_sorted_pandas,
    saved_rows,
    build_scaled_features,
    split_last_year,
)
from tests.made_up_tables import write_tables
from tests.support import assert_same_rows, run_sql, nth_sunday, values
from weekcast.models.clustering import add_clusters
from weekcast.models.training import build_training_set
from weekcast.operators.splits import train_test_split
from weekcast.queries import models, series
from weekcast.queries.inputs import read_saved_features
from weekcast.queries.series_sql import WEEKLY_PANEL


@pytest.fixture(scope="module")
def awkward_split(spark, awkward_data):
    train, test = train_test_split(read_saved_features(spark, awkward_data))
    return build_training_set(train), test


def assert_most_probable(predictions, posteriors):
    predicted_posteriors = [
        posteriors.at[row, label] for row, label in enumerate(predictions)
    ]
    assert_allclose(predicted_posteriors, posteriors.max(axis=1), rtol=1e-9, atol=1e-6)


def test_naive_bayes_predicts_most_probable_class(spark, data_dir):
    train, test = split_last_year(saved_rows(data_dir))
    result = to_sorted_pandas(models.gaussian_nb_fit(spark, data_dir))
    assert_most_probable(result.y_pred, brute_force.log_posteriors(train, test, 1.0))


def lot_size_problem(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate inputs and labels where demand is zero or one fixed lot size, making the objective nearly flat."""
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(300, 12))
    inputs[:, -1] = (inputs[:, -1] * 1000).round()
    return inputs, (rng.random(300) < 0.5) * 1000


def test_linear_svr_meets_optimality_bound_on_binary_demand(spark, tmp_path):
    inputs, labels = (array.tolist() for array in lot_size_problem(98))
    rows = [
        (
            "P_1",
            "c",
            nth_sunday(week),
            labels[week],
            *inputs[week][:-1],
            int(inputs[week][-1]),
        )
        for week in range(300)
    ]
    data_dir = write_tables(
        tmp_path,
        {"saved_features": [*rows, ("P_1", "c", nth_sunday(400), *rows[0][3:])]},
    )
    test_linear_svr_is_within_one_percent_of_the_minimum(spark, data_dir)


@pytest.mark.parametrize(
    "query", [models.svr_rbf_fit, models.tree_ensemble_fit, models.boosted_trees_fit]
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_data, tmp_path, query
):
    train, test = split_last_year(saved_rows(awkward_data))
    rows = [
        *train.itertuples(index=False),
        *test.assign(order_demand=10**6).itertuples(index=False),
    ]
    modified_dir = write_tables(tmp_path, {"saved_features": rows})
    assert_same_rows(
        query(spark, modified_dir).drop("y_true"),
        query(spark, awkward_data).drop("y_true"),
        1e-6,
        1e-6,
    )


def test_linear_svr_is_within_one_percent_of_the_minimum(spark, data_dir):
    train, _ = split_last_year(saved_rows(data_dir))
    inputs = build_scaled_features(train, train)
    labels = train.order_demand.to_numpy()
    weight_by_term = dict(models.svr_linear_fit(spark, data_dir).collect())
    weights = np.array(
        [weight_by_term[term] for term in brute_force.build_raw_features(train, train)]
    )
    objective = brute_force.svr_objective(
        inputs, labels, weight_by_term["intercept"], weights, 1, 0.1
    )
    assert objective <= 1.01 * brute_force.svr_dual(inputs @ inputs.T, labels, 1, 0.1)


@pytest.mark.parametrize(
    ("query", "share"),
    [
        (models.svr_rbf_fit, 1),
        (models.tree_ensemble_fit, 0.75),
        (models.boosted_trees_fit, 0.75),
    ],
)
def test_holdout_mae_is_below_training_median_baseline(spark, data_dir, query, share):
    train, test = split_last_year(saved_rows(data_dir))
    result = to_sorted_pandas(query(spark, data_dir))
    assert list(result.y_true) == list(test.order_demand)
    assert (result.y_pred >= 0).all()
    baseline_mae = (result.y_true - train.order_demand.median()).abs().mean()
    assert (result.y_true - result.y_pred).abs().mean() < share * baseline_mae


def test_products_are_assigned_to_nearest_seasonal_centroid(spark, data_dir):
    panel = run_sql(WEEKLY_PANEL, data_dir).infer_objects()
    means = (
        panel.groupby(["product_code", panel.week_end.map(lambda day: day.month)])
        .order_demand.mean()
        .unstack()
    )
    levels = means.fillna(0).clip(lower=0)
    result = (
        series.seasonal_product_clusters(spark, data_dir)
        .toPandas()
        .set_index("product_code")
        .loc[levels.index]
    )
    profiles = np.array(result.month_profile.tolist())
    assert_allclose(
        profiles, levels.div(levels.sum(axis=1), axis=0).fillna(0), atol=1e-12
    )

    assert set(result.cluster_no) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[result.cluster_no == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert list(
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
    ) == list(result.cluster_no)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([], []),
        ([5, 5], [0, 0]),
        ([1, 1, 2], [0, 0, 1]),
        ([0, 1e-3, 2e-3, 1e3, 1e3], [0, 1, 2, 3, 3]),
    ],
)
def test_cluster_count_is_reduced_only_for_too_few_distinct_points(
    spark, points, clusters
):
    df = spark.createDataFrame(
        [(index, [float(x)]) for index, x in enumerate(points)],
        "id int, point array<double>",
    )
    assert values(add_clusters(df, "point"), "cluster_no", "id") == clusters
