"""Test least-squares models and feature diagnostics against NumPy, including constant and duplicate columns."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from numpy.testing import assert_allclose
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests import brute_force
from tests.brute_force import (
    to_sorted_pandas,
    linear_predictions,
    msle,
    saved_rows,
    split_last_year,
)
from weekcast.columns import FEATURES
from weekcast.models import encoding
from weekcast.models.evaluation import backtest_linear
from weekcast.models.linear import fit_linear, solve_least_squares
from weekcast.models.summary import RowSummary
from weekcast.models.training import build_training_set
from weekcast.operators.splits import get_latest_week, build_rolling_folds
from weekcast.queries import models, preparation
from weekcast.queries.inputs import read_saved_features


def only_features(term: str) -> bool:
    return term in FEATURES


@settings(deadline=None, database=None)
@given(
    matrix=arrays(
        np.int64,
        st.tuples(st.integers(1, 30), st.just(3)),
        elements=st.integers(-1000, 1000),
    ),
    cut=st.integers(0, 30),
)
def test_merged_summaries_match_full_matrix_statistics(matrix, cut):
    matrix = matrix.astype(float)
    summaries = [
        RowSummary.from_bytes(RowSummary.of(part).to_bytes(), 3)
        for part in (matrix[:cut], matrix[cut:])
    ]
    merged = RowSummary.merged(summaries, 3)
    centred = matrix - matrix.mean(axis=0)
    assert merged.n_rows == len(matrix)
    assert_allclose(merged.mean, matrix.mean(axis=0), atol=1e-9)
    assert_allclose(merged.centred.T @ merged.centred, centred.T @ centred, atol=1e-5)
    assert list(merged.std == 0) == list(np.ptp(matrix, axis=0) == 0)


def test_extreme_outlier_does_not_cause_spurious_collinearity():
    inputs = np.random.default_rng(0).uniform(0, 100, (500, 2))
    inputs[0] = 8e9
    summary = RowSummary.of(np.column_stack([inputs, inputs @ [3.0, -2.0]]))
    assert_allclose(solve_least_squares(summary) / summary.std[:-1], [3, -2], rtol=1e-6)


def test_holdout_predictions_and_error(spark, data_dir):
    train, test = split_last_year(saved_rows(data_dir))
    result = to_sorted_pandas(models.train_linear_model(spark, data_dir))
    expected = linear_predictions(train, test)
    assert list(result.y_true) == list(test.order_demand)
    assert_allclose(result.y_pred, expected, atol=1e-6)
    assert_allclose(result.msle, msle(test.order_demand, expected))


def test_stored_model_scores_all_rows(spark, data_dir):
    pdf = saved_rows(data_dir)
    result = to_sorted_pandas(models.score_stored_model(spark, data_dir))
    assert_allclose(result.y_pred, linear_predictions(pdf, pdf), atol=1e-6)


def test_weights_match_minimum_norm_solution(spark, data_dir):
    pdf = saved_rows(data_dir)
    inputs = brute_force.build_raw_features(pdf, pdf)
    result = models.linear_model_weights(spark, data_dir).toPandas().set_index("term")
    assert list(result.index) == [*inputs, "intercept"]
    assert_allclose(
        result.weight,
        [*brute_force.fit_linear_weights(pdf), pdf.order_demand.mean()],
        atol=1e-7,
    )
    assert_allclose(result.input_mean, [*inputs.mean(), np.nan], atol=1e-9)
    assert_allclose(result.input_std, [*inputs.std(ddof=0), np.nan], atol=1e-9)


def test_log_scale_model_matches_least_squares_on_log_transformed_data(spark, data_dir):
    pdf = saved_rows(data_dir)
    demand_columns = [
        name for name in pdf if name.startswith(("order_demand", "y_", "lag_"))
    ]
    train, test = split_last_year(
        pdf.assign(**np.log1p(pdf[demand_columns].clip(lower=0)))
    )
    result = to_sorted_pandas(models.log_scale_linear_fit(spark, data_dir))
    assert_allclose(
        result.y_pred, np.expm1(linear_predictions(train, test)), rtol=1e-6, atol=1e-6
    )


def test_log_scale_model_outperforms_linear_and_naive_baselines_on_holdout(
    spark, given_data
):
    train, test = split_last_year(saved_rows(given_data))
    result = to_sorted_pandas(models.log_scale_linear_fit(spark, given_data))
    baselines = linear_predictions(train, test), test.y_lag_pre_oneweek
    assert all(
        msle(result.y_true, result.y_pred) < msle(test.order_demand, baseline)
        for baseline in baselines
    )


def test_backtest_refits_every_fold(spark, data_dir):
    pdf = saved_rows(data_dir)
    result = models.linear_backtest(spark, data_dir).orderBy("fold_no").collect()
    assert [fold.fold_no for fold in result] == list(range(10))
    for fold in result:
        fold_end = pdf.week_end.max() - timedelta(days=28 * fold.fold_no)
        train = pdf[pdf.week_end <= fold_end - timedelta(days=28)]
        valid = pdf[pdf.week_end.between(fold_end - timedelta(days=27), fold_end)]
        assert (fold.n_train, fold.n_valid) == (len(train), len(valid))
        assert fold.msle == pytest.approx(
            msle(valid.order_demand, linear_predictions(train, valid))
        )
        assert fold.naive_msle == pytest.approx(
            msle(valid.order_demand, valid.y_lag_pre_oneweek)
        )


def test_backtest_metrics_are_null_for_empty_training_or_validation_set(
    spark, awkward_data
):
    df = read_saved_features(spark, awkward_data).where("product_category = 'new'")
    result = (
        backtest_linear(df, build_rolling_folds(get_latest_week(df), 6))
        .orderBy("fold_no")
        .collect()
    )
    assert [(fold.n_train, fold.n_valid) for fold in result[3:]] == [
        (4, 4),
        (0, 4),
        (0, 0),
    ]
    assert None not in result[3]
    assert [(fold.msle, fold.naive_msle) for fold in result[4:]] == [(None, None)] * 2


def test_ablation_refits_without_each_group(spark, data_dir):
    prefixes = {
        "none": (),
        "lags": "y_lag_",
        "statistics": "lag_",
        "cyclic": ("sin_", "cos_"),
        "trend": "y_avg_sma",
        "holidays": "n_holidays",
        "category": "category=",
        "product": "product",
    }
    train, test = split_last_year(saved_rows(data_dir))

    def compute_ablation_msle(prefix) -> float:
        return msle(
            test.order_demand,
            linear_predictions(train, test, lambda term: not term.startswith(prefix)),
        )

    expected = {
        group: compute_ablation_msle(prefix) for group, prefix in prefixes.items()
    }
    assert dict(models.feature_ablation(spark, data_dir).collect()) == pytest.approx(
        expected
    )


def test_each_product_is_scored_by_its_own_model(spark, data_dir):
    train, test = split_last_year(saved_rows(data_dir))
    expected = pd.Series(np.nan, test.index)
    for product, group in train.groupby("product_code"):
        mask = test.product_code == product
        expected[mask] = linear_predictions(group, test[mask], only_features)
    assert_allclose(
        to_sorted_pandas(models.per_product_models(spark, data_dir)).y_pred,
        expected,
        rtol=1e-6,
        atol=1e-6,
    )


def test_each_cluster_is_scored_by_its_own_model(spark, data_dir):
    train, test = split_last_year(saved_rows(data_dir))
    test = test[test.product_code.isin(train.product_code)].reset_index(drop=True)
    products = (
        models.product_model_clusters(spark, data_dir)
        .toPandas()
        .set_index("product_code")
    )
    result = to_sorted_pandas(models.per_cluster_models(spark, data_dir))

    assert set(products.parameters.map(len)) == {len(FEATURES) + 1}
    assert set(products.cluster_no) == {0, 1, 2, 3}
    assert list(result.cluster_no) == list(test.product_code.map(products.cluster_no))
    for cluster, group in train.groupby(train.product_code.map(products.cluster_no)):
        mask = result.cluster_no == cluster
        assert_allclose(
            result.y_pred[mask],
            linear_predictions(group, test[mask], only_features),
            rtol=1e-6,
            atol=1e-6,
        )


def test_components_are_eigenvectors_of_correlation_matrix(spark, data_dir):
    features = saved_rows(data_dir)[list(FEATURES)]
    has_variance = (features.nunique() > 1).to_numpy()
    corr_matrix = features.corr().fillna(0).to_numpy() * np.outer(
        has_variance, has_variance
    )
    result = (
        preparation.feature_components(spark, data_dir)
        .orderBy("component_no")
        .toPandas()
    )
    loadings = np.array(result.loadings.tolist())
    assert_allclose(result.eigenvalue, np.linalg.eigvalsh(corr_matrix)[::-1], atol=1e-9)
    assert_allclose(
        result.variance_share, result.eigenvalue / has_variance.sum(), atol=1e-9
    )
    assert_allclose(loadings @ loadings.T, np.eye(12), atol=1e-9)
    assert_allclose(
        loadings @ corr_matrix @ loadings.T, np.diag(result.eigenvalue), atol=1e-9
    )


def test_product_feature_can_be_excluded(spark, given_data):
    df = read_saved_features(spark, given_data)
    pdf = saved_rows(given_data)
    model = fit_linear(build_training_set(df, with_product=False))
    expected = linear_predictions(pdf, pdf, lambda term: term != "product")
    assert_allclose(to_sorted_pandas(model.predict(df)).y_pred, expected, atol=1e-6)


def test_one_hot_encoding_drops_first_and_unseen_categories(spark):
    train_df = spark.createDataFrame(
        [("c",), ("a",), ("b.1",), (None,)], "warehouse string"
    )
    df = train_df.union(spark.createDataFrame([("z",)], "warehouse string"))
    encoded_df = encoding.add_indicators(
        df, "warehouse", encoding.get_indicator_values(train_df, "warehouse")
    )
    assert encoded_df.columns == ["warehouse", "warehouse_1_b_1", "warehouse_2_c"]
    assert set(encoded_df.collect()) == {
        ("a", 0, 0),
        ("b.1", 1, 0),
        ("c", 0, 1),
        ("z", 0, 0),
        (None, 0, 0),
    }


def test_one_hot_columns_match_model_inputs(spark, data_dir):
    pdf = saved_rows(data_dir)
    expected = brute_force.build_raw_features(pdf, split_last_year(pdf)[0]).filter(
        like="category="
    )
    assert_allclose(
        to_sorted_pandas(preparation.one_hot(spark, data_dir)).filter(
            like="product_category_"
        ),
        expected,
    )


def test_one_hot_encoding_enforces_max_columns(spark, given_data):
    with pytest.raises(ValueError, match="more than 3 columns"):
        encoding.get_indicator_values(
            read_saved_features(spark, given_data), "product_category", max_columns=3
        )


def test_null_features_are_rejected(spark, given_data):
    df = read_saved_features(spark, given_data).withColumn(
        "y_avg_sma", F.lit(None).cast("double")
    )
    with pytest.raises(PythonException, match="must be finite"):
        build_training_set(df)
