"""Test that linear model results are unchanged when high-cardinality categories use a table instead of a list."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from tests.brute_force import to_sorted_pandas, saved_rows, split_last_year
from tests.made_up_tables import write_tables
from tests.support import assert_same_rows, nth_sunday
from weekcast.models import training
from weekcast.queries import models, preparation

N_CATEGORIES = 5000


@pytest.fixture(scope="module")
def wide_data(tmp_path_factory):
    """Write a dataset where demand is exactly twice the first feature plus a per-category offset."""
    rng, rows = np.random.default_rng(0), []
    for category in range(N_CATEGORIES):
        for week in (0, 1, 2, 100):
            features = rng.integers(0, 50, 12).tolist()
            demand = 2 * features[0] + category**2 % 97
            rows.append(
                (
                    f"P_{category}",
                    f"c{category:04d}",
                    nth_sunday(week),
                    demand,
                    *features,
                )
            )
    return write_tables(tmp_path_factory.mktemp("wide"), {"saved_features": rows})


def test_linear_model_recovers_all_category_effects(spark, wide_data):
    result = to_sorted_pandas(models.train_linear_model(spark, wide_data))
    assert_allclose(
        result.y_pred, split_last_year(saved_rows(wide_data))[1].order_demand, atol=1e-6
    )


def test_model_matrix_one_hot_encodes_all_categories(spark, wide_data):
    indicators = F.slice("inputs", 13, N_CATEGORIES - 1)
    result = (
        preparation.model_matrix(spark, wide_data)
        .where("is_test")
        .select(
            "product_category",
            F.size("inputs"),
            F.array_position(indicators, 1.0),
            F.size(F.array_remove(indicators, 0.0)),
        )
    )
    expected = [
        (f"c{category:04d}", N_CATEGORIES + 12, category, min(category, 1))
        for category in range(N_CATEGORIES)
    ]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize(
    "query",
    [
        models.train_linear_model,
        models.score_stored_model,
        models.linear_model_weights,
        models.feature_ablation,
        models.log_scale_linear_fit,
        models.gaussian_nb_fit,
    ],
)
def test_category_table_and_list_produce_same_results(
    spark, awkward_data, monkeypatch, query
):
    expected = query(spark, awkward_data)
    monkeypatch.setattr(training, "MAX_CATEGORIES", 1)
    assert_same_rows(query(spark, awkward_data), expected, rel=1e-6, tolerance=1e-6)


def test_weights_have_minimum_norm_when_inputs_are_constant_within_categories(
    spark, wide_data, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        {"saved_features": saved_rows(wide_data).head(81).itertuples(index=False)},
    )
    expected = models.linear_model_weights(spark, data_dir)
    monkeypatch.setattr(training, "MAX_CATEGORIES", 1)
    assert_same_rows(
        models.linear_model_weights(spark, data_dir), expected, rel=1e-6, tolerance=1e-6
    )
