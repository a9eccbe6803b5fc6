"""Fit each model family on a saved feature table. Unless stated otherwise, the last year is held out and scored."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekcast.columns import DEMAND, PRODUCT
from weekcast.models import grouped
from weekcast.models.base import Model
from weekcast.models.clustering import CLUSTER
from weekcast.models.diagnostics import run_ablation
from weekcast.models.evaluation import backtest_linear, select_outcomes
from weekcast.models.extra_trees import fit_forest
from weekcast.models.linear import fit_linear
from weekcast.models.log_linear import fit_log_linear
from weekcast.models.naive_bayes import fit_naive_bayes
from weekcast.models.selection import random_candidates, trials_table
from weekcast.models.store import save_model
from weekcast.models.svr import fit_linear_svr, fit_radial_svr
from weekcast.models.training import TrainingSet, build_training_set
from weekcast.models.trees import fit_boosted_trees
from weekcast.operators.splits import (
    get_latest_week,
    build_rolling_folds,
    train_test_split,
)
from weekcast.plans.training import (
    hold_competition,
    score_features,
    search_and_judge,
    store_family_winners,
    train_linear,
)
from weekcast.queries.inputs import read_saved_features
from weekcast.sources.workspace import checkpoint, create_work_dir


def train_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's holdout predictions and error, and save the model refitted on all rows."""
    training_result = train_linear(checkpoint(read_saved_features(spark, data_dir)))
    save_model(spark, training_result.model, create_work_dir(spark, "linear-model"))
    return training_result.holdout_results()


def score_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a linear model, then score all rows with the label column dropped."""
    features_df = read_saved_features(spark, data_dir)
    model_path = create_work_dir(spark, "linear-model")
    save_model(spark, fit_linear(build_training_set(features_df)), model_path)
    return score_features(features_df.drop(DEMAND), model_path)


def linear_model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaling parameters and weights of the linear model fitted on all rows."""
    return fit_linear(
        build_training_set(read_saved_features(spark, data_dir))
    ).describe(spark)


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model against the naive baseline, refitting on each of ten rolling four-week folds."""
    features_df = read_saved_features(spark, data_dir)
    return backtest_linear(
        features_df, build_rolling_folds(get_latest_week(features_df), count=10)
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's error with each feature group removed in turn."""
    train_df, test_df = train_test_split(read_saved_features(spark, data_dir))
    return run_ablation(build_training_set(train_df), test_df)


def log_scale_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a linear model fitted to ``ln(1 + demand)``, matching the scale of the error metric."""
    train_df, test_df = train_test_split(read_saved_features(spark, data_dir))
    return select_outcomes(fit_log_linear(train_df).predict(test_df))


def gaussian_nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from Gaussian naive Bayes, treating each demand value as a class."""
    return _fit_and_score(spark, data_dir, fit_naive_bayes)


def svr_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights of linear support vector regression fitted on standardised features."""
    train_df, _ = train_test_split(read_saved_features(spark, data_dir))
    (model,) = fit_linear_svr(build_training_set(checkpoint(train_df)))
    return model.describe(spark).select("term", "weight")


def svr_rbf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from support vector regression with an RBF kernel."""
    return _fit_and_score(
        spark, data_dir, lambda training_set: fit_radial_svr(training_set)[0]
    )


def tree_ensemble_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions averaged over an ensemble of ten randomised trees."""
    return _fit_and_score(spark, data_dir, fit_forest)


def boosted_trees_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from gradient-boosted trees."""
    return _fit_and_score(spark, data_dir, fit_boosted_trees)


def model_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a random search over three model families, refit and save the best of each, and return the trials."""
    train_df, _ = train_test_split(read_saved_features(spark, data_dir))
    search_result = hold_competition(checkpoint(train_df), random_candidates())
    store_family_winners(search_result, create_work_dir(spark, "competition"))
    return trials_table(spark, search_result.trials).drop(
        "bias", "recursive_msle", "recursive_bias"
    )


def search_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and log the random search, then compare each family's best candidate to the linear model on the holdout."""
    return search_and_judge(
        read_saved_features(spark, data_dir),
        random_candidates(),
        create_work_dir(spark, "search"),
    )


def per_product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from one linear model per product."""
    train_df, test_df = train_test_split(read_saved_features(spark, data_dir))
    return select_outcomes(
        grouped.predict_by_group(test_df, grouped.fit_per_product(train_df), PRODUCT)
    )


def per_cluster_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into four clusters by their model parameters and predict with one linear model per cluster."""
    train_df, test_df = train_test_split(
        checkpoint(read_saved_features(spark, data_dir))
    )
    return select_outcomes(grouped.predict_by_cluster(train_df, test_df), CLUSTER)


def product_model_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small model per product and return its parameters and the resulting cluster assignment."""
    train_df, _ = train_test_split(read_saved_features(spark, data_dir))
    return grouped.cluster_products(train_df)


def _fit_and_score(
    spark: SparkSession, data_dir: str, fit: Callable[[TrainingSet], Model]
) -> DataFrame:
    train_df, test_df = train_test_split(
        checkpoint(read_saved_features(spark, data_dir))
    )
    return select_outcomes(fit(build_training_set(train_df)).predict(test_df))
