"""Queries that prepare a saved feature table for training and compute feature diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import ACTUAL, CATEGORY, DEMAND, FEATURES, SERIES_WEEK_KEYS
from weekcast.models import diagnostics
from weekcast.models.encoding import (
    add_indicators,
    add_inputs,
    get_indicator_values,
    standardise,
)
from weekcast.operators import splits
from weekcast.operators.splits import IS_TEST
from weekcast.queries.inputs import read_saved_features


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row to the training, validation or test split by date."""
    return splits.assign_splits(
        read_saved_features(spark, data_dir).select(*SERIES_WEEK_KEYS, DEMAND)
    )


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ten four-week backtest folds, stepping back from the latest week."""
    features_df = read_saved_features(spark, data_dir)
    return splits.describe_folds(
        features_df,
        splits.build_rolling_folds(splits.get_latest_week(features_df), count=10),
    )


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's label and feature vector, with the category one-hot encoding fitted on the training set."""
    features_df = splits.mark_test_rows(read_saved_features(spark, data_dir))
    encoded_df = add_inputs(features_df, features_df.filter(~F.col(IS_TEST)))
    return encoded_df.select(
        *SERIES_WEEK_KEYS, IS_TEST, F.col(DEMAND).alias(ACTUAL), "inputs"
    )


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the training categories as columns, dropping the first, for tools that require flat tables."""
    features_df = read_saved_features(spark, data_dir)
    train_df, _ = splits.train_test_split(features_df)
    return add_indicators(
        features_df, CATEGORY, get_indicator_values(train_df, CATEGORY)
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the features using training set statistics only."""
    features_df = splits.mark_test_rows(read_saved_features(spark, data_dir))
    return standardise(features_df, features_df.filter(~F.col(IS_TEST))).select(
        *SERIES_WEEK_KEYS, IS_TEST, *FEATURES
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across demand and the features."""
    return diagnostics.compute_correlations(read_saved_features(spark, data_dir))


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the features."""
    return diagnostics.compute_principal_components(
        read_saved_features(spark, data_dir)
    )
