"""Reports on logged hyperparameter search trials."""

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators import trials
from weekcast.sources.tables import read_table


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold errors, fit time and parameters of the best candidate per search and model family."""
    return trials.validation_report(read_table(spark, data_dir, "search_trials"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model families by error within each search."""
    return trials.leaderboard(read_table(spark, data_dir, "search_trials"))
