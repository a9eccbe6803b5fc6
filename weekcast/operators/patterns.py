"""Demand pattern classification by frequency and variability, which largely determine a series' forecastability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import ACTUAL, DEMAND, PREDICTED, SERIES_KEYS
from weekcast.functions.metrics import error_metrics
from weekcast.operators.panel import RUN_LENGTH

PATTERN = "pattern"
NO_DEMAND = "no_demand"

# Cut-offs for intermittent and erratic demand (Syntetos, Boylan and Croston, 2005).
INTERMITTENT_INTERVAL_THRESHOLD = 1.32
ERRATIC_VARIATION_THRESHOLD = 0.49


def classify_demand_patterns(runs: DataFrame) -> DataFrame:
    """Classify each series as ``smooth``, ``erratic``, ``intermittent`` or ``lumpy`` (erratic and intermittent).

    ``mean_interval`` is the average demand interval (ADI): total weeks divided by weeks with positive demand.
    ``size_variation`` is the squared coefficient of variation of demand in those weeks. For a series with no positive
    demand, both are null and ``pattern`` is ``no_demand``.
    """
    demand_size = F.when(F.col(DEMAND) > 0, F.col(DEMAND))
    is_intermittent = F.col("mean_interval") >= INTERMITTENT_INTERVAL_THRESHOLD
    is_erratic = F.col("size_variation") >= ERRATIC_VARIATION_THRESHOLD
    pattern = (
        F.when(F.col("n_demand_weeks") == 0, NO_DEMAND)
        .when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return (
        runs.groupBy(*SERIES_KEYS)
        .agg(
            F.sum(RUN_LENGTH).alias("n_weeks"),
            F.count(demand_size).alias("n_demand_weeks"),
            F.try_divide(F.sum(RUN_LENGTH), F.count(demand_size)).alias(
                "mean_interval"
            ),
            F.round(F.var_pop(demand_size) / F.avg(demand_size) ** 2, 9).alias(
                "size_variation"
            ),
        )
        .withColumn(PATTERN, pattern)
    )


def compute_accuracy_by_pattern(outcomes: DataFrame, patterns: DataFrame) -> DataFrame:
    """Compute error metrics of ``y_pred`` against ``y_true`` per pattern. Unclassified series are ``no_demand``."""
    return (
        outcomes.join(patterns, list(SERIES_KEYS), "left")
        .fillna({PATTERN: NO_DEMAND})
        .groupBy(PATTERN)
        .agg(
            F.count("*").alias("n_scored"),
            *error_metrics(F.col(ACTUAL), F.col(PREDICTED))
        )
    )
