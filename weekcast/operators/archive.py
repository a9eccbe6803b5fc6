"""Select the latest archived forecasts and evaluate past forecasts against actual demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.columns import (
    ACTUAL,
    CATEGORY,
    DEMAND,
    FAMILY,
    HORIZON,
    ORIGIN,
    PREDICTED,
    PRODUCT,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    WEEK,
)
from weekcast.functions.calendar import weeks_between
from weekcast.functions.metrics import clip_negative, error_metrics, msle
from weekcast.operators.cleaning import parse_valid_lines
from weekcast.operators.panel import (
    LAST_WEEK,
    fill_missing_weeks,
    latest_time_subquery,
    aggregate_weekly_demand,
)
from weekcast.sources.sizing import (
    repartition_for_aggregation,
    estimate_partitions_from_files,
)
from weekcast.sources.workspace import checkpoint

ISSUED_AT = "issued_at"


def get_latest_forecasts(archive: DataFrame) -> DataFrame:
    """Return the most recently issued prediction for each series and future week, with negatives clipped to 0.

    If a run omitted a series or failed to score it, the earlier prediction is retained. The result has the archive's
    columns, so it can be unioned with later runs and deduplicated again.
    """
    valid_df = archive.filter(
        F.col(PREDICTED).isNotNull() & (F.col(WEEK) > F.col(ORIGIN))
    )
    # Repartition first: max_by on a string uses sort-based aggregation, which would buffer a whole file split map-side.
    valid_df = repartition_for_aggregation(
        valid_df, estimate_partitions_from_files(archive), PRODUCT, WEEK
    )
    return valid_df.groupBy(*SERIES_WEEK_KEYS).agg(
        F.max(ISSUED_AT).alias(ISSUED_AT),
        F.max_by(FAMILY, ISSUED_AT).alias(FAMILY),
        F.max_by(ORIGIN, ISSUED_AT).alias(ORIGIN),
        clip_negative(F.max_by(PREDICTED, ISSUED_AT)).alias(PREDICTED),
    )


def add_horizon(forecasts: DataFrame) -> DataFrame:
    """Add ``horizon``, the number of weeks from the forecast origin to the target week."""
    return forecasts.withColumn(HORIZON, weeks_between(F.col(ORIGIN), F.col(WEEK)))


def add_actuals(forecasts: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add actual weekly demand as ``y_true`` (0 if none), dropping forecasts after the latest week with any order.

    Raw order lines from years before the first forecast are not parsed.
    """
    first_monday = forecasts.agg(F.date_sub(F.min(WEEK), 6)).first()[0]
    return join_weekly_actuals(
        forecasts,
        checkpoint(
            aggregate_weekly_demand(
                parse_valid_lines(raw_df, start=first_monday), first_year=None
            )
        ),
    )


def join_weekly_actuals(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Add ``y_true`` as :func:`add_actuals` does, using pre-aggregated weekly demand."""
    return (
        forecasts.filter(F.col(WEEK) <= latest_time_subquery(actuals))
        .join(
            actuals.select(*SERIES_WEEK_KEYS, F.col(DEMAND).alias(ACTUAL)),
            list(SERIES_WEEK_KEYS),
            "left",
        )
        .fillna({ACTUAL: 0})
    )


def get_archived_outcomes(archive: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return every run's deduplicated forecasts for weeks that now have actuals, with ``horizon`` and ``y_true``."""
    return add_actuals(
        add_horizon(archive.dropDuplicates([ISSUED_AT, *SERIES_WEEK_KEYS, FAMILY])),
        raw_df,
    )


def compute_accuracy_by_horizon(archive: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Compute error metrics across all archived runs, grouped by model family and horizon."""
    return (
        get_archived_outcomes(archive, raw_df)
        .groupBy(FAMILY, HORIZON)
        .agg(
            F.count(PREDICTED).alias("n_scored"),
            F.count_if(F.col(PREDICTED).isNull()).alias("n_missing"),
            *error_metrics(F.col(ACTUAL), F.col(PREDICTED)),
        )
    )


def find_worst_series(
    archive: DataFrame, raw_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` series per category by MSLE of their latest forecasts, breaking ties by product code."""
    errors = (
        add_actuals(get_latest_forecasts(archive), raw_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_weeks"),
            F.round(msle(F.col(ACTUAL), F.col(PREDICTED)), 9).alias("msle"),
        )
    )
    # Spark pushes the rank limit below the shuffle, so no single task receives all rows of a large category.
    rank = F.row_number().over(
        Window.partitionBy(CATEGORY).orderBy(F.desc("msle"), PRODUCT)
    )
    ranked_df = errors.select(CATEGORY, rank.alias("place"), PRODUCT, "n_weeks", "msle")
    return ranked_df.filter(F.col("place") <= top_n)


def build_demand_timeline(runs: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return weekly demand per product: ``actual`` up to the panel's last week and ``forecast`` after it."""
    last_week = latest_time_subquery(runs, LAST_WEEK)
    actuals = (
        fill_missing_weeks(runs)
        .groupBy(PRODUCT, WEEK)
        .agg(F.lit("actual").alias("kind"), F.sum(DEMAND).alias("demand"))
    )
    predictions = (
        forecasts.filter(F.coalesce(F.col(WEEK) > last_week, F.lit(True)))
        .groupBy(PRODUCT, WEEK)
        .agg(F.lit("forecast").alias("kind"), F.sum(PREDICTED).alias("demand"))
    )
    return actuals.unionByName(predictions)
