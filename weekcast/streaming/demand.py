"""Incrementally update weekly demand, next week's lag features and forecast errors from streaming order lines."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.columns import (
    ACTUAL,
    DAY,
    DEMAND,
    LAG_YEAR,
    N_LINES,
    PREDICTED,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
    WEEK,
)
from weekcast.functions.calendar import week_end
from weekcast.functions.metrics import log_error
from weekcast.operators.archive import get_latest_forecasts
from weekcast.operators.cleaning import parse_valid_lines
from weekcast.operators.features import SHORT_LAGS
from weekcast.operators.panel import aggregate_weekly_demand
from weekcast.operators.smoothing import TRAILING_MEAN
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.stored_table import (
    StoredTable,
    partition_by_month,
    get_month_partitions,
)
from weekcast.sources.workspace import (
    cached,
    checkpoint,
    prepare_lookup_table,
    materialize,
)
from weekcast.streaming.runner import run_stream

FIRST_WEEK = "first_week"
NEXT_WEEK = "next_week"


def track_weekly_demand(
    raw: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> DataFrame:
    """Upsert weekly demand totals, including late-arriving data, into the ``weekly`` table and return the table."""
    weekly_table = StoredTable(
        raw.sparkSession, f"{output}/weekly", partition_by_month(WEEK)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weekly_table.add(
            aggregate_weekly_demand(batch_df, settings.first_year),
            SERIES_WEEK_KEYS,
            batch_id,
        )

    run_stream(
        parse_valid_lines(raw, spellings=settings.date_spellings),
        process_batch,
        output,
        interval,
    )
    return weekly_table.read()


def track_next_week_lags(
    raw: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> DataFrame:
    """Maintain next week's lag features and trailing mean per series in the ``lags`` table and return the table.

    Weekly demand is stored in ``weekly``. Each batch recomputes only the series it contains, reading just the monthly
    partitions that the lags require. All series are recomputed only when the forecast week advances.
    """
    weekly_table = StoredTable(
        raw.sparkSession, f"{output}/weekly", partition_by_month(WEEK)
    )
    lags_table = StoredTable(raw.sparkSession, f"{output}/lags", F.col(NEXT_WEEK))
    lag_offsets = {
        settings.season_weeks,
        *SHORT_LAGS.values(),
        *range(1, settings.trend_weeks + 1),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_weekly_demand(batch_df, settings.first_year)
        ) as batch_demand:
            weekly_table.add(batch_demand, SERIES_WEEK_KEYS, batch_id)
            stored_weeks = [date.fromisoformat(week) for week in lags_table.partitions]
            # The fallback date is arbitrary: with no series yet, the result is empty for any date.
            batch_next_week = batch_demand.agg(F.date_add(F.max(WEEK), 7)).first()[
                0
            ] or date(settings.first_year, 1, 1)
            next_week = max([batch_next_week, *stored_weeks])
            changed_keys = (
                prepare_lookup_table(batch_demand.select(*SERIES_KEYS).distinct())
                if next_week in stored_weeks
                else None
            )

            series_starts = batch_demand.select(
                *SERIES_KEYS, F.col(WEEK).alias(FIRST_WEEK)
            )
            if stored_weeks:
                series_starts = series_starts.unionByName(
                    lags_table.read(only=changed_keys).select(series_starts.columns)
                )
            months = get_month_partitions(
                next_week - timedelta(weeks=weeks) for weeks in lag_offsets
            )
            updated_lags = _compute_next_week_lags(
                next_week,
                series_starts,
                weekly_table.read(months, only=changed_keys),
                settings,
            )
            if changed_keys is None:
                lags_table.replace(updated_lags, batch_id)
            else:
                lags_table.upsert(updated_lags, SERIES_KEYS, batch_id)

    run_stream(
        parse_valid_lines(raw, spellings=settings.date_spellings),
        process_batch,
        output,
        interval,
    )
    return lags_table.read().drop(FIRST_WEEK)


def track_forecast_errors(
    raw: DataFrame, archive: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert the log error between running weekly demand and the latest forecast into ``errors`` and return the table.

    Only weeks within the archive's date range are aggregated, which bounds the streaming state without a watermark.
    """
    forecasts = materialize(
        get_latest_forecasts(archive).select(*SERIES_WEEK_KEYS, PREDICTED),
        "standing-forecasts",
    )
    first_week, last_week = forecasts.agg(F.min(WEEK), F.max(WEEK)).first()
    lines_in_range = parse_valid_lines(raw).filter(
        week_end(F.col(DAY)).between(first_week, last_week)
    )
    errors_table = StoredTable(
        raw.sparkSession, f"{output}/errors", partition_by_month(WEEK)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits the streaming state only if every partition of the batch is read, which a join does not guarantee.
        actuals = checkpoint(batch_df.withColumnRenamed(DEMAND, ACTUAL))
        joined = actuals.join(forecasts, list(SERIES_WEEK_KEYS))
        errors_table.upsert(
            joined.withColumn("log_error", log_error(F.col(ACTUAL), F.col(PREDICTED))),
            SERIES_WEEK_KEYS,
            batch_id,
        )

    run_stream(
        aggregate_weekly_demand(lines_in_range, first_year=None).drop(N_LINES),
        process_batch,
        output,
        interval,
    )
    return errors_table.read()


def _compute_next_week_lags(
    next_week: date,
    series_starts: DataFrame,
    weekly_demand: DataFrame,
    settings: Settings,
) -> DataFrame:
    def sum_demand_between(max_lag: int, min_lag: int) -> Column:
        start_week, end_week = (
            next_week - timedelta(weeks=weeks) for weeks in (max_lag, min_lag)
        )
        return F.sum(
            F.when(F.col(WEEK).between(start_week, end_week), F.col(DEMAND)).otherwise(
                0
            )
        ).cast("double")

    lags = {LAG_YEAR: settings.season_weeks, **SHORT_LAGS}
    has_enough_history = F.min(FIRST_WEEK) <= next_week - timedelta(
        weeks=settings.trend_weeks
    )
    return (
        series_starts.unionByName(weekly_demand, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(FIRST_WEEK).alias(FIRST_WEEK),
            F.lit(next_week).alias(NEXT_WEEK),
            *(
                sum_demand_between(weeks, weeks).alias(name)
                for name, weeks in lags.items()
            ),
            F.when(
                has_enough_history,
                sum_demand_between(settings.trend_weeks, 1) / settings.trend_weeks,
            ).alias(TRAILING_MEAN),
        )
    )
