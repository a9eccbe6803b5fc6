"""Data that a forecast run silently drops: order lines in other date formats, and products without a forecast."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import (
    CATEGORY,
    DAILY_KEYS,
    DAY,
    PRODUCT,
    QUANTITY,
    RAW_DATE,
    SERIES_KEYS,
    WEEK,
)
from weekcast.functions.calendar import week_end, weeks_between
from weekcast.functions.parsing import COMMON_DATE_FORMATS, parse_day
from weekcast.operators.cleaning import is_valid, parse_lines
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.workspace import materialize


class RecoveredDates(NamedTuple):
    """The daily demand rows affected by fallback date formats, and the number of lines still without a date."""

    daily: DataFrame
    n_without_day: int


def recover_dates(
    raw: DataFrame, date_formats: Sequence[str] = COMMON_DATE_FORMATS
) -> RecoveredDates:
    """Retry unparsed dates with ``date_formats``, in order. A line is recovered if it then passes validation.

    Returns each product, warehouse, category and day that has a recovered line, with ``n_recovered``,
    ``recovered_quantity`` and a total ``quantity`` that includes the previously valid lines.
    """
    valid_quantity = F.when(is_valid(), F.col(QUANTITY))
    daily_totals = materialize(
        parse_lines(raw)
        .withColumns(
            {
                "reread": F.isnull(DAY),
                DAY: F.coalesce(DAY, parse_day(F.col(RAW_DATE), date_formats)),
            }
        )
        .groupBy(*DAILY_KEYS)
        .agg(
            F.count(F.when(F.col("reread"), valid_quantity)).alias("n_recovered"),
            F.sum(F.when(F.col("reread"), valid_quantity)).alias("recovered_quantity"),
            F.sum(valid_quantity).alias(QUANTITY),
            F.count("*").alias("n_all"),
        ),
        "reread-dates",
    )
    n_without_day = (
        daily_totals.filter(F.isnull(DAY)).agg(F.sum("n_all")).first()[0] or 0
    )
    return RecoveredDates(
        daily_totals.filter(F.col("n_recovered") > 0).drop("n_all"), n_without_day
    )


def find_products_without_forecast(
    raw: DataFrame, settings: Settings = DEFAULTS, recent_days: int = 365
) -> DataFrame:
    """Return products that have order lines but are missing from the weekly panel, with ``reason`` and ``n_weeks``.

    ``recent_quantity`` is the product's demand in the weeks within ``recent_days`` of the latest week, and
    ``recent_share`` is its share of total demand in that period.
    """
    is_eligible = is_valid() & (F.year(DAY) >= settings.first_year)
    weekly = materialize(
        parse_lines(raw.filter(F.col(PRODUCT) != ""), settings.date_spellings)
        .groupBy(
            PRODUCT, CATEGORY, F.when(is_eligible, week_end(F.col(DAY))).alias(WEEK)
        )
        .agg(
            F.sum(F.when(is_eligible, F.col(QUANTITY))).alias(QUANTITY),
            F.bool_or(is_valid()).alias("has_valid"),
        ),
        "weekly-lines",
    )
    last_week = F.lit(weekly.agg(F.max(WEEK)).first()[0]).cast("date")
    recent_quantity = F.zeroifnull(
        F.sum(F.when(F.datediff(last_week, WEEK) <= recent_days, F.col(QUANTITY)))
    )
    n_weeks = F.zeroifnull(F.sum("n_weeks")).cast("int")
    reason = F.when(~F.bool_or("has_valid"), "no_valid_line").when(
        n_weeks == 0, f"before_{settings.first_year}"
    )
    return (
        weekly.groupBy(*SERIES_KEYS)
        .agg(
            (weeks_between(F.min(WEEK), last_week) + 1).alias("n_weeks"),
            recent_quantity.alias("recent"),
            F.bool_or("has_valid").alias("has_valid"),
        )
        .groupBy(PRODUCT)
        .agg(
            reason.otherwise("short_history").alias("reason"),
            n_weeks.alias("n_weeks"),
            F.sum("recent").alias("recent_quantity"),
        )
        .withColumn(
            "recent_share",
            F.try_divide("recent_quantity", weekly.agg(recent_quantity).scalar()),
        )
        .filter(F.col("n_weeks") <= settings.min_history)
    )
