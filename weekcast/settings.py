"""Forecast configuration and business rules."""

from dataclasses import dataclass
from datetime import date

from weekcast.columns import FEATURES, MONTH_CYCLE_FEATURES, MONTH_STAT_FEATURES
from weekcast.functions.parsing import spelling_pattern


@dataclass(frozen=True)
class Settings:
    """Parameters of a forecast run.

    Attributes:
        first_year: First calendar year included in the weekly series. Earlier orders are too sparse for training.
        min_history: A product needs more than this many weekly rows to be forecast.
        season_weeks: Seasonal lag in weeks, used to look up the same week last year.
        clip_sigmas: Minima and maxima are clipped to this many standard deviations from the mean.
        trend_weeks: Moving average window for the category trend, in weeks.
        horizon_days: Forecast horizon. Covers every Sunday up to this many days after the last observed week.
        holdout_days: Length of the holdout period at the end of the history, used for model evaluation.
        share_start: Start date (inclusive) of the orders used to compute each warehouse's share of a product.
        share_end: End date (exclusive) of the same period.
        country: Country of the holiday calendar.
        use_product_number: Whether to use the numeric part of the product code as a model input.
        svr_landmarks: Number of training rows used to approximate the RBF kernel. More landmarks improve the
            approximation, but the cost of each pass over the data grows roughly quadratically.
        ewma_trend: Whether the category trend uses exponentially weighted means instead of simple moving averages.
        month_cycle: Whether to add a cyclical encoding of the month to the features.
        month_stats: Whether to add the median and range of daily demand in the same month last year to the features.
        date_spellings: Fallback order date formats, such as ``d.m.y``, tried in order when a date matches
            neither ``y/m/d`` nor ``y-m-d``.
        table_prefix: Prefix for the catalog names of published results. May include a database name.
    """

    first_year: int = 2012
    min_history: int = 156
    season_weeks: int = 52
    clip_sigmas: float = 2.0
    trend_weeks: int = 7
    horizon_days: int = 30
    holdout_days: int = 365
    share_start: date = date(2016, 1, 1)
    share_end: date = date(2017, 1, 1)
    country: str = "norway"
    use_product_number: bool = True
    svr_landmarks: int = 256
    ewma_trend: bool = False
    month_cycle: bool = False
    month_stats: bool = False
    date_spellings: tuple[str, ...] = ()
    table_prefix: str = "weekcast_"

    def __post_init__(self) -> None:
        if min(self.trend_weeks, self.svr_landmarks) < 1:
            raise ValueError("trend_weeks and svr_landmarks must be at least 1")
        if not 1 <= self.horizon_weeks <= self.season_weeks:
            raise ValueError(
                "horizon_days must cover at least one week and at most one season"
            )
        for date_format in self.date_spellings:
            spelling_pattern(date_format)

    @property
    def horizon_weeks(self) -> int:
        """The forecast horizon in whole weeks."""
        return self.horizon_days // 7

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns to build and train on."""
        return (
            FEATURES
            + MONTH_CYCLE_FEATURES * self.month_cycle
            + MONTH_STAT_FEATURES * self.month_stats
        )


DEFAULTS = Settings()
