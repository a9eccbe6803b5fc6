"""Moving averages over the weekly panel, and the category trend built from them."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekcast.columns import CATEGORY, DEMAND, PRODUCT, SERIES_KEYS, TREND, WEEK
from weekcast.functions.calendar import period_number
from weekcast.operators.blocks import BLOCK, assign_range_blocks
from weekcast.operators.panel import series_window
from weekcast.settings import DEFAULTS
from weekcast.sources.workspace import checkpoint, materialize

TRAILING_MEAN = "sma_trailing"
CENTRED_MEAN = "sma_centred"

# Maximum natural-log range of the exponential weights within one block of weeks; well within the range of a double.
_LOG_WEIGHT_RANGE = 300


def add_trailing_mean(
    panel: DataFrame,
    weeks: int = DEFAULTS.trend_weeks,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add each series' mean demand over the preceding weeks, or null if the window is incomplete. Safe to train on."""
    return panel.withColumn(
        TRAILING_MEAN, _mean_over_full_window(series_window(keys), -weeks, -1)
    )


def add_centred_mean(panel: DataFrame, weeks: int = DEFAULTS.trend_weeks) -> DataFrame:
    """Add each series' centred mean demand, or null if the window is incomplete. Leaks future data: display only."""
    return panel.withColumn(CENTRED_MEAN, _centred_mean(series_window(), weeks))


def ewma_decay(span: float) -> float:
    """Return the EWMA decay factor: the weight of a week relative to the following week."""
    if span <= 1:
        raise ValueError("span must be greater than 1")
    return 1 - 2 / (span + 1)


def add_ewma(
    panel: DataFrame,
    span: float = DEFAULTS.trend_weeks,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Add ``ewma``, each series' exponentially weighted mean demand to date, with weight ``decay ** i`` at lag ``i``.

    ``decay`` is ``1 - 2 / (span + 1)``. Dividing each demand by ``decay ** position`` turns the weighted sum into a
    plain running sum. To prevent overflow, positions restart in blocks (about twenty years long for span 7), and
    each block carries over the previous block's total.
    """
    decay = ewma_decay(span)
    block_weeks = int(_LOG_WEIGHT_RANGE / -math.log(decay))
    week_no = period_number(F.col(WEEK), "week")
    position = F.col("position")

    # Both windows share a single sort.
    block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    full_series_window = Window.partitionBy(*keys).orderBy("block", position)
    block_total = F.when(
        position == block_weeks - 1, F.col("running") * decay**block_weeks
    )
    previous_block_total = F.last(block_total, ignorenulls=True).over(
        full_series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted_sum = (
        F.col("running") + F.coalesce(previous_block_total, F.lit(0.0))
    ) * F.pow(decay, position)
    total_weight = (1 - F.pow(decay, F.row_number().over(full_series_window))) / (
        1 - decay
    )
    return (
        panel.withColumns(
            {
                "block": F.floor(week_no / block_weeks),
                "position": F.pmod(week_no, F.lit(block_weeks)),
            }
        )
        .withColumn(
            "running", F.sum(F.col(DEMAND) / F.pow(decay, position)).over(block_window)
        )
        .select(*panel.columns, (weighted_sum / total_weight).alias("ewma"))
    )


def compute_category_trend(
    smoothed: DataFrame, mean_column: str = TRAILING_MEAN, by: Sequence[str] = (WEEK,)
) -> DataFrame:
    """Average a moving mean across each category's series, per week. ``n_series`` counts the non-null values."""
    return smoothed.groupBy(CATEGORY, *by).agg(
        F.count(mean_column).alias("n_series"), F.avg(mean_column).alias(TREND)
    )


def add_centred_mean_across_category(
    panel: DataFrame, size: int = DEFAULTS.trend_weeks
) -> DataFrame:
    """Add a centred mean over ``size`` rows across each whole category, ordered by product and week.

    Categories can be heavily skewed, so this avoids sorting one in a single task. Most rows have their whole window
    within their own series and need no further shuffle. Only rows near series boundaries are range-partitioned into
    blocks, and only rows near block boundaries are processed in a single task.
    """

    def add_mean_across_blocks(df: DataFrame) -> DataFrame:
        return df.withColumn(
            CENTRED_MEAN,
            _centred_mean(Window.partitionBy(CATEGORY).orderBy(PRODUCT, WEEK), size),
        )

    def add_mean_across_series(df: DataFrame) -> DataFrame:
        blocks = materialize(
            assign_range_blocks(checkpoint(df), CATEGORY, PRODUCT, WEEK),
            "category-blocks",
        )
        return _add_centred_mean_by_chunk(
            blocks,
            Window.partitionBy(CATEGORY, BLOCK).orderBy(PRODUCT, WEEK),
            size,
            add_mean_across_blocks,
        )

    return _add_centred_mean_by_chunk(
        panel, series_window(), size, add_mean_across_series, depth="depth_in_series"
    )


def _add_centred_mean_by_chunk(
    df: DataFrame,
    chunk_window: WindowSpec,
    size: int,
    add_boundary_mean: Callable[[DataFrame], DataFrame],
    depth: str = "depth",
) -> DataFrame:
    """Add a centred mean per chunk, delegating only the rows near chunk boundaries to ``add_boundary_mean``."""
    row_no = F.row_number().over(chunk_window)
    n_rows = F.count("*").over(
        chunk_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_depth = df.withColumn(depth, F.least(row_no - 1, n_rows - row_no))
    half_width = size // 2
    columns = [*df.columns, CENTRED_MEAN]
    interior_rows = with_depth.withColumn(
        CENTRED_MEAN, _centred_mean(chunk_window, size)
    ).filter(F.col(depth) >= half_width)
    boundary_rows = add_boundary_mean(
        with_depth.filter(F.col(depth) < 2 * half_width)
    ).filter(F.col(depth) < half_width)
    return interior_rows.select(columns).union(boundary_rows.select(columns))


def _centred_mean(window: WindowSpec, size: int) -> Column:
    return _mean_over_full_window(window, -(size // 2), (size - 1) // 2)


def _mean_over_full_window(window: WindowSpec, start: int, end: int) -> Column:
    frame = window.rowsBetween(start, end)
    return F.when(
        F.count(DEMAND).over(frame) == end - start + 1, F.avg(DEMAND).over(frame)
    )
