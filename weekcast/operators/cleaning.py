"""Parse and validate raw order lines, and aggregate them into daily demand.

Valid lines and daily demand share a schema (product, warehouse, category, day, ``quantity`` and ``n_lines``), so any
downstream step that only sums them accepts either.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.columns import (
    DAILY_KEYS,
    DAY,
    LINE_KEYS,
    N_LINES,
    PRODUCT,
    QUANTITY,
    RAW_DATE,
    RAW_QUANTITY,
    STATUS,
)
from weekcast.functions.expressions import evaluate_once
from weekcast.functions.parsing import (
    year_range_prefilter,
    parse_day,
    parse_quantity,
    parse_product_number,
)
from weekcast.sources.sizing import (
    repartition_for_aggregation,
    estimate_partitions_from_files,
)

VALID = "valid"


def parse_lines(raw_df: DataFrame, spellings: Sequence[str] = ()) -> DataFrame:
    """Add ``order_day`` and ``quantity``, each null if parsing fails. ``spellings`` lists additional date formats."""
    parsed_cols = {
        DAY: parse_day(F.col(RAW_DATE), spellings),
        QUANTITY: parse_quantity(F.col(RAW_QUANTITY)),
    }
    return raw_df.select("*", evaluate_once(parsed_cols))


def has_keys() -> Column:
    """Check that product, warehouse and category are all non-null and non-empty."""
    has_product, has_warehouse, has_category = (
        F.col(key).isNotNull() & (F.col(key) != "") for key in LINE_KEYS
    )
    return has_product & has_warehouse & has_category


def is_valid() -> Column:
    """Check that a parsed line has all its keys, a date and a quantity."""
    return has_keys() & F.col(DAY).isNotNull() & F.col(QUANTITY).isNotNull()


def get_line_status() -> Column:
    """Return a parsed line's first validation failure, or ``valid`` if there is none."""
    return (
        F.when(~has_keys(), "missing_key")
        .when(F.col(DAY).isNull(), "bad_date")
        .when(F.col(QUANTITY).isNull(), "bad_quantity")
        .otherwise(VALID)
    )


def classify_lines(raw_df: DataFrame, spellings: Sequence[str] = ()) -> DataFrame:
    """Add the parsed date, quantity, product number and validation status to every raw line."""
    derived_cols = {
        "product_number": parse_product_number(F.col(PRODUCT)),
        STATUS: get_line_status(),
    }
    return parse_lines(raw_df, spellings).withColumns(derived_cols)


def select_valid_demand(parsed_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to valid lines and select the demand columns plus ``extra_cols``."""
    return parsed_df.filter(is_valid()).select(
        *extra_cols, *DAILY_KEYS, QUANTITY, F.lit(1).cast("long").alias(N_LINES)
    )


def parse_valid_lines(
    raw_df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Parse raw lines and return the valid ones. Duplicate lines are separate orders and are retained.

    ``start`` and ``end`` work as in :func:`filter_date_range`. Where possible, other years are dropped before parsing.
    """
    if start is not None and not spellings:
        last_day = date.max if end is None else end - timedelta(days=1)
        raw_df = raw_df.filter(
            year_range_prefilter(F.col(RAW_DATE), start.year, last_day.year)
        )
    return filter_date_range(
        select_valid_demand(parse_lines(raw_df, spellings)), start, end
    )


def filter_date_range(
    lines: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter lines to dates from ``start`` (inclusive) to ``end`` (exclusive)."""
    # Pass the bounds as strings, because PySpark cannot convert dates before the year 1000, such as sentinel values.
    if start is not None:
        lines = lines.filter(F.col(DAY) >= F.lit(start.isoformat()).cast("date"))
    return (
        lines
        if end is None
        else lines.filter(F.col(DAY) < F.lit(end.isoformat()).cast("date"))
    )


def aggregate_daily_demand(lines: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum quantities and line counts by product, warehouse, category, day and any ``extra_keys``."""
    # Repartition first: daily keys are nearly unique, so map-side aggregation would hold most of a file in memory.
    lines = repartition_for_aggregation(
        lines, estimate_partitions_from_files(lines), *extra_keys, *DAILY_KEYS
    )
    return lines.groupBy(*extra_keys, *DAILY_KEYS).agg(
        F.sum(QUANTITY).alias(QUANTITY), F.sum(N_LINES).alias(N_LINES)
    )
