"""Data profiling for daily demand: calendar and product coverage."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.columns import CATEGORY, DAILY_KEYS, DAY, N_LINES, PRODUCT, QUANTITY, WEEK
from weekcast.functions.calendar import calendar_fields, week_end, weeks_between
from weekcast.operators.cleaning import aggregate_daily_demand

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14

# Limits the rank error of an approximate quantile to 1/10,000 of the rows in its group.
QUANTILE_ACCURACY = 10_000


def count_by_calendar_fields(daily: DataFrame, *fields: str) -> DataFrame:
    """Count daily rows by calendar fields, such as ``weekday_no``, or ``cal_year`` and ``cal_month``."""
    calendar = calendar_fields(F.col(DAY))
    return daily.groupBy(*(calendar[name].alias(name) for name in fields)).agg(
        F.count("*").alias("n_rows")
    )


def compute_product_coverage(lines: DataFrame) -> DataFrame:
    """Compute each product's first and last order date, active week count, span in weeks and longest gap."""
    active_weeks = lines.groupBy(PRODUCT, week_end(F.col(DAY)).alias(WEEK)).agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day")
    )
    previous_week = F.lag(WEEK).over(Window.partitionBy(PRODUCT).orderBy(WEEK))
    return (
        active_weeks.withColumn(
            "gap", F.coalesce(weeks_between(previous_week, F.col(WEEK)) - 1, F.lit(0))
        )
        .groupBy(PRODUCT)
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.count("*").cast("int").alias("active_weeks"),
            (weeks_between(F.min(WEEK), F.max(WEEK)) + 1).alias("span_weeks"),
            F.max("gap").alias("longest_gap_weeks"),
        )
    )


def get_most_ordered_products(daily: DataFrame, limit: int) -> list[str]:
    """Return the codes of the products with the most daily rows, breaking ties by ascending code."""
    ranked = daily.groupBy(PRODUCT).count().orderBy(F.desc("count"), PRODUCT)
    return [row[PRODUCT] for row in ranked.take(limit)]


def select_demand(
    daily: DataFrame,
    products: Collection[str] | None = None,
    category: str | None = None,
) -> DataFrame:
    """Filter daily demand by products, category or both. The predicates are pushed down to the scan."""
    if products is not None:
        daily = daily.filter(F.col(PRODUCT).isin(list(products)))
    if category is not None:
        daily = daily.filter(F.col(CATEGORY) == category)
    return daily.select(*DAILY_KEYS, QUANTITY)


def preview_daily_rows(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows of daily demand in key order, numbered by ``row_no``.

    These rows can only come from the first ``limit`` products, so only those products are aggregated.
    """
    products = [
        row[0] for row in lines.select(PRODUCT).distinct().orderBy(PRODUCT).take(limit)
    ]
    first_rows = (
        select_demand(aggregate_daily_demand(lines), products)
        .orderBy(*DAILY_KEYS)
        .limit(limit)
    )
    return first_rows.select(
        F.row_number().over(Window.orderBy(*DAILY_KEYS)).alias("row_no"), "*"
    )


def estimate_distinct_products(lines: DataFrame) -> DataFrame:
    """Count order lines and estimate distinct products per category for each month, each year and ``all``.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    monthly = lines.groupBy(CATEGORY, F.trunc(DAY, "month").alias("month")).agg(
        F.sum(N_LINES).alias(N_LINES),
        F.hll_sketch_agg(PRODUCT, SKETCH_PRECISION).alias("sketch"),
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly.withColumn("period_name", F.explode(periods))
        .groupBy(CATEGORY, "period_name")
        .agg(
            F.sum(N_LINES).alias(N_LINES),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_products"),
        )
    )


def estimate_quantiles(
    daily: DataFrame, percentiles: Collection[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of daily demand per category and calendar year, in columns such as ``p90``."""
    estimates = F.percentile_approx(
        QUANTITY, [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    # The sketch uses doubles, which lose precision beyond 53 bits. A total that fits in 64 bits contains at most about
    # a thousand such values, so collect them and use them to map a rounded estimate back to an exact value.
    large_values = F.collect_set(
        F.when(~F.col(QUANTITY).between(-(2**53), 2**53), F.col(QUANTITY))
    )

    def restore_precision(estimate: Column) -> Column:
        return F.coalesce(
            F.array_min(
                F.filter("huge", lambda exact: exact.cast("double") == estimate)
            ),
            estimate,
        )

    quantiles = {
        f"p{percent}": restore_precision(F.col("estimates")[index])
        for index, percent in enumerate(percentiles)
    }
    return (
        daily.groupBy(F.year(DAY).alias("cal_year"), CATEGORY)
        .agg(
            F.count("*").alias("n_rows"),
            estimates.alias("estimates"),
            large_values.alias("huge"),
        )
        .withColumns(quantiles)
        .select(CATEGORY, "cal_year", "n_rows", *quantiles)
    )
