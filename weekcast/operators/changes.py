"""Change sets for a stored weekly panel, as rows with ``change_kind``, ``old_demand`` and ``new_demand``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.columns import DEMAND, PRODUCT, SERIES_KEYS, SERIES_WEEK_KEYS, WEEK
from weekcast.functions.calendar import add_weeks, weeks_between, week_sequence
from weekcast.settings import DEFAULTS
from weekcast.sources.workspace import checkpoint, prepare_lookup_table

OLD_DEMAND = "old_demand"
NEW_DEMAND = "new_demand"


def diff_panels(old_panel: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two panels, comparing every row with a full outer join."""
    joined_df = old_panel.withColumnRenamed(DEMAND, OLD_DEMAND).join(
        new_panel.withColumnRenamed(DEMAND, NEW_DEMAND), list(SERIES_WEEK_KEYS), "full"
    )
    return _classify_changes(joined_df)


def compute_panel_upserts(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    min_history: int = DEFAULTS.min_history,
) -> DataFrame:
    """Compute the panel upserts that result from adding the weekly demand in ``incoming_df`` to ``existing_df``.

    Neither panel is materialised. ``existing_df`` should be a stored table; its rows are shuffled only for weeks with
    incoming demand and for series that are new to the panel. If lines were also deleted, use
    :func:`diff_panels`.
    """
    incoming_df = checkpoint(incoming_df)
    bounds = _compute_series_bounds(existing_df, incoming_df, min_history)
    new_series = prepare_lookup_table(
        bounds.filter(F.col("old_first").isNull()).select(
            *SERIES_KEYS, F.lit(True).alias("enters")
        )
    )
    affected_weeks = prepare_lookup_table(
        incoming_df.select(WEEK, F.lit(True).alias("is_touched")).distinct()
    )
    affected_df = (
        existing_df.join(affected_weeks, WEEK, "left")
        .join(new_series, list(SERIES_KEYS), "left")
        .filter("is_touched OR enters")
    )

    totals = (
        affected_df.withColumn(OLD_DEMAND, F.col(DEMAND))
        .unionByName(incoming_df, allowMissingColumns=True)
        .unionByName(_get_new_weeks(bounds), allowMissingColumns=True)
        .groupBy(*SERIES_WEEK_KEYS)
        .agg(F.sum(OLD_DEMAND).alias(OLD_DEMAND), F.sum(DEMAND).alias(NEW_DEMAND))
        .fillna(0, [OLD_DEMAND, NEW_DEMAND])
    )
    stored_demand = F.when(
        F.col(WEEK).between(F.col("old_first"), F.col("old_last")), F.col(OLD_DEMAND)
    )
    return _classify_changes(
        totals.join(bounds, list(SERIES_KEYS)).withColumn(OLD_DEMAND, stored_demand)
    )


def _compute_series_bounds(
    existing_df: DataFrame, incoming_df: DataFrame, min_history: int
) -> DataFrame:
    """Return each new-panel series' first and last week in both panels. ``old_first`` is null for new series."""
    observed_bounds = checkpoint(
        existing_df.select(
            *SERIES_KEYS, F.col(WEEK).alias("old"), F.col(WEEK).alias("new")
        )
        .unionByName(
            incoming_df.select(*SERIES_KEYS, F.col(WEEK).alias("new")),
            allowMissingColumns=True,
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("old").alias("old_first"),
            F.max("old").alias("old_last"),
            F.min("new").alias("new_first"),
            F.max("new").alias("new_last"),
        )
    )

    def get_first_week_if_eligible(prefix: str) -> Column:
        first = F.col(f"{prefix}_first")
        last = F.col(f"{prefix}_last")
        return F.when(
            F.sum(weeks_between(first, last) + 1).over(Window.partitionBy(PRODUCT))
            > min_history,
            first,
        )

    return checkpoint(
        observed_bounds.withColumns(
            {
                name: observed_bounds.agg(F.max(name)).scalar()
                for name in ("old_last", "new_last")
            }
        )
        .withColumns(
            {
                "old_first": get_first_week_if_eligible("old"),
                "new_first": get_first_week_if_eligible("new"),
            }
        )
        .dropna(subset="new_first")
    )


def _get_new_weeks(bounds: DataFrame) -> DataFrame:
    """Return the series-week keys that exist only in the new panel."""
    first = F.col("new_first")
    last = F.col("new_last")
    leading_weeks = week_sequence(first, add_weeks(F.col("old_first"), -1))
    trailing_weeks = week_sequence(add_weeks(F.col("old_last"), 1), last)
    week_ranges = F.when(
        F.col("old_first").isNull(), F.array(week_sequence(first, last))
    ).otherwise(F.array(leading_weeks, trailing_weeks))
    return bounds.select(
        *SERIES_KEYS, F.explode(F.flatten(F.array_compact(week_ranges))).alias(WEEK)
    )


def _classify_changes(joined_df: DataFrame) -> DataFrame:
    before = F.col(OLD_DEMAND)
    after = F.col(NEW_DEMAND)
    change_kind = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *SERIES_WEEK_KEYS, change_kind.alias("change_kind"), before, after
    )
