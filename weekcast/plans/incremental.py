"""Incremental updates to stored tables. Batches are idempotent, and interrupted jobs can be safely restarted."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import (
    DAILY_KEYS,
    DAY,
    DEMAND,
    N_LINES,
    QUANTITY,
    SERIES_WEEK_KEYS,
    WEEK,
)
from weekcast.operators.archive import ISSUED_AT, get_latest_forecasts
from weekcast.operators.changes import NEW_DEMAND, diff_panels
from weekcast.operators.cleaning import select_valid_demand, aggregate_daily_demand
from weekcast.operators.deliveries import (
    FILE_ID,
    FILE_NAME,
    arrival_sort_key,
    get_latest_arrivals,
    filter_deliveries_by_id,
    parse_deliveries,
)
from weekcast.operators.panel import build_demand_runs, fill_missing_weeks
from weekcast.settings import DEFAULTS
from weekcast.sources.sizing import estimate_partitions_from_files
from weekcast.sources.stored_table import StoredTable, partition_by_month
from weekcast.sources.workspace import checkpoint

_JOURNAL_VERSION = "booked_in_version"


def split_into_time_batches(
    df: DataFrame, timestamp_col: str, count: int
) -> list[DataFrame]:
    """Split rows into batches that cover equal intervals of a ``timestamp_ntz`` column, oldest first."""
    min_ts, max_ts = df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return [df]
    span = max_ts - min_ts + timedelta(microseconds=1)
    bounds = [
        F.lit((min_ts + span * step / count).isoformat()).cast("timestamp_ntz")
        for step in range(count + 1)
    ]
    return [
        df.filter((F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end))
        for start, end in pairwise(bounds)
    ]


class DailyDemandTable:
    """Daily demand from an order export, updated incrementally as new, late and corrected order files arrive.

    Each batch of deliveries is first written to a journal as deltas: the demand of each accepted delivery, plus the
    negated demand of the delivery it supersedes. Each journal batch is then applied to the daily table exactly once.
    """

    def __init__(
        self, spark: SparkSession, location: str, spellings: Sequence[str] = ()
    ):
        self._spellings = spellings
        self._journal = StoredTable(spark, f"{location}/journal")
        self._daily = StoredTable(spark, f"{location}/daily", partition_by_month(DAY))

    def start_from(self, order_lines: DataFrame) -> None:
        """Initialize the table from the export's valid order lines, unless it already exists."""
        if not self._daily.exists():
            self._daily.replace(
                aggregate_daily_demand(order_lines),
                n_tasks=estimate_partitions_from_files(order_lines),
            )

    def apply(self, deliveries: DataFrame) -> None:
        """Apply a batch of deliveries, ignoring any that are not newer than the current delivery of the same file."""
        if not self._daily.exists():
            raise RuntimeError(
                "start the table from an order export before applying deliveries"
            )
        self._journal.append(
            self._entries_for(deliveries).withColumn(
                _JOURNAL_VERSION, F.lit(self._journal.version + 1)
            )
        )
        for version in range(
            max(self._daily.last_batch, 0) + 1, self._journal.version + 1
        ):
            entries = (
                self._journal.read()
                .filter(F.col(_JOURNAL_VERSION) == version)
                .dropna(subset=DAY)
            )
            deltas = aggregate_daily_demand(entries).filter(
                (F.col(QUANTITY) != 0) | (F.col(N_LINES) != 0)
            )
            self._daily.add(deltas, DAILY_KEYS, batch=version)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._daily.read()

    def _entries_for(self, deliveries: DataFrame) -> DataFrame:
        """Build a batch's journal entries: demand deltas, plus an arrival marker (null day) per accepted delivery."""
        arrivals = get_latest_arrivals(deliveries)
        if not self._journal.exists():
            return _append_delivery_demand(
                checkpoint(arrivals), deliveries, self._spellings
            )

        prior_arrivals = self._journal.read().filter(F.col(DAY).isNull())
        current = prior_arrivals.groupBy(FILE_NAME).agg(
            F.max(arrival_sort_key()).alias("current"),
            F.max(_JOURNAL_VERSION).alias(_JOURNAL_VERSION),
        )
        is_newer = F.col("current").isNull() | (arrival_sort_key() > F.col("current"))
        accepted = checkpoint(
            arrivals.join(current, FILE_NAME, "left").filter(is_newer)
        )
        additions = _append_delivery_demand(
            accepted.select(arrivals.columns), deliveries, self._spellings
        )

        superseded = accepted.select(
            F.col("current")[FILE_ID].alias(FILE_ID), _JOURNAL_VERSION
        ).dropna()
        versions = [
            row[0] for row in superseded.select(_JOURNAL_VERSION).distinct().collect()
        ]
        prior_entries = (
            self._journal.read()
            .filter(F.col(_JOURNAL_VERSION).isin(versions))
            .dropna(subset=DAY)
        )
        retractions = prior_entries.join(
            superseded, [FILE_ID, _JOURNAL_VERSION], "left_semi"
        ).drop(_JOURNAL_VERSION)
        return additions.unionByName(
            retractions.withColumns(
                {QUANTITY: -F.col(QUANTITY), N_LINES: -F.col(N_LINES)}
            )
        )


class WeeklyPanelTable:
    """A stored weekly panel that is refreshed by upserting only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_history: int = DEFAULTS.min_history,
    ):
        self._table = StoredTable(spark, location, partition_by_month(WEEK))
        self._min_history = min_history

    def rebuild(self, weekly: DataFrame) -> None:
        """Rebuild the panel from the given weekly demand, overwriting the stored table."""
        self._table.replace(self._panel_of(weekly))

    def refresh(self, weekly: DataFrame) -> None:
        """Sync the stored panel with the given weekly demand, writing only the changed rows."""
        if self._table.exists():
            self.apply(self.changes_for(weekly))
        else:
            self.rebuild(weekly)

    def changes_for(self, weekly: DataFrame) -> DataFrame:
        """Compute the changes needed to sync the stored panel with the given weekly demand."""
        return checkpoint(diff_panels(self.read(), self._panel_of(weekly)))

    def apply(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes idempotently, without writing any other rows."""
        self._table.upsert(
            changes.select(*SERIES_WEEK_KEYS, F.col(NEW_DEMAND).alias(DEMAND)),
            SERIES_WEEK_KEYS,
        )

    def read(self) -> DataFrame:
        """Read the current version of the panel."""
        return self._table.read()

    def _panel_of(self, weekly: DataFrame) -> DataFrame:
        return fill_missing_weeks(build_demand_runs(weekly, self._min_history)).select(
            *SERIES_WEEK_KEYS, DEMAND
        )


def upsert_forecasts(runs: DataFrame, location: str) -> None:
    """Upsert archived runs into the table of latest forecasts.

    Only forecasts that are newer than the stored ones are written, so an older or replayed run overwrites nothing.
    """
    table = StoredTable(runs.sparkSession, location, partition_by_month(WEEK))
    updates = get_latest_forecasts(runs)
    if table.exists():
        updates = checkpoint(updates)
        existing = table.read_matching(updates, SERIES_WEEK_KEYS).select(
            *SERIES_WEEK_KEYS, F.col(ISSUED_AT).alias("standing")
        )
        is_newer = F.col("standing").isNull() | (F.col(ISSUED_AT) > F.col("standing"))
        updates = (
            updates.join(existing, list(SERIES_WEEK_KEYS), "left")
            .filter(is_newer)
            .drop("standing")
        )
    table.upsert(updates, SERIES_WEEK_KEYS)


def _append_delivery_demand(
    arrivals: DataFrame, deliveries: DataFrame, spellings: Sequence[str]
) -> DataFrame:
    """Union the arrival markers with the daily demand of each corresponding delivery."""
    records = parse_deliveries(
        filter_deliveries_by_id(deliveries, arrivals), spellings=spellings
    )
    return arrivals.unionByName(
        aggregate_daily_demand(select_valid_demand(records, FILE_ID), FILE_ID),
        allowMissingColumns=True,
    )
