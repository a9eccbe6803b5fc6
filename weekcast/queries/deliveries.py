"""Queries on delivered order files and the stored tables they update."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import STATUS
from weekcast.operators.changes import compute_panel_upserts
from weekcast.operators.cleaning import VALID, select_valid_demand
from weekcast.operators.deliveries import (
    RAW_RECORD,
    RECEIVED_AT,
    get_current_deliveries,
    summarise_late_arrivals,
    parse_deliveries,
)
from weekcast.operators.panel import aggregate_weekly_demand
from weekcast.plans.incremental import (
    DailyDemandTable,
    WeeklyPanelTable,
    split_into_time_batches,
)
from weekcast.plans.ingest import load_deliveries
from weekcast.queries.inputs import read_lines
from weekcast.sources.tables import read_table
from weekcast.sources.workspace import checkpoint, materialize, create_work_dir


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current deliveries into the order and quarantine tables and return every record with its status."""
    loaded = load_deliveries(
        read_table(spark, data_dir, "order_files"),
        create_work_dir(spark, "order-files"),
    )
    return loaded.orders.withColumn(STATUS, F.lit(VALID)).unionByName(
        loaded.quarantine.drop(RAW_RECORD)
    )


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each warehouse's weekly demand came from records that arrived more than a week late."""
    return summarise_late_arrivals(
        get_current_deliveries(read_table(spark, data_dir, "order_files"))
    )


def merge_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into the stored daily demand table in three batches and return the result."""
    table = DailyDemandTable(spark, create_work_dir(spark, "daily-demand"))
    table.start_from(read_lines(spark, data_dir))
    for batch in split_into_time_batches(
        read_table(spark, data_dir, "order_files"), RECEIVED_AT, count=3
    ):
        table.apply(batch)
    return table.read()


def refresh_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries to the stored weekly panel and return the upserted rows."""
    table = WeeklyPanelTable(spark, create_work_dir(spark, "weekly-panel"))
    initial_demand = materialize(
        aggregate_weekly_demand(read_lines(spark, data_dir)), "weekly-demand"
    )
    table.rebuild(initial_demand)

    records = parse_deliveries(
        get_current_deliveries(read_table(spark, data_dir, "order_files"))
    )
    changes = checkpoint(
        compute_panel_upserts(
            initial_demand, aggregate_weekly_demand(select_valid_demand(records))
        )
    )
    table.apply(changes)
    return changes
