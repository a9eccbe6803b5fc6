"""Scheduled job that adds delivered files to the order history, retrains the model and publishes a new forecast.

Every stage ends by committing one table or model to the run's work directory. A restarted run skips the stages that
are already committed.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import HORIZON, ORIGIN, PREDICTED, SERIES_WEEK_KEYS, WEEK
from weekcast.functions.calendar import add_weeks
from weekcast.models.recursive import forecast_weeks
from weekcast.models.store import load_model
from weekcast.operators.cleaning import (
    select_valid_demand,
    classify_lines,
    aggregate_daily_demand,
    is_valid,
    parse_valid_lines,
)
from weekcast.operators.features import build_features
from weekcast.operators.holidays import holiday_calendar
from weekcast.plans.forecast import train_and_report
from weekcast.plans.ingest import load_deliveries
from weekcast.settings import DEFAULTS, Settings
from weekcast.sources.orders import read_orders
from weekcast.sources.stored_table import (
    StoredTable,
    read_stored_table,
    overwrite_stored_table,
)
from weekcast.sources.tables import read_parquet
from weekcast.sources.versions import CommitLog

log = logging.getLogger(__name__)


def run_scheduled_forecast(
    spark: SparkSession,
    orders_path: str,
    order_files_path: str,
    holiday_pages_path: str,
    work_dir: str,
    output_path: str,
    order_format: str = "parquet",
    settings: Settings = DEFAULTS,
    run_id: str | None = None,
) -> DataFrame:
    """Run or resume a forecast and return the rows it published to the table at ``output_path``.

    That table holds the forecasts of all origin weeks and is registered in the catalog as ``<table_prefix>forecasts``.
    ``run_id`` names the run's directory under ``work_dir``. It defaults to a fingerprint of the input files and
    settings, so a restart resumes the same run, while new input starts a new one.
    """
    run_dir = f"{work_dir}/{run_id or compute_run_fingerprint(spark, [orders_path, order_files_path, holiday_pages_path], settings)}"
    raw_orders = read_orders(spark, orders_path, order_format)

    def is_pending(name: str) -> bool:
        is_committed = CommitLog(spark, f"{run_dir}/{name}").latest() > 0
        log.info(
            "%s/%s: %s", run_dir, name, "already done" if is_committed else "starting"
        )
        return not is_committed

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        location = f"{run_dir}/{name}"
        return (
            overwrite_stored_table(compute(), location)
            if is_pending(name)
            else read_stored_table(spark, location)
        )

    def compute_features() -> DataFrame:
        delivered_lines = select_valid_demand(
            read_stored_table(spark, f"{run_dir}/orders")
        )
        calendar = holiday_calendar(
            read_parquet(spark, holiday_pages_path, "holiday_pages"), settings.country
        )
        order_lines = parse_valid_lines(
            raw_orders, spellings=settings.date_spellings
        ).unionByName(delivered_lines)
        return build_features(aggregate_daily_demand(order_lines), calendar, settings)

    def compute_forecast() -> DataFrame:
        future = forecast_weeks(
            features, load_model(spark, f"{run_dir}/model"), settings
        ).filter(F.col(HORIZON) > 0)
        return future.select(
            *SERIES_WEEK_KEYS,
            add_weeks(F.col(WEEK), -F.col(HORIZON)).alias(ORIGIN),
            PREDICTED,
        )

    # A stage with multiple outputs is complete once its last output is committed.
    if is_pending("quarantine"):
        load_deliveries(
            read_parquet(spark, order_files_path, "order_files"),
            run_dir,
            settings.date_spellings,
        )
    run_stage(
        "export_quarantine",
        lambda: classify_lines(raw_orders, settings.date_spellings).filter(~is_valid()),
    )
    features = run_stage("features", compute_features)
    if is_pending("model"):
        train_and_report(features, run_dir, settings)
    forecast = run_stage("forecast", compute_forecast)
    origins = run_stage("published", lambda: publish(forecast, output_path))
    forecast_table = _get_forecast_table(spark, output_path)
    forecast_table.publish(f"{settings.table_prefix}forecasts")
    return forecast_table.read_alongside(origins)


def publish(forecast: DataFrame, location: str) -> DataFrame:
    """Write a forecast, atomically overwriting the matching ``origin_week`` partitions, and return its origin weeks."""
    _get_forecast_table(forecast.sparkSession, location).merge(
        forecast, lambda existing, updates: updates
    )
    return forecast.select(ORIGIN).distinct()


def compute_run_fingerprint(
    spark: SparkSession, input_paths: Sequence[str], settings: Settings
) -> str:
    """Hash the settings and each input file's path, size and modification time into a run ID. No file is opened."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(input_paths))
    )
    digest = F.xxhash64(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
        F.lit(repr(settings)),
    )
    return "run-" + files.agg(F.lower(F.hex(digest))).first()[0]


def _get_forecast_table(spark: SparkSession, location: str) -> StoredTable:
    return StoredTable(spark, location, partition=F.col(ORIGIN))
