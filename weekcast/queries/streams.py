"""Streaming jobs, each run until all available data in its source table has been processed."""

from pyspark.sql import DataFrame, SparkSession

from weekcast.models.linear import fit_linear
from weekcast.models.store import save_model
from weekcast.models.training import build_training_set
from weekcast.queries.inputs import read_saved_features
from weekcast.sources.tables import read_table, stream_table
from weekcast.sources.workspace import create_work_dir
from weekcast.streaming.audit import track_order_quality
from weekcast.streaming.deliveries import ingest_deliveries
from weekcast.streaming.demand import (
    track_forecast_errors,
    track_next_week_lags,
    track_weekly_demand,
)
from weekcast.streaming.scoring import score_stream


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivered file's records exactly once and return the ingestion log."""
    return ingest_deliveries(
        stream_table(spark, data_dir, "order_files"),
        create_work_dir(spark, "deliveries"),
    )


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly demand per series, with no cutoff for late-arriving order lines."""
    return track_weekly_demand(
        stream_table(spark, data_dir, "order_lines"),
        create_work_dir(spark, "weekly-demand"),
    )


def stream_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of invalid and duplicate lines per warehouse."""
    return track_order_quality(
        stream_table(spark, data_dir, "order_lines"),
        create_work_dir(spark, "order-quality"),
    )


def stream_series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next week's lag features for each series."""
    return track_next_week_lags(
        stream_table(spark, data_dir, "order_lines"), create_work_dir(spark, "lags")
    )


def stream_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest forecast for each series and week with the actual demand received so far."""
    lines_stream = stream_table(spark, data_dir, "order_lines")
    archive_df = read_table(spark, data_dir, "forecast_archive")
    return track_forecast_errors(
        lines_stream, archive_df, create_work_dir(spark, "forecast-errors")
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model, then use it to score streaming feature rows."""
    work_dir = create_work_dir(spark, "scoring")
    save_model(
        spark,
        fit_linear(build_training_set(read_saved_features(spark, data_dir))),
        f"{work_dir}/model",
    )
    return score_stream(
        stream_table(spark, data_dir, "saved_features"), f"{work_dir}/model", work_dir
    )
