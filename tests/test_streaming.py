"""Test that streaming jobs match batch results with out-of-order rows, multiple micro-batches and restarts."""

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.made_up_tables import write_rows
from tests.support import assert_same_rows, run_sql
from weekcast.queries import series_sql, streams, streams_sql
from weekcast.sources.stored_table import read_stored_table
from weekcast.sources.tables import read_table, stream_table, get_table_path
from weekcast.streaming.audit import track_order_quality
from weekcast.streaming.deliveries import ingest_deliveries
from weekcast.streaming.demand import (
    track_forecast_errors,
    track_next_week_lags,
    track_weekly_demand,
)


@pytest.fixture
def interrupted_stream(spark, awkward_data, tmp_path, stop_at_commit):
    """Stream a table to a job as three files, interrupting a commit in the second micro-batch and then restarting."""

    def run(table_name: str, job, commit: int, sort_column: str | None = None):
        source = pq.read_table(get_table_path(awkward_data, table_name))
        shuffled = source.take(
            random.Random(commit).sample(range(len(source)), len(source))
        )
        rows = source.sort_by(sort_column) if sort_column else shuffled
        batch_size = len(source) // 3 + 1
        input_dir = tmp_path / f"{table_name}.parquet"
        input_dir.mkdir()

        def process_batch(batch_index: int):
            pq.write_table(
                rows.slice(batch_index * batch_size, batch_size),
                input_dir / f"{batch_index}.parquet",
            )
            return job(
                stream_table(spark, tmp_path, table_name, files_per_batch=1),
                f"{tmp_path}/out",
            )

        process_batch(0)
        stop_at_commit(commit)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            process_batch(1)
        return process_batch(2)

    return run


def expected_scores(data_dir: str):
    features = brute_force.saved_rows(data_dir)
    return features[brute_force.KEYS].assign(
        y_pred=brute_force.linear_predictions(features, features)
    )


def test_weekly_demand_matches_sql_after_restart(interrupted_stream, awkward_data):
    result = interrupted_stream("order_lines", track_weekly_demand, commit=1)
    assert_same_rows(result, run_sql(series_sql.WEEKLY_DEMAND, awkward_data))


@pytest.mark.parametrize(("commit", "oldest_first"), [(1, None), (2, "order_date")])
def test_next_week_lags_match_sql_after_restart(
    interrupted_stream, awkward_data, commit, oldest_first
):
    result = interrupted_stream(
        "order_lines", track_next_week_lags, commit, oldest_first
    )
    assert_same_rows(result, run_sql(streams_sql.NEXT_WEEK_LAGS, awkward_data))


@pytest.mark.parametrize("commit", [1, 2])
def test_order_quality_matches_sql_after_restart(
    interrupted_stream, awkward_data, commit
):
    result = interrupted_stream("order_lines", track_order_quality, commit)
    assert_same_rows(result, run_sql(streams_sql.ORDER_QUALITY, awkward_data))


def test_forecast_errors_match_sql_after_restart(
    spark, interrupted_stream, awkward_data
):
    archive = read_table(spark, awkward_data, "forecast_archive")
    result = interrupted_stream(
        "order_lines",
        lambda raw, output_dir: track_forecast_errors(raw, archive, output_dir),
        commit=1,
    )
    assert_same_rows(result, run_sql(streams_sql.FORECAST_ERRORS, awkward_data))


@pytest.mark.parametrize("commit", [2, 3])
def test_delivery_ingestion_matches_sql_after_restart(
    spark, interrupted_stream, awkward_data, tmp_path, commit
):
    log = run_sql(streams_sql.DELIVERY_LOG, awkward_data)
    assert_same_rows(interrupted_stream("order_files", ingest_deliveries, commit), log)
    assert (
        read_stored_table(spark, f"{tmp_path}/out/orders").count() == log.n_valid.sum()
    )
    assert (
        read_stored_table(spark, f"{tmp_path}/out/quarantine").count()
        == log.n_records.sum() - log.n_valid.sum()
    )


@pytest.mark.parametrize(
    ("job", "tables"),
    [(track_weekly_demand, ["weekly"]), (track_next_week_lags, ["weekly", "lags"])],
)
def test_late_batch_writes_only_changed_rows(spark, given_data, tmp_path, job, tables):
    def run_and_count_written_rows() -> list[int]:
        job(stream_table(spark, tmp_path, "order_lines"), f"{tmp_path}/out")
        files_per_table = [
            (tmp_path / "out" / name).rglob("*.parquet") for name in tables
        ]
        return [
            sum(pq.read_metadata(file).num_rows for file in files)
            for files in files_per_table
        ]

    input_dir = tmp_path / "order_lines.parquet"
    input_dir.mkdir()
    shutil.copy(get_table_path(given_data, "order_lines"), input_dir)
    initial_counts = run_and_count_written_rows()
    expected = run_sql(series_sql.WEEKLY_DEMAND, given_data).sort_values("week_end")
    late_rows = expected.drop_duplicates("product_code").head(3)
    lines = [
        (row.product_code, "A", row.product_category, str(row.week_end), "5")
        for row in late_rows.itertuples()
    ]
    write_rows(input_dir / "late.parquet", "order_lines", lines)

    assert run_and_count_written_rows() == [count + 3 for count in initial_counts]
    expected.loc[late_rows.index, ["order_demand", "n_lines"]] += [5, 1]
    assert_same_rows(read_stored_table(spark, f"{tmp_path}/out/weekly"), expected)


def test_stream_scoring_matches_reference_predictions(spark, given_data):
    assert_same_rows(
        streams.stream_model_scoring(spark, given_data),
        expected_scores(given_data),
        tolerance=1e-6,
    )


def test_job_can_start_with_empty_input_dir(spark, awkward_data, tmp_path):
    def run_job():
        return track_weekly_demand(
            stream_table(spark, tmp_path, "order_lines"), f"{tmp_path}/out"
        )

    (tmp_path / "order_lines.parquet").mkdir()
    assert run_job().isEmpty()
    shutil.copy(
        get_table_path(awkward_data, "order_lines"), tmp_path / "order_lines.parquet"
    )
    assert_same_rows(run_job(), run_sql(series_sql.WEEKLY_DEMAND, awkward_data))


def test_job_with_trigger_interval_polls_for_files_until_stopped(
    spark, awkward_data, tmp_path
):
    input_dir = tmp_path / "order_files.parquet"
    input_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        deliveries = stream_table(spark, tmp_path, "order_files")
        future = pool.submit(
            ingest_deliveries, deliveries, f"{tmp_path}/out", "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            shutil.copy(
                get_table_path(awkward_data, "order_files"), tmp_path / "arriving"
            )
            (tmp_path / "arriving").rename(input_dir / "0.parquet")
            while query.isActive and not any(
                progress.numInputRows for progress in query.recentProgress
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert_same_rows(future.result(), run_sql(streams_sql.DELIVERY_LOG, awkward_data))
