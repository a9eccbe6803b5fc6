"""Test end-to-end forecast runs against pandas reference implementations."""

import csv

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from tests.brute_force import KEYS, linear_predictions, msle, split_last_year
from tests.made_up_tables import write_tables
from tests.support import assert_same_rows
from weekcast.plans import scheduled
from weekcast.settings import Settings
from weekcast.sources.stored_table import read_stored_table
from weekcast.sources.tables import get_table_path


def assert_same_forecast(actual, expected):
    assert_same_rows(actual, expected, rel=1e-6, tolerance=1e-6)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
    ]


def write_tables_with_lines(output_dir, data_dir: str, lines: pd.DataFrame) -> str:
    """Write the given valid order lines and the holiday pages from ``data_dir`` to ``output_dir``."""
    raw = lines[
        ["product_code", "warehouse", "product_category", "order_day", "quantity"]
    ].astype(str)
    tables = {
        "order_lines": list(raw.itertuples(index=False)),
        "holiday_pages": read_table_rows(data_dir, "holiday_pages"),
    }
    return write_tables(output_dir, tables)


def scheduled_input_paths(data_dir: str) -> list[str]:
    return [
        get_table_path(data_dir, name)
        for name in ("order_lines", "order_files", "holiday_pages")
    ]


def test_new_input_triggers_run_that_overwrites_only_its_forecast_origin(
    spark, awkward_data, given_data, tmp_path
):
    def run(data_dir, **settings):
        paths = [*scheduled_input_paths(data_dir), f"{tmp_path}/work", output_path]
        return scheduled.run_scheduled_forecast(
            spark, *paths, settings=Settings(**settings)
        )

    output_path = f"{tmp_path}/forecasts"
    initial_df = run(awkward_data)
    other_origin_df = run(given_data)
    rerun_df = run(awkward_data, min_history=200)
    assert rerun_df.count() < initial_df.count()
    assert_same_rows(
        read_stored_table(spark, output_path), other_origin_df.union(rerun_df)
    )
    assert_same_rows(
        spark.newSession().table("weekcast_forecasts"), other_origin_df.union(rerun_df)
    )
