"""Helpers for building small tables and comparing results."""

import math
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from weekcast.sources.tables import SCHEMAS, create_small_dataframe

FIRST_SUNDAY = date(2016, 1, 3)
HEADER = "Product_Code,Warehouse,Product_Category,Date,Order_Demand"


def nth_sunday(week_offset: int) -> date:
    return FIRST_SUNDAY + timedelta(weeks=week_offset)


def table(spark, table_name: str, rows) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def create_panel(spark, demand_by_series: dict, first_week: int = 0) -> DataFrame:
    """Create a panel from ``{(product, category): demands}``, with every series starting on the same Sunday."""
    rows = [
        (*series_key, nth_sunday(week), demand)
        for series_key, demands in demand_by_series.items()
        for week, demand in enumerate(demands, start=first_week)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "product_code string, product_category string, week_end date, order_demand bigint",
    )


def values(df: DataFrame, column: str, *order: str) -> list:
    return [row[column] for row in (df.orderBy(*order) if order else df).collect()]


def run_sql(sql: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``, keeping values as plain Python objects."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    result = connection.sql(sql)
    return pd.DataFrame(result.fetchall(), columns=result.columns, dtype=object)


def assert_same_rows(
    actual, expected, rel: float = 1e-9, tolerance: float = 1e-9
) -> None:
    """Assert that two Spark or pandas DataFrames have the same rows in any order, comparing floats within tolerance."""
    columns = list(actual.columns)
    assert sorted(columns) == sorted(expected.columns)
    actual_rows = _sorted_rows(actual, columns)
    expected_rows = _sorted_rows(expected, columns)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, rel, tolerance
        ), f"{columns}\n got    {actual_row}\n wanted {expected_row}"


def _sorted_rows(df, columns: list[str]) -> list[tuple]:
    if isinstance(df, DataFrame):
        rows = [tuple(row[name] for name in columns) for row in df.collect()]
    else:
        rows = list(df[columns].itertuples(index=False, name=None))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _is_close(actual, expected, rel: float, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
