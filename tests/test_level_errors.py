"""Test partition sizing and edge-case handling for error metrics by aggregation level."""

import math
from datetime import date, timedelta

import pytest

from tests.made_up_tables import write_tables
from tests.support import assert_same_rows, run_sql
from tests.test_execution_plans import describe, executed_nodes
from weekcast.operators import baseline
from weekcast.queries import series, series_sql
from weekcast.sources import sizing
from weekcast.sources.tables import create_small_dataframe

N_TASKS = 11
LINES_SCHEMA = "product_code string, warehouse string, product_category string, order_day date, quantity bigint"


@pytest.fixture(scope="module")
def orders(tmp_path_factory):
    """Write synthetic order lines that include duplicates and null values."""
    days = [date(2011, 12, 1) + timedelta(days=n * 37 % 400) for n in range(300)]
    lines = [
        (f"Product_{n % 5}", f"w{n % 3}", f"c{n % 2}", str(day), str(n % 41))
        for n, day in enumerate(days)
    ]
    lines_with_nulls = [
        (*line[: n % 5], None, *line[n % 5 + 1 :]) for n, line in enumerate(lines[:20])
    ]
    return write_tables(
        tmp_path_factory.mktemp("levels"),
        {"order_lines": lines + lines[::9] + lines_with_nulls},
    )


def test_aggregation_and_sort_partitions_scale_with_input_size(
    spark, orders, monkeypatch
):
    split_sizes = []

    def fake_checkpoint(df):
        split_sizes.append(spark.conf.get(sizing.SPLIT_SIZE_KEY))
        return df

    monkeypatch.setattr(sizing, "_for_all_cores", lambda spark, n_partitions: N_TASKS)
    monkeypatch.setattr(baseline, "checkpoint", fake_checkpoint, raising=False)
    result = series.aggregation_level_errors(spark, orders)
    nodes = executed_nodes(result)
    product_exchanges = [
        text for text in describe(nodes, "Exchange") if "product_code" in text
    ]
    assert [
        f", {N_TASKS}), REPARTITION_BY_NUM" in text for text in product_exchanges
    ] == [True, True]
    assert len(describe(nodes, "Scan parquet")) == 1
    assert split_sizes == [str(sizing.MAX_SPLIT_BYTES)]
    assert_same_rows(result, run_sql(series_sql.AGGREGATION_LEVEL_ERRORS, orders))


def test_null_warehouse_group_is_distinct_from_product_rollup(spark):
    day = date(2016, 1, 4)
    lines = [
        ("p", None, "c", day, 1),
        ("p", None, "c", day, 1),
        ("p", "w", "c", day + timedelta(days=1), 2),
    ]
    errors = (
        baseline.compute_errors_by_level(
            create_small_dataframe(spark, lines, LINES_SCHEMA)
        )
        .filter("grain = 'day'")
        .collect()
    )
    squared_log_error = math.log(3) ** 2
    assert {row.entity: row[2:] for row in errors} == {
        "product_warehouse": pytest.approx((3, 1 / 3, squared_log_error)),
        "product": pytest.approx((2, 0, squared_log_error / 2)),
        "category": pytest.approx((2, 0, squared_log_error / 2)),
    }


def test_empty_input_returns_nine_rows_with_null_metrics(spark):
    errors = baseline.compute_errors_by_level(
        create_small_dataframe(spark, [], LINES_SCHEMA)
    ).collect()
    assert [row[2:] for row in errors] == [(0, None, None)] * 9
