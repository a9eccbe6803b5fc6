"""Operator tests covering small hand-computed examples and invariants that must hold for any input."""

import os
import random
import statistics
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.made_up_tables import write_tables
from tests.support import (
    assert_same_rows,
    create_panel,
    run_sql,
    nth_sunday,
    table,
    values,
)
from weekcast.operators import (
    audit,
    blocks,
    patterns,
    profiling,
    ranges,
    smoothing,
    splits,
)
from weekcast.operators.archive import add_actuals
from weekcast.operators.baseline import compute_baseline_errors
from weekcast.operators.cleaning import aggregate_daily_demand, parse_valid_lines
from weekcast.operators.legacy import compute_legacy_category_trend
from weekcast.operators.panel import (
    build_demand_runs,
    fill_missing_weeks,
    build_forecast_horizon,
    aggregate_weekly_demand,
)
from weekcast.queries import orders
from weekcast.queries.archive import forecast_ranges
from weekcast.queries.inputs import read_daily, read_raw
from weekcast.queries.inputs_sql import build_statement
from weekcast.queries.orders_sql import AUDIT_DUPLICATES
from weekcast.sources.tables import create_small_dataframe

JANUARY_LINES = [
    ("Product_0001", "A", "c", "2016/1/4", "100"),
    ("Product_0001", "A", "c", "2016/1/4", "(50)"),
    ("Product_0001", "B", "c", "2016/1/10", "50"),
    ("Product_0001", "A", "c", "2016/1/20", "30"),
    ("Product_0001", "A", "c", None, "999"),
    ("Product_0002", "A", "c", "2016/1/12", "0"),
    ("Product_0002", "B", "c", "2016/1/27", "7"),
]
SORT_COLUMNS = ("product_code", "week_end")


@pytest.fixture
def january(spark):
    return parse_valid_lines(table(spark, "order_lines", JANUARY_LINES))


@pytest.fixture
def unmerged_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_daily_demand_sums_duplicate_keys(january):
    assert sorted(values(aggregate_daily_demand(january), "quantity")) == [
        0,
        7,
        30,
        50,
        150,
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (date(2016, 1, 1), date(2017, 1, 1), [3, 4]),
        (date(2015, 12, 31), date(2016, 12, 31), [2, 3]),
        (date(2016, 1, 2), None, [4, 5, 6]),
        (date(999, 1, 1), date(2016, 1, 1), [1, 2]),
        (date(2016, 1, 1), date(2016, 1, 1), []),
    ],
)
def test_date_range_filter_handles_mixed_date_formats(spark, start, end, expected):
    days = [
        "1000/1/1",
        " 2015-12-31",
        "   2016/01/1 ",
        "2016-12-31",
        "  2017/1/1",
        "9999/12/31",
        "2016",
        "NA",
        None,
    ]
    raw = table(
        spark,
        "order_lines",
        [("p", "A", "c", day, str(n)) for n, day in enumerate(days, start=1)],
    )
    assert (
        values(parse_valid_lines(raw, start, end), "quantity", "quantity") == expected
    )


def test_fills_missing_weeks_from_series_start_to_global_end(january):
    weekly = aggregate_weekly_demand(january)
    assert values(
        fill_missing_weeks(build_demand_runs(weekly, 0)), "order_demand", *SORT_COLUMNS
    ) == [200, 0, 30, 0, 0, 0, 7]
    assert values(
        fill_missing_weeks(build_demand_runs(weekly, 3), 1),
        "order_demand",
        *SORT_COLUMNS,
    ) == [200, 0, 30, 0, None]
    assert values(
        build_forecast_horizon(build_demand_runs(weekly, 3)), "week_end", *SORT_COLUMNS
    ) == [nth_sunday(n) for n in range(4, 9)]


def test_baseline_error_matches_worked_example(january):
    overall, holdout = compute_baseline_errors(
        build_demand_runs(aggregate_weekly_demand(january), 0), holdout_days=7
    ).collect()
    assert (overall.n_rows, holdout.n_rows) == (7, 4)
    assert overall.msle == pytest.approx(12.022671)


def test_classifies_demand_patterns_by_frequency_and_variability(spark):
    examples = {
        "smooth": [5, 6, 5, 4],
        "erratic": [1, 90, 1, 2],
        "intermittent": [5, 0, -1, 5],
        "lumpy": [1, 0, 0, 90],
        "no_demand": [0, -3, 0, 0],
    }
    panel = create_panel(
        spark, {(name, "c"): demand for name, demand in examples.items()}
    )
    assert values(
        patterns.classify_demand_patterns(build_demand_runs(panel, 0)),
        "pattern",
        "product_code",
    ) == sorted(examples)


def test_prediction_intervals_reach_nominal_coverage_on_holdout(spark):
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "id",
        "id % 2 + 1 AS horizon",
        "1000 * exp(4 * rand(1)) AS y_pred",
        "y_pred * exp(horizon * randn(9)) AS y_true",
    )
    df = df.withColumns(
        {"week_end": F.lit(nth_sunday(0)), "origin_week": F.lit(nth_sunday(0))}
    )
    calibration = df.where("id < 20000")
    holdout = df.where("id >= 20000")
    coverage = F.avg(
        F.col("y_true").between(F.col("y_low"), F.col("y_high")).cast("int")
    ).alias("covered")
    by_horizon = (
        ranges.add_prediction_intervals(holdout, calibration, coverage=0.9)
        .groupBy("horizon")
        .agg(coverage)
    )
    assert values(by_horizon, "covered") == pytest.approx([0.9, 0.9], abs=0.015)
    assert (
        ranges.add_prediction_intervals(holdout, calibration.limit(0))
        .where("y_low IS NULL AND y_high IS NULL")
        .count()
        == 20_000
    )


def test_prediction_intervals_use_only_similar_forecasts_with_actuals_known_at_origin(
    spark,
):
    schema = (
        "horizon int, origin_week date, week_end date, y_pred double, y_true bigint"
    )
    history = [(1, 1, 4.0, 9), (1, 1, 499.0, 249), (2, 1, 4.0, 0), (1, 2, 4.0, 10**6)]
    calibration = create_small_dataframe(
        spark,
        [(horizon, None, nth_sunday(week), *pair) for horizon, week, *pair in history]
        * 10,
        schema,
    )
    forecasts = [
        (1, nth_sunday(origin), nth_sunday(origin + 1), y_pred, None)
        for origin, y_pred in ((0, 4.0), (1, 5.0), (1, 599.0))
    ]
    result = ranges.add_prediction_intervals(
        create_small_dataframe(spark, forecasts, schema), calibration, error_decimals=9
    )
    assert (
        values(result, "y_low", "y_pred")
        == values(result, "y_high", "y_pred")
        == pytest.approx([None, 11, 299])
    )


def test_prediction_intervals_reach_nominal_coverage_across_forecast_magnitudes(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    with_actuals = add_actuals(
        forecast_ranges(spark, data_dir).dropna(), read_raw(spark, data_dir)
    )
    coverage = F.avg(
        F.greatest("y_true", F.lit(0))
        .between(F.col("y_low"), F.col("y_high"))
        .cast("int")
    )
    magnitude = F.floor(F.log10(1 + F.col("y_pred")))
    by_magnitude = with_actuals.groupBy(magnitude).agg(
        coverage.alias("covered"), F.count("*").alias("n")
    )
    assert values(by_magnitude.where("n > 300"), "covered") == pytest.approx(
        [0.8] * 3, abs=0.04
    )


def test_current_and_legacy_category_trends_on_short_series(spark):
    panel = create_panel(
        spark, {("p1", "c"): [1, 2, 3, 4, 5], ("p2", "c"): [10, 20, 30, 40, 50]}
    )
    trend = smoothing.compute_category_trend(
        smoothing.add_trailing_mean(panel, weeks=2)
    )
    assert values(trend, "y_avg_sma", "week_end") == [None, None, 8.25, 13.75, 19.25]
    legacy = values(compute_legacy_category_trend(panel), "y_avg_sma", "week_end")
    assert legacy == pytest.approx([16, 22.714286, None, 6.428571, 10.571429])


@pytest.mark.parametrize(("n_products", "longest"), [(4, 5), (60, 5), (60, 20)])
def test_centred_mean_matches_pandas_across_partition_boundaries(
    spark, unmerged_partitions, n_products, longest
):
    rng = random.Random(n_products)
    series_keys = [(f"p{n}", category) for n in range(n_products) for category in "ab"]
    demand = {
        key: rng.choices(range(100), k=rng.randint(1, longest)) for key in series_keys
    }
    panel = create_panel(spark, demand)
    expected = panel.toPandas().sort_values(list(SORT_COLUMNS))
    rolling = (
        expected.groupby("product_category")
        .order_demand.rolling(7, center=True)
        .mean()
        .droplevel(0)
    )
    result = smoothing.add_centred_mean_across_category(panel)
    assert_same_rows(
        result.fillna(-1.0), expected.assign(sma_centred=rolling.fillna(-1.0))
    )


@pytest.mark.parametrize("span", [1.5, 7])
def test_ewma_matches_pandas_on_long_series_with_extreme_outlier(spark, span):
    demand = random.Random(0).choices([0, 0, 5, -3, 900], k=3200)
    demand[1000] = 2**62
    result = smoothing.add_ewma(
        create_panel(spark, {("p", "c"): demand}, first_week=-2800), span
    )
    expected = list(pd.Series(demand).ewm(span=span).mean())
    assert values(result, "ewma", "week_end") == pytest.approx(
        expected, rel=1e-9, abs=1e-9
    )


def test_fold_bounds():
    last_week = date(2016, 12, 25)
    assert splits.build_holdout_fold(last_week) == splits.Fold(
        0, date(2015, 12, 25), date(2015, 12, 26), last_week
    )
    assert splits.build_rolling_folds(last_week, count=2, gap_days=7) == [
        splits.Fold(0, date(2016, 11, 20), date(2016, 11, 28), last_week),
        splits.Fold(1, date(2016, 10, 23), date(2016, 10, 31), date(2016, 11, 27)),
    ]
    with pytest.raises(ValueError):
        splits.build_rolling_folds(last_week, count=2, gap_days=-1)


def test_fold_split_excludes_gap_rows(spark):
    fold = splits.build_rolling_folds(
        nth_sunday(9), count=2, size_days=14, offset_days=7, gap_days=7
    )[1]
    train, valid = fold.split(create_panel(spark, {("p", "c"): range(10)}))
    assert (values(train, "order_demand"), values(valid, "order_demand")) == (
        [0, 1, 2, 3, 4, 5],
        [7, 8],
    )


def test_select_demand_filters_by_products_or_category(spark, awkward_data):
    daily = read_daily(spark, awkward_data)
    assert set(
        values(profiling.select_demand(daily, category="C2"), "product_code")
    ) == {"Product_0003"}
    assert (
        profiling.select_demand(
            daily, products=["Product_0156", "Product_0157", "absent"]
        ).count()
        == 2
    )


def test_duplicate_numbering_matches_sql_when_hot_keys_are_split(
    spark, tmp_path, unmerged_partitions
):
    rng = random.Random(0)
    quantities = [
        None,
        "",
        "1",
        "10",
        "é",
        "😀",
        "ｚ",
        *(str(rng.randrange(10**5, 10**5 + 900)) for _ in range(600)),
    ]
    keys = [
        ("p", "A", "c", "2016/1/4"),
        (None, "A", None, "never"),
        ("A", None, None, None),
    ]
    lines = [
        (*key, quantity) for key in keys for quantity in quantities + quantities[:9]
    ] + JANUARY_LINES
    data_dir = write_tables(tmp_path, {"order_lines": lines})
    result = audit.find_duplicate_lines(read_raw(spark, data_dir), hot_lines=10)
    assert_same_rows(result, run_sql(AUDIT_DUPLICATES, data_dir))


def test_running_total_uses_balanced_blocks_when_sort_keys_share_a_prefix(
    spark, unmerged_partitions
):
    df = spark.range(4000).selectExpr(
        "string(NULL) AS key", "lpad(id, 60, '0') AS text", "2L AS value"
    )
    block_sizes = values(
        blocks.assign_range_blocks(df, "key", "text").groupBy("block").count(), "count"
    )
    assert len(block_sizes) == 8 and max(block_sizes) < 1000
    totals = blocks.add_running_total(df, ["key"], "text", "value", "total")
    assert values(totals, "total", "text") == list(range(2, 8001, 2))


def test_large_duplicate_group_is_numbered_across_partitions(spark):
    numbered = audit.explode_copy_numbers(
        spark.range(1), F.lit(2), F.lit(1000), chunk=64
    )
    assert values(numbered, "copy_no", "copy_no") == list(range(2, 1001))
    assert numbered.select(F.spark_partition_id()).distinct().count() > 3


def test_samples_belong_to_their_pools_and_are_independent_of_row_order(
    spark, data_dir
):
    raw = read_raw(spark, data_dir)
    pools = {
        "any": raw,
        "no_date": audit.find_lines_without_date(raw),
        "parenthesised": audit.find_parenthesised_lines(raw),
    }
    sample = orders.sample_order_lines(spark, data_dir)
    assert sorted(values(sample, "pool")) == list(pools)
    for pool, pool_size, *line in sample.collect():
        pool_rows = pools[pool].select(raw.columns).collect()
        assert pool_size == len(pool_rows) and tuple(line) in pool_rows
    assert_same_rows(
        audit.sample_lines(raw.repartition(5).sortWithinPartitions(F.rand(1))), sample
    )


def test_sample_is_weighted_by_duplicate_count_and_capped_at_pool_size(spark):
    lines = (
        [JANUARY_LINES[0]] * 3000
        + [(f"p{n}", "A", "c", "2016/1/4", "1") for n in range(1000)]
        + [JANUARY_LINES[4]] * 2
    )
    samples = [
        audit.sample_lines(
            table(spark, "order_lines", lines), size=400, seed=seed
        ).collect()
        for seed in (1, 2)
    ]
    assert set(samples[0]) != set(samples[1])
    for sample in samples:
        sample_counts = Counter((row.pool, row.product_code) for row in sample)
        assert Counter(row.pool for row in sample) == {"any": 400, "no_date": 2}
        assert 270 <= sample_counts["any", "Product_0001"] <= 330
        assert all(
            count == 1
            for (_, product), count in sample_counts.items()
            if product != "Product_0001"
        )


def test_distinct_products_are_estimated_within_five_percent(spark):
    lines = spark.range(60_000).selectExpr(
        "concat('p', id % 20011) AS product_code",
        "if(id < 10, 'rare', 'common') AS product_category",
        "date_add(DATE '2015-11-20', int(id / 700)) AS order_day",
        "1L AS n_lines",
    )
    lines_pdf = lines.toPandas()
    estimates = profiling.estimate_distinct_products(lines).collect()
    assert len(estimates) == (4 + 2 + 1) + 3
    for category, period, n_lines, n_products in estimates:
        in_period = lines_pdf.order_day.astype(str).str.startswith(
            "" if period == "all" else period
        )
        products = lines_pdf.product_code[
            in_period & (lines_pdf.product_category == category)
        ]
        assert n_lines == len(products)
        assert n_products == pytest.approx(products.nunique(), rel=0.05)


def test_estimated_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = """SELECT product_category, year(order_day) AS y, list(quantity ORDER BY quantity) AS v
        FROM daily_rows GROUP BY ALL"""
    groups = (
        run_sql(build_statement(sql), data_dir)
        .set_index(["product_category", "y"])
        .v.to_dict()
    )
    estimates = orders.approx_demand_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for category, year, n_rows, *quantiles in estimates:
        sorted_quantities = groups[category, year]
        assert n_rows == len(sorted_quantities) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(sorted_quantities, start=1)
                if value == estimate
            ]
            assert any(
                abs(rank - probability * n_rows) <= 0.002 * n_rows + 1 for rank in ranks
            )


def test_estimated_quantiles_preserve_bigint_precision(spark):
    rows = [("c", nth_sunday(0), quantity) for quantity in (1, 2, 2**53 + 1, 2**60 + 1)]
    daily = create_small_dataframe(
        spark, rows, "product_category string, order_day date, quantity bigint"
    )
    assert profiling.estimate_quantiles(daily, (50, 75, 99)).first()[3:] == (
        2,
        2**53 + 1,
        2**60 + 1,
    )
