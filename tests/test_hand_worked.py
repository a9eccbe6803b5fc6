"""Test reports on a small synthetic dataset against hand-calculated results."""

import csv
from datetime import UTC, date, datetime, timedelta
from math import log

import pytest

from tests.made_up_tables import write_tables
from tests.support import HEADER, nth_sunday, table, values
from weekcast.functions.parsing import COMMON_DATE_FORMATS
from weekcast.operators.cleaning import (
    aggregate_daily_demand,
    parse_lines,
    parse_valid_lines,
)
from weekcast.operators.omissions import recover_dates
from weekcast.queries import (
    archive,
    deliveries,
    features,
    holidays,
    orders,
    searches,
    series,
)
from weekcast.sources.orders import read_orders

# Product P has demand 1, 8, 7 and 3 in weeks -200, 1, 52 and 53, spanning 254 weeks. Q has demand 1 in week 53.
ORDER_LINES = [
    ("P", "A", "c", "2012/3/4", "1"),
    ("P", "A", "c", "2016/1/10", "6"),
    ("P", "B", "c", "2016/1/9", "2"),
    ("P", "A", "c", "2017/1/1", "7"),
    ("P", "A", "c", "2017/1/8", "(1)"),
    ("P", "A", "c", "2017-01-08", "1"),
    ("P", "B", "c", "2017/1/8", "1"),
    ("Q", "A", "c", "2017/1/8", "1"),
    (None, "A", "c", "2017/1/8", "1"),
    ("P", "A", "c", "01.10.2016", "5"),
    ("R", "A", "c", "2017/1/8", "many"),
]
# (origin week, product, target week, prediction)
FORECASTS = [
    (51, "P", 52, 3.0),
    (51, "P", 53, 15.0),
    (52, "P", 53, 7.0),
    (52, "P", 54, -2.0),
    (52, "Q", 53, 1.0),
    (52, "Z", 53, None),
]
LOG_2_SQUARED = log(2) ** 2


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    epoch_ms = int(datetime(2016, 1, 6, tzinfo=UTC).timestamp() * 1000)
    holiday_html = f'<tr data-date="{epoch_ms}"><td>Wed</td><td>Feast</td><td>National holiday</td><td></td></tr>'
    files = [("a", 10, 99), ("a", 17, 5), ("b", 16, 2)]
    scores = {0: (-1.0, -3.0), 1: (-0.5, None), 2: (-2.0, -2.0)}
    last_shipment = datetime(1996, 1, 1) + timedelta(weeks=156)
    tables = {
        "order_lines": ORDER_LINES,
        "holiday_pages": [
            (1, "norway", 2016, 200, f'<table class="table">{holiday_html * 2}</table>')
        ],
        "order_files": [
            (day, name, datetime(2017, 4, day), f"{HEADER}\nP,A,c,2017/4/3,{quantity}")
            for name, day, quantity in files
        ],
        "forecast_archive": [
            (
                datetime(2017, 1, 1, 0, origin),
                "linear",
                nth_sunday(origin),
                product,
                "c",
                nth_sunday(week),
                predicted,
            )
            for origin, product, week, predicted in FORECASTS * 2
        ],
        "search_trials": [
            (1, "svm", candidate_no, fold, f"point {candidate_no}", score, 1.0 + fold)
            for candidate_no, fold_scores in scores.items()
            for fold, score in enumerate(fold_scores)
        ],
        "lineitem": [
            (1, 3.9, datetime(1996, 1, 1)),
            (1, 1.0, last_shipment),
            (2, 9.0, last_shipment),
        ],
        "part": [(1, "t"), (2, "t")],
    }
    return write_tables(tmp_path_factory.mktemp("by_hand"), tables)


@pytest.mark.parametrize(
    ("query", "condition", "columns", "expected"),
    [
        (
            orders.order_audit_report,
            "true",
            "*",
            [(11, 1, 1, 1, 1, 1, 8, 7, 2, 2, 1, nth_sunday(-200), nth_sunday(53), 20)],
        ),
        (
            orders.series_coverage,
            "true",
            "active_weeks span_weeks longest_gap_weeks",
            [(1, 1, 0), (4, 254, 200)],
        ),
        (
            orders.recover_order_dates,
            "true",
            "*",
            [("P", "A", "c", nth_sunday(1), 1, 5, 11)],
        ),
        (
            orders.unforecast_products,
            "true",
            "*",
            [("Q", "short_history", 1, 1, 1 / 19), ("R", "no_valid_line", 0, 0, 0)],
        ),
        (
            deliveries.late_order_report,
            "true",
            "*",
            [("A", date(2017, 4, 9), 2, 7, 1, 5, 8)],
        ),
        (
            holidays.holiday_week_demand,
            "true",
            "*",
            [("c", 0, 253, 11 / 253, 1), ("c", 2, 1, 8, 8 * 253 / 11)],
        ),
        (
            series.shipments_naive_baseline,
            "true",
            "*",
            [(1, 157, (2 * log(4) ** 2 + LOG_2_SQUARED) / 157)],
        ),
        (
            archive.worst_forecast_series,
            "true",
            "*",
            [("c", 1, "P", 2, LOG_2_SQUARED), ("c", 2, "Q", 1, 0)],
        ),
        (
            archive.allocation_backtest,
            "true",
            "*",
            [(None, 0, 1, 1), ("A", 10, 7.5, 3), ("B", 1, 2.5, 2)],
        ),
        (
            features.seasonal_stat_lags,
            "lag_median_pre_weekofyear IS NOT NULL",
            "*",
            [
                ("P", "c", nth_sunday(-148), 1, 1, 1),
                ("P", "c", nth_sunday(53), 4, 2, 6),
            ],
        ),
        (
            archive.forecast_accuracy,
            "true",
            "horizon n_scored n_missing msle mae bias",
            [
                (1, 3, 1, 2 * LOG_2_SQUARED / 3, 8 / 3, 0),
                (2, 1, 0, log(4) ** 2, 12, 12),
            ],
        ),
        (
            archive.accuracy_by_demand_pattern,
            "true",
            "pattern n_scored msle mae",
            [("intermittent", 2, LOG_2_SQUARED, 4), ("smooth", 1, 0, 0)],
        ),
        (
            archive.history_with_forecast,
            "week_end >= '2017-01-01'",
            "week_end kind demand",
            [
                (nth_sunday(52), "actual", 7),
                (nth_sunday(53), "actual", 3),
                (nth_sunday(54), "forecast", 0),
            ],
        ),
        (
            series.baseline_comparison,
            "rule != 'ewma'",
            "rule mae",
            [
                ("last_week", 27 / 53),
                ("last_year", 20 / 53),
                ("trailing_mean", 25 / 53),
                ("zero", 18 / 53),
            ],
        ),
        (
            series.aggregation_level_errors,
            "(entity, grain) IN (('category', 'month'), ('product', 'week'))",
            "n_rows zero_share msle",
            [
                (
                    59,
                    56 / 59,
                    (2 * LOG_2_SQUARED + 2 * log(9) ** 2 + log(12) ** 2) / 59,
                ),
                (
                    255,
                    250 / 255,
                    (4 * LOG_2_SQUARED + 2 * log(9) ** 2 + log(8) ** 2) / 255,
                ),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_report_matches_expected_rows(spark, data, query, condition, columns, expected):
    result = query(spark, data).filter(condition).select(columns.split())
    assert [tuple(row) for row in result.orderBy(result.columns).collect()] == [
        pytest.approx(row) for row in expected
    ]


def test_validation_report_selects_first_best_complete_candidate(spark, data):
    assert searches.validation_report(spark, data).collect() == [
        (1, "svm", 0, "point 0", [1, 3], 2, 1.5)
    ]


def test_aggregates_csv_export_to_daily_demand(spark, tmp_path):
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows(
            row[::-1] for row in [HEADER.split(","), *ORDER_LINES]
        )
    daily_df = aggregate_daily_demand(
        parse_valid_lines(read_orders(spark, f"{tmp_path}/export.csv", "csv"))
    )
    assert values(daily_df, "quantity", "order_day", "product_code", "warehouse") == [
        1,
        2,
        6,
        7,
        2,
        1,
        1,
    ]


def test_date_parsing_uses_first_format_that_yields_valid_date(spark):
    expected_dates = {
        " 17.03.2015 ": date(2015, 3, 17),
        "4-3-2016": date(2016, 4, 3),
        "20160704T23:59:59": date(2016, 7, 4),
        "2016-01-04 00:00:00": date(2016, 1, 4),
        "2016/1/5": date(2016, 1, 5),
    }
    expected_dates |= dict.fromkeys(
        [
            "16/3/4",
            "2016/5-12",
            "2015/2/29",
            "2016.1.4",
            "1.2/2016",
            "2016-1-4 24:00:00",
        ]
    )
    expected_dates |= dict.fromkeys(["20160704\n", None])
    raw_df = table(
        spark, "order_lines", [("P", "A", "c", text, "1") for text in expected_dates]
    )
    assert (
        dict(
            parse_lines(raw_df, COMMON_DATE_FORMATS)
            .select("order_date", "order_day")
            .collect()
        )
        == expected_dates
    )
    assert recover_dates(raw_df).n_without_day == 8
    assert values(recover_dates(raw_df, ["d-m-y"]).daily, "order_day") == [
        date(2016, 3, 4)
    ]
