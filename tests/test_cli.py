"""End-to-end CLI tests, from argument parsing to stored results."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import HEADER, assert_same_rows, run_sql, values
from weekcast.cli import build_parser, main
from weekcast.queries import archive_sql, deliveries_sql, series_sql, streams_sql
from weekcast.queries.inputs_sql import build_statement
from weekcast.settings import Settings
from weekcast.sources.stored_table import read_stored_table
from weekcast.sources.tables import get_table_path


@pytest.fixture
def inputs(given_data):
    orders_path, pages_path = (
        get_table_path(given_data, name) for name in ("order_lines", "holiday_pages")
    )
    return ["--orders", orders_path, "--holiday-pages", pages_path]


def test_settings_are_exposed_as_cli_options(inputs):
    options = [
        "--output",
        "x",
        "--share-start",
        "2015-01-01",
        "--clip-sigmas",
        "1.5",
        "--no-use-product-number",
    ]
    args = build_parser().parse_args(["warehouses", *inputs, *options])
    assert (args.share_start, args.clip_sigmas, args.use_product_number) == (
        date(2015, 1, 1),
        1.5,
        False,
    )
    assert args.min_history == Settings().min_history


@pytest.mark.parametrize(
    "setting",
    [
        "--horizon-days=6",
        "--horizon-days=400",
        "--trend-weeks=0",
        "--date-spellings=d.m",
    ],
)
def test_rejects_invalid_settings(inputs, setting, capsys):
    with pytest.raises(SystemExit):
        main(["forecast", *inputs, "--output", "unused", setting])
    assert "must" in capsys.readouterr().err


def test_rejects_schema_mismatch_before_writing_output(
    spark, given_data, inputs, tmp_path
):
    with pytest.raises(ValueError, match="lacks warehouse, order_date"):
        main(
            [
                "forecast",
                *inputs,
                "--orders",
                get_table_path(given_data, "saved_features"),
                "--output",
                str(tmp_path),
            ]
        )
    assert not list(tmp_path.iterdir())


def test_forecast(spark, inputs, tmp_path):
    main(["forecast", *inputs, "--output", str(tmp_path), "--horizon-days", "7"])
    assert set(
        values(read_stored_table(spark, f"{tmp_path}/predictions"), "horizon")
    ) == {0, 1}


def test_champion_is_selected_from_requested_families(spark, inputs, tmp_path):
    main(
        [
            "champion",
            *inputs,
            "--output",
            str(tmp_path),
            "--families",
            "linear",
            "log_linear",
            "--folds",
            "3",
        ]
    )
    assert read_stored_table(spark, f"{tmp_path}/trials").count() == 6
    assert set(
        values(read_stored_table(spark, f"{tmp_path}/predictions"), "model_family")
    ) == {"log_linear"}


def test_champion_is_selected_by_recursive_msle(spark, inputs, tmp_path):
    options = ["--families", "naive", "linear", "--measure", "recursive_msle"]
    main(["champion", *inputs, "--output", str(tmp_path), *options])
    trials_pdf = read_stored_table(spark, f"{tmp_path}/trials").toPandas()
    mean_errors = trials_pdf.groupby(["model_family", "params"]).recursive_msle.mean()
    champion = read_stored_table(spark, f"{tmp_path}/predictions").first()
    assert mean_errors[champion.model_family, champion.params] == mean_errors.min()


def test_train_and_score_on_exported_csv_features(spark, given_data, inputs, tmp_path):
    common_args = [
        "--features",
        f"{tmp_path}/features",
        "--format",
        "csv",
        "--model",
        f"{tmp_path}/model",
    ]
    main(["features", *inputs, "--output", f"{tmp_path}/features"])
    main(["train", *common_args])
    main(["score", *common_args, "--output", f"{tmp_path}/scores"])

    features_pdf = brute_force.build_feature_table(given_data)
    expected = features_pdf[brute_force.KEYS].assign(
        y_pred=brute_force.linear_predictions(
            features_pdf[~features_pdf.is_future], features_pdf
        )
    )
    assert_same_rows(
        read_stored_table(spark, f"{tmp_path}/scores"), expected, tolerance=1e-6
    )


def test_load_reports_rejected_rows(spark, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        f"{HEADER}\nP,W,C,2016/1/4,1\nP,W,C,never,2"
    )
    main(["load", "--folder", f"{tmp_path}/inbox", "--output", f"{tmp_path}/out"])
    assert "bad_date" in capsys.readouterr().out
    assert values(read_stored_table(spark, f"{tmp_path}/out/orders"), "quantity") == [1]


def test_update_is_incremental_and_idempotent(spark, awkward_data, tmp_path):
    deliveries = pq.read_table(get_table_path(awkward_data, "order_files"))
    files_path = f"{tmp_path}/files.parquet"
    orders_path = get_table_path(awkward_data, "order_lines")
    for n_received in (len(deliveries) // 2, len(deliveries), len(deliveries)):
        pq.write_table(
            deliveries.sort_by("received_at").slice(0, n_received), files_path
        )
        main(
            [
                "update",
                "--orders",
                orders_path,
                "--order-files",
                files_path,
                "--output",
                str(tmp_path),
            ]
        )
    reference_queries = {
        "daily": deliveries_sql.DAILY_DEMAND_WITH_DELIVERIES,
        "panel": build_statement("FROM new_panel_rows"),
    }
    for name, sql in reference_queries.items():
        stored_df = read_stored_table(spark, f"{tmp_path}/{name}")
        assert_same_rows(stored_df, run_sql(sql, awkward_data)[stored_df.columns])


def test_timeline_is_published_and_overwritten_on_rerun(
    spark, given_data, awkward_data, tmp_path
):
    for data_dir in (given_data, awkward_data):
        source_args = [
            "--orders",
            get_table_path(data_dir, "order_lines"),
            "--archive",
            get_table_path(data_dir, "forecast_archive"),
        ]
        main(
            [
                "timeline",
                *source_args,
                "--output",
                str(tmp_path),
                "--table-prefix",
                "shop_",
            ]
        )
    expected = run_sql(archive_sql.HISTORY_WITH_FORECAST, awkward_data)
    assert_same_rows(spark.newSession().table("shop_timeline"), expected)


def test_upsert(spark, awkward_data, tmp_path):
    main(
        [
            "upsert",
            "--archive",
            get_table_path(awkward_data, "forecast_archive"),
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        read_stored_table(spark, str(tmp_path)),
        run_sql(archive_sql.STANDING_FORECASTS, awkward_data),
    )


@pytest.mark.parametrize(
    ("job", "source", "result", "sql"),
    [
        ("stream-weekly", "order_lines", "weekly", series_sql.WEEKLY_DEMAND),
        ("stream-lags", "order_lines", "lags", streams_sql.NEXT_WEEK_LAGS),
        ("stream-audit", "order_lines", "counts", streams_sql.ORDER_QUALITY),
        ("stream-errors", "order_lines", "errors", streams_sql.FORECAST_ERRORS),
        (
            "stream-files",
            "order_files",
            "log",
            f"SELECT * EXCLUDE (is_current) FROM ({streams_sql.DELIVERY_LOG})",
        ),
    ],
    ids=["weekly", "lags", "audit", "errors", "files"],
)
def test_stream_restart_is_idempotent(
    spark, awkward_data, tmp_path, job, source, result, sql
):
    (tmp_path / "inbox").mkdir()
    shutil.copy(get_table_path(awkward_data, source), tmp_path / "inbox")
    archive_args = (
        ["--archive", get_table_path(awkward_data, "forecast_archive")]
        if job == "stream-errors"
        else []
    )
    for _ in range(2):
        main(
            [
                job,
                "--inbox",
                f"{tmp_path}/inbox",
                "--output",
                f"{tmp_path}/out",
                *archive_args,
            ]
        )
    expected = run_sql(sql, awkward_data)
    assert_same_rows(
        read_stored_table(spark, f"{tmp_path}/out/{result}").select(*expected.columns),
        expected,
    )


def test_query_by_name(spark, given_data, tmp_path):
    main(["query", "naive_baseline", "--data", given_data, "--output", str(tmp_path)])
    assert values(read_stored_table(spark, str(tmp_path)), "scope", "scope") == [
        "all",
        "holdout",
    ]
