"""The command line: ``python -m weekcast <job> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekcast.columns import IS_FUTURE
from weekcast.models.selection import (
    GRIDS,
    MEASURES,
    grid_candidates,
    random_candidates,
)
from weekcast.models.store import save_model
from weekcast.operators import archive
from weekcast.operators.cleaning import parse_valid_lines
from weekcast.operators.features import get_history_rows, deduplicate_features
from weekcast.operators.panel import build_demand_runs, aggregate_weekly_demand
from weekcast.operators.trials import search_report
from weekcast.plans.forecast import (
    CHAMPION_FOLDS,
    features_from_orders,
    forecast_by_warehouse,
    forecast_with_champion,
    forecast_with_explanation,
    run_forecast,
)
from weekcast.plans.incremental import (
    DailyDemandTable,
    WeeklyPanelTable,
    upsert_forecasts,
)
from weekcast.plans.ingest import load_deliveries
from weekcast.plans.scheduled import run_scheduled_forecast
from weekcast.plans.training import (
    hold_competition,
    log_search,
    score_features,
    store_family_winners,
    train_linear,
)
from weekcast.queries.catalogue import get_available_queries
from weekcast.session import build_session
from weekcast.settings import Settings
from weekcast.sources.feature_csv import read_feature_csv, write_feature_csv
from weekcast.sources.orders import FILE_FORMATS, read_delivery_folder, read_orders
from weekcast.sources.stored_table import read_stored_table, overwrite_stored_table
from weekcast.sources.tables import read_parquet, stream_parquet
from weekcast.sources.workspace import checkpoint
from weekcast.streaming.audit import track_order_quality
from weekcast.streaming.deliveries import ingest_deliveries
from weekcast.streaming.demand import (
    track_forecast_errors,
    track_next_week_lags,
    track_weekly_demand,
)
from weekcast.streaming.scoring import score_stream

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

LOCATIONS = {
    "orders": "raw order lines",
    "order-files": "Parquet table of delivered order files",
    "holiday-pages": "Parquet table of stored holiday pages",
    "features": "feature table",
    "folder": "folder of delivered CSV files",
    "inbox": "folder in which Parquet files arrive",
    "archive": "Parquet table of the forecasts of earlier runs",
    "model": "stored model",
    "trials": "stored trials of a search",
    "work": "where the stages of each run are kept",
    "output": "where results are stored",
}


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and store the linear model, and forecast the coming weeks."""
    return run_forecast(
        spark, args.orders, args.holiday_pages, args.output, args.format, args.settings
    )


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast with the linear model, and show what each group of inputs adds to each forecast."""
    return forecast_with_explanation(
        *_read_orders_and_holiday_pages(spark, args), args.output, args.settings
    )


def timeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish each product's actual demand followed by its standing forecast, for a dashboard."""
    runs = build_demand_runs(
        aggregate_weekly_demand(
            _read_valid_lines(spark, args), args.settings.first_year
        ),
        args.settings.min_history,
    )
    standing = archive.get_latest_forecasts(
        read_parquet(spark, args.archive, "forecast_archive")
    )
    return overwrite_stored_table(
        archive.build_demand_timeline(runs, standing),
        args.output,
        f"{args.settings.table_prefix}timeline",
    )


def warehouses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Forecast the coming weeks for each product at each warehouse."""
    return forecast_by_warehouse(
        *_read_orders_and_holiday_pages(spark, args), args.output, args.settings
    )


def champion(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune the model families and forecast with the winner."""
    candidates = grid_candidates({family: GRIDS[family] for family in args.families})
    raw, pages = _read_orders_and_holiday_pages(spark, args)
    return forecast_with_champion(
        raw, pages, args.output, candidates, args.folds, args.settings, args.measure
    )


def scheduled(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add deliveries to the history, retrain and publish; resumes if started again."""
    inputs = args.orders, args.order_files, args.holiday_pages
    return run_scheduled_forecast(
        spark, *inputs, args.work, args.output, args.format, args.settings
    )


def features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the feature table to a new folder of CSV files."""
    table = features_from_orders(
        *_read_orders_and_holiday_pages(spark, args), args.settings
    ).rows
    write_feature_csv(table, args.output)
    return table


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the linear model on a feature table, store it and show its holdout error."""
    training = train_linear(_load_labelled_rows(spark, args), args.settings)
    save_model(spark, training.model, args.model)
    return training.report()


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Try random parameters on a feature table; store the trials and each family's best model, and report."""
    rows = checkpoint(_load_labelled_rows(spark, args))
    candidates = random_candidates(seed=args.seed)
    competition = hold_competition(rows, candidates, args.folds, settings=args.settings)
    store_family_winners(competition, args.output)
    return search_report(log_search(competition, f"{args.output}/trials"))


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show each family's best candidate and its place from the stored trials of a search, without fitting again."""
    return search_report(read_stored_table(spark, args.trials))


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a feature table with a stored model."""
    return overwrite_stored_table(
        score_features(_load_feature_rows(spark, args), args.model), args.output
    )


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a folder of delivered CSV files and show the records that were set aside."""
    return load_deliveries(
        read_delivery_folder(spark, args.folder), args.output
    ).quarantine


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge new and corrected deliveries into the stored daily demand, and refresh the weekly panel."""
    daily = DailyDemandTable(spark, args.output, args.settings.date_spellings)
    daily.start_from(_read_valid_lines(spark, args))
    daily.apply(read_parquet(spark, args.order_files, "order_files"))
    panel = WeeklyPanelTable(spark, f"{args.output}/panel", args.settings.min_history)
    panel.refresh(aggregate_weekly_demand(daily.read(), args.settings.first_year))
    return panel.read()


def upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fold forecast runs into the table of the newest prediction for every series and week."""
    upsert_forecasts(read_parquet(spark, args.archive, "forecast_archive"), args.output)
    return read_stored_table(spark, args.output)


def stream_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the records of arriving deliveries exactly once, and keep a log of them."""
    return ingest_deliveries(
        _read_inbox_stream(spark, args, "order_files"), args.output, args.interval
    )


def stream_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the dirty and repeated ones among arriving order lines."""
    return track_order_quality(
        _read_inbox_stream(spark, args, "order_lines"), args.output, args.interval
    )


def stream_weekly(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep weekly demand current as order lines arrive."""
    return track_weekly_demand(
        _read_inbox_stream(spark, args, "order_lines"),
        args.output,
        args.settings,
        args.interval,
    )


def stream_lags(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the coming week's lags ready as order lines arrive."""
    return track_next_week_lags(
        _read_inbox_stream(spark, args, "order_lines"),
        args.output,
        args.settings,
        args.interval,
    )


def stream_errors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare arriving order lines with the standing forecasts."""
    runs = read_parquet(spark, args.archive, "forecast_archive")
    return track_forecast_errors(
        _read_inbox_stream(spark, args, "order_lines"), runs, args.output, args.interval
    )


def stream_scores(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score arriving feature rows with a stored model."""
    return score_stream(
        _read_inbox_stream(spark, args, "saved_features"),
        args.model,
        args.output,
        args.interval,
    )


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    result = get_available_queries()[args.name](spark, args.data)
    return overwrite_stored_table(result, args.output) if args.output else result


def build_parser() -> argparse.ArgumentParser:
    """The parser of all jobs."""
    parser = argparse.ArgumentParser(
        prog="weekcast", description="Weekly demand forecasting on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; leave out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Job, *locations: str, with_settings: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in locations:
            command.add_argument(
                f"--{name}", required=True, metavar="LOCATION", help=LOCATIONS[name]
            )
        if locations[:1] in (("orders",), ("features",)):
            command.add_argument(
                "--format",
                choices=FILE_FORMATS,
                default="parquet",
                help=f"of --{locations[0]}",
            )
        if "inbox" in locations:
            command.add_argument(
                "--interval",
                help="keep running, such as every '5 minutes'; default: catch up once",
            )
            command.add_argument(
                "--files-per-batch",
                type=int,
                metavar="N",
                help="default: all that have arrived",
            )
        if with_settings:
            _add_settings_arguments(command)
        return command

    for job in (forecast, explain, warehouses, features):
        add(job, "orders", "holiday-pages", "output")
    command = add(champion, "orders", "holiday-pages", "output")
    command.add_argument(
        "--families", nargs="+", choices=GRIDS, default=list(GRIDS), help="default: all"
    )
    command.add_argument(
        "--folds",
        type=int,
        default=CHAMPION_FOLDS,
        help="of holdout length; default: %(default)s",
    )
    command.add_argument(
        "--measure",
        choices=MEASURES,
        default="msle",
        help="picks the winner; default: %(default)s",
    )
    add(timeline, "orders", "archive", "output")
    add(scheduled, "orders", "order-files", "holiday-pages", "work", "output")
    add(train, "features", "model")
    command = add(search, "features", "output")
    command.add_argument("--seed", type=int, default=0, help="default: %(default)s")
    command.add_argument(
        "--folds", type=int, default=2, help="of four weeks; default: %(default)s"
    )
    add(report, "trials", with_settings=False)
    add(score, "features", "model", "output", with_settings=False)
    add(load, "folder", "output", with_settings=False)
    add(update, "orders", "order-files", "output")
    add(upsert, "archive", "output", with_settings=False)

    for job in (stream_weekly, stream_lags):
        add(job, "inbox", "output")
    for job in (stream_files, stream_audit):
        add(job, "inbox", "output", with_settings=False)
    add(stream_errors, "inbox", "archive", "output", with_settings=False)
    add(stream_scores, "inbox", "model", "output", with_settings=False)

    command = add(query, with_settings=False)
    command.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument(
        "--data",
        required=True,
        metavar="LOCATION",
        help="folder holding <table>.parquet",
    )
    command.add_argument("--output", metavar="LOCATION", help=LOCATIONS["output"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and show the first rows of its result."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.settings = Settings(
            **{s.name: getattr(args, s.name, s.default) for s in fields(Settings)}
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weekcast").setLevel(logging.INFO)
    args.job(build_session(args.master), args).show(truncate=False)


def _add_settings_arguments(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("settings")
    parsing = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat},
        tuple[str, ...]: {
            "type": lambda text: tuple(text.split(",")),
            "metavar": "A,B,...",
        },
    }
    for setting in fields(Settings):
        options = parsing.get(setting.type, {"type": setting.type})
        flag = "--" + setting.name.replace("_", "-")
        group.add_argument(
            flag, default=setting.default, help="default: %(default)s", **options
        )


def _read_orders_and_holiday_pages(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, args.orders, args.format), read_parquet(
        spark, args.holiday_pages, "holiday_pages"
    )


def _read_valid_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return parse_valid_lines(
        read_orders(spark, args.orders, args.format),
        spellings=args.settings.date_spellings,
    )


def _load_feature_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rows = (
        read_feature_csv(spark, args.features)
        if args.format == "csv"
        else spark.read.parquet(args.features)
    )
    return deduplicate_features(rows)


def _load_labelled_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rows = _load_feature_rows(spark, args)
    return get_history_rows(rows) if IS_FUTURE in rows.columns else rows


def _read_inbox_stream(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    return stream_parquet(spark, args.inbox, table, args.files_per_batch)
