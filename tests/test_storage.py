"""Tests for stored tables, the shared work directory and incrementally updated tables."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_panel, run_sql, nth_sunday, values
from weekcast.operators.changes import diff_panels, compute_panel_upserts
from weekcast.operators.panel import build_demand_runs, fill_missing_weeks
from weekcast.plans.incremental import (
    DailyDemandTable,
    WeeklyPanelTable,
    split_into_time_batches,
    upsert_forecasts,
)
from weekcast.queries.archive_sql import STANDING_FORECASTS
from weekcast.queries.deliveries_sql import DAILY_DEMAND_WITH_DELIVERIES
from weekcast.queries.inputs import read_lines
from weekcast.sources import stored_table, workspace
from weekcast.sources.stored_table import (
    StoredTable,
    partition_by_month,
    get_month_partitions,
    read_stored_table,
)
from weekcast.sources.tables import read_table, create_small_dataframe
from weekcast.sources.versions import CommitLog

JANUARY = date(2016, 1, 31)
FEBRUARY = date(2016, 2, 1)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(spark, pairs, "day date, value int")


@pytest.fixture
def monthly(spark, tmp_path, rows):
    table = StoredTable(spark, f"{tmp_path}/with space", partition_by_month("day"))
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2)), batch=0)
    return table


def test_commit_log_tracks_latest_version_and_rejects_duplicates(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    for version in range(10):
        assert commit_log.latest() == version
        commit_log.commit(version + 1, {"text": "é"})
    with pytest.raises(FileExistsError):
        commit_log.commit(10, {})
    assert commit_log.note(10) == {"text": "é"}


def test_upsert_preserves_other_partitions_and_earlier_snapshots(monthly, rows):
    snapshot = monthly.read()
    monthly.upsert(rows((FEBRUARY, 20)), ["day"])
    assert values(monthly.read(), "value", "day") == [1, 20]
    assert values(snapshot, "value", "day") == [1, 2]
    assert set(monthly.read(get_month_partitions([JANUARY])).inputFiles()) < set(
        snapshot.inputFiles()
    )


@pytest.mark.parametrize("write", ["append", "add", "upsert"])
def test_compaction_limits_folder_count_without_rewriting_base_files(
    spark, tmp_path, rows, write
):
    table = StoredTable(spark, str(tmp_path), partition_by_month("day"))
    rng = random.Random(0)
    history = spark.range(30_000).selectExpr(
        f"DATE '{JANUARY}' AS day", "xxhash64(id) AS key", "1L AS value"
    )
    table.replace(history, batch=0)
    base_files = set(table.read().inputFiles())
    changes = [(JANUARY, rng.randrange(5), rng.choice([-1, 1])) for _ in range(50)]
    for batch_id, change in enumerate(changes, start=1):
        key_args = [] if write == "append" else [["day", "key"]]
        getattr(table, write)(
            create_small_dataframe(
                spark, [change], "day date, key bigint, value bigint"
            ),
            *key_args,
            batch_id,
        )

    totals = {
        key: sum(value for _, change_key, value in changes if change_key == key)
        for key in range(5)
    }
    expected = {
        "append": changes,
        "add": [(JANUARY, key, total) for key, total in totals.items() if total],
        "upsert": {change[1]: change for change in changes}.values(),
    }
    stored = read_stored_table(spark, str(tmp_path))
    assert sorted(map(tuple, stored.exceptAll(history).collect())) == sorted(
        expected[write]
    )
    assert stored.count() == 30_000 + len(expected[write]) and base_files < set(
        stored.inputFiles()
    )
    assert (
        len({Path(uri).parent for uri in stored.inputFiles()})
        <= stored_table.MAX_FOLDERS_PER_PARTITION
    )


def test_deleted_keys_stay_deleted_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(30_000).selectExpr("id AS key", "xxhash64(id) AS value"))
    n_deleted = stored_table.MAX_FOLDERS_PER_PARTITION + 1
    for change in [*((key, None) for key in range(n_deleted)), (1, 7)]:
        table.upsert(
            create_small_dataframe(spark, [change], "key bigint, value bigint"), ["key"]
        )
    assert table.read().filter(f"key < {n_deleted}").collect() == [(1, 7)]
    assert table.read().count() == 30_001 - n_deleted


def test_catalog_table_shows_last_published_snapshot(spark, monthly, rows):
    monthly.publish("published")
    monthly.merge(rows((JANUARY, 10)), lambda stored, changes: changes)
    assert values(spark.newSession().table("published"), "value", "day") == [1, 2]
    monthly.publish("published")
    assert_same_rows(
        spark.newSession().table("published"), rows((JANUARY, 10), (FEBRUARY, 2))
    )
    monthly.replace(rows())
    monthly.publish("published")
    assert (
        spark.table("published").isEmpty()
        and spark.table("published").dtypes == rows().dtypes
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch(spark, "test") as materialise:
        (scratch_file,) = (
            Path(uri.removeprefix("file:"))
            for uri in materialise(spark.range(3, numPartitions=1)).inputFiles()
        )
        assert scratch_file.exists()
    assert (
        not scratch_file.exists()
        and spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY) == "false"
    )


def test_merge_can_delete_all_rows_in_partition(monthly, rows):
    monthly.merge(
        rows((JANUARY, 0)),
        lambda stored, changes: stored.join(changes, "day", "left_anti"),
    )
    assert values(monthly.read(), "value") == [2]


def test_append_is_idempotent_per_batch_id(monthly, rows):
    for batch_id in (0, 1, 1):
        monthly.append(rows((JANUARY, 5)), batch_id)
    assert values(monthly.read(), "value", "value") == [1, 2, 5]


def test_uncommitted_write_is_not_visible(monthly, rows, stop_at_commit):
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        monthly.replace(rows((JANUARY, 9)))
    assert values(monthly.read(), "value", "day") == [1, 2]
    monthly.replace(rows((JANUARY, 7)))
    assert values(monthly.read(), "value") == [7]
    assert len(monthly.superseded_folders()) == 2


def test_replace_preserves_unrelated_files_at_table_location(spark, tmp_path, rows):
    (tmp_path / "valuable.txt").write_text("keep")
    table = StoredTable(spark, str(tmp_path))
    table.replace(rows())
    assert table.read().isEmpty() and table.superseded_folders() == []
    assert (tmp_path / "valuable.txt").read_text() == "keep"


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (workspace.create_work_dir(spark, "test") for _ in range(2))
    assert first != second and Path(first).parent == Path(
        workspace.get_checkpoint_dir(spark)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_table_is_broadcast_only_within_row_limit(spark, capsys):
    for max_rows, expect_broadcast in ((10, True), (9, False)):
        workspace.prepare_lookup_table(spark.range(10), max_rows).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast


@pytest.fixture
def daily_table(spark, awkward_data, tmp_path):
    table = DailyDemandTable(spark, str(tmp_path))
    table.start_from(read_lines(spark, awkward_data))
    return table


def test_daily_table_handles_out_of_order_and_replayed_deliveries(
    spark, awkward_data, daily_table
):
    deliveries = read_table(spark, awkward_data, "order_files")
    for batch in [
        *reversed(split_into_time_batches(deliveries, "received_at", 3)),
        deliveries,
    ]:
        daily_table.apply(batch)
    assert_same_rows(
        daily_table.read(), run_sql(DAILY_DEMAND_WITH_DELIVERIES, awkward_data)
    )


@pytest.mark.parametrize("commit", [1, 2])
def test_interrupted_merge_recovers_with_out_of_order_batches(
    spark, awkward_data, daily_table, stop_at_commit, commit
):
    early, middle, late = split_into_time_batches(
        read_table(spark, awkward_data, "order_files"), "received_at", 3
    )
    stop_at_commit(commit)
    with pytest.raises(InterruptedError):
        daily_table.apply(early)
    daily_table.start_from(read_lines(spark, awkward_data))
    for batch in (middle, early, late):
        daily_table.apply(batch)
    assert_same_rows(
        daily_table.read(), run_sql(DAILY_DEMAND_WITH_DELIVERIES, awkward_data)
    )


def test_panel_inserts_updates_and_deletes_are_idempotent(spark, tmp_path):
    table = WeeklyPanelTable(spark, str(tmp_path), min_history=0)
    table.rebuild(
        create_panel(spark, {("kept", "c"): [1, 2], ("withdrawn", "c"): [3, 4]})
    )
    expected = create_panel(spark, {("kept", "c"): [1, 5, 6]})
    changes = table.changes_for(expected)
    assert values(changes, "change_kind", "product_code", "week_end") == [
        "update",
        "insert",
        "delete",
        "delete",
    ]
    for _ in range(2):
        table.apply(changes)
        assert_same_rows(table.read(), expected)
    assert table.changes_for(expected).isEmpty()


def count_written_rows(spark, location: Path) -> int:
    return spark.read.parquet(*map(str, location.rglob("part-*.parquet"))).count()


def test_panel_refresh_writes_only_changed_rows(spark, tmp_path):
    table = WeeklyPanelTable(spark, str(tmp_path), min_history=0)
    series = {(f"p{n}", "c"): [1, 2, 3] for n in range(20)}
    table.rebuild(create_panel(spark, series))
    table.refresh(create_panel(spark, series | {("p0", "c"): [1, 9, 3]}))
    assert count_written_rows(spark, tmp_path) == 61 and table.read().count() == 60


def test_upsert_writes_only_newer_forecasts(spark, given_data, tmp_path):
    archive = read_table(spark, given_data, "forecast_archive")
    upsert_forecasts(archive, str(tmp_path))
    snapshot = read_stored_table(spark, str(tmp_path))
    column_updates = {
        "issued_at": F.expr("issued_at + INTERVAL 1 DAY"),
        "y_pred": F.lit(0.125),
    }
    newer_forecasts = workspace.checkpoint(
        snapshot.limit(3).withColumns(column_updates)
    )
    upsert_forecasts(archive.unionByName(newer_forecasts), str(tmp_path))
    assert count_written_rows(spark, tmp_path) == snapshot.count() + 3
    assert_same_rows(
        read_stored_table(spark, str(tmp_path)).exceptAll(snapshot), newer_forecasts
    )


@pytest.mark.parametrize(
    ("n_earlier", "n_added"), [(120, 60), (120, 3), (0, 60), (120, 0)]
)
def test_incremental_panel_upserts_match_full_panel_diff(spark, n_earlier, n_added):
    rng = random.Random(n_added)

    def generate_weekly_demand(n_rows: int, n_weeks: int):
        keys = {
            (
                f"p{rng.randrange(50)}",
                rng.choice("aab"),
                nth_sunday(rng.randrange(n_weeks)),
            )
            for _ in range(n_rows)
        }
        demand = [(*key, rng.choice([0, 1, -1, 7]), 1) for key in sorted(keys)]
        schema = "product_code string, product_category string, week_end date, order_demand bigint, n_lines bigint"
        return create_small_dataframe(spark, demand, schema)

    existing = generate_weekly_demand(n_earlier, 20)
    added = generate_weekly_demand(n_added, 24)
    combined = (
        existing.union(added)
        .groupBy(existing.columns[:3])
        .sum()
        .toDF(*existing.columns)
    )
    old_panel, new_panel = (
        fill_missing_weeks(build_demand_runs(weekly, 12))
        for weekly in (existing, combined)
    )
    assert_same_rows(
        compute_panel_upserts(existing, added, min_history=12),
        diff_panels(old_panel, new_panel),
    )


def test_stale_replayed_or_interrupted_runs_do_not_overwrite_newer_forecasts(
    spark, awkward_data, tmp_path, stop_at_commit
):
    early, middle, late = split_into_time_batches(
        read_table(spark, awkward_data, "forecast_archive"), "issued_at", 3
    )
    upsert_forecasts(late, str(tmp_path))
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        upsert_forecasts(middle, str(tmp_path))
    for batch in (early, middle, early):
        upsert_forecasts(batch, str(tmp_path))
    assert_same_rows(
        read_stored_table(spark, str(tmp_path)),
        run_sql(STANDING_FORECASTS, awkward_data),
    )
