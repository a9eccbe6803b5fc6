"""Check Spark execution plans for the properties that keep queries efficient at scale."""

import json
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.models import summary
from weekcast.operators.deliveries import get_current_deliveries
from weekcast.operators.profiling import select_demand
from weekcast.queries import archive, features, models, orders, series
from weekcast.queries.inputs import read_daily
from weekcast.sources.tables import read_table


def executed_nodes(df: DataFrame) -> list:
    """Run a query and list the operators of its final plan and subqueries. A reused shuffle is listed once."""

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk(node.plan())
        return [
            node,
            *(
                op
                for child in to_list(node.children()) + to_list(node.subqueries())
                for op in walk(child)
            ),
        ]

    df.collect()
    return walk(df._jdf.queryExecution().executedPlan())


def rows_read_by_stage(spark, log_dir, job) -> list[int]:
    """Run a job with a dedicated event log and return the number of input rows read by each stage."""
    context, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        job()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    rows_by_stage = Counter()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if "Task Metrics" in event:
            rows_by_stage[event["Stage ID"]] += event["Task Metrics"]["Input Metrics"][
                "Records Read"
            ]
    return list(rows_by_stage.values())


def describe(nodes: list, name_prefix: str) -> list[str]:
    return [
        node.simpleString(100)
        for node in nodes
        if node.nodeName().startswith(name_prefix)
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (orders.clean_order_lines, 0),
        (orders.daily_demand, 1),
        (orders.period_stats, 2),
        (series.weekly_panel, 2),
        (series.future_horizon, 2),
        (series.naive_baseline, 2),
        (features.demand_lags, 2),
        (features.moving_average, 2),
        (features.demand_ewma, 2),
        (features.seasonal_stat_lags, 2),
        (features.category_trend, 3),
        (orders.order_audit_report, 3),
    ],
)
def test_order_lines_are_scanned_and_parsed_once_without_python_udfs(
    spark, given_data, query, shuffles
):
    nodes = executed_nodes(query(spark, given_data))
    assert len(describe(nodes, "Scan parquet")) == 1
    assert (
        sum("hashpartitioning" in text for text in describe(nodes, "Exchange"))
        == shuffles
    )
    assert not any("RLIKE" in text for text in describe(nodes, "Filter"))
    assert not [
        node
        for node in nodes
        if any(name in node.nodeName() for name in ("Python", "Cartesian", "Join"))
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (features.category_trend_legacy, "order_lines"),
        (archive.accuracy_by_demand_pattern, "order_lines"),
        (orders.unforecast_products, "order_lines"),
        (models.train_linear_model, "saved_features"),
    ],
)
def test_multi_stage_job_scans_large_table_once(
    spark, given_data, tmp_path, query, table
):
    rows_read = rows_read_by_stage(
        spark, tmp_path, lambda: query(spark, given_data).collect()
    )
    assert rows_read.count(read_table(spark, given_data, table).count()) == 1


def test_partition_summaries_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(summary, "FAN_IN", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    df = spark.range(1001, numPartitions=8)
    assert (
        len(
            describe(
                executed_nodes(summary.summary_table(df, [F.col("id")], [F.lit(0)])),
                "Exchange",
            )
        )
        == 3
    )
    assert summary.summarise(df, ["id"]).mean == pytest.approx([500])


def test_product_filter_is_pushed_down(spark, given_data):
    plan = (
        select_demand(read_daily(spark, given_data), products=["a", "b"])
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert "In(product_code, [a,b])" in plan.collectLeaves().head().metadata().apply(
        "PushedFilters"
    )


def test_warehouse_weights_year_filter_is_pushed_down(spark, given_data):
    plan = (
        archive.warehouse_weights(spark, given_data)._jdf.queryExecution().sparkPlan()
    )
    assert (
        "StringContains(order_date,2016)"
        in plan.collectLeaves().head().metadata().apply("PushedFilters")
    )


def test_file_contents_are_not_shuffled_when_auto_broadcast_is_disabled(
    spark, given_data
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = executed_nodes(
            get_current_deliveries(read_table(spark, given_data, "order_files"))
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert describe(nodes, "BroadcastHashJoin") and not describe(nodes, "Exchange")


def test_worst_forecast_series_applies_partial_group_limit_before_shuffle(
    spark, given_data
):
    limits = describe(
        executed_nodes(archive.worst_forecast_series(spark, given_data)),
        "WindowGroupLimit",
    )
    assert any(text.endswith("Partial") for text in limits)


def test_linear_scoring_uses_native_expression_with_constant_folded_coefficients(
    spark, given_data
):
    plan = (
        models.score_stored_model(spark, given_data)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "array_position" in plan
    assert not any(name in plan for name in ("from_json", "Python", "Join"))
