"""Test that partition counts scale with input size."""

import os
from datetime import date, datetime, time, timedelta

import pytest

from tests.made_up_tables import write_tables
from weekcast.sources import sizing


@pytest.fixture(scope="module")
def few_orders(tmp_path_factory):
    """Write a small synthetic dataset of order lines and shipments, and return its directory."""
    days = [date(2013, 1, 1) + timedelta(days=n * 37 % 1550) for n in range(600)]
    lines = [
        (f"Product_{n % 5}", f"w{n % 3}", f"c{n % 2}", str(day), str(n % 41))
        for n, day in enumerate(days)
    ]
    tables = {
        "order_lines": lines + lines[::9],
        "lineitem": [
            (n % 5, float(n % 41), datetime.combine(day, time()))
            for n, day in enumerate(days)
        ],
        "part": [(n, f"t{n % 2}") for n in range(5)],
    }
    return write_tables(tmp_path_factory.mktemp("few-orders"), tables)


def test_partition_count_scales_with_input_file_size(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "with space"
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=3).write.parquet(str(input_dir))
    df = spark.read.parquet(str(input_dir))
    n_bytes = sum(map(os.path.getsize, input_dir.glob("*.parquet")))
    assert sizing.estimate_partitions_from_files(df) is None
    for tasks_per_core in (2, 50):
        monkeypatch.setattr(
            sizing, "FILE_BYTES_PER_TASK", n_bytes / ((tasks_per_core - 0.5) * cores)
        )
        assert (
            sizing.estimate_partitions_from_files(df.filter("id > 5"))
            == tasks_per_core * cores
        )
    assert sizing.estimate_partitions_from_files(spark.range(1000)) is None


@pytest.mark.parametrize(("wanted", "given"), [(150, 150), (1000, 200), (8000, 1000)])
def test_repartition_for_aggregation_limits_shuffle_partition_count(
    spark, wanted, given
):
    plan = (
        sizing.repartition_for_aggregation(spark.range(1), wanted, "id")
        ._jdf.queryExecution()
        .analyzed()
    )
    assert plan.numPartitions() == max(given, spark.sparkContext.defaultParallelism)
