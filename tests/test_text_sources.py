"""Tests for CSV and HTML sources. All files and pages, including the malformed ones, are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import HEADER, assert_same_rows, table, values
from weekcast.operators.deliveries import parse_deliveries
from weekcast.plans.ingest import load_deliveries, load_holidays
from weekcast.sources.feature_csv import read_feature_csv, write_feature_csv
from weekcast.sources.orders import read_delivery_folder, read_orders
from weekcast.sources.stored_table import read_stored_table
from weekcast.sources.tables import read_table, create_small_dataframe

MARCH_24_MILLIS = 1458777600000


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_deliveries_roundtrips_csv_writer_output(spark, quoting):
    rng = random.Random(quoting)
    keys = [
        tuple("".join(rng.choices(',""\\ aé\t#', k=rng.randrange(6))) for _ in range(3))
        for _ in range(500)
    ]
    buffer = io.StringIO()
    header = [
        "Warehouse",
        "Note, unused",
        "Date",
        "Product_Code",
        "Order_Demand",
        "Product_Category",
    ]
    csv.writer(buffer, quoting=quoting).writerows(
        [header, *((w, p + c, "2017/4/3", p, "(5)", c) for p, w, c in keys)]
    )

    records = parse_deliveries(
        table(
            spark,
            "order_files",
            [(1, "a.csv", datetime(2017, 4, 3), buffer.getvalue())],
        )
    )
    actual = records.select(
        "product_code", "warehouse", "product_category", "order_day", "quantity"
    ).collect()
    assert actual == [
        (*(key or None for key in row), date(2017, 4, 3), 5) for row in keys
    ]


def test_load_deliveries_quarantines_raw_records_and_is_idempotent(
    spark, awkward_data, tmp_path
):
    deliveries = read_table(spark, awkward_data, "order_files")
    first_load = load_deliveries(deliveries, str(tmp_path))
    load_deliveries(deliveries, str(tmp_path))
    assert_same_rows(read_stored_table(spark, f"{tmp_path}/orders"), first_load.orders)
    assert_same_rows(
        read_stored_table(spark, f"{tmp_path}/quarantine"), first_load.quarantine
    )
    quarantined = set(first_load.quarantine.select("raw_record", "status").collect())
    assert {
        ("a,b", "malformed"),
        (",,,,", "missing_key"),
        (HEADER, "bad_date"),
        (HEADER, "malformed"),
    } <= quarantined


def test_read_orders_maps_columns_by_header_and_preserves_raw_text(spark, tmp_path):
    header = "\ufeffDate,Order_Demand,Extra,Product_Code,Warehouse,Product_Category"
    (tmp_path / "export.csv").write_bytes(
        f'{header}\r\n2016/1/4, (50) ,x,007,"A,""1""",\r\n'.encode()
    )
    assert read_orders(spark, str(tmp_path), "csv").collect() == [
        ("007", 'A,"1"', None, "2016/1/4", " (50) ")
    ]


def test_read_orders_rejects_export_with_missing_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER.replace("Warehouse", "Site"))
    with pytest.raises(ValueError, match="lacks Warehouse"):
        read_orders(spark, str(tmp_path), "csv")


def test_mismatched_headers_fail_as_export_but_load_as_deliveries(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nP,W,C,2016/1/4,1")
    (tmp_path / "b.csv").write_text(
        "Warehouse,Product_Code,Product_Category,Date,Order_Demand\nW,P,C,2016/1/4,2"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_orders(spark, str(tmp_path), "csv").collect()
    loaded = load_deliveries(
        read_delivery_folder(spark, f"{tmp_path}/*.csv"), f"{tmp_path}/out"
    )
    actual = loaded.orders.select("product_code", "warehouse", "quantity").collect()
    assert set(actual) == {("P", "W", 1), ("P", "W", 2)}


@pytest.mark.parametrize(
    "texts",
    [
        ["", None, " padded ", 'a,"b"', '""', "back\\slash\\"],
        ["two\nlines", "cr\r\nlf", "cr\r", "#1", "\\N", "\t", "é😀"],
        ["007", "1e3", "2016"],
    ],
)
def test_feature_csv_roundtrip_preserves_strings_and_numeric_precision(
    spark, tmp_path, texts
):
    doubles = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -1e7,
        123456789012345680.0,
        math.pi,
    ]
    rows = [
        (text, text, date(2016, 1, 3), 2**62 + 1, number)
        for text in texts
        for number in doubles
    ]
    saved = create_small_dataframe(
        spark,
        rows,
        "product_code string, product_category string, week date, y bigint, x double",
    )
    write_feature_csv(saved, f"{tmp_path}/csv")
    loaded = read_feature_csv(spark, f"{tmp_path}/csv")
    assert loaded.dtypes == saved.dtypes
    assert_same_rows(loaded, saved, rel=0, tolerance=0)


def test_load_holidays_reports_missing_pages(spark, awkward_data, tmp_path, caplog):
    loaded = load_holidays(
        read_table(spark, awkward_data, "holiday_pages"), str(tmp_path)
    )
    assert loaded.missing_pages.collect() == [("norway", 2011, 2, 404)]
    assert "no holiday page" in caplog.text
