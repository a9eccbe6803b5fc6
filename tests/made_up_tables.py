"""A small test dataset of edge-case rows. All data, including the corrupted text, is synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import HEADER
from weekcast.sources.tables import SCHEMAS

LAST_SUNDAY = date(2017, 3, 26)

ALL_SCHEMAS = {
    **SCHEMAS,
    "lineitem": "l_partkey bigint, l_quantity double, l_shipdate timestamp_ntz",
    "part": "p_partkey bigint, p_type string",
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

BAD_DATES = [
    None,
    "",
    "  ",
    "NA",
    "2015/2/29",
    "2016/5-12",
    "16/3/4",
    "2016/3",
    "2016/3/4\n",
    "\t2016/3/4",
    "0999/1/1",
]
BAD_QUANTITIES = [
    None,
    "",
    "()",
    "12.5",
    "1,000",
    "1e3",
    "2 500",
    "１２",
    "5\n",
    "\t5",
    "+",
    "9223372036854775808",
]
EDGE_CASE_QUANTITIES = [
    "(100)",
    " (5) ",
    "(10",
    "1(2)3",
    "+50",
    "-7",
    "(-3)",
    "0",
    "007",
    "125 ",
]


def write_rows(path: Path, table_name: str, rows) -> None:
    fields = [column.split() for column in ALL_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, rows_by_table: dict) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table_name in ALL_SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def make_edge_case_tables() -> dict:
    rng = random.Random(7)
    builders = [
        order_lines,
        order_files,
        holiday_pages,
        saved_features,
        forecast_archive,
        search_trials,
    ]
    tables = {builder.__name__: builder(rng) for builder in (*builders, lineitem, part)}
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def order_lines(rng: random.Random) -> list:
    def generate_orders(
        product, category, start_date, end_date, count, warehouses=("A", "B", "Ø")
    ):
        for _ in range(count):
            day = start_date + timedelta(
                days=rng.randrange((end_date - start_date).days + 1)
            )
            date_str = rng.choice(
                [
                    f"{day.year}/{day.month}/{day.day}",
                    day.isoformat(),
                    f" {day:%Y/%m/%d} ",
                ]
            )
            yield product, rng.choice(warehouses), category, date_str, str(
                rng.choice([1, 2, 5, 10, 10, 20, 400])
            )

    def make_order(product, day, quantity, warehouse="A", category="c1"):
        return product, warehouse, category, day.isoformat(), str(quantity)

    start = date(2011, 12, 1)
    rows = [
        *generate_orders(
            "Product_0001", "c1", start, LAST_SUNDAY - timedelta(days=2), 2500
        ),
        *generate_orders("Product_0002", "c1", start, date(2015, 6, 1), 150),
        *generate_orders("Product_0003", "c2", start, date(2014, 8, 1), 200),
        *generate_orders("Product_0003", "C2", date(2014, 6, 1), date(2017, 3, 1), 200),
        *generate_orders(
            "Product_ 4 _x",
            "c2 ",
            date(2013, 1, 1),
            date(2017, 3, 1),
            60,
            warehouses=("A", "a"),
        ),
        *generate_orders("no number", "c1", date(2015, 1, 1), date(2017, 3, 1), 40),
        *generate_orders(
            "no number", "\U0001f4e6", date(2015, 9, 1), date(2017, 3, 1), 40
        ),
        *generate_orders(
            "Product_1234567890", "ｃ", date(2012, 5, 1), date(2017, 3, 1), 80
        ),
        *generate_orders("Product_0008", "c1", date(2016, 2, 1), date(2017, 3, 1), 50),
    ]
    rows += [make_order("Product_0001", date(2016, 3, 1), 3)] * 1500
    rows += [
        make_order("Product_0001", date(1970, 1, 1), 4),
        make_order("Product_0001", date(1500, 2, 28), 4),
        make_order("Product_0001", date(2011, 6, 1), 8_000_000_000),
        make_order("Product_0001", date(2012, 1, 1), 9),
        make_order("Product_0001", date(2016, 1, 2), 6),
        make_order("Product_0001", date(2017, 1, 1), 6),
        make_order("Product_0001", LAST_SUNDAY, 11, category="c2"),
        make_order("Product_0002", LAST_SUNDAY - timedelta(weeks=1), 5, category="c2"),
        make_order(
            "Product_0002", LAST_SUNDAY - timedelta(weeks=4), 8, category="young"
        ),
        make_order("Product_0156", LAST_SUNDAY - timedelta(weeks=155), 1),
        make_order("Product_0157", LAST_SUNDAY - timedelta(weeks=156), 1),
        make_order("Product_0009", date(2013, 4, 5), -30),
        make_order("Product_0009", date(2016, 4, 5), 5),
        make_order("Product_0009", date(2016, 4, 6), -5, warehouse="B"),
        make_order("Product_0009", date(2017, 2, 6), -12),
        make_order("Product_0010", date(2012, 4, 5), 1),
        make_order("Product_0010", date(2016, 4, 5), 9),
        make_order("Product_0010", date(2016, 4, 6), -3, warehouse="B"),
        make_order("Product_0010", date(2016, 4, 7), 0, warehouse="Ø"),
        make_order("Product_0010", date(2016, 4, 12), 0),
    ]
    rows += [("Product_0001", "A", "c1", text, "1") for text in BAD_DATES * 2]
    rows += [
        ("Product_0001", "A", "c1", "2018/1/1", text) for text in BAD_QUANTITIES * 2
    ]
    rows += [
        ("Product_0002", "B", "c1", "2014/2/3", text) for text in EDGE_CASE_QUANTITIES
    ]
    for blank in (None, "") * 2:
        rows += [
            (blank, "A", "c1", "2018/1/1", "1"),
            ("P_1", blank, "c1", "2018/1/1", "(1)"),
        ]
        rows += [("P_1", "A", blank, "x", "y")]
    return [*rows, *[(None,) * 5] * 3]


def order_files(rng: random.Random) -> list:
    def make_line(day="2017/4/3", quantity="5", product="Product_0001"):
        return f"{product},A,c1,{day},{quantity}"

    reordered_header = (
        '\ufeff"Date",Remark,Order_Demand,Warehouse,Product_Category,Product_Code'
    )
    long_remark = '"' + 'a,""b"" ' * 3000 + '"'
    quoted_line = f'2017-04-11,{long_remark},"12 "," A,""1""",c1,Product_0002'
    files = [
        (
            "plain",
            1,
            "\n".join(
                [
                    HEADER,
                    make_line(),
                    make_line(),
                    "",
                    make_line("2016/3/1", "(7)"),
                    HEADER,
                    "a,b",
                    make_line() + ",x",
                ]
            ),
        ),
        (
            "corrected",
            2,
            "\n".join(
                [
                    HEADER,
                    make_line("2017/4/4", "100"),
                    make_line("2017/4/5", "1", "Product_0777"),
                    "",
                ]
            ),
        ),
        (
            "corrected",
            30,
            "\n".join(
                [HEADER, make_line("2017/4/4", "10"), make_line("2017/4/4", "-10"), ""]
            ),
        ),
        ("corrected", 20, "\n".join([HEADER, make_line("2017/4/4", "55")])),
        (
            "emptied",
            3,
            "\n".join([HEADER, make_line("2017/4/6"), make_line("2016/3/1")]),
        ),
        ("emptied", 50, ""),
        ("tied", 4, "\n".join([HEADER, make_line("2017/4/7", "1")])),
        ("tied", 4, "\n".join([HEADER, make_line("2017/4/7", "2")])),
        ("null", 5, None),
        ("header only", 6, HEADER + "\r\n"),
        (
            "wrong header",
            7,
            "\n".join([HEADER.replace("Warehouse", "Site"), make_line()]),
        ),
        ("blank first line", 8, "\n".join(["", HEADER, make_line()])),
        (
            "early",
            9,
            "\n".join(
                [
                    HEADER,
                    make_line("2012/2/1", "3", "Product_0008"),
                    make_line("2011/2/1"),
                    " ",
                ]
            ),
        ),
        (
            "dirty",
            40,
            "\n".join(
                [
                    HEADER,
                    make_line("NA"),
                    make_line(quantity='"1,000"'),
                    make_line(product='""'),
                    ",,,,",
                ]
            ),
        ),
        (
            "quoted",
            45,
            "\r\n".join([reordered_header, quoted_line, "", "2017/4/2,,1,B,c1,P"]),
        ),
    ]
    start = datetime(2017, 4, 1, 23, 30)
    return [
        (file_id, name, start + timedelta(days=days), text)
        for file_id, (name, days, text) in enumerate(files)
    ]


def holiday_pages(rng: random.Random) -> list:
    def render_row(day: date, *cells: str, hours: int = 0) -> str:
        millis = int(
            datetime(day.year, day.month, day.day, hours, tzinfo=UTC).timestamp() * 1000
        )
        return f'<tr id="x" data-date="{millis}"><th>d</th>{"".join(f"<td>{cell}</td>" for cell in cells)}</tr>'

    def render_page(year: int) -> str:
        days = [date(year, 1, 1) + timedelta(days=rng.randrange(365)) for _ in range(5)]
        rows = [
            render_row(
                date(year, 1, 1), "Mon", "<a>New\nYear</a>", "National holiday", ""
            ),
            render_row(
                date(year, 1, 5), "Mon", "Twelfth night", "National holiday", ""
            ),
            render_row(
                date(year, 4, 10),
                "Mon",
                "Spring &amp; more",
                "Flag day, Bank Holiday",
                "&lt;b&gt;",
                "extra",
            ),
            render_row(
                date(year, 12, 31), "Mon", "Eve&#39;s", "\nBank Holiday", hours=23
            ),
            *[render_row(days[0], "Mon", "Twice", "National holiday", "&nbsp;")] * 2,
            render_row(days[1], "Mon", "Wrong case", "Bank holiday", " kept "),
            render_row(days[2], "Mon"),
            '<tr data-date="tba"><td>Mon</td><td>Unknown</td><td>National holiday</td></tr>',
        ]
        ignored_row = render_row(days[3], "Mon", "Decoy", "National holiday")
        return (
            f'<table class="side-table">{ignored_row}</table><table id="t" class="zebra table">{"".join(rows)}</table>'
            f'<table class="table">{ignored_row}</table>'
        )

    fetches = [
        (country, year, 200, render_page(year))
        for country in ("norway", "Norway")
        for year in range(2012, 2019)
    ]
    fetches += [
        ("norway", 2011, 503, None),
        ("norway", 2011, 404, render_page(2011)),
        ("norway", 2013, 200, render_page(2013)),
        ("norway", 2015, 503, render_page(2015)),
        ("Norway", 2014, 200, None),
        ("Norway", 2015, 200, "<p>no table</p>"),
    ]
    return [(fetch_id, *fetch) for fetch_id, fetch in enumerate(fetches)]


def saved_features(rng: random.Random) -> list:
    """Build rows with two identical features, a constant feature, and a category and product seen only in the last year."""
    series = [
        ("Product_0011", "b", 150, 20),
        ("Product_0012", "b", 140, 200),
        ("Product_0012", ' c, "x" ', 100, 60),
        ("007", "", 120, 5),
        ("Product_0014", "B", 130, 0),
        ("Product_0015", "line\nbreak", 57, 90),
        ("Product_0016", "é\\", 110, 400),
        ("Product_0017", "new", 20, 30),
    ]
    rows = []
    for product, category, n_weeks, level in series:
        demand = [
            round(level * (1 + math.sin(week / 8) / 2) * rng.uniform(0.7, 1.3))
            for week in range(n_weeks)
        ]
        if level == 5:
            demand[10], demand[-3] = -4, -2
        for index, label in enumerate(demand):
            week = LAST_SUNDAY - timedelta(weeks=n_weeks - 1 - index)
            lag_52, lag_1, lag_2 = (
                float(demand[index - lag]) if index >= lag else 0.0
                for lag in (52, 1, 2)
            )
            angle = math.tau * week.isocalendar().week / 53
            n_holidays = max(week.toordinal() % 11 - 8, 0)
            cyclic = math.sin(week.year), 0.1, math.sin(angle), math.cos(angle)
            features = (
                lag_52,
                lag_1,
                lag_2,
                lag_52 / 3,
                lag_52 / 3,
                lag_52 * rng.random(),
                *cyclic,
                rng.uniform(0, 1e-3),
                n_holidays,
            )
            rows += [(product, category, week, label, *features)] * max(n_holidays, 1)
    return rows + rows[:1] * 400


def forecast_archive(rng: random.Random) -> list:
    series = [
        ("Product_0001", "c1"),
        ("Product_0003", "c2"),
        ("Product_0003", "C2"),
        ("Product_0009", "c1"),
    ]
    series += [
        ("Product_0010", "c1"),
        *((f"Unknown_{index}", "c1") for index in range(12)),
    ]
    runs = [
        ("linear", 8),
        ("svm", 6),
        ("linear", 2),
        ("extratr", 8),
        ("linear", 0),
        ("failed", 1),
    ]
    rows = []
    for run_index, (family, weeks_back) in enumerate(runs):
        issued_at = datetime(2017, 3, 12, 2, 30) + timedelta(days=run_index)
        origin = LAST_SUNDAY - timedelta(weeks=weeks_back)
        for product, category in series:
            for horizon in range(5):
                prediction = (
                    4.0
                    if product.startswith("Unknown")
                    else rng.choice([None, -2.5, *[rng.uniform(0, 90)] * 4])
                )
                row = (
                    issued_at,
                    family,
                    origin,
                    product,
                    category,
                    origin + timedelta(weeks=horizon),
                )
                rows += [
                    (*row, None if family == "failed" else prediction)
                ] * rng.choice([1, 1, 2])
    return rows


def search_trials(rng: random.Random) -> list:
    rows = []
    for search_id in range(40):
        for family in ("naive", "svm", "extratr"):
            for candidate in range(3):
                for fold in (0, 2, 5):
                    score = rng.choice(
                        [None, -0.5, -0.5, -0.5, -0.25, -0.25, 0.25, -rng.random()]
                    )
                    row = (
                        search_id,
                        family,
                        candidate,
                        fold,
                        f'{{"fold": {fold}}}',
                        score,
                        rng.random(),
                    )
                    rows += [row] * rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
    return rows


def lineitem(rng: random.Random) -> list:
    quantities = [
        1.0,
        2.9,
        30.0,
        30.0,
        -1.9,
        None,
        math.nan,
        math.inf,
        1e19,
        -1e19,
        2.0**63,
    ]
    ship_dates = [
        None,
        *(
            datetime(1995, 11, 1, 23) + timedelta(days=rng.randrange(1500))
            for _ in range(200)
        ),
    ]
    return [
        (
            rng.choice([None, 1, 2, 3, 4, 9]),
            rng.choice(quantities),
            rng.choice(ship_dates),
        )
        for _ in range(500)
    ]


def part(rng: random.Random) -> list:
    return [(1, "SMALL"), (2, "LARGE"), (3, ""), (4, None), (5, "SMALL")]
