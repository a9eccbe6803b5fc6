"""Order file deliveries: CSV files that may be resent, with the latest delivery superseding earlier ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.columns import DAILY_KEYS, DAY, N_LINES, QUANTITY, STATUS, WAREHOUSE, WEEK
from weekcast.functions.calendar import week_end
from weekcast.functions.delimited import split_csv_fields, split_csv_lines
from weekcast.functions.expressions import evaluate_once
from weekcast.operators.cleaning import VALID, get_line_status, parse_lines
from weekcast.sources.orders import CSV_COLUMNS
from weekcast.sources.workspace import prepare_lookup_table

FILE_ID = "file_id"
FILE_NAME = "file_name"
RECEIVED_AT = "received_at"
RAW_RECORD = "raw_record"
MALFORMED = "malformed"

MAX_BROADCAST_IDS = 4_000_000


def arrival_sort_key() -> Column:
    """Return the sort key for deliveries of the same file name: arrival time, then file ID."""
    return F.struct(RECEIVED_AT, FILE_ID)


def get_latest_arrivals(deliveries: DataFrame) -> DataFrame:
    """Return the arrival time and ID of the latest delivery per file name, without reading the file contents."""
    return (
        deliveries.groupBy(FILE_NAME)
        .agg(F.max(arrival_sort_key()).alias("last"))
        .select(FILE_NAME, "last.*")
    )


def get_current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate deliveries by file name, keeping the latest."""
    return filter_deliveries_by_id(deliveries, get_latest_arrivals(deliveries))


def filter_deliveries_by_id(
    deliveries: DataFrame, included_ids: DataFrame
) -> DataFrame:
    """Return the deliveries whose ``file_id`` is in ``included_ids``.

    Uses an anti join on the excluded IDs, which are usually far fewer. As long as their count is within the broadcast
    limit, the file contents are not shuffled.
    """
    excluded_ids = deliveries.select(FILE_ID).join(
        included_ids.select(FILE_ID), FILE_ID, "left_anti"
    )
    return deliveries.join(
        prepare_lookup_table(excluded_ids, MAX_BROADCAST_IDS), FILE_ID, "left_anti"
    )


def mark_current(deliveries: DataFrame) -> DataFrame:
    """Add ``is_current``, which is true for the latest delivery of each file name."""
    current = get_latest_arrivals(deliveries).select(
        FILE_ID, F.lit(True).alias("is_current")
    )
    return deliveries.join(current, FILE_ID, "left").fillna({"is_current": False})


def parse_deliveries(
    deliveries: DataFrame, *extra_columns: str, spellings: Sequence[str] = ()
) -> DataFrame:
    """Parse each CSV record into a typed row with ``file_id``, ``status``, ``raw_record`` and any ``extra_columns``.

    Each file's header is matched against the declared order columns. A record is ``malformed``, with null values,
    if the header is missing one of those columns or the record's field count differs from the header's.
    """
    lines = F.col("lines")
    positions = F.col("positions")
    is_well_formed = F.col("well_formed")
    raw_columns = {
        column: F.when(
            is_well_formed, F.nullif(F.get("fields", positions[index]), F.lit(""))
        )
        for index, column in enumerate(CSV_COLUMNS.values())
    }
    records = (
        deliveries.withColumn("lines", split_csv_lines(F.col("csv_text")))
        .withColumn("header", split_csv_fields(lines[0]))
        .withColumn(
            "positions",
            F.array(
                *(
                    F.array_position("header", name).cast("int") - 1
                    for name in CSV_COLUMNS
                )
            ),
        )
        .withColumn("width", F.when(F.array_min(positions) >= 0, F.size("header")))
        .withColumn(RAW_RECORD, F.explode(F.slice(lines, 2, F.size(lines))))
        .filter(F.col(RAW_RECORD) != "")
        .withColumn("fields", split_csv_fields(F.col(RAW_RECORD)))
        .withColumn("well_formed", F.size("fields") == F.col("width"))
        .select("*", evaluate_once(raw_columns))
    )
    status = F.when(is_well_formed, get_line_status()).otherwise(MALFORMED)
    parsed = parse_lines(records, spellings)
    return parsed.select(
        FILE_ID, *extra_columns, *DAILY_KEYS, QUANTITY, status.alias(STATUS), RAW_RECORD
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return the valid records with their source file ID."""
    return records.filter(F.col(STATUS) == VALID).drop(STATUS, RAW_RECORD)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the invalid records with their raw text and rejection reason."""
    return records.filter(F.col(STATUS) != VALID)


def build_delivery_log(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return record counts and the total valid quantity for each delivery, including empty deliveries."""
    is_valid = F.col(STATUS) == VALID
    counts = records.groupBy(FILE_ID).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col(STATUS) == MALFORMED).alias("n_malformed"),
        F.count_if(is_valid).alias("n_valid"),
        F.sum(F.when(is_valid, F.col(QUANTITY))).alias("valid_quantity"),
    )
    return (
        deliveries.select(FILE_ID, FILE_NAME, RECEIVED_AT)
        .join(counts, FILE_ID, "left")
        .fillna(0)
    )


def summarise_late_arrivals(deliveries: DataFrame, grace_days: int = 7) -> DataFrame:
    """Summarise valid and late-arriving records (over ``grace_days`` after the week ended) per warehouse and week."""
    week = week_end(F.col(DAY))
    delay_days = F.datediff(F.to_date(RECEIVED_AT), week)
    return (
        get_accepted_records(parse_deliveries(deliveries, RECEIVED_AT))
        .groupBy(WAREHOUSE, week.alias(WEEK))
        .agg(
            F.count("*").alias(N_LINES),
            F.sum(QUANTITY).alias(QUANTITY),
            F.count_if(delay_days > grace_days).alias("n_late"),
            F.sum(F.when(delay_days > grace_days, F.col(QUANTITY)).otherwise(0)).alias(
                "late_quantity"
            ),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
