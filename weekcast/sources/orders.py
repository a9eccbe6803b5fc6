"""Read raw order lines from a Parquet table or a CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from weekcast.columns import CATEGORY, PRODUCT, RAW_DATE, RAW_QUANTITY, WAREHOUSE
from weekcast.sources.tables import read_parquet, require_columns

# Maps order CSV header names to internal column names.
CSV_COLUMNS = {
    "Product_Code": PRODUCT,
    "Warehouse": WAREHOUSE,
    "Product_Category": CATEGORY,
    "Date": RAW_DATE,
    "Order_Demand": RAW_QUANTITY,
}

FILE_FORMATS = ("parquet", "csv")


def read_orders(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw order lines with all five columns as strings."""
    if file_format == "parquet":
        return read_parquet(spark, location, "order_lines")
    if file_format == "csv":
        return read_order_csv(spark, location)
    raise ValueError(
        f"unknown order format {file_format!r}; expected one of {FILE_FORMATS}"
    )


def read_order_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV export of any size. All files must share one header, which lists the five columns in any order.

    All columns are read as strings, without inference, so cleaning receives the raw values. A mismatched header
    fails the read instead of misaligning columns; ingest files with differing headers as deliveries.
    """
    options = {"header": True, "escape": '"', "enforceSchema": False}
    header = spark.read.options(**options).csv(location).columns
    require_columns(header, CSV_COLUMNS, location)
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = spark.read.options(**options).schema(schema).csv(location)
    return raw_df.select(
        *(F.col(name).alias(column) for name, column in CSV_COLUMNS.items())
    )


def read_delivery_folder(spark: SparkSession, location: str) -> DataFrame:
    """Recursively read a landing directory's UTF-8 files as deliveries, using modification time as ``received_at``."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
        .select(
            F.xxhash64("path", "modificationTime").alias("file_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias(
                "received_at"
            ),
            F.col("content").cast("string").alias("csv_text"),
        )
    )
