"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "order_lines": """
        product_code string, warehouse string, product_category string, order_date string, order_demand string""",
    "order_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "holiday_pages": "fetch_id bigint, country string, page_year int, http_status int, html string",
    "saved_features": """
        product_code string, product_category string, week_end date, order_demand bigint,
        y_lag_pre_year double, y_lag_pre_oneweek double, y_lag_pre_twoweek double,
        lag_median_pre_weekofyear double, lag_min_pre_weekofyear double, lag_max_pre_weekofyear double,
        sin_year double, cos_year double, sin_weekofyear double, cos_weekofyear double,
        y_avg_sma double, n_holidays bigint""",
    "forecast_archive": """
        issued_at timestamp_ntz, model_family string, origin_week date,
        product_code string, product_category string, week_end date, y_pred double""",
    "search_trials": """
        search_id bigint, model_family string, candidate_no int, fold_no int,
        params string, test_score double, fit_seconds double""",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(get_table_path(data_dir, table_name))


def read_parquet(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet with the named table's schema. Raise on missing columns, which Spark would read as nulls."""
    df = spark.read.parquet(location)
    schema = StructType.fromDDL(SCHEMAS[table_name])
    require_columns([column.lower() for column in df.columns], schema.names, location)
    return df.to(schema)


def require_columns(
    columns: Collection[str], required: Iterable[str], location: str
) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    if missing := [name for name in required if name not in columns]:
        raise ValueError(f"the input at {location} lacks {', '.join(missing)}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from ``data_dir`` as a Parquet file stream."""
    # The file stream source rejects a plain path to a single file, but accepts a glob that matches only that path.
    return stream_parquet(
        spark,
        get_table_path(data_dir, f"{{{table_name}}}"),
        table_name,
        files_per_batch,
    )


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small driver-side collection, such as model weights or trial scores."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
