"""Export feature tables to CSV for other tools, and read them with schema inference."""

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from weekcast.columns import SERIES_KEYS

# Values may contain newlines and multiline CSV is not splittable, so limit each file to what one task should read.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_feature_csv(features_df: DataFrame, location: str) -> None:
    """Write features to a directory of CSV files, each with a header. The location must not already exist."""
    features_df.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    ).csv(location)


def read_feature_csv(
    spark: SparkSession,
    location: str,
    string_columns: Collection[str] = SERIES_KEYS,
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files with a header, inferring numeric and date types.

    ``string_columns`` are always read as strings, so a code such as ``007`` keeps its leading zeros. A quoted empty
    field is read as an empty string and an unquoted one as null.
    """
    options = {**_CSV_OPTIONS, "multiLine": True, "lineSep": line_sep}
    inferred = spark.read.options(**options, inferSchema=True).csv(location).schema
    schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in string_columns else f
            for f in inferred
        ]
    )
    # Spark also reads quoted empty fields as null unless nullValue is a sentinel that never occurs in the data.
    return (
        spark.read.options(**options, nullValue=uuid.uuid4().hex)
        .schema(schema)
        .csv(location)
    )
