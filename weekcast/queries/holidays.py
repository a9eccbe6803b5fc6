"""Queries on holidays and their effect on demand."""

from pyspark.sql import DataFrame, SparkSession

from weekcast.operators import holidays
from weekcast.plans.ingest import load_holidays
from weekcast.queries.inputs import read_pages, read_panel
from weekcast.settings import DEFAULTS
from weekcast.sources.workspace import create_work_dir


def extract_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract holidays from the stored pages, flagging national and bank holidays. Warn if any pages are missing."""
    return load_holidays(
        read_pages(spark, data_dir), create_work_dir(spark, "holidays")
    ).holidays


def missing_holiday_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries and years with no successful fetch, which would be treated as having no holidays."""
    return holidays.missing_pages(read_pages(spark, data_dir))


def holidays_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count national and bank holidays per country and week."""
    return holidays.holidays_per_week(
        holidays.extract_holidays(read_pages(spark, data_dir))
    )


def holiday_week_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's demand in weeks with and without holidays."""
    calendar = holidays.holiday_calendar(read_pages(spark, data_dir), DEFAULTS.country)
    return holidays.demand_by_holiday_count(read_panel(spark, data_dir), calendar)
