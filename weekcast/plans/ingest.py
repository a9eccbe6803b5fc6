"""Ingest delivered order files and stored holiday pages into tables, quarantining invalid records."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from weekcast.operators.deliveries import (
    get_accepted_records,
    get_current_deliveries,
    parse_deliveries,
    get_rejected_records,
)
from weekcast.operators.holidays import extract_holidays, missing_pages
from weekcast.sources.stored_table import overwrite_stored_table
from weekcast.sources.workspace import cached

log = logging.getLogger(__name__)


class LoadedOrders(NamedTuple):
    """The stored valid records, and the quarantined records with their status and raw text."""

    orders: DataFrame
    quarantine: DataFrame


class LoadedHolidays(NamedTuple):
    """The stored holidays, and the countries and years for which no page could be fetched."""

    holidays: DataFrame
    missing_pages: DataFrame


def load_deliveries(
    deliveries: DataFrame, output_dir: str, spellings: Sequence[str] = ()
) -> LoadedOrders:
    """Parse each file's current delivery into the ``orders`` and ``quarantine`` tables, overwriting earlier loads."""
    with cached(
        parse_deliveries(get_current_deliveries(deliveries), spellings=spellings)
    ) as records:
        return LoadedOrders(
            orders=overwrite_stored_table(
                get_accepted_records(records), f"{output_dir}/orders"
            ),
            quarantine=overwrite_stored_table(
                get_rejected_records(records), f"{output_dir}/quarantine"
            ),
        )


def load_holidays(pages: DataFrame, output_dir: str) -> LoadedHolidays:
    """Write the ``holidays`` and ``missing_pages`` tables.

    Logs a warning if any page is missing, since its year would be treated as having no holidays.
    """
    missing = overwrite_stored_table(
        missing_pages(pages), f"{output_dir}/missing_pages"
    )
    if n_missing := missing.count():
        log.warning(
            "%d requested years have no holiday page; see %s/missing_pages",
            n_missing,
            output_dir,
        )
    return LoadedHolidays(
        overwrite_stored_table(extract_holidays(pages), f"{output_dir}/holidays"),
        missing,
    )
