"""Parse typed values from raw order line fields. Malformed input returns null and never fails a job."""

import re
from collections.abc import Sequence
from datetime import MAXYEAR
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts accept values that are invalid in an order line (tabs, a bare year, a time), so check the format first.
_DATE_PATTERN = r"\A *[1-9]\d{3}([/-])\d\d?\1\d\d? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_PRODUCT_CODE_PATTERN = r"\A[^_]*+_ *\d{1,9} *(?:_|\z)"

_MAX_LISTED_YEARS = 8

# Regex fragments for the date format tokens and the optional time suffix.
_DATE_FIELD_PATTERNS = {
    "y": r"(?<y>[1-9]\d{3})",
    "yyyy": r"(?<y>[1-9]\d{3})",
    "m": r"(?<m>\d\d?)",
    "mm": r"(?<m>\d\d)",
    "d": r"(?<d>\d\d?)",
    "dd": r"(?<d>\d\d)",
}
_TIME_OF_DAY_PATTERN = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"

# Date formats seen in exports. Ambiguous dates are parsed as month-first.
COMMON_DATE_FORMATS = (
    "y/m/d",
    "y-m-d",
    "yyyymmdd",
    "m/d/y",
    "m.d.y",
    "m-d-y",
    "d/m/y",
    "d.m.y",
    "d-m-y",
)


def parse_day(text: Column, date_formats: Sequence[str] = ()) -> Column:
    """Parse a ``y/m/d`` or ``y-m-d`` date with a four-digit year, falling back to ``date_formats`` in order."""
    primary = F.when(
        text.rlike(_DATE_PATTERN),
        F.replace(text, F.lit("/"), F.lit("-")).try_cast("date"),
    )
    fallbacks = [
        F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, "${y}-${m}-${d}").try_cast("date"),
        )
        for pattern in map(spelling_pattern, date_formats)
    ]
    return F.coalesce(primary, *fallbacks)


def spelling_pattern(spelling: str) -> str:
    """Build the regex for a date format such as ``d.m.y`` or ``yyyymmdd``. An optional time suffix is ignored.

    Years match four digits, ``mm`` and ``dd`` two, and ``m`` and ``d`` one or two. Anything else matches literally.
    """
    tokens = re.findall("y+|m+|d+|.", spelling)
    if sorted(token[0] for token in tokens if token in _DATE_FIELD_PATTERNS) != [
        "d",
        "m",
        "y",
    ]:
        raise ValueError(
            f"the date spelling {spelling!r} must name year, month and day once each"
        )
    return rf"\A *{''.join(_DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)}{_TIME_OF_DAY_PATTERN} *\z"


def year_range_prefilter(
    text: Column, first_year: int, last_year: int = MAXYEAR
) -> Column:
    """Return a cheap predicate that keeps every date string in the year range, so rejected rows can skip parsing.

    For short ranges, Parquet can evaluate it against a row group's dictionary without reading the rows.
    """
    years = range(first_year, last_year + 1)
    if len(years) > _MAX_LISTED_YEARS:
        return F.ltrim(text) >= f"{first_year:04d}"
    return reduce(or_, (text.contains(str(year)) for year in years), F.lit(False))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer. Returns null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def parse_quantity(text: Column) -> Column:
    """Parse an order quantity. Parentheses are stripped and do not indicate a negative value, so ``(100)`` is 100."""
    return parse_integer(F.replace(F.replace(text, F.lit("(")), F.lit(")")))


def is_parenthesised(text: Column) -> Column:
    """Check whether a raw quantity contains an opening parenthesis. Returns false for null."""
    return F.coalesce(text.contains("("), F.lit(False))


def parse_product_number(code: Column) -> Column:
    """Extract the number in the second ``_``-separated field of a product code, e.g. 965 for ``Product_0965``."""
    second_field = F.substring_index(F.substring_index(code, "_", 2), "_", -1)
    return F.when(code.rlike(_PRODUCT_CODE_PATTERN), second_field.try_cast("int"))
