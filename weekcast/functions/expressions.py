"""Helpers that reduce the cost of building and evaluating expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(columns: Mapping[str, Column]) -> Column:
    """Return a generator expression for ``select`` that adds named columns, each evaluated once per row.

    Spark inlines a regular column's expression into every downstream filter on it, which multiplies the scan cost of
    text parsing. Generator output is not inlined. Filters on other columns are still pushed down to the scan.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal, possibly nested, from one JSON string to avoid the per-element JVM calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
