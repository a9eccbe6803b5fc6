"""Forecast aggregation levels: the key columns that identify a series and the value column to sum."""

from dataclasses import dataclass

from weekcast.columns import CATEGORY, LINE_KEYS, PRODUCT, QUANTITY, SERIES_KEYS


@dataclass(frozen=True)
class AggregationLevel:
    """A forecast grain: ``keys`` identify a series, and ``value`` is the order line column summed as its demand.

    ``owner`` is a subset of the keys. Series with the same ``owner`` values, such as the categories of one product,
    pool their statistics and history length.
    """

    keys: tuple[str, ...]
    owner: tuple[str, ...]
    value: str = QUANTITY

    def __post_init__(self) -> None:
        if not self.owner or not set(self.owner) <= set(self.keys):
            raise ValueError("the owner must be one or more of the keys")


SERIES_LEVEL = AggregationLevel(SERIES_KEYS, (PRODUCT,))

# Ordered from finest to coarsest grain, with no pooling across series.
LEVELS = {
    "cell": AggregationLevel(LINE_KEYS, LINE_KEYS),
    "series": AggregationLevel(SERIES_KEYS, SERIES_KEYS),
    "category": AggregationLevel((CATEGORY,), (CATEGORY,)),
}
