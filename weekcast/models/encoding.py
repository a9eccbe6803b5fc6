"""Feature encoding and scaling. All parameters are fitted on training data only."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.columns import CATEGORY, FEATURES, PRODUCT
from weekcast.functions.expressions import array_literal
from weekcast.functions.parsing import parse_product_number
from weekcast.models.summary import summarise
from weekcast.operators.blocks import add_running_total
from weekcast.sources.workspace import checkpoint, prepare_lookup_table

# Maximum number of categories inlined in a model and its expressions. Above this, they are joined from a table.
MAX_CATEGORIES = 4096

# A flat table needs one column per indicator, and every tool has a limit on schema width.
MAX_FLAT_COLUMNS = 16_384

PRODUCT_TERM = "product"
CATEGORY_PREFIX = "category="


@dataclass(frozen=True)
class Encoding:
    """A model's inputs, in order: the features, a 0/1 indicator for each of ``categories``, and the product number."""

    categories: tuple[str, ...] = ()
    with_product: bool = True
    features: tuple[str, ...] = FEATURES

    @classmethod
    def from_json(cls, state: Mapping[str, Any]) -> Self:
        """Deserialise an encoding from parsed JSON."""
        return cls(
            tuple(state["categories"]),
            state["with_product"],
            tuple(state.get("features", FEATURES)),
        )

    @property
    def terms(self) -> list[str]:
        """The name of each input."""
        indicators = [CATEGORY_PREFIX + category for category in self.categories]
        return [
            *self.features,
            *indicators,
            *([PRODUCT_TERM] if self.with_product else []),
        ]

    def numeric_inputs(self) -> list[Column]:
        """Return the input columns, excluding the category indicators."""
        return [
            *map(F.col, self.features),
            *([encode_product_number()] if self.with_product else []),
        ]

    def indicator_no(self) -> Column:
        """Return the 1-based index of a row's active indicator; 0 for the reference category and unseen categories."""
        position = F.array_position(
            array_literal(self.categories, "array<string>"), F.col(CATEGORY)
        )
        return F.coalesce(position, F.lit(0)).cast("int")

    def inputs(self) -> Column:
        """Assemble a row's unscaled inputs into an array of doubles."""
        return self.inputs_with(self.indicator_no(), len(self.categories))

    def inputs_with(self, indicator_no: Column, n_indicators: int) -> Column:
        """Assemble the unscaled input array with ``n_indicators`` indicators, of which ``indicator_no`` is active."""
        # Slice each one-hot vector from a single constant array to keep the generated code small for many categories.
        zeros = F.array_repeat(F.lit(0.0), n_indicators)
        indicators = F.slice(
            F.concat(zeros, F.lit([1.0]), zeros),
            n_indicators + 2 - indicator_no,
            n_indicators,
        )
        numeric_cols = self.numeric_inputs()
        n_features = len(self.features)
        parts = (
            F.array(*numeric_cols[:n_features]),
            indicators,
            F.array(*numeric_cols[n_features:]),
        )
        return F.concat(*(part.cast("array<double>") for part in parts))


@dataclass(frozen=True)
class Scaling:
    """The training mean and population standard deviation of each input. Constant inputs have std 0 and scale to 0."""

    mean: tuple[float, ...]
    std: tuple[float, ...]

    @classmethod
    def from_json(cls, state: Mapping[str, Any]) -> Self:
        """Deserialise scaling parameters from parsed JSON."""
        return cls(tuple(state["mean"]), tuple(state["std"]))

    @property
    def factors(self) -> np.ndarray:
        """The scale factor for each centred input: 1 / std, or 0 if the input is constant."""
        std = np.array(self.std)
        return np.divide(1, std, out=np.zeros_like(std), where=std > 0)

    def apply(self, inputs: np.ndarray) -> np.ndarray:
        """Standardise a matrix of inputs."""
        return (inputs - self.mean) * self.factors


def encode_product_number() -> Column:
    """Return the product number as a model input, or 0 if the product code has no number."""
    return F.coalesce(parse_product_number(F.col(PRODUCT)), F.lit(0))


def add_inputs(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the ``inputs`` array, one-hot encoding all training categories except the first. Supports any cardinality."""
    categories_df = checkpoint(train_df.select(CATEGORY).dropna().distinct())
    indexed_df = add_running_total(
        categories_df.withColumn("one", F.lit(1)),
        ["one"],
        CATEGORY,
        "one",
        "category_no",
    )
    inputs = Encoding().inputs_with(
        F.zeroifnull(F.col("category_no") - 1).cast("int"),
        max(categories_df.count() - 1, 0),
    )
    return df.join(prepare_lookup_table(indexed_df), CATEGORY, "left").select(
        *df.columns, inputs.alias("inputs")
    )


def get_indicator_values(
    train_df: DataFrame, column: str, max_columns: int = MAX_FLAT_COLUMNS
) -> tuple[str, ...]:
    """Return a string column's distinct values for one-hot encoding, sorted by code point with the first dropped."""
    distinct_rows = train_df.select(column).dropna().distinct().take(max_columns + 2)
    if len(distinct_rows) > max_columns + 1:
        raise ValueError(
            f"{column} would need more than {max_columns} columns; add_inputs takes any number of values"
        )
    return tuple(sorted(row[0] for row in distinct_rows)[1:])


def add_indicators(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Add a 0/1 indicator column for each value, named ``<column>_<index>_<value>``.

    The index prevents column name collisions between values that differ only in case or punctuation.
    """
    names = [
        re.sub(r"\W", "_", f"{column}_{index}_{value}")
        for index, value in enumerate(values, start=1)
    ]
    indicators = {
        name: F.col(column).eqNullSafe(value).cast("int")
        for name, value in zip(names, values, strict=True)
    }
    return df.withColumns(indicators)


def standardise(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Centre and scale columns using their mean and population standard deviation in ``train_df``."""
    summary = summarise(train_df, columns)
    return df.withColumns(
        {
            name: (F.col(name) - mean) / std if std > 0 else F.lit(0.0)
            for name, mean, std in zip(
                columns, summary.mean.tolist(), summary.std.tolist(), strict=True
            )
        }
    )
