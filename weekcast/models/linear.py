"""Global linear model across all products: ordinary least squares with an intercept.

The model is solved from a summary of the training rows rather than with MLlib's regression, which needs a pass over
the data for every fit and does not specify which solution it returns when inputs are collinear.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import CATEGORY, PREDICTED
from weekcast.functions.expressions import array_literal
from weekcast.models.base import Model
from weekcast.models.category_effects import (
    EFFECT,
    SHARE,
    fit_with_category_effects,
    compute_mean_effect,
)
from weekcast.models.encoding import (
    CATEGORY_PREFIX,
    PRODUCT_TERM,
    Encoding,
    Scaling,
    encode_product_number,
)
from weekcast.models.summary import RowSummary
from weekcast.models.training import TrainingSet
from weekcast.sources.tables import create_small_dataframe
from weekcast.sources.workspace import prepare_lookup_table

# Singular values of the standardised inputs below this fraction of the largest are treated as zero (collinear).
RANK_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel(Model):
    """An intercept plus a weighted sum of standardised inputs, scored with a native column expression.

    If there are too many categories to inline in the encoding, they are stored in ``effects`` and joined for scoring.
    """

    kind = "linear"

    encoding: Encoding
    scaling: Scaling
    weights: tuple[float, ...]
    intercept: float
    effects: DataFrame | None = None

    def base_value(self) -> float:
        """Return the raw prediction when every input, including the indicators, is at its training mean."""
        return self.intercept + (
            0.0 if self.effects is None else compute_mean_effect(self.effects)
        )

    def unscaled(self, terms: Sequence[str]) -> list[float]:
        """Return the intercept and each term's slope on the original input scale; 0 for terms not in the model."""
        slopes = self.weights * self.scaling.factors
        slope_by_term = dict(zip(self.encoding.terms, slopes.tolist(), strict=True))
        return [
            self.intercept - float(slopes @ self.scaling.mean),
            *(slope_by_term.get(term, 0.0) for term in terms),
        ]

    def estimate(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        return add_selected_model_prediction(df, [self], F.lit(0), output_col)

    @classmethod
    def estimate_chosen(
        cls, df: DataFrame, models: Sequence[Self], model_index: Column, output_col: str
    ) -> DataFrame:
        return add_selected_model_prediction(df, models, model_index, output_col)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per input with its scaling parameters and standardised weight, plus one for the intercept."""
        inputs = zip(
            self.encoding.terms,
            self.scaling.mean,
            self.scaling.std,
            self.weights,
            strict=True,
        )
        rows = [*inputs, ("intercept", None, None, self.base_value())]
        terms_df = create_small_dataframe(
            spark,
            rows,
            "term string, input_mean double, input_std double, weight double",
        )
        if self.effects is None:
            return terms_df
        term = F.concat(F.lit(CATEGORY_PREFIX), CATEGORY)
        std = F.sqrt(F.col(SHARE) * (1 - F.col(SHARE)))
        return terms_df.union(
            self.effects.select(term, SHARE, std, std * F.col(EFFECT))
        )

    def export(self, path: str) -> dict[str, Any]:
        if self.effects is not None:
            self.effects.write.parquet(path)
        return asdict(replace(self, effects=None)) | {
            "effects": self.effects is not None
        }

    @classmethod
    def restore(cls, spark: SparkSession, path: str, state: Mapping[str, Any]) -> Self:
        encoding = Encoding.from_json(state["encoding"])
        scaling = Scaling.from_json(state["scaling"])
        effects_df = spark.read.parquet(path) if state.get("effects") else None
        return cls(
            encoding, scaling, tuple(state["weights"]), state["intercept"], effects_df
        )


def add_selected_model_prediction(
    df: DataFrame,
    models: Sequence[LinearModel],
    model_index: Column,
    output_col: str = PREDICTED,
    feature_overrides: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the raw prediction of the model at ``model_index``. ``feature_overrides`` replaces features by name.

    The coefficients are stored in one array literal and the indicators reduce to a single lookup in it, so the size of
    the generated code does not depend on the number of models or categories.
    """
    categories = tuple(
        sorted({category for model in models for category in model.encoding.categories})
    )
    features = list(
        dict.fromkeys(name for model in models for name in model.encoding.features)
    )
    product = (
        encode_product_number()
        if any(model.encoding.with_product for model in models)
        else F.lit(0)
    )
    inputs = [
        F.lit(1),
        *((feature_overrides or {}).get(name, F.col(name)) for name in features),
        product,
    ]
    # "no indicator" is a placeholder term that no model has, so rows without an indicator look up a coefficient of 0.
    terms = [
        *features,
        PRODUCT_TERM,
        "no indicator",
        *(CATEGORY_PREFIX + category for category in categories),
    ]
    coefficients = array_literal(
        [model.unscaled(terms) for model in models], "array<array<double>>"
    )[model_index]
    category_effect = coefficients[Encoding(categories).indicator_no() + len(inputs)]
    prediction = sum(
        (coefficients[index] * column for index, column in enumerate(inputs)),
        category_effect,
    )

    model_effect_dfs = [
        model.effects.select(
            F.lit(index).alias("effect_of"), F.col(CATEGORY).alias("effect_for"), EFFECT
        )
        for index, model in enumerate(models)
        if model.effects is not None
    ]
    if not model_effect_dfs:
        return df.withColumn(output_col, prediction)
    effects_df = prepare_lookup_table(reduce(DataFrame.union, model_effect_dfs))
    joined_df = df.join(
        effects_df,
        (F.col("effect_of") == model_index) & (F.col("effect_for") == F.col(CATEGORY)),
        "left",
    )
    return joined_df.withColumn(output_col, prediction + F.zeroifnull(EFFECT)).drop(
        *effects_df.columns
    )


def fit_linear(
    training_set: TrainingSet, excluded_terms: Collection[str] = ()
) -> LinearModel:
    """Fit the model from the training summary, rescanning the data only if there are too many categories to inline.

    Terms in ``excluded_terms`` get weight 0. Pass the category column name to exclude all indicators.
    """
    terms = [
        CATEGORY if term.startswith(CATEGORY_PREFIX) else term
        for term in training_set.encoding.terms
    ]
    input_mask = np.array([term not in excluded_terms for term in terms])
    if training_set.many_categories and CATEGORY not in excluded_terms:
        weights, intercept, effects_df = fit_with_category_effects(
            training_set, input_mask, RANK_TOLERANCE
        )
    else:
        weights = solve_least_squares(training_set.summary, input_mask)
        intercept = float(training_set.summary.mean[-1])
        effects_df = None
    return LinearModel(
        training_set.encoding,
        training_set.scaling,
        tuple(weights.tolist()),
        intercept,
        effects_df,
    )


def solve_least_squares(
    summary: RowSummary, input_mask: np.ndarray | bool = True
) -> np.ndarray:
    """Return the minimum-norm least-squares weights on standardised inputs. The summary's last column is the label."""
    is_active = summary.varies[:-1] & input_mask
    inputs = summary.centred[:, :-1]
    label = summary.centred[:, -1]
    weights = np.zeros(len(is_active))
    weights[is_active] = np.linalg.lstsq(
        inputs[:, is_active] / summary.std[:-1][is_active], label, rcond=RANK_TOLERANCE
    )[0]
    return weights
