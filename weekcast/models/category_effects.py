"""Least squares with fixed effects for a high-cardinality category column, without collecting the categories.

The other inputs' slopes come from a within-category regression, and each category's effect is then derived from its
means (Frisch-Waugh-Lovell theorem). The categories stay in a DataFrame, and only two small matrix factors are
collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import CATEGORY, DEMAND
from weekcast.models.summary import summarise
from weekcast.models.training import TrainingSet
from weekcast.sources.workspace import checkpoint, prepare_lookup_table

EFFECT = "category_effect"
SHARE = "category_share"


def fit_with_category_effects(
    training_set: TrainingSet, input_mask: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float, DataFrame]:
    """Return the standardised numeric weights, the reference (first) category's intercept, and the category effects.

    The effects DataFrame holds each non-reference category's share of the rows and its indicator's coefficient. As
    with inlined categories, the result is the minimum-norm solution over all standardised weights, including those of
    the indicators.
    """
    columns = [*training_set.encoding.numeric_inputs(), F.col(DEMAND)]
    names = [f"column_{index}" for index in range(len(columns))]
    df = training_set.rows.select(CATEGORY, *columns).toDF(CATEGORY, *names)
    mean_exprs = [F.avg(name).alias(f"mean_{name}") for name in names]
    means_df = checkpoint(
        df.groupBy(CATEGORY).agg(
            (F.count("*") / training_set.n_rows).alias(SHARE), *mean_exprs
        )
    )
    reference = means_df.orderBy(CATEGORY).first()

    deviations = {name: F.col(name) - F.col(f"mean_{name}") for name in names}
    contrasts = {
        name: F.col(f"mean_{name}") - reference[f"mean_{name}"] for name in names
    }
    standardised = {
        name: contrast * F.sqrt(F.col(SHARE) * (1 - F.col(SHARE)))
        for name, contrast in contrasts.items()
    }
    scales = np.append(training_set.scaling.factors * input_mask, 1)
    within = (
        summarise(
            df.join(prepare_lookup_table(means_df), CATEGORY).withColumns(deviations),
            names,
        ).factor[:, 1:]
        * scales
    )
    between = (
        summarise(means_df.withColumns(standardised), names).factor[:, 1:] * scales
    )

    u, singular_values, vt = np.linalg.svd(within[:, :-1], full_matrices=False)
    is_identified = singular_values > tolerance * np.sqrt(training_set.n_rows)
    weights = (
        within[:, -1]
        @ u[:, is_identified]
        / singular_values[is_identified]
        @ vt[is_identified]
    )
    # An input that is constant within each category is collinear with the indicators.
    null_space = vt[~is_identified].T
    min_norm_system = np.vstack([between[:, :-1] @ null_space, null_space]), np.append(
        between @ np.append(-weights, 1), -weights
    )
    weights = (weights + null_space @ np.linalg.lstsq(*min_norm_system)[0]) * (
        scales[:-1] > 0
    )

    slopes = (np.append(-weights, 1) * scales).tolist()
    effect = sum(
        contrast * slope
        for contrast, slope in zip(contrasts.values(), slopes, strict=True)
    )
    effects_df = means_df.filter(F.col(CATEGORY) != reference[CATEGORY]).select(
        CATEGORY, SHARE, effect.alias(EFFECT)
    )
    return (
        weights,
        float(training_set.summary.mean[-1]) - compute_mean_effect(effects_df),
        effects_df,
    )


def compute_mean_effect(effects_df: DataFrame) -> float:
    """Return the mean category effect over the training rows."""
    return effects_df.agg(F.sum(F.col(SHARE) * F.col(EFFECT))).first()[0] or 0.0
