"""Feature diagnostics: correlations, principal components, ablation and feature contributions."""

from dataclasses import replace
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast import columns
from weekcast.columns import DEMAND, FEATURES
from weekcast.models.encoding import PRODUCT_TERM, encode_product_number
from weekcast.models.evaluation import MODEL_NO, compute_errors_by_model
from weekcast.models.linear import LinearModel, fit_linear
from weekcast.models.summary import summarise
from weekcast.models.training import TrainingSet
from weekcast.sources.tables import create_small_dataframe

INPUT_GROUPS = {
    "lags": columns.LAG_FEATURES,
    "statistics": (*columns.STAT_FEATURES, *columns.MONTH_STAT_FEATURES),
    "cyclic": (*columns.CYCLIC_FEATURES, *columns.MONTH_CYCLE_FEATURES),
    "trend": (columns.TREND,),
    "holidays": (columns.N_HOLIDAYS,),
    "category": (columns.CATEGORY,),
    "product": (PRODUCT_TERM,),
}


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among demand and the features; null if either column is constant."""
    names = sorted((DEMAND, *FEATURES))
    summary = summarise(df, names)
    matrix = summary.correlation.tolist()
    has_variance = summary.varies
    pairs = [
        (
            names[a],
            names[b],
            matrix[a][b] if has_variance[a] and has_variance[b] else None,
        )
        for a, b in combinations(range(len(names)), 2)
    ]
    return create_small_dataframe(
        df.sparkSession, pairs, "column_a string, column_b string, correlation double"
    )


def compute_principal_components(df: DataFrame) -> DataFrame:
    """Compute the eigenvalues and unit eigenvectors of the feature correlation matrix, by descending eigenvalue.

    Each vector's sign is chosen so that its largest-magnitude loading is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(summarise(df, FEATURES).correlation)
    eigenvalues = np.maximum(eigenvalues[::-1], 0).tolist()
    loadings = [
        (vector * np.sign(vector[np.abs(vector).argmax()])).tolist()
        for vector in eigenvectors.T[::-1]
    ]
    total_variance = sum(eigenvalues)
    components = [
        (
            component_no,
            eigenvalue,
            eigenvalue / total_variance if total_variance else None,
            vector,
        )
        for component_no, (eigenvalue, vector) in enumerate(
            zip(eigenvalues, loadings, strict=True), start=1
        )
    ]
    schema = "component_no int, eigenvalue double, variance_share double, loadings array<double>"
    return create_small_dataframe(df.sparkSession, components, schema)


def run_ablation(training_set: TrainingSet, test_df: DataFrame) -> DataFrame:
    """Compute the linear model's test MSLE with each input group excluded. All refits reuse the training summary."""
    groups = {"none": (), **INPUT_GROUPS}
    models = [
        fit_linear(training_set, excluded_terms) for excluded_terms in groups.values()
    ]
    errors_df = compute_errors_by_model(
        test_df.withColumn(MODEL_NO, F.explode(F.lit(list(range(len(models)))))), models
    )
    groups_df = create_small_dataframe(
        test_df.sparkSession, enumerate(groups), f"{MODEL_NO} int, left_out string"
    )
    return groups_df.join(errors_df, MODEL_NO, "left").select("left_out", "msle")


def add_feature_contributions(df: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``base_demand``, an ``effect_`` column per input group, and their sum ``y_raw``, the raw prediction.

    An input's effect is its weight times its standardised value: the contribution of its deviation from the training
    mean.
    """
    inputs = {name: F.col(name) for name in model.encoding.features} | {
        PRODUCT_TERM: encode_product_number()
    }
    terms = zip(
        model.encoding.terms,
        model.scaling.mean,
        (model.weights * model.scaling.factors).tolist(),
        strict=True,
    )
    term_effects = {
        term: (inputs[term] - mean) * slope
        for term, mean, slope in terms
        if term in inputs
    }
    effects = {
        f"effect_{group}": sum(
            (term_effects[term] for term in group_terms if term in term_effects),
            F.lit(0.0),
        )
        for group, group_terms in INPUT_GROUPS.items()
    }
    # Use an indicator-only model, which handles both inlined categories and those in the effects table.
    weights = tuple(
        0.0 if term in inputs else weight
        for term, weight in zip(model.encoding.terms, model.weights)
    )
    base_value = model.base_value()
    indicator_model = replace(
        model, weights=weights, intercept=model.intercept - base_value
    )
    effects["effect_category"] = F.col("effect_category")
    explained_df = indicator_model.estimate(df, "effect_category").withColumns(
        {"base_demand": F.lit(base_value), **effects}
    )
    raw_prediction = sum(map(F.col, effects), F.col("base_demand"))
    return explained_df.select(
        *df.columns, "base_demand", *effects, raw_prediction.alias("y_raw")
    )
