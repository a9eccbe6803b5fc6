"""Per-group linear models: one per product, or one per cluster of similar products.

Models are stored in a DataFrame with one row per group (``intercept``, ``means`` and ``slopes``), joined for scoring.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.columns import DEMAND, FEATURES, PREDICTED, PRODUCT
from weekcast.functions.metrics import clip_negative
from weekcast.models.clustering import CLUSTER, N_CLUSTERS, add_clusters
from weekcast.models.encoding import Scaling
from weekcast.models.linear import solve_least_squares
from weekcast.models.summary import RowSummary, as_matrix, summarise_groups
from weekcast.models.svr import fit_small_svr
from weekcast.models.svr_descent import Loss
from weekcast.sources.tables import create_small_dataframe
from weekcast.sources.workspace import prepare_lookup_table

_MODEL_SCHEMA = "intercept double, means array<double>, slopes array<double>"


def fit_per_product(train_df: DataFrame) -> DataFrame:
    """Fit a least-squares model on the features for each product, pooling its categories."""
    return _apply_per_product(
        train_df,
        lambda matrix: _solve_coefficients(RowSummary.of(matrix)),
        _MODEL_SCHEMA,
    )


def cluster_products(
    train_df: DataFrame, n_clusters: int = N_CLUSTERS, loss: Loss = Loss()
) -> DataFrame:
    """Cluster products by their model parameters, returning ``parameters`` and ``cluster_no`` for each product.

    The parameters are the intercept and standardised feature weights of a linear support vector regression fitted on
    the product's rows. They are clustered on a signed log scale so that the few largest products do not form
    singleton clusters.
    """

    def fit_parameters(matrix: np.ndarray) -> dict:
        summary = RowSummary.of(matrix[:, :-1])
        scaled_features = Scaling(summary.mean, summary.std).apply(matrix[:, :-1])
        return {
            "parameters": fit_small_svr(scaled_features, matrix[:, -1], loss).tolist()
        }

    parameters_df = _apply_per_product(
        train_df, fit_parameters, "parameters array<double>"
    )
    points_df = parameters_df.withColumn("point", F.transform("parameters", F.asinh))
    return add_clusters(points_df, "point", n_clusters).drop("point")


def fit_per_cluster(clustered_df: DataFrame) -> DataFrame:
    """Fit a least-squares model on the features for each cluster. Rows are summarised in parallel, never collected."""
    summaries = summarise_groups(
        clustered_df, [*map(F.col, FEATURES), F.col(DEMAND)], by=[F.col(CLUSTER)]
    )
    models = [
        (cluster, *_solve_coefficients(summary).values())
        for (cluster,), summary in summaries.items()
    ]
    return create_small_dataframe(
        clustered_df.sparkSession, models, f"{CLUSTER} int, {_MODEL_SCHEMA}"
    )


def predict_by_group(df: DataFrame, models_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``y_pred`` from each row's group model, with negative values clipped to 0; null if the group has no model."""
    terms = [
        f"slopes[{index}] * ({name} - means[{index}])"
        for index, name in enumerate(FEATURES)
    ]
    prediction = F.expr(" + ".join(["intercept", *terms]))
    return df.join(models_df, join_key, "left").select(
        *df.columns, clip_negative(prediction).alias(PREDICTED)
    )


def predict_by_cluster(
    train_df: DataFrame, df: DataFrame, n_clusters: int = N_CLUSTERS
) -> DataFrame:
    """Cluster the training products, fit a model per cluster, and score rows of ``df`` whose product has a cluster."""
    clusters_df = prepare_lookup_table(
        cluster_products(train_df, n_clusters).select(PRODUCT, CLUSTER)
    )
    models_df = fit_per_cluster(train_df.join(clusters_df, PRODUCT))
    # Safe to broadcast: there are at most n_clusters models.
    return predict_by_group(
        df.join(clusters_df, PRODUCT), F.broadcast(models_df), CLUSTER
    )


def _apply_per_product(
    df: DataFrame, fit_fn: Callable[[np.ndarray], dict], result_schema: str
) -> DataFrame:
    """Apply ``fit_fn`` to each product's matrix of features and label, which has at most one row per category and week."""

    def fit_product(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        matrix = as_matrix(table["row"], len(FEATURES) + 1)
        # Sort the rows so that floating-point results are deterministic across runs.
        return pa.Table.from_pylist(
            [{PRODUCT: key[0].as_py(), **fit_fn(matrix[np.lexsort(matrix.T)])}]
        )

    assembled_df = df.select(
        PRODUCT, F.array(*FEATURES, DEMAND).cast("array<double>").alias("row")
    )
    return assembled_df.groupBy(PRODUCT).applyInArrow(
        fit_product, f"{PRODUCT} string, {result_schema}"
    )


def _solve_coefficients(summary: RowSummary) -> dict:
    *means, intercept = summary.mean.tolist()
    slopes = solve_least_squares(summary) * Scaling(means, summary.std[:-1]).factors
    return {"intercept": intercept, "means": means, "slopes": slopes.tolist()}
