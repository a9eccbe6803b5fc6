"""Base classes for fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from weekcast.columns import DEMAND, PREDICTED
from weekcast.functions.metrics import clip_negative, msle_and_bias
from weekcast.models.encoding import Encoding
from weekcast.models.summary import as_matrix


class Model(ABC):
    """A fitted model. It includes its own encoding and scaling, so scoring requires only feature rows."""

    kind: ClassVar[str]

    def predict(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add the predicted demand, with negative values clipped to 0. No label column is required."""
        return self.estimate(df, output_col).withColumn(
            output_col, clip_negative(F.col(output_col))
        )

    @abstractmethod
    def estimate(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        """Add the raw, unclipped prediction."""

    @classmethod
    def estimate_chosen(
        cls, df: DataFrame, models: Sequence[Self], model_index: Column, output_col: str
    ) -> DataFrame:
        """Add each row's raw prediction from the model at ``model_index``. The models must share a training set."""
        scored_dfs = (
            model.estimate(df.filter(model_index == index), output_col)
            for index, model in enumerate(models)
        )
        return reduce(DataFrame.unionByName, scored_dfs)

    @abstractmethod
    def export(self, path: str) -> dict[str, Any]:
        """Write any large artifacts under ``path`` and return the remaining state as JSON-serialisable values."""

    @classmethod
    @abstractmethod
    def restore(cls, spark: SparkSession, path: str, state: Mapping[str, Any]) -> Self:
        """Load a model saved by :meth:`export`."""


class MatrixModel(Model):
    """A model that scores batches of rows with NumPy."""

    encoding: Encoding

    @abstractmethod
    def values(self, inputs: np.ndarray) -> np.ndarray:
        """Return the raw prediction for each row of unscaled inputs."""

    def estimate(self, df: DataFrame, output_col: str = PREDICTED) -> DataFrame:
        return self.estimate_chosen(df, [self], F.lit(0), output_col)

    @classmethod
    def estimate_chosen(
        cls, df: DataFrame, models: Sequence[Self], model_index: Column, output_col: str
    ) -> DataFrame:
        encoding = models[0].encoding

        @F.arrow_udf("double")
        def predict_batch(inputs: pa.Array, model_indices: pa.Array) -> pa.Array:
            matrix = as_matrix(inputs, len(encoding.terms))
            predictions = np.empty(len(inputs))
            for index, model in enumerate(models):
                mask = model_indices.to_numpy() == index
                predictions[mask] = model.values(matrix[mask])
            return pa.array(predictions)

        return df.withColumn(output_col, predict_batch(encoding.inputs(), model_index))


def score_models(models: Sequence[Model], df: DataFrame) -> tuple[int, list[Row]]:
    """Evaluate models on labelled rows, returning the row count and each model's ``msle`` and ``bias``."""
    output_cols = [f"prediction_{index}" for index in range(len(models))]
    for model, output_col in zip(models, output_cols, strict=True):
        df = model.estimate(df, output_col)
    metric_exprs = [
        F.struct(*msle_and_bias(F.col(DEMAND), F.col(output_col)))
        for output_col in output_cols
    ]
    n_rows, *metrics = df.agg(F.count("*"), *metric_exprs).first()
    return n_rows, metrics
