"""Score a stream of feature rows."""

from pyspark.sql import DataFrame

from weekcast.columns import PREDICTED, SERIES_WEEK_KEYS, WEEK
from weekcast.models.store import load_model
from weekcast.operators.features import deduplicate_features
from weekcast.sources.stored_table import StoredTable, partition_by_month
from weekcast.sources.workspace import cached
from weekcast.streaming.runner import run_stream


def score_stream(
    features: DataFrame, model_path: str, output: str, interval: str | None = None
) -> DataFrame:
    """Append a prediction for each new series-week key to the ``predictions`` table and return the table.

    The model is loaded once, before the stream starts. Duplicate keys are skipped regardless of how late they arrive.
    """
    predictions_table = StoredTable(
        features.sparkSession, f"{output}/predictions", partition_by_month(WEEK)
    )
    model = load_model(features.sparkSession, model_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_features(batch_df)) as batch_features:
            scored = model.predict(
                predictions_table.new_among(batch_features, SERIES_WEEK_KEYS)
            )
            predictions_table.append(
                scored.select(*SERIES_WEEK_KEYS, PREDICTED), batch_id
            )

    run_stream(features, process_batch, output, interval)
    return predictions_table.read()
