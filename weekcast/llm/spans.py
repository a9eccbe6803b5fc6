"""Helpers for text spans, represented as zero-based, half-open byte ranges ``[start, end)``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekcast.llm.frames import bind_once

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def assign_span_runs(spans: DataFrame, key: str) -> DataFrame:
    """Add a ``run`` id that groups a text's overlapping or adjacent spans, transitively."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_run_starts = spans.withColumn(
        "run", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    return with_run_starts.withColumn("run", F.count_if("run").over(window))


def collect_sorted_spans() -> Column:
    """Return an aggregate expression that collects a text's disjoint spans into a sorted array."""
    return F.sort_array(F.collect_list(F.struct("start", "end")))


def coalesce_spans(spans_col: str) -> Column:
    """Replace the null span array of an unmatched outer join row with an empty array."""
    return F.coalesce(spans_col, F.array().cast(SPANS_SCHEMA))


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove the bytes covered by ``spans`` from ``data``. The spans must be sorted and disjoint."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(data)))

    def extract_gaps(text: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
        )

    return F.when(
        F.size(spans) > 0,
        F.array_join(bind_once(data, extract_gaps), "").cast("binary"),
    ).otherwise(data)
