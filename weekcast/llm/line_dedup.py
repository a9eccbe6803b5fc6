"""Remove boilerplate: lines that appear on many distinct sites.

Raw line frequency is a weak signal, since a single site can repeat its own content any number of times. Navigation,
legal footers and cookie notices are identified by their distinct site count instead. That count is estimated per line
with a HyperLogLog sketch, merged before and after the shuffle, so a line on a million sites costs a few kilobytes. An
exact count is computed only when the estimate is too close to the threshold to decide.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.llm.frames import (
    document_key,
    salted_join,
    unnest_columns,
    bind_once,
    nest_columns,
)
from weekcast.sources.workspace import Store, materialize, scratch

MIN_SITES = 10
SKETCH_BITS = 12
MARGIN_STANDARD_ERRORS = 6
COPY_BOILERPLATE_FRACTION = 0.5


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line found on at least ``min_sites`` sites, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank lines are always
    kept. A null site is not counted, but its documents are still cleaned. All rows are preserved, including duplicates
    and those with a null ``doc_id``: a null text stays null with zero lines, and a text containing only boilerplate
    becomes empty. Texts may be of any length, and empty input gives empty output. Other columns pass through unless
    they share a name with an output column.

    A widely syndicated article appears on as many sites as a footer, and would be removed from all of them. With
    ``spare_copies``, a document in which such common lines make up at least half the bytes is treated as a copy and
    excluded from site counts. Its body is left for near-duplicate removal to handle, but it still loses lines that
    appear in non-copy documents on at least ``min_sites`` sites.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    with scratch(docs.sparkSession, "lines") as store:
        lines = store(_hash_lines(docs, site_col))
        boilerplate = _find_boilerplate_lines(lines, min_sites, sketch_bits, store)
        occurrences = salted_join(
            lines, boilerplate, "line_hash", "n_places", F.struct("key", "position")
        )
        if spare_copies:
            occurrences = _exclude_copied_content(
                store(occurrences.distinct()), min_sites, store
            )
        removals = materialize(
            occurrences.groupBy("key").agg(F.collect_set("position").alias("removed")),
            "boilerplate",
        )

    joined = nest_columns(docs, key=document_key()).join(removals, "key", "left")
    joined = joined.withColumn("lines", F.split("row.text", "\n"))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    cleaned = bind_once(
        F.col("lines"),
        lambda lines: F.array_join(
            F.transform(kept_positions, lambda pos: lines[pos]), "\n"
        ),
    )
    return unnest_columns(
        joined,
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(cleaned),
        n_lines=F.zeroifnull(F.array_size("lines")).cast("long"),
        n_removed=F.zeroifnull(F.array_size("removed")).cast("long"),
    )


def _hash_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one narrow row per non-blank line, with its hash and the line and text sizes in bytes."""
    site_hash = F.when(F.isnotnull(site_col), F.xxhash64(site_col))
    return (
        docs.select(document_key().alias("key"), site_hash.alias("site"), "text")
        .withColumn("text_size", F.octet_length("text"))
        .select(
            "key",
            "site",
            "text_size",
            F.posexplode(F.split("text", "\n")).alias("position", "line"),
        )
        .withColumn("line", F.btrim("line", F.lit(" \t\r")))
        .filter(F.col("line") != "")
        .withColumns({"line_hash": F.xxhash64("line"), "size": F.octet_length("line")})
        .drop("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, store: Store
) -> DataFrame:
    """Return the hash and occurrence count of each line found on at least ``min_sites`` sites."""
    error_margin = 1 + math.ceil(
        min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    candidates = store(
        lines.groupBy("line_hash")
        .agg(estimate.alias("estimate"), F.count("*").alias("n_places"))
        .filter(
            (F.col("estimate") >= min_sites - error_margin)
            & (F.col("n_places") >= min_sites)
        )
    )
    is_above_margin = F.col("estimate") > min_sites + error_margin
    verified = (
        salted_join(
            lines,
            candidates.filter(~is_above_margin),
            "line_hash",
            "n_places",
            F.struct("key", "position"),
        )
        .groupBy("line_hash", "n_places")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return store(
        candidates.filter(is_above_margin)
        .drop("estimate")
        .unionByName(verified.drop("n_sites"))
    )


def _exclude_copied_content(
    occurrences: DataFrame, min_sites: int, store: Store
) -> DataFrame:
    """Keep only occurrences of lines that appear in non-copy documents on at least ``min_sites`` sites."""
    boilerplate = store(
        occurrences.groupBy("key", "site", "text_size")
        .agg(
            F.sum("size").alias("size"),
            F.collect_set(F.struct("line_hash", "n_places")).alias("lines"),
        )
        .filter(F.col("size") < COPY_BOILERPLATE_FRACTION * F.col("text_size"))
        .select("site", F.inline("lines"))
        .groupBy("line_hash", "n_places")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return salted_join(
        occurrences.drop("n_places"),
        boilerplate,
        "line_hash",
        "n_places",
        F.struct("key", "position"),
    )
