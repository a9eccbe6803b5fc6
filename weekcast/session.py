"""SparkSession builder tuned for these jobs. The library's results do not depend on these settings."""

import os
import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs repeat the same few stages, so caching generated code avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for stages that exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches per category and period create thousands of small groups, which should not trigger the sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column operation slows down building wide feature plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode runs on small data, where Spark's default split, partition and memory page sizes leave cores idle.
SINGLE_MACHINE_CONF = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.buffer.pageSize": "2m",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``; ``conf`` overrides the recommended settings."""
    builder = SparkSession.builder.appName("weekcast").config(map=RECOMMENDED_CONF)
    if master:
        builder = builder.master(master).config(
            map=SINGLE_MACHINE_CONF if is_single_machine(master) else {}
        )
    return builder.config(map=dict(conf or {})).getOrCreate()


def is_single_machine(master: str) -> bool:
    """Return whether the master URL selects local mode."""
    return re.fullmatch(r"local(\[.*\])?", master) is not None
