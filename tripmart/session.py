"""SparkSession builder with the library's default configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    # AQE sizes shuffle partitions, splits skewed joins and rebalances skewed dates across writers.
    "spark.sql.adaptive.enabled": "true",
    # Enlarge the codegen cache, as streaming and iterative jobs rerun the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Generated code is reused only with the same class name and class loader. By default, each
    # stage gets its own class name and each streaming query run gets its own class loader.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, driver-side file listing is cheaper than a job, and 200 partitions are too many.
_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.hive.gatherFastStats": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it.

    Jobs also work with an externally created session: none depends on the session time zone
    or modifies the session configuration.
    """
    builder = SparkSession.builder.appName("tripmart").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=_LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
