"""SparkSession factory and default configuration for ledgerspark jobs."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Decimal overflow must fail the job instead of silently producing null.
    "spark.sql.ansi.enabled": "true",
    # Split skewed join partitions (e.g. settlement accounts) even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM doesn't JIT-compile methods above this size, so skipping whole-stage codegen is faster for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Loads, streams and iterative algorithms rerun the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # High-precision decimals are compact but CPU-intensive, so even small shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every expression dominates the time spent building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
if sys.platform == "linux":
    # On local filesystems, Hadoop spawns chmod for every new file and directory. VFORK minimizes the launch overhead.
    DEFAULT_SPARK_CONF["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=VFORK"
    )


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName("ledgerspark").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
