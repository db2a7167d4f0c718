"""SparkSession setup with defaults tuned for these jobs."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Let adaptive query execution handle join skew (hot user or file keys) and output file sizing.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Fact rows compress to a few bytes each, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Listing a few hundred directories on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A load generates hundreds of classes, which streaming queries reuse in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds artifacts, and a per-session class loader slows down all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state has one row per seat, so use RocksDB to keep it off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python stack trace for every column expression slows planning severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("seatledger")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """In local mode, add this package's parent directory to the workers' ``PYTHONPATH``."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        root = str(Path(__file__).parents[1])
        python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        if root not in python_paths:
            sc.environment["PYTHONPATH"] = os.pathsep.join(
                filter(None, [*python_paths, root])
            )
