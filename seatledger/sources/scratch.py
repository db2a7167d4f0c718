"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Materializing a reused result truncates its lineage, protects it from executor loss, and gives
Spark accurate size statistics for choosing between a broadcast and a shuffle join.
"""

from __future__ import annotations

import tempfile
import uuid
from queue import Empty, SimpleQueue
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from seatledger.sources.files import literal_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Observed metrics arrive as a listener event, which Spark may drop under heavy load. After this
# many seconds, fall back to computing them from the materialized table.
_OBSERVATION_WAIT = 30


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes
    when the application ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="seatledger-")
    jpath = spark._jvm.org.apache.hadoop.fs.Path(f"file:{temp_dir}")
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(jpath)
    sc.setCheckpointDir(jpath.toString())
    return sc.getCheckpointDir()


class Scratch:
    """A uniquely named temporary directory for intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it is kept until the
    application ends, so that lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self.folder = f"{get_checkpoint_dir(spark)}/seatledger-{uuid.uuid4().hex}"
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as Parquet and return a DataFrame that reads them back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))

    def measure(self, rows: DataFrame, /, **aggs: Column) -> tuple[DataFrame, dict]:
        """``store`` the rows and collect aggregates during the write, avoiding an extra job."""
        observation = Observation()
        metrics_queue = SimpleQueue()
        aliased_aggs = [agg.alias(name) for name, agg in aggs.items()]
        stored_df = self.store(rows.observe(observation, *aliased_aggs))
        Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
        try:
            return stored_df, metrics_queue.get(timeout=_OBSERVATION_WAIT)
        except Empty:
            return stored_df, stored_df.agg(*aliased_aggs).first().asDict()
