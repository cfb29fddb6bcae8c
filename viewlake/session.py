"""Spark session configuration, shared scratch storage and parallel execution of actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    # Derive dates, weeks and hours from timestamps in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Use the JVM's Unicode case mappings; loading ICU's tables takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Unlike the default INT96, this type has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions, even if that adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column operation slows down building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full workflow generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A row may hold a whole JSON file, so the default batch of 4096 rows can exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming state has a row per media and visitor, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_REPARTITION_BYTES = 200 << 10
_ROW_GROUP_BYTES = 128 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs require. They stay set because DataFrames evaluate lazily."""
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a configured session. Master and resources are left to spark-submit or `settings`."""
    options = {**_STARTUP_SETTINGS, **(settings or {})}
    return configure(
        SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    )


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared `spark.checkpoint.dir` directory."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _fallback_folder(spark)
    return f"{checkpoint_dir.rstrip('/')}/viewlake/{label}-{uuid.uuid4().hex}"


def _fallback_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewlake-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute `rows` once, write them to shared scratch storage and return a scan of the result.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics for choosing join strategies.
    """
    return write_and_read(rows, work_folder(rows.sparkSession, label))


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist yet, and return a scan of it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_for_parsing(rows: DataFrame, text_col: str) -> DataFrame:
    """Repartition a small input across all cores before `text_col` is parsed.

    A scan can't split a Parquet row group, and JSON compresses so well that one row group can take
    minutes to parse. Inputs already large enough to use every core are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming:
        return rows
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if not _MIN_REPARTITION_BYTES <= size_bytes < cores * _ROW_GROUP_BYTES:
        return rows
    # The explode prevents filters on the text column from being pushed down below the shuffle.
    return rows.repartition(cores).withColumn(text_col, explode(array(text_col)))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for every action to finish, then raises the first error in argument order, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
