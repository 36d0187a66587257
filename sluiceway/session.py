"""Session settings, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import sluiceway

T = TypeVar("T")

# Settings required for correct results. All of them can be set on a running session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # For duplicate JSON keys, keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Source field names may contain ``${...}``, which must not trigger variable substitution.
    "spark.sql.variable.substitute": "false",
    # Unlike the default, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.python.filterPushdown.enabled": "true",
}

# Performance tuning for the library's query plans. Applied only to sessions that the library creates.
TUNING = {
    # Broadcast a join side based only on its runtime size. Estimates from file sizes do not account for
    # decompression or exploded arrays.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# On a local file system, the default manager spawns several shell processes for every checkpoint file.
_LOCAL_CHECKPOINT_MANAGER = (
    "spark.sql.streaming.checkpointFileManagerClass",
    "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
)

_MAX_CONCURRENT_ACTIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session and return it."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    manager_key, manager_class = _LOCAL_CHECKPOINT_MANAGER
    if _is_local(spark) and spark.conf.get(manager_key, None) is None:
        spark.conf.set(manager_key, manager_class)
    # Pickle library code by value so that it does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sluiceway)
    return spark


def local_session(
    cores: int | str = "*", memory: str = "8g", warehouse: str = "spark-warehouse"
) -> SparkSession:
    """Start a configured local-mode session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sluiceway")
        .config(map=TUNING)
        .config("spark.driver.memory", memory)
        .config("spark.sql.warehouse.dir", warehouse)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under ``spark.checkpoint.dir``, which is accessible to all executors."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="sluiceway-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to shared storage, where it survives executor loss."""
    path = new_work_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list:
    """Collect configuration or metadata rows, failing if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
