"""SparkSession configuration and the shared directory for intermediate data."""

import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

# Log rows expand to about twenty times their Parquet size when sorted or hashed, so either limit
# corresponds to a few hundred megabytes of memory per task.
ROWS_PER_TASK = 1_000_000
SPLIT_BYTES = 16 * 2**20

# Row count estimates assume twice as many rows per byte, so that each task gets half a split.
_ROW_BYTES = SPLIT_BYTES // ROWS_PER_TASK // 2

# Spark reports a size in the exabytes for sources without size statistics.
_UNKNOWN_BYTES = 2**56

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and cluster size come from spark-submit."""
    options = {**_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("appvitals").config(map=options).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for a single machine and a local disk."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }
    return build_session({**local_settings, **(settings or {})})


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, even if the session was configured externally."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all available cores.

    With dynamic allocation an idle cluster reports few cores, so outside local mode the configured
    number of shuffle partitions is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def estimate_task_count(rows: int) -> int:
    """Estimate the number of tasks needed to process `rows` log rows in memory."""
    return math.ceil(rows / ROWS_PER_TASK)


def estimate_row_count(scan: DataFrame) -> int:
    """Estimate a scan's row count for shuffle sizing from its file sizes, without reading the data.

    The estimate yields at least one task per input split, regardless of compression ratio. Falls
    back to `count()` only if the source size is unknown.
    """
    size_bytes = scan._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if size_bytes >= _UNKNOWN_BYTES:
        return scan.count()
    return max(size_bytes // _ROW_BYTES, scan.rdd.getNumPartitions() * ROWS_PER_TASK)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily cap the input split size and set enough shuffle partitions for `rows`.

    Larger inputs then produce more tasks rather than larger ones. Existing settings are kept if
    they already give smaller tasks.
    """
    split_size_key = "spark.sql.files.maxPartitionBytes"
    partitions_key = "spark.sql.shuffle.partitions"
    original_conf = {
        key: spark.conf.get(key) for key in (split_size_key, partitions_key)
    }
    spark.conf.set(
        split_size_key,
        min(_parse_byte_size(original_conf[split_size_key]), SPLIT_BYTES),
    )
    spark.conf.set(
        partitions_key,
        max(int(original_conf[partitions_key]), estimate_task_count(rows)),
    )
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session, capping input and advisory partition sizes at half of `SPLIT_BYTES`.

    Use this for DataFrames returned unevaluated, which would execute after `bounded_tasks` has
    exited. Existing settings are kept if they are already smaller.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name in ("files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes"):
        key = f"spark.sql.{name}"
        cloned_session.conf.set(
            key, min(_parse_byte_size(cloned_session.conf.get(key)), SPLIT_BYTES // 2)
        )
    return cloned_session


def tune_shuffle_partitions(scan: DataFrame) -> None:
    """Raise shuffle partitions to at least the scan's partition count for the rest of its session."""
    conf = scan.sparkSession.conf
    partitions_key = "spark.sql.shuffle.partitions"
    conf.set(
        partitions_key, max(int(conf.get(partitions_key)), scan.rdd.getNumPartitions())
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder, visible to every executor, that `spark.checkpoint.dir` names.

    A local session without the setting gets a temporary folder. On a cluster such a folder would
    vanish with its machine, so the setting is required there.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="appvitals-")
    shared_dir = shared_dir.rstrip("/")
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/appvitals-{uuid.uuid4().hex}"


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
