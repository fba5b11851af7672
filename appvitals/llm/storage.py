"""Intermediate tables in shared storage, which survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from appvitals.operators.lineage import as_scratch_table
from appvitals.session import new_scratch_path

_WRITE_CONF = {
    # Once a step's result is persisted, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in shared storage and clean up its upstream shuffle files."""
    with temporary_conf(df.sparkSession, _WRITE_CONF):
        return as_scratch_table(df)


@contextmanager
def temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fresh_folder_uri(spark: SparkSession) -> str:
    """Return an unused scratch path as a fully qualified URI, so tasks can open it directly."""
    path = spark._jvm.org.apache.hadoop.fs.Path(new_scratch_path(spark))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.makeQualified(path).toUri().toASCIIString()
