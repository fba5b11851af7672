"""Parquet output tables with two idempotent write modes: partition overwrite and insert-if-absent.

Concurrent writes to the same table are not supported.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from appvitals.operators.joins import prefilter_by_keys, null_safe_anti_join
from appvitals.operators.lineage import cached
from appvitals.operators.slices import dimension_grid, repartition_for_parallelism
from appvitals.session import new_scratch_path, use_utc
from appvitals.sources.schemas import cast_to_schema


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    A `summary` table holds a few aggregates per partition. Each partition is written as a single
    file, so it appears atomically on any file system. Other tables are rebalanced by Spark, which
    splits large partitions into several files. This requires a shuffle; set `rebalance=False` to
    skip it when the input is already evenly partitioned.

    Partitions are overwritten but never dropped. An emptied partition holds a tombstone row of
    nulls that is filtered out on read; `filled` names the non-nullable column used to detect it.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    summary: bool = False
    rebalance: bool = True
    filled: str | None = None


def collect_distinct_dates(df: DataFrame, column: str = "event_date") -> list[date]:
    """Return a column's sorted distinct dates. Their low cardinality makes collecting safe."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


class Table:
    """A Parquet directory with a fixed schema. Reads are empty until the first write creates it."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.schema = StructType.fromDDL(spec.columns)

    def read(self) -> DataFrame:
        """Read all rows currently in the table."""
        return self._read([self.path] if self._entries() else [])

    def days(self) -> set[date]:
        """Return the dates with committed rows. The first partition column must be a date."""
        return set(collect_distinct_dates(self.read(), self.spec.partition_by[0]))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing files in other partitions."""
        partition_dirs = {f"{self.spec.partition_by[0]}={day}" for day in days}
        return self._read(
            [
                f"{self.path}/{name}"
                for name in self._entries()
                if name in partition_dirs
            ]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: repeating the call writes duplicates."""
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged."""
        if not self.spec.partition_by:
            raise ValueError(f"{self.spec.name} has no partitions to replace")
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace_where(self, predicate: Column, df: DataFrame) -> None:
        """Overwrite the partitions matching `predicate` with `df`.

        Unlike `replace_partitions`, this empties matching partitions that have no rows in `df`.
        """
        [partition_col] = self.spec.partition_by
        existing_partitions = (
            self.read().where(predicate).select(partition_col).distinct().collect()
        )
        if not existing_partitions:
            self.replace_partitions(df)
            return
        with cached(df):
            written_partitions = df.select(partition_col).distinct().collect()
            self.replace_partitions(df)
        if stale_partitions := set(existing_partitions) - set(written_partitions):
            self.empty_partitions([value for (value,) in stale_partitions])

    def empty_partitions(self, values: Sequence) -> None:
        """Overwrite the given partitions with tombstones. Requires a single partition column."""
        if not self.spec.filled:
            raise ValueError(
                f"{self.spec.name} has no column that marks an empty partition"
            )
        [partition_col] = self.spec.partition_by
        null_cols = {
            name: F.lit(None) for name in self.schema.names if name != partition_col
        }
        self.replace_partitions(
            dimension_grid(self.spark, **{partition_col: values}).withColumns(null_cols)
        )

    def add_missing_days(self, df: DataFrame) -> None:
        """Write the dates in `df` that a summary table lacks, leaving existing dates unchanged."""
        date_exists = F.col(self.spec.partition_by[0]).isin(sorted(self.days()))
        self.replace_partitions(df.where(~date_exists))

    def rows_per_day(self, df: DataFrame, group_col: Column | None = None) -> dict:
        """Count the rows of `df` per date. The first partition column must be a date.

        With `group_col`, the result is keyed by (group, date), so one scan counts all groups.
        """
        date_col = self.spec.partition_by[0]
        if group_col is None:
            return dict(df.groupBy(date_col).count().collect())
        return {
            row[:2]: row["count"]
            for row in df.groupBy(group_col, date_col).count().collect()
        }

    def missing(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        predicate: Column | None = None,
        daily_counts: dict[date, int] | None = None,
    ) -> DataFrame:
        """Return the rows of `df` whose key is not in their date partition (null-safe comparison).

        Only partitions for dates in `df` are read, and for a small batch they are not shuffled.
        `predicate` must hold for all stored rows with a matching key. If no stored row satisfies
        it, the join is skipped for any batch size. Pass precomputed `daily_counts` to avoid the
        `rows_per_day` scan.
        """
        if not self._entries():
            return df
        # Cast keys to the stored types, since equal values of different types can hash differently.
        df = df.withColumns(
            {c: F.col(c).cast(self.schema[c].dataType) for c in key_columns}
        )
        daily_counts = self.rows_per_day(df) if daily_counts is None else daily_counts
        existing_df = self.read_days(daily_counts)
        if predicate is not None:
            existing_df = existing_df.where(predicate)
            if existing_df.isEmpty():
                return df
        existing_df = prefilter_by_keys(
            existing_df, df, sum(daily_counts.values()), key_columns
        )
        return null_safe_anti_join(df, existing_df, key_columns)

    def insert_missing(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows with new keys, so retries are idempotent."""
        self.append(self.missing(df, key_columns))

    def register(self, name: str) -> None:
        """Register the table in the session catalog if absent, and recover new partitions."""
        partition_by = ", ".join(self.spec.partition_by)
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.spec.columns}) "
            f"USING parquet {partition_clause} LOCATION :path",
            args={"name": name, "path": self._folder()[1].toString()},
        )
        if self.spec.partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*paths).select(*self.schema.names)
        return df.where(F.col(self.spec.filled).isNotNull()) if self.spec.filled else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        spec = self.spec
        output_df = df.select(*cast_to_schema(self.schema))
        if spec.summary and spec.partition_by:
            output_df = repartition_for_parallelism(output_df, *spec.partition_by)
        elif spec.rebalance:
            output_df = output_df.hint("rebalance", *spec.partition_by)
        if spec.sort_by:
            output_df = output_df.sortWithinPartitions(
                *spec.partition_by, *spec.sort_by
            )
        return output_df.write.partitionBy(*spec.partition_by)

    def _entries(self) -> list[str]:
        """List the table directory, excluding the marker and temporary files that Spark ignores."""
        file_system, table_path = self._folder()
        if not file_system.exists(table_path):
            return []
        names = (
            status.getPath().getName() for status in file_system.listStatus(table_path)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def _folder(self) -> tuple[JavaObject, JavaObject]:
        """Return the table's Hadoop `FileSystem` and fully qualified `Path`."""
        table_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        file_system = table_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return file_system, file_system.makeQualified(table_path)


class Warehouse:
    """Root directory of all derived tables. Defaults to a new path in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        use_utc(spark)
        self.spark = spark
        self.root = root or new_scratch_path(spark)

    def table(self, spec: TableSpec) -> Table:
        """Return the warehouse table described by `spec`."""
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, colocated with the tables to keep them consistent."""
        return f"{self.root}/stream_checkpoints/{name}"
