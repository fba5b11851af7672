"""Batch and streaming readers for the raw tables in a data directory.

Both logs are normalized to a common *action log* schema, so transformations accept either or both:
`service`, `event_date`, `time`, `user_id`, `action`, `post_id`, `receiver_id`, the user
attributes and `loaded_at`. Message rows have the action 'message' and the sender's attributes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from appvitals.functions.metrics import FEED, MESSENGER
from appvitals.session import use_utc
from appvitals.sources.schemas import cast_to_schema, resolve_read_schema

ATTRIBUTES = ("gender", "age", "country", "city", "os", "source")

_CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Inputs:
    """Batch reader for `<data_dir>/<table>.parquet`, which may be a single file or a directory.

    Logs may be partitioned by `event_date` to enable partition pruning. If `data_dir` has the form
    `catalog:<database>`, tables are read from the session catalog instead, regardless of their
    storage format or backing database.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Validate a raw table's stored schema and read it with the declared schema."""
        use_utc(self.spark)
        if self.data_dir.startswith(_CATALOG_PREFIX):
            df = self._load_table(
                f"{self.data_dir.removeprefix(_CATALOG_PREFIX)}.{name}"
            )
            return df.select(*cast_to_schema(resolve_read_schema(name, df.schema)))
        path = f"{self.data_dir}/{name}.parquet"
        return self._load_files(
            path, resolve_read_schema(name, self.spark.read.parquet(path).schema)
        )

    def feed(self) -> DataFrame:
        """Read the feed log in the action log schema."""
        null_id = F.lit(None).cast("bigint")
        feed_df = self.table("feed_actions")
        return _to_action_log(
            feed_df, FEED, "action", "post_id", null_id.alias("receiver_id")
        )

    def messages(self) -> DataFrame:
        """Read the message log in the action log schema."""
        return _to_action_log(
            self.table("message_actions"),
            MESSENGER,
            F.lit("message").alias("action"),
            F.lit(None).cast("bigint").alias("post_id"),
            F.col("reciever_id").alias("receiver_id"),
        )

    def actions(self) -> DataFrame:
        """Return the union of the feed and message logs, including duplicates."""
        return self.feed().unionByName(self.messages())

    def _load_table(self, name: str) -> DataFrame:
        return self.spark.read.table(name)

    def _load_files(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class StreamInputs(Inputs):
    """Streaming reader for the raw tables, limited to `files_per_batch` files per micro-batch."""

    files_per_batch: int = 1000

    def _load_table(self, name: str) -> DataFrame:
        return self._reader().table(name)

    def _load_files(self, path: str, schema: StructType) -> DataFrame:
        # When partition discovery is not needed, recursive lookup also supports single-file tables.
        is_unpartitioned = "event_date" not in schema.names
        return (
            self._reader()
            .schema(schema)
            .parquet(path, recursiveFileLookup=is_unpartitioned)
        )

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)


def _to_action_log(
    df: DataFrame, service: str, *event_columns: Column | str
) -> DataFrame:
    event_date = (
        F.col("event_date") if "event_date" in df.columns else F.to_date("time")
    )
    return df.select(
        F.lit(service).alias("service"),
        event_date.alias("event_date"),
        "time",
        "user_id",
        *event_columns,
        *ATTRIBUTES,
        "loaded_at",
    )
