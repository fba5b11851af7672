"""Incremental line-level deduplication across documents.

A line's *key* is the line with surrounding whitespace trimmed and A to Z lowercased. A key of at
least `min_length` characters is owned by the first document that contains it, and matching lines
are dropped from all other documents. Within a batch, the document with the smallest id is first.

Seen keys are stored in LSM-style levelled runs: identically bucketed and sorted tables of 128-bit
key hashes. Each batch is deduplicated by hash and sort-merge anti-joined against the runs, which
need no shuffle or sort, and the new hashes are written as a level-0 run. Once a level has `fanout`
runs, they are compacted into one run at the next level, keeping the number of runs logarithmic.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.llm.documents import (
    DOC_KEY,
    WHITE_SPACE,
    join_doc_results,
    key_columns,
    lower_ascii,
    text_or_empty,
    remove_at_indices,
)
from appvitals.llm.storage import temporary_conf, shuffle_partitions, materialize_table
from appvitals.session import new_scratch_path

MIN_KEY_LENGTH = 10

# Force bucketed scans of runs and reuse their sort order, so each bucket is rewritten as one file.
_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


def dedup_lines(
    docs: DataFrame, min_length: int = MIN_KEY_LENGTH, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a corpus, adding `n_lines`, `n_dropped` and `kept_text`.

    The corpus is added to a new index in roughly `batches` id ranges. The number of batches does
    not affect the result.

    A null or empty text counts as one empty line. A document keeps every line whose key it owns.
    Rows with the same id count as one document and are not deduplicated against each other; rows
    with null ids form one document that sorts last. Existing columns with the output names are
    replaced, and empty input gives empty output.
    """
    index = LineIndex(docs.sparkSession, fanout=2, min_length=min_length)
    lines = _hashed_lines(docs, min_length)
    owners = [
        index.claim(lines.where(in_range), batch_id)
        for batch_id, in_range in enumerate(_id_ranges(lines, batches))
    ]
    return _drop_duplicate_lines(docs, lines, reduce(DataFrame.union, owners))


class LineIndex:
    """Index of the line hashes seen so far, stored in `folder` or a new shared scratch directory.

    Batch ids are consecutive from 0, as in `foreachBatch`. Runs are immutable, and the active runs
    before batch n are determined by the digits of n in base `fanout`. There is thus no manifest to
    keep in sync: an index can be reopened with the same arguments, and replaying a batch is
    idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        buckets: int | None = None,
        fanout: int = 4,
        min_length: int = MIN_KEY_LENGTH,
    ):
        if fanout < 2:
            raise ValueError("the fanout must be at least 2")
        self.spark = spark
        self.folder = folder or new_scratch_path(spark)
        self.buckets = buckets or shuffle_partitions(spark)
        self.fanout = fanout
        self.min_length = min_length

    def add_batch(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Like `dedup_lines`, but also deduplicate `docs` against all earlier batches."""
        lines = _hashed_lines(docs, self.min_length)
        return _drop_duplicate_lines(docs, lines, self.claim(lines, batch_id))

    def claim(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write and return a batch's run: each previously unseen `hash` with its first `doc`."""

        def find_new_hashes() -> DataFrame:
            owners = lines.groupBy("hash").agg(F.min("doc").alias("doc"))
            owners = owners.repartition(self.buckets, "hash")
            for run in self.runs_before(batch_id):
                owners = owners.join(run.hint("merge"), "hash", "left_anti")
            return owners

        return self._run(0, batch_id, find_new_hashes)

    def runs_before(self, batch_id: int) -> list[DataFrame]:
        """Return the fewest runs covering batches 0 to `batch_id` - 1, compacting as needed."""
        runs, level = [], 0
        while batch_id:
            runs += [
                self._merged(level, n)
                for n in range(batch_id - batch_id % self.fanout, batch_id)
            ]
            batch_id, level = batch_id // self.fanout, level + 1
        return runs

    def _merged(self, level: int, run_id: int) -> DataFrame:
        def compact_runs() -> DataFrame:
            if level == 0:
                raise ValueError(f"batch {run_id} has not been added to {self.folder}")
            child_ids = range(run_id * self.fanout, (run_id + 1) * self.fanout)
            merged = reduce(
                DataFrame.union, [self._merged(level - 1, n) for n in child_ids]
            )
            return merged.repartition(self.buckets, "hash")

        return self._run(level, run_id, compact_runs)

    def _run(
        self, level: int, run_id: int, build_run: Callable[[], DataFrame]
    ) -> DataFrame:
        """Load a run, writing it first if no earlier attempt has completed."""
        run_path = f"{self.folder}/level-{level}/run-{run_id}"
        # Spark reads bucketing metadata only from the catalog. The entry is needed only until the
        # plan is resolved, and dropping it does not delete the files.
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            if completed_paths := self._finished_attempts(run_path):
                buckets = int(completed_paths[0].rpartition("-")[2])
                self.spark.sql(
                    f"CREATE TABLE {table} (hash BINARY, doc BIGINT) USING parquet "
                    f"CLUSTERED BY (hash) SORTED BY (hash) INTO {buckets} BUCKETS LOCATION :path",
                    args={"path": completed_paths[0]},
                )
            else:
                writer = build_run().write.bucketBy(self.buckets, "hash").sortBy("hash")
                with temporary_conf(self.spark, _BUCKETED_SCAN_CONF):
                    writer.saveAsTable(
                        table, "parquet", path=f"{run_path}/{table}-{self.buckets}"
                    )
            return self.spark.table(table)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _finished_attempts(self, run_path: str) -> list[str]:
        marker_glob = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{run_path}/*/_SUCCESS"
        )
        statuses = marker_glob.getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        ).globStatus(marker_glob)
        return sorted(
            status.getPath().getParent().toString() for status in statuses or []
        )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the `position` and `hash` of each line with a key of `min_length` or longer."""
    keyed = docs.select(*key_columns(), "text")
    lines = keyed.select(
        *DOC_KEY, F.posexplode(_split_lines()).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    digest = F.unhex(F.sha2(lower_ascii(trimmed), 256).substr(1, 32))
    return materialize_table(
        lines.where(F.length(trimmed) >= min_length).select(
            *DOC_KEY, "position", digest.alias("hash")
        )
    )


def _id_ranges(lines: DataFrame, num_ranges: int) -> Sequence[Column]:
    """Return predicates for about `num_ranges` ascending id ranges with similar line counts."""
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    quantiles = lines.agg(F.percentile_approx("doc", fractions, 100)).first()[0] or []
    above_bounds = [F.col("doc") > bound for bound in sorted(set(quantiles[:-1]))]
    return [
        low & ~high
        for low, high in pairwise([F.lit(True), *above_bounds, F.lit(False)])
    ]


def _drop_duplicate_lines(
    docs: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Including the document in the join key avoids skew from lines shared by all documents.
    duplicates = lines.join(
        owners.repartition("doc", "hash"), ["doc", "hash"], "left_anti"
    )
    dropped = materialize_table(
        duplicates.groupBy(*DOC_KEY).agg(F.collect_set("position").alias("positions"))
    )

    def build_output_columns(doc_result: Column) -> dict[str, Column]:
        deduped_text = F.array_join(
            remove_at_indices(_split_lines(), doc_result["positions"]), "\n"
        )
        return {
            "n_lines": F.size(_split_lines()).cast("long"),
            "n_dropped": F.coalesce(
                F.array_size(doc_result["positions"]), F.lit(0)
            ).cast("long"),
            "kept_text": F.when(doc_result.isNull(), text_or_empty()).otherwise(
                deduped_text
            ),
        }

    return join_doc_results(docs, dropped, build_output_columns)
