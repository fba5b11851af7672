"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output and the directory of the other tables.
It returns documents with the same columns, including extra columns of any name. Null text is
treated as empty but stays null, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from appvitals.llm.decontamination import drop_contaminated
from appvitals.llm.documents import apply_kept_text
from appvitals.llm.jaccard import JaccardJoin
from appvitals.llm.line_dedup import dedup_lines
from appvitals.llm.mixing import apply_mix
from appvitals.llm.queries import THRESHOLD, mix_plan, read_table, training_labels
from appvitals.llm.storage import materialize_table
from appvitals.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    The score depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    training_docs = read_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(training_docs, training_labels(spark, sf_dir, "toxic"))
    return model.drop_toxic(docs, THRESHOLD)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id. No rows are dropped."""
    return apply_kept_text(docs, dedup_lines)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows belong to the same cluster, and all texts without words form one cluster.
    """
    return JaccardJoin().drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`, treating duplicate rows alike."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights.

    Null is treated as its own source, duplicate rows all count, and texts without words are dropped.
    """
    return apply_mix(docs, mix_plan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated_documents),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
