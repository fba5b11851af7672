"""Corpus jobs, each applying one operator to a full table in a data directory.

Jobs that modify text return a digest of the retained text, which makes runs easy to compare. The
underlying operators return the text itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.llm import mixing
from appvitals.llm.decontamination import mark_contamination
from appvitals.llm.jaccard import JaccardJoin
from appvitals.llm.line_dedup import dedup_lines
from appvitals.llm.neighbours import NeighbourIndex
from appvitals.llm.quality import QualityModel
from appvitals.llm.substring_dedup import dedup_substrings
from appvitals.llm.suffix_dedup import dedup_suffixes
from appvitals.llm.token_counts import UnigramVocabulary, count_tokens
from appvitals.llm.toxicity import ToxicityModel

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3

# (number of folds, held-out fold) for each label. Folds are assigned by a checksum of the id.
_HOLDOUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}

# Weights are assigned to sources round-robin. The budget is a multiple of the total word count.
MIX_WEIGHTS, MIX_BUDGET = (5, 2, 1), 1.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return (
        JaccardJoin()
        .classes(read_table(spark, data_dir, "documents"))
        .drop("representative")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = NeighbourIndex.build(vectors).search(
        vectors.where(F.col("vec_id") % 100 == 0)
    )
    return neighbours.orderBy("query_id", "rank")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of 35 words or more that occurs more than once."""
    deduped = dedup_substrings(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_words", "n_removed", _digest("kept_text"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of every string of 100 bytes or more."""
    deduped = dedup_suffixes(read_table(spark, data_dir, "documents"))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id", "n_bytes", "n_removed", n_spans, _digest("kept_bytes")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlapping benchmark items and number of matched words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    items = F.array_sort(F.col("items").cast("array<string>"))
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that also appear in a document with a smaller id."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", "n_lines", "n_dropped", _digest("kept_text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, including repeats."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(model_path)
    with_counts = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return with_counts.select("doc_id", "n_tokens")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a fifth of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, training_labels(spark, data_dir, "quality"))
    return _predictions(model.score(docs), "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(model.score(docs), "toxic")


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return `doc_id` and `label_col` aliased as `label`, excluding its held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out(label_col))
    return labels.select("doc_id", F.col(label_col).alias("label"))


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan the source mix for `docs` with the default weights and budget."""
    sizes = mixing.measure_doc_sizes(docs)
    return mixing.plan_mix(
        sizes, mixing.assign_cyclic_weights(sizes, MIX_WEIGHTS), MIX_BUDGET
    )


def _digest(column: str) -> Column:
    return F.sha2(column, 256).alias("kept_sha256")


def _is_held_out(label_col: str) -> Column:
    n_folds, holdout_fold = _HOLDOUT_FOLDS[label_col]
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(holdout_fold)


def _predictions(scored: DataFrame, label_col: str) -> DataFrame:
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(label_col).alias("held_out"), "score", predicted
    )
