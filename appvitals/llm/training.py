"""Size-limited sampling of labelled documents for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.llm.documents import text_or_empty


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct full texts with their `label` and a pseudorandom sort key, `lot`.

    `labels` has a `doc_id` and a `label` of 0 or 1. Texts are selected in hash order up to
    `max_rows` or `max_bytes`, so the sample does not depend on partitioning. Labels that are null
    or have no matching document are ignored. Conflicting labels for a text are resolved by majority
    vote, with ties going to 1.
    """
    votes = (
        labels.dropna(subset="label")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("vote"))
    )
    text_hash = F.xxhash64(text_or_empty()).alias("lot")
    candidates = (
        docs.select("doc_id", text_hash, F.octet_length(text_or_empty()).alias("bytes"))
        .where(F.col("bytes") <= max_bytes)
        .distinct()
        .join(votes, "doc_id")
        .groupBy("lot", "bytes")
        .agg((F.avg("vote") >= 0.5).cast("int").alias("label"))
        .orderBy("lot")
        .limit(max_rows)
        .toArrow()
    )
    within_budget = candidates.filter(
        np.cumsum(candidates["bytes"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    sampled_labels = F.broadcast(
        docs.sparkSession.createDataFrame(within_budget.select(["lot", "label"]))
    )
    texts = docs.select(
        text_hash, F.make_valid_utf8(text_or_empty()).alias("text")
    ).join(sampled_labels, "lot")
    return texts.dropDuplicates(["lot"])
