"""Detect and remove benchmark contamination in training documents using n-gram overlap.

Words are compared after ASCII lowercasing and are delimited by non-alphanumeric ASCII characters.
A *window* is an n-gram of `window_size` words from a benchmark item, or the whole item if it is
shorter. A document word is a *hit* if it falls within any occurrence of a window.

The benchmark window hashes are broadcast as a set to prefilter document windows during the scan,
avoiding a shuffle. The few remaining candidates are verified by an exact match on their words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.llm.documents import (
    DOC_KEY,
    join_doc_results,
    key_columns,
    lower_ascii,
    text_or_empty,
    apply_kept_text,
    transform_preserving_columns,
    remove_at_indices,
)
from appvitals.llm.storage import materialize_table
from appvitals.operators.joins import broadcast_if_small, prefilter_by_keys

WINDOW_WORDS = 10

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]*"


def mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate documents with their overlap with `benchmark_df` (columns `item_id` and `text`).

    Adds `n_words`, `n_hit`, `items` (sorted IDs of the matching benchmark items) and `kept_text`
    (the text with matched words and their trailing separators removed). Existing columns with
    these names are overwritten.

    Null and empty texts in either table have no words. Duplicate items count once, and items with
    a null ID produce hits but are omitted from `items`. Matching depends only on a document's
    text, so null IDs and duplicate rows need no special handling. An empty benchmark produces no
    hits.
    """
    hits_df = (
        _find_window_matches(docs_df, benchmark_df, window_size)
        .groupBy(*DOC_KEY)
        .agg(
            F.array_distinct(F.flatten(F.collect_set("positions"))).alias("positions"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "items"
            ),
        )
    )
    return join_doc_results(
        docs_df, broadcast_if_small(hits_df), _contamination_columns
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving the input columns."""
    return transform_preserving_columns(
        docs_df,
        lambda df: mark_contamination(df, benchmark_df, window_size).where(
            F.col("n_hit") == 0
        ),
    )


def cut_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from each document's text, keeping all rows."""
    return apply_kept_text(
        docs_df, lambda df: mark_contamination(df, benchmark_df, window_size)
    )


def _find_window_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    """Return one row per verified window match, with its word `positions` and benchmark `items`."""
    items_df = benchmark_df.select("item_id", _words()).where(F.size("words") > 0)
    benchmark_windows_df = materialize_table(
        _explode_windows(
            items_df.withColumn("width", F.least(F.size("words"), F.lit(window_size)))
        )
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("items"))
    )
    counts_by_width = dict(
        benchmark_windows_df.groupBy(F.size("window")).count().collect()
    )
    widths = F.explode(F.lit(sorted(counts_by_width) or [window_size]))
    doc_windows_df = _explode_windows(
        docs_df.select(*key_columns(), _words()).withColumn("width", widths)
    )
    candidates_df = prefilter_by_keys(
        doc_windows_df, benchmark_windows_df, sum(counts_by_width.values()), ["window"]
    )
    positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    return candidates_df.join(
        broadcast_if_small(benchmark_windows_df), "window"
    ).select(*DOC_KEY, positions.alias("positions"), "items")


def _words() -> Column:
    return F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_WORD), 0).alias(
        "words"
    )


def _explode_windows(df: DataFrame) -> DataFrame:
    """Explode `words` into one row per sliding `window` of `width` words, with its `start`."""
    last_start = F.size("words") - F.col("width")
    starts_df = df.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return starts_df.withColumn(
        "window", F.slice("words", F.col("start") + 1, "width")
    ).drop("words")


def _contamination_columns(hits: Column) -> dict[str, Column]:
    text = text_or_empty()
    tokens = F.regexp_extract_all(text, F.lit(_WORD + _GAP), 0)
    remaining_text = F.array_join(remove_at_indices(tokens, hits["positions"]), "")
    cleaned_text = F.concat(F.regexp_extract(text, _GAP, 0), remaining_text)
    return {
        "n_words": F.regexp_count(text, F.lit(_WORD)).cast("long"),
        "n_hit": F.coalesce(F.array_size(hits["positions"]), F.lit(0)).cast("long"),
        "items": F.coalesce(hits["items"], F.array()),
        "kept_text": F.when(hits.isNull(), text).otherwise(cleaned_text),
    }
