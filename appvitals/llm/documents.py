"""Shared helpers and conventions for document tables, which have `doc_id` and `text` columns.

- Annotation operators return one row per input row and preserve all input columns. A column is
  overwritten only if it has the same name as one of the operator's output columns.
- Null text is treated as an empty string.
- IDs may be null or duplicated. Where order matters, null IDs sort last.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that sorts by ID and distinguishes documents with the same ID.
# Only duplicate rows share a key.
DOC_KEY = ("doc", "version")

MAX_DOC_ID = 2**63 - 1

WHITE_SPACE = " \t\n\x0b\x0c\r"

_WORD = r"[^\x20\x09-\x0D]+"


def key_columns() -> list[Column]:
    """Return the `DOC_KEY` column expressions for a document. Both are always non-null."""
    doc_id = F.col("doc_id")
    return [
        F.coalesce(doc_id.cast("long"), F.lit(MAX_DOC_ID)).alias("doc"),
        F.xxhash64("text", doc_id.isNull()).alias("version"),
    ]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so results do not depend on locale or Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def array_indices(array_col: Column) -> Column:
    """Return the zero-based indices of an array."""
    return F.transform(array_col, lambda _, idx: idx)


def remove_at_indices(array_col: Column, indices: Column) -> Column:
    """Remove the array elements at `indices` in linear time."""
    return let(
        array_col,
        lambda elements: F.transform(
            F.array_except(array_indices(elements), indices), lambda idx: elements[idx]
        ),
    )


def join_doc_results(
    docs_df: DataFrame, results_df: DataFrame, build_columns: Callable[[Column], dict]
) -> DataFrame:
    """Left-join per-document results and add the columns returned by `build_columns`.

    `results_df` must have at most one row per `DOC_KEY`. `build_columns` receives that row as a
    struct, or null if there is no match.
    """
    struct_col = unique_column_name(docs_df, "facts")
    packed_df = results_df.select(F.struct("*").alias(struct_col))
    join_conditions = [
        key_expr == F.col(struct_col)[key_name]
        for key_expr, key_name in zip(key_columns(), DOC_KEY)
    ]
    return (
        docs_df.join(packed_df, join_conditions, "left")
        .withColumns(build_columns(F.col(struct_col)))
        .drop(struct_col)
    )


def dedup_by_key(docs_df: DataFrame, *extra_keys: Column) -> DataFrame:
    """Deduplicate by `DOC_KEY` and `extra_keys`, which become the leading output columns.

    Duplicates are combined before the shuffle, and the retained row is chosen deterministically
    by content.
    """
    tiebreaker = F.to_json(
        F.struct(*[name for name in docs_df.columns if name.lower() != "text"])
    )
    deduped_df = docs_df.groupBy(*key_columns(), *extra_keys).agg(
        F.min_by(F.struct("*"), tiebreaker).alias("row")
    )
    return deduped_df.select(*deduped_df.columns[:-1], "row.*")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to `candidate` until it does not collide with a column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def transform_preserving_columns(
    docs_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return only the original columns of `docs_df`.

    `doc_id`, `text` and `source` keep their names. All other columns are temporarily aliased so
    that `transform` can add and use its own columns without name collisions.
    """
    visible_cols = ("doc_id", "text", "source")
    aliases = [
        c if c.lower() in visible_cols else f"carried_{i}"
        for i, c in enumerate(docs_df.columns)
    ]
    return transform(docs_df.toDF(*aliases)).select(*aliases).toDF(*docs_df.columns)


def apply_kept_text(
    docs_df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace `text` with the operator's `kept_text` and recompute `n_chars` if present.

    Null texts stay null.
    """
    has_text = F.col("text").isNotNull()
    updated_df = transform_preserving_columns(
        docs_df,
        lambda df: operator(df).withColumn(
            "text", F.when(has_text, F.col("kept_text"))
        ),
    )
    if "n_chars" not in docs_df.columns:
        return updated_df
    text_length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
    return updated_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))
