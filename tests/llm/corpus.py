"""Builders for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "version",
        "facts",
        "units",
        "row",
        "rows",
        "block",
        "origin",
        "hash",
        "node",
    ),
    *(
        "score",
        "kept_text",
        "n_words",
        "size",
        "copies",
        "lot",
        "label",
        "carried_1",
        "a.b",
    ),
)


def make_random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random text in which long passages are unlikely to repeat by chance."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    shared_line = make_random_text(1, 60)
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\r\x0b\x0c ", "web"),
        (4, "Ünï çödé 語 😀 x\x00y", "books"),
        (5, f"{make_random_text(2, 50)}\n{shared_line}", "web"),
        (6, make_random_text(3, 70), "books"),
        (6, make_random_text(3, 70), "books"),
        (7, make_random_text(4, 80), None),
        (7, make_random_text(5, 80), "web"),
        (None, f"{shared_line}\n{make_random_text(6, 50)}", "web"),
        (None, None, None),
        (
            -8,
            f"{make_random_text(7, 70_000)}\n{make_random_text(8, 200)}\n{make_random_text(7, 100)}",
            "books",
        ),
    ]


def make_documents(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from tuples of id, text and optional source."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    )


def assert_extra_columns_preserved(result: DataFrame, *replaced_columns: str) -> None:
    """Assert that column names are unique and all extra columns remain, except `replaced_columns`."""
    dtypes = dict(result.dtypes)
    assert len(dtypes) == len(result.columns)
    assert all(
        dtypes[name] == "string"
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*[table[name].to_pylist() for name in columns]))
