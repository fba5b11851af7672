"""Helpers to explode rows into slices and partition them efficiently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from appvitals.session import get_parallelism


def unpivot_columns(
    columns: Sequence[str],
    name_col: str = "dimension",
    value_col: str = "dimension_value",
) -> Column:
    """Generate one row per column, with the column's name and its value cast to string."""
    return explode_slices(
        [
            {name_col: F.lit(column), value_col: F.col(column).cast("string")}
            for column in columns
        ]
    )


def explode_slices(slices: Sequence[dict[str, Column]]) -> Column:
    """Generate one row per slice, where a slice maps output column names to expressions."""
    structs = [
        F.struct(*[expr.alias(name) for name, expr in fields.items()])
        for fields in slices
    ]
    return F.inline(F.array(*structs))


def dimension_grid(spark: SparkSession, **dimensions: Sequence) -> DataFrame:
    """Build the Cartesian product of fixed dimension values, for rows a report must always have."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, F.explode(F.lit(list(values))))
    return grid.drop("id")


def repartition_by_user(per_user: DataFrame, *within: str) -> DataFrame:
    """Repartition pre-aggregated user rows by the `within` columns and `user_id`.

    The rows can then be exploded into any number of slices and aggregated with `count_distinct`
    without shuffling the exploded rows. The `within` columns must be among the grouping keys.
    """
    return per_user.repartition(*within, "user_id")


def repartition_for_parallelism(
    df: DataFrame, *partition_cols: str, min_tasks: int = 1
) -> DataFrame:
    """Repartition a small, compute-heavy DataFrame that Spark would coalesce into one task."""
    return df.repartition(
        max(get_parallelism(df.sparkSession), min_tasks), *partition_cols
    )
