"""Route exported lines to the typed tables or to quarantine."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import SERVICES
from appvitals.functions.periods import truncate_to_period
from appvitals.plans.ingest import tables
from appvitals.plans.ingest.parsing import (
    get_valid_lines,
    parse_lines,
    get_rejected_lines,
)
from appvitals.sources.warehouse import Warehouse


def load_lines(
    warehouse: Warehouse, lines: DataFrame, services: Sequence[str] = SERVICES
) -> None:
    """Write the valid lines of `services` as typed rows and quarantine all invalid lines unchanged.

    The load is keyed on `line_id`, so reloading a line is a no-op.
    """
    parsed = parse_lines(lines)
    for service in services:
        export_table = warehouse.table(tables.EXPORT_TABLES[service])
        export_table.insert_missing(get_valid_lines(parsed, service), ["line_id"])
    rejected = get_rejected_lines(parsed).withColumn(
        "export_month", truncate_to_period("exported_at", "month")
    )
    warehouse.table(tables.QUARANTINE).insert_missing(rejected, ["line_id"])


def count_loaded_lines(warehouse: Warehouse) -> DataFrame:
    """Count loaded lines by `export_date` and `destination`."""
    feed, messenger, quarantine = (
        warehouse.table(spec)
        .read()
        .select("exported_at", F.lit(name).alias("destination"))
        for name, spec in {
            **tables.EXPORT_TABLES,
            "quarantine": tables.QUARANTINE,
        }.items()
    )
    return (
        feed.union(messenger)
        .union(quarantine)
        .groupBy(F.to_date("exported_at").alias("export_date"), "destination")
        .agg(F.count("*").alias("line_count"))
    )
