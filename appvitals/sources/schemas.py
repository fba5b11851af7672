"""Schema definitions and validation for the raw tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ATTRIBUTES = (
    "gender int, age int, country string, city string, os string, source string"
)

CUBE_COLUMNS = (
    "event_date date, dimension string, dimension_value string, views bigint, likes bigint, "
    "messages_received bigint, messages_sent bigint, users_received bigint, users_sent bigint"
)

RAW_TABLES = {
    "feed_actions": (
        f"user_id bigint, post_id bigint, action string, time timestamp, {_ATTRIBUTES}, "
        "loaded_at timestamp"
    ),
    # The upstream collector misspells `reciever_id`; readers rename it to `receiver_id`.
    "message_actions": (
        f"user_id bigint, reciever_id bigint, time timestamp, {_ATTRIBUTES}, loaded_at timestamp"
    ),
    "export_lines": "line_id bigint, service string, exported_at timestamp, raw_line string",
    "user_profiles": f"change_id bigint, user_id bigint, updated_at timestamp, {_ATTRIBUTES}",
    "experiment_assignments": "user_id bigint, experiment_id bigint, exp_group int",
    "experiments": (
        "experiment_id bigint, title string, kind string, start_date date, end_date date"
    ),
    "ad_campaigns": "campaign_id bigint, title string, campaign_date date",
    "metric_archive": f"{CUBE_COLUMNS}, loaded_at timestamp",
}

# (stored, declared) type pairs that Spark converts losslessly on read.
_COMPATIBLE_TYPES = {("timestamp_ntz", "timestamp"), ("int", "bigint")}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


def resolve_read_schema(table_name: str, stored_schema: StructType) -> StructType:
    """Return a raw table's declared schema, adding `event_date` if the stored schema has it.

    Raises `SchemaMismatch` for missing columns or incompatible types, which Spark would otherwise
    read as nulls or fail on mid-job.
    """
    declared_schema = StructType.fromDDL(RAW_TABLES[table_name])
    if (
        "event_date" in stored_schema.names
        and "event_date" not in declared_schema.names
    ):
        declared_schema.add("event_date", "date")
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema
    }
    errors = []
    for field in declared_schema:
        actual_type = stored_types.get(field.name)
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif (
            actual_type != expected_type
            and (actual_type, expected_type) not in _COMPATIBLE_TYPES
        ):
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
    return declared_schema


def cast_to_schema(schema: StructType) -> list[Column]:
    """Return expressions that cast each column in `schema` to its declared type."""
    return [F.col(field.name).cast(field.dataType) for field in schema]
