r"""Parse and validate text lines from the fallback collector.

A line has seven tab-separated fields: time, user id, action (feed) or recipient id (messenger),
gender, age, OS and source. `\N` represents null; fields are not quoted, escaped or trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.functions.metrics import ACTIONS, SERVICES, is_feed, is_message

_FIELDS = ("time", "user_id", "event", "gender", "age", "os", "source")
_NULL_MARKER = r"\N"

# Spark's casts accept padding, signs and partial dates, so validate the format before casting.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add a rejection `reason`, null for valid lines.

    The reason is the first check that fails: 'service', 'empty', 'field_count', 'time', 'number'
    or 'action'. Malformed lines never raise an error.
    """
    # Wrap the split in a generator so it is evaluated once, not in every filter on `reason`.
    split = lines.withColumn("_fields", F.explode(F.array(F.split("raw_line", "\t"))))
    time = F.when(
        _get_field("time").rlike(_TIMESTAMP_PATTERN),
        _get_field("time").try_cast("timestamp"),
    )
    typed = split.withColumns(
        {
            "time": time,
            "user_id": _parse_integer("user_id", "bigint"),
            "action": F.when(is_feed(), _get_field("event")),
            "receiver_id": F.when(is_message(), _parse_integer("event", "bigint")),
            "gender": _parse_integer("gender", "int"),
            "age": _parse_integer("age", "int"),
            "os": F.nullif(_get_field("os"), F.lit(_NULL_MARKER)),
            "source": F.nullif(_get_field("source"), F.lit(_NULL_MARKER)),
        }
    )
    validated = typed.withColumns(
        {"event_date": F.to_date("time"), "reason": _reject_reason()}
    )
    return validated.drop("_fields")


def get_valid_lines(parsed: DataFrame, service: str) -> DataFrame:
    """Return the valid lines for `service`."""
    return parsed.where((F.col("service") == service) & F.col("reason").isNull())


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return parsed.where(F.col("reason").isNotNull())


def _reject_reason() -> Column:
    has_invalid_number = (
        _is_unparseable("user_id", "user_id")
        | (is_message() & _is_unparseable("event", "receiver_id"))
        | _is_unparseable("gender", "gender")
        | _is_unparseable("age", "age")
    )
    return (
        F.when(~F.col("service").isin(*SERVICES), "service")
        .when(F.coalesce("raw_line", F.lit("")) == "", "empty")
        .when(F.size("_fields") != len(_FIELDS), "field_count")
        .when(F.col("time").isNull(), "time")
        .when(has_invalid_number, "number")
        .when(is_feed() & ~F.col("action").isin(*ACTIONS), "action")
    )


def _get_field(name: str) -> Column:
    return F.get("_fields", _FIELDS.index(name))


def _parse_integer(name: str, data_type: str) -> Column:
    return F.when(
        _get_field(name).rlike(_INTEGER_PATTERN), _get_field(name).try_cast(data_type)
    )


def _is_unparseable(field: str, column: str) -> Column:
    return (_get_field(field) != _NULL_MARKER) & F.col(column).isNull()
