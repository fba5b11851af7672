"""Builders for small raw test tables. All rows are synthetic."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from appvitals.sources.schemas import RAW_TABLES

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "date": pa.date32(),
}

_DEFAULT_USER_ATTRIBUTES = {
    "gender": 0,
    "age": 20,
    "country": "Aland",
    "city": "Aton",
    "os": "iOS",
    "source": "ads",
}


def to_datetime(value: str | datetime) -> datetime:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def view(user_id: int | None, time: str | datetime, **overrides) -> dict:
    return _make_log_row(user_id, time, {"action": "view", "post_id": 1, **overrides})


def make_like(user_id: int | None, time: str | datetime, **overrides) -> dict:
    return view(user_id, time, action="like", **overrides)


def make_message(
    sender: int | None, recipient: int | None, time: str | datetime, **overrides
) -> dict:
    return _make_log_row(sender, time, {"reciever_id": recipient, **overrides})


def make_profile(
    change_id: int, user_id: int, updated_at: str | datetime, **overrides
) -> dict:
    version = {
        "change_id": change_id,
        "user_id": user_id,
        "updated_at": to_datetime(updated_at),
    }
    return _DEFAULT_USER_ATTRIBUTES | version | overrides


def make_export_line(
    line_id: int, service: str, raw_line: str | None, exported_at="2024-04-21"
) -> dict:
    line = {"line_id": line_id, "service": service, "raw_line": raw_line}
    return line | {"exported_at": to_datetime(exported_at)}


def make_experiment(experiment_id: int, start: str, end: str, kind: str = "ab") -> dict:
    dates = {"start_date": day(start), "end_date": day(end)}
    return {"experiment_id": experiment_id, "kind": kind, **dates}


def make_assignment(experiment_id: int, user_id: int, exp_group: int | None) -> dict:
    return {"experiment_id": experiment_id, "user_id": user_id, "exp_group": exp_group}


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]
) -> DataFrame:
    schema = _parse_schema(schema_ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, schema_ddl)


def corrupt_parquet(path: str) -> None:
    """Corrupt a Parquet file, or every Parquet file in a directory, so that reads fail."""
    for file in [Path(path)] if Path(path).is_file() else Path(path).glob("*.parquet"):
        file.write_bytes(b"spoiled on purpose")


class DataFolder:
    """A directory of initially empty raw tables. Each `add` appends one file per given table."""

    def __init__(self, root: Path):
        self.path = str(root)
        self.add(**dict.fromkeys(RAW_TABLES, ()))

    def add(self, **tables: Iterable[dict]) -> str:
        for name, table_rows in tables.items():
            table_dir = Path(self.path, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            table = pa.Table.from_pylist(
                list(table_rows), _parse_schema(RAW_TABLES[name])
            )
            # Write and then rename so that a running stream never reads a partial file.
            pq.write_table(table, table_dir / "_incoming")
            (table_dir / "_incoming").rename(file)
        return self.path

    def replace(self, name: str, table_rows: Iterable[dict]) -> str:
        """Overwrite the table's files with empty ones, then append the new rows."""
        for file in Path(self.path, f"{name}.parquet").iterdir():
            pq.write_table(pq.read_schema(file).empty_table(), file)
        return self.add(**{name: table_rows})


def _parse_schema(schema_ddl: str) -> pa.Schema:
    fields = (column.split() for column in schema_ddl.split(", "))
    return pa.schema([(name, _TYPES[type_name]) for name, type_name in fields])


def _make_log_row(user_id: int | None, time: str | datetime, overrides: dict) -> dict:
    row = (
        _DEFAULT_USER_ATTRIBUTES
        | {"user_id": user_id, "time": to_datetime(time), "loaded_at": time}
        | overrides
    )
    return row | {"loaded_at": to_datetime(row["loaded_at"])}
