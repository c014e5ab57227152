"""Test helpers for building small input tables and collecting results."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

TYPES = [(1, "Loft"), (2, "Cellar"), (3, "Метеостанция")]

_LONG = pa.int64()
_TIME = pa.timestamp("us")
_TEXT = pa.string()
_DOUBLE = pa.float64()
_TABLE_SCHEMAS = {
    "sensor_messages": {
        "topic_partition": _LONG,
        "topic_offset": _LONG,
        "broker_time": _TIME,
        "payload": _TEXT,
    },
    "sensor_readings": {
        "device_type_id": _LONG,
        "event_time": _TIME,
        "temperature": _DOUBLE,
        "humidity": _DOUBLE,
    },
    "device_types": {"id": _LONG, "type_name": _TEXT},
    "device_type_loads": {
        "load_id": _LONG,
        "loaded_at": _TIME,
        "id": _LONG,
        "type_name": _TEXT,
    },
}


def parametrize_datasets(*names: str):
    """Parametrize a test over the named datasets through the `data_dir` fixture."""
    return pytest.mark.parametrize("data_dir", names, indirect=True)


def at(time: str) -> datetime:
    """Parse an ISO timestamp. The date defaults to 2025-04-03 if only a time is given."""
    return datetime.fromisoformat(time if "-" in time else f"2025-04-03 {time}")


def payload(type_id, time: str | datetime, temperature=20.0, humidity=50.0) -> str:
    """Serialize a reading as the JSON payload a producer would send."""
    event_time = at(time) if isinstance(time, str) else time
    return json.dumps(
        {
            "device_type_id": type_id,
            "event_time": event_time.isoformat(timespec="milliseconds"),
            "temperature": temperature,
            "humidity": humidity,
        }
    )


def make_message_rows(*messages: tuple[str, str | None]) -> list[tuple]:
    """Build message rows for a single partition from (arrival time, payload) pairs."""
    return [(0, offset, at(time), text) for offset, (time, text) in enumerate(messages)]


def write_tables(folder: Path, messages=(), readings=(), types=TYPES, loads=()) -> str:
    """Write row tuples to the four Parquet input tables and return the folder path."""
    for (name, columns), table_rows in zip(
        _TABLE_SCHEMAS.items(), (messages, readings, types, loads)
    ):
        records = [dict(zip(columns, row)) for row in table_rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def strip_timezones(table: pa.Table) -> pa.Table:
    """Cast all timestamp columns to timezone-naive timestamps."""
    columns = [
        column.cast(_TIME) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, independent of the host's time zone."""
    table = strip_timezones((df.select(*columns) if columns else df).toArrow())
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(record.values()) for record in table.to_pylist()]
