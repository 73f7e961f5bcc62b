"""Builders for synthetic events and data directories, and helpers for comparing results."""

import json
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from eventlake.plans.statements import load_statement
from eventlake.schemas import (
    KINDS,
    MESSAGE_SCHEMA,
    PACKED_LINES_SCHEMA,
    DLQ_MESSAGE_SCHEMA,
)

ABSENT = object()

TABLE_SCHEMAS = {
    "bus_messages": MESSAGE_SCHEMA,
    "dead_letters": DLQ_MESSAGE_SCHEMA,
    "archive_lines": PACKED_LINES_SCHEMA,
    "lake_lines": PACKED_LINES_SCHEMA,
    **{kind.export: kind.schema for kind in KINDS},
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


PUBLISH_TIME = utc("2026-04-01 12:00")


def _apply_overrides(defaults, overrides):
    return {
        name: value
        for name, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def make_item(**overrides):
    defaults = {"product_id": "p1", "product_name": "Mug", "quantity": 2, "price": 4.5}
    return _apply_overrides(defaults, overrides)


def make_address(**overrides):
    return _apply_overrides(
        {"street": "Mill Lane 1", "city": "Ödby", "country": "SE"}, overrides
    )


def order(**overrides):
    defaults = {
        "event_type": "order",
        "order_id": "o1",
        "customer_id": "u1",
        "order_date": "2026-04-01T10:00:30Z",
        "status": "pending",
        "total_amount": 9.0,
        "items": [make_item()],
        "shipping_address": make_address(),
    }
    return _apply_overrides(defaults, overrides)


def movement(**overrides):
    defaults = {
        "event_type": "inventory",
        "inventory_id": "m1",
        "product_id": "p1",
        "warehouse_id": "w1",
        "quantity_change": -2,
        "reason": "sale",
        "timestamp": "2026-04-01T10:01:30Z",
    }
    return _apply_overrides(defaults, overrides)


def action(**overrides):
    defaults = {
        "event_type": "user_activity",
        "user_id": "u1",
        "activity_type": "view_product",
        "timestamp": "2026-04-01T10:02:30Z",
        "metadata": {"session_id": "s1", "platform": "web"},
    }
    return _apply_overrides(defaults, overrides)


def as_bytes(message):
    """Return bytes unchanged, encode strings as UTF-8 and serialize anything else as JSON."""
    if isinstance(message, bytes):
        return message
    return (message if isinstance(message, str) else json.dumps(message)).encode()


def make_bus_messages(messages, first_id=0, published=PUBLISH_TIME):
    return [
        {
            "message_id": n,
            "publish_time": published,
            "producer": "shop",
            "data": as_bytes(payload),
        }
        for n, payload in enumerate(messages, first_id)
    ]


def create_arrow_table(table, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table].toNullable())
    )


def create_df(spark, table, rows):
    return spark.createDataFrame(list(rows), TABLE_SCHEMAS[table].toNullable())


def write_data_folder(folder, **rows_by_table):
    for table in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def sql(data_dir, query):
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(conn.sql(query))


def run_named_query(data_dir, name):
    return sql(data_dir, load_statement(name))


def to_records(result):
    """Convert a result to dicts, casting timestamps and dates to integers to support any year."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    casts = {pa.types.is_timestamp: pa.int64(), pa.types.is_date: pa.int32()}
    columns = {
        name: next(
            (
                column.cast(dtype)
                for is_type, dtype in casts.items()
                if is_type(column.type)
            ),
            column,
        )
        for name, column in zip(table.column_names, table.columns)
    }
    return pa.table(columns).to_pylist()


def values(df, *columns):
    """Collect sorted values for one column, or tuples for several, with timestamps in UTC."""
    rows = [tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(to_records(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    return repr(
        [round(v, 4) + 0.0 if isinstance(v, float) else v for v in row.values()]
    )


def _equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b
