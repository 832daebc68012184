"""Helpers for writing small test tables and comparing results."""

from collections import Counter
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelftrace.sources.rules import DEFAULT_RULES
from shelftrace.sources.warehouse import SCHEMAS

BASE_DATE = date(2025, 3, 3)

ALL_SCHEMAS = SCHEMAS | {
    "orders": "o_orderkey bigint, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_extendedprice double",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def date_at(day_offset):
    return BASE_DATE + timedelta(days=day_offset)


def timestamp_at(day_offset, hours=0.0):
    return datetime.combine(date_at(day_offset), time(), UTC) + timedelta(hours=hours)


def _make_feed_row(values, on=0, site="W1", **overrides):
    return (
        {"site": site, "report_date": date_at(on), "loaded_at": timestamp_at(on, 12)}
        | values
        | overrides
    )


def order(delivery, material, dlv_qty, dlv_ty="ZLFA", ship_to=100, **overrides):
    values = {
        "delivery": delivery,
        "material": material,
        "dlv_qty": dlv_qty,
        "dlv_ty": dlv_ty,
        "ship_to": ship_to,
    }
    return _make_feed_row(values, **overrides)


def make_movement(reference, material, quantity, **overrides):
    return _make_feed_row(
        {"reference": reference, "material": material, "quantity": quantity},
        **overrides,
    )


def make_stock_row(material, typ, storage_bin, avail_st, **overrides):
    values = {
        "material": material,
        "typ": typ,
        "storage_bin": storage_bin,
        "avail_st": str(avail_st),
    }
    return _make_feed_row(
        values | {"sloc": "0001", "lst_plcmnt": "01.03.2025"}, **overrides
    )


def make_export_file(file_id, folder, file_bytes, **overrides):
    values = {
        "file_id": file_id,
        "folder": folder,
        "file_name": f"{file_id}.txt",
        "file_bytes": file_bytes,
    }
    return _make_feed_row(values, **overrides)


def to_arrow_table(table_name, rows):
    """Convert dict or tuple rows to an Arrow table with the declared schema of `table_name`."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, ALL_SCHEMAS[table_name].split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder, **tables):
    """Write every input table as Parquet. Omitted tables contain the default rules or are empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in ALL_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, (DEFAULT_RULES | tables).get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def read_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder, statement, **overrides):
    """Run a DuckDB query over the tables in `folder`. `overrides` maps table names to replacement rows."""
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in ALL_SCHEMAS:
            table = (
                to_arrow_table(name, overrides[name])
                if name in overrides
                else pq.read_table(f"{folder}/{name}.parquet")
            )
            connection.from_arrow(table).create(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(rows):
    """Convert a DataFrame, Arrow table or tuples to a multiset of tuples, rounding away floating-point noise."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def list_data_files(folder):
    """Return the data files under `folder`. Spark uses new names on every write, so equal sets mean no rewrite."""
    return set(Path(folder).rglob("part-*"))
