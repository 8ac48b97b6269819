"""Helpers for writing Parquet input tables without Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starwright.sources.table import Table

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def as_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of `table`, filling missing columns with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_input_tables(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Append one Parquet file to each given table under `folder` and return the data directory path."""
    for table, rows in tables.items():
        location = Path(table.location(str(folder)))
        location.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            as_arrow(table, rows),
            location / f"part-{len(list(location.iterdir())):05d}.parquet",
        )
    return str(folder)
