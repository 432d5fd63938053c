"""Read and write Parquet files as lists of dicts."""

import os
import uuid
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.sources.tables import Table


def write_rows(path: Path, table: Table, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[Table, list[dict]]) -> str:
    for table, rows in tables.items():
        write_rows(Path(table.path(data_dir)), table, rows)
    return str(data_dir)


def read_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def write_backlog(
    source_dir: Path, table: Table, rows: list[dict], n_files: int
) -> str:
    """Split ``rows`` into files with increasing mtimes so that a stream reads them in order."""
    chunk_size = -(-len(rows) // n_files)
    for i in range(n_files):
        path = write_rows(
            source_dir / f"{i}.parquet", table, rows[i * chunk_size :][:chunk_size]
        )
        os.utime(path, (0, 1e9 + i))
    return str(source_dir)


def write_stream_file(source_dir: Path, table: Table, rows: list[dict]) -> None:
    """Atomically add a file to the source directory of a running stream."""
    filename = f"{uuid.uuid4().hex}.parquet"
    os.link(write_rows(source_dir / f".{filename}", table, rows), source_dir / filename)
