"""Helpers for building test input tables and files. All people, places and payments are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillmap.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_NON_NULLABLE_COLUMNS = {"row_id", "branch", "source", "drop_no", "list_name", "place"}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame, null-padding short rows. `schema` is a DDL string or input table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Append one Parquet file to each of the named input tables in `folder`."""
    for table_name, rows in tables.items():
        append_parquet_file(folder, table_name, _to_arrow_table(table_name, rows))
    return str(folder)


def append_parquet_file(folder: Path, table_name: str, table: pa.Table) -> None:
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def load_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def write_dirty_copy(data_dir: str, folder: Path) -> str:
    """Copy the input tables, injecting nulls and duplicate rows."""
    rng = np.random.default_rng(7)
    for table_name in SCHEMAS:
        table = load_table(data_dir, table_name)
        num_rows = table.num_rows
        if table_name != "feeds":
            source_indices = np.where(
                rng.random(num_rows) < 0.03,
                rng.permutation(num_rows),
                np.arange(num_rows),
            )
            columns = {"row_id": table["row_id"]}
            for column in table.column_names[1:]:
                null_mask = rng.random(num_rows) < (
                    0 if column in _NON_NULLABLE_COLUMNS else 0.02
                )
                columns[column] = pc.if_else(
                    null_mask, None, table[column].take(source_indices)
                )
            table = pa.table(columns)
        for row_indices in np.array_split(rng.permutation(num_rows), 3):
            append_parquet_file(folder, table_name, table.take(row_indices))
    return str(folder)


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
