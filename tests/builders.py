"""Build small test tables from dictionaries. Omitted columns default to null."""

import io
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickwake.operators import joins
from tickwake.sources.schemas import TABLES, get_table_schema

Rows = Sequence[Mapping]


def build_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    """Build a typed Arrow table. Dates and decimals may be strings; ``id`` defaults to 1, 2, ..."""
    typed_rows = [
        _cast_value({"id": row_id, **row}, schema)
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Create a DataFrame. ``schema`` is either a declared table name or a DDL string."""
    struct = (
        get_table_schema(schema) if schema in TABLES else StructType.fromDDL(schema)
    )
    return spark.createDataFrame(build_arrow_table(struct, rows), struct)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write each declared table as a single Parquet file. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        arrow_table = build_arrow_table(get_table_schema(table), tables.get(table, []))
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)


def append_file(data_dir: Path, table: str, rows: Rows) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        build_arrow_table(get_table_schema(table), rows), table_dir / file_name
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After ``collect``, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def broadcast_limit(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily set the broadcast join thresholds to ``size`` bytes."""
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": size}),
        patch.object(joins, "TINY_TABLE_BYTES", size),
    ):
        yield


def _cast_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: _cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType):
        return [_cast_value(element, data_type.elementType) for element in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(str(value))
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(str(value))
    return value
