"""Read Parquet source tables and validate their schemas."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from tickwake.sources.schemas import SOURCE_TABLES, TABLES, get_table_schema

_INTEGER_WIDTHS = [ByteType(), ShortType(), IntegerType(), LongType()]


class Tables(Protocol):
    """Interface for reading tables by name from a directory, database or store snapshot."""

    def read(self, table: str) -> DataFrame:
        """Read ``table`` as a DataFrame."""


@dataclass(frozen=True)
class Overlay:
    """A table source that overrides selected tables with the given DataFrames."""

    tables: Tables
    stand_ins: Mapping[str, DataFrame]

    def read(self, table: str) -> DataFrame:
        """Return the override for ``table``, falling back to the underlying source."""
        return (
            self.stand_ins[table]
            if table in self.stand_ins
            else self.tables.read(table)
        )


class SchemaMismatch(ValueError):
    """Raised when a source table is incompatible with its declared schema."""


@dataclass(frozen=True)
class SourceFolder:
    """A directory that holds each table as a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        """Return the Parquet path for ``table``."""
        return f"{str(self.root).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read ``table`` with its declared schema, filling missing columns with nulls."""
        return self.spark.read.schema(get_table_schema(table)).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a stream that picks up new files as they appear."""
        reader = self.spark.readStream.schema(get_table_schema(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A literal path must be a directory, so use a glob to support single files too.
        return reader.parquet(re.sub(r"t$", "[t]", self.path(table)))

    def check_schemas(self, tables: Iterable[str] = SOURCE_TABLES) -> None:
        """Raise :class:`SchemaMismatch` for missing required columns or lossy type conversions."""
        errors = []
        for table in tables:
            actual_types = {
                f.name: f.dataType
                for f in self.spark.read.parquet(self.path(table)).schema
            }
            for field in TABLES[table]:
                if field.name not in actual_types:
                    if field.required:
                        errors.append(f"{table}.{field.name} is missing")
                elif not _can_upcast(actual_types[field.name], field.type):
                    actual = actual_types[field.name].simpleString()
                    expected = field.type.simpleString()
                    errors.append(f"{table}.{field.name} is {actual}, not {expected}")
        if errors:
            raise SchemaMismatch("; ".join(errors))


def read_tables(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    """Read the named tables from a :class:`SourceFolder`, in the given order."""
    return [SourceFolder(spark, root).read(table) for table in tables]


def _can_upcast(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            0 <= expected.scale - actual.scale <= expected.precision - actual.precision
        )
    if actual in _INTEGER_WIDTHS and expected in _INTEGER_WIDTHS:
        return _INTEGER_WIDTHS.index(actual) <= _INTEGER_WIDTHS.index(expected)
    return actual.simpleString() == expected.simpleString()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    cast_exprs = []
    for field in schema:
        value = f"`{field.name}`" if field.name in existing_columns else "NULL"
        cast_exprs.append(
            f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*cast_exprs)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins against it are eliminated."""
    return conform_to_schema(spark.range(0), schema).limit(0)
