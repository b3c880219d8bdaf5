"""Column helpers for passing full texts to Python UDFs in Arrow batches."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# Maximum number of rows from an Arrow batch converted to Python objects at a time.
_BATCH_SIZE = 256


def sanitize_text(column: str = "text") -> Column:
    """Cast ``column`` to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes(column: str = "text") -> Column:
    """Return the result of :func:`sanitize_text` as UTF-8 bytes."""
    return sanitize_text(column).cast("binary")


def apply_batch_udf(
    factory: Callable[[], Callable], return_type: str, *cols: Column
) -> Column:
    """Apply an Arrow UDF to ``cols``, passed as NumPy arrays of a few hundred rows at a time.

    ``factory`` runs once per task and returns the function to apply, so that function can reuse
    lookup tables and caches across batches.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = factory()
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_SIZE):
                fields = batch.slice(offset, _BATCH_SIZE).flatten()
                results = func(
                    *(field.to_numpy(zero_copy_only=False) for field in fields)
                )
                yield pa.array(list(results), arrow_type)

    aliased_cols = [col.alias(f"argument_{n}") for n, col in enumerate(cols)]
    return F.arrow_udf(compute, spark_type)(F.struct(*aliased_cols))


def apply_row_udf(
    factory: Callable[[], Callable], return_type: str, *cols: Column
) -> Column:
    """Like :func:`apply_batch_udf`, but call the function once per row."""
    return apply_batch_udf(lambda: partial(map, factory()), return_type, *cols)


def with_udf_columns(
    df: DataFrame, factory: Callable[[], Callable], schema: str, *cols: Column
) -> DataFrame:
    """Add the columns in ``schema`` from an :func:`apply_row_udf` function that returns tuples."""
    result = apply_row_udf(factory, schema, *cols)
    return df.withColumns(
        {name: result[name] for name in DataType.fromDDL(schema).names}
    )
