"""Vendor price files: unquoted lines of ``ticker,trade_date,open,high,low,close,volume,adj_close``.

Spark's CSV reader trims fields, accepts exponents and rounds surplus digits. A price that needs
any of that is not to be trusted, so the fields are checked against exact patterns instead.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.sources.schemas import BAR_FIELDS, BIGINT, DATE, PRICE, TEXT, Field

PRICE_LINE_FIELDS = (
    Field("ticker", TEXT, required=True),
    Field("trade_date", DATE, required=True),
    *BAR_FIELDS,
)

# Required format for each data type. Year 0000 is invalid.
_PATTERNS = {
    DATE: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    PRICE: r"\A-?[0-9]{1,8}(\.[0-9]{1,4})?\z",
    BIGINT: r"\A[0-9]{1,18}\z",
}


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into typed :data:`PRICE_LINE_FIELDS` columns and a rejection ``reason``.

    ``reason`` is the first failed check, if any: ``field_count``, ``missing_value``, ``bad_date``
    or ``bad_number``. Empty fields become null. Malformed lines never raise an error.
    """
    raw_columns = {
        field.name: F.nullif(F.get("fields", index), F.lit(""))
        for index, field in enumerate(PRICE_LINE_FIELDS)
    }
    typed_columns = {
        field.name: F.col(field.name).try_cast(field.type.simpleString())
        for field in PRICE_LINE_FIELDS
    }
    malformed_flags = {
        field.name: ~F.col(field.name).rlike(_PATTERNS[field.type])
        for field in PRICE_LINE_FIELDS
        if field.type in _PATTERNS
    }
    is_invalid_date = (
        malformed_flags.pop("trade_date") | typed_columns["trade_date"].isNull()
    )
    missing_flags = [
        F.isnull(field.name) for field in PRICE_LINE_FIELDS if field.required
    ]
    reason = (
        F.when(
            ~F.array_size("fields").eqNullSafe(len(PRICE_LINE_FIELDS)), "field_count"
        )
        .when(reduce(or_, missing_flags), "missing_value")
        .when(is_invalid_date, "bad_date")
        .when(reduce(or_, malformed_flags.values()), "bad_number")
    )
    return (
        lines.withColumn("fields", F.split("raw_line", ","))
        .withColumns(raw_columns)
        .withColumns({**typed_columns, "reason": reason})
        .drop("fields")
    )
