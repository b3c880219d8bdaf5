"""Table schemas and constraints shared by readers, loaders and audits."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickwake.domain import METRIC_TYPES, REVISION_TYPES, SOURCE_TYPES

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MARKET_CAP = DecimalType(20, 2)
AMOUNT = DecimalType(20, 4)
PRICE = DecimalType(12, 4)
PERCENT_CHANGE = DecimalType(10, 4)
RETURN = DecimalType(10, 6)


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``parent`` makes it a foreign key to that table's ``id``."""

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    categories: tuple[str, ...] | None = None
    parent: str | None = None


ID = Field("id", BIGINT, required=True, unique=True)

# Guidance metric and filing fields, shared by inbox messages and stored tables.
METRIC_FIELDS = (
    Field("metric_type", TEXT, required=True, categories=METRIC_TYPES),
    Field("prior_value", AMOUNT),
    Field("new_value", AMOUNT),
    Field("prior_low", AMOUNT),
    Field("prior_high", AMOUNT),
    Field("new_low", AMOUNT),
    Field("new_high", AMOUNT),
    Field("revision_type", TEXT, categories=REVISION_TYPES),
    Field("pct_change", PERCENT_CHANGE),
    Field("abs_change", AMOUNT),
    Field("unit", TEXT, max_length=20),
)
FILING_FIELDS = (
    Field("doc_type", TEXT, max_length=50),
    Field("url", TEXT),
    Field("retrieved_at", TIMESTAMP_NTZ),
)
ANNOUNCEMENT_FIELDS = (
    Field("announcement_date", DATE, required=True),
    Field("fiscal_year", INT),
    Field("fiscal_quarter", INT),
    Field("source_type", TEXT, categories=SOURCE_TYPES),
    Field("source_url", TEXT),
    Field("filing_timestamp", TIMESTAMP_NTZ),
)
COMPANY_FIELDS = (
    Field("ticker", TEXT, required=True, unique=True, max_length=10),
    Field("name", TEXT, required=True, max_length=200),
    Field("sector", TEXT, max_length=100),
    Field("exchange", TEXT, max_length=20),
    Field("market_cap_usd", MARKET_CAP),
)
BAR_FIELDS = (
    Field("open", PRICE),
    Field("high", PRICE),
    Field("low", PRICE),
    Field("close", PRICE, required=True),
    Field("volume", BIGINT),
    Field("adj_close", PRICE),
)

_COMPANY_ID = Field("company_id", BIGINT, required=True, parent="companies")
_EVENT_ID = Field("event_id", BIGINT, required=True, parent="guidance_events")
_TRADE_DATE = Field("trade_date", DATE, required=True)
_CREATED_AT = Field("created_at", TIMESTAMP_NTZ)
_ENVELOPE_FIELDS = (
    Field("message_id", BIGINT, required=True),
    Field("sent_at", TIMESTAMP_NTZ, required=True),
)

# Source tables in dependency order: parent tables first.
SOURCE_TABLES = {
    "companies": (ID, *COMPANY_FIELDS, _CREATED_AT),
    "guidance_events": (ID, _COMPANY_ID, *ANNOUNCEMENT_FIELDS, _CREATED_AT),
    "guidance_metrics": (ID, _EVENT_ID, *METRIC_FIELDS),
    "source_documents": (ID, _EVENT_ID, *FILING_FIELDS),
    "price_history": (ID, _COMPANY_ID, _TRADE_DATE, *BAR_FIELDS),
    "benchmark_history": (
        ID,
        Field("index_name", TEXT, required=True, max_length=20),
        _TRADE_DATE,
        Field("close", PRICE, required=True),
        Field("daily_return", RETURN),
    ),
}

STORE_TABLES = {
    **SOURCE_TABLES,
    "event_windows": (
        ID,
        Field("metric_id", BIGINT, required=True, parent="guidance_metrics"),
        Field("window_days", INT, required=True),
        Field("stock_return", RETURN),
        Field("benchmark_return", RETURN),
        Field("abnormal_return", RETURN),
        Field("volatility", RETURN),
        Field("is_positive_revision", BooleanType()),
    ),
}

# The column that identifies the time series in each daily bar table.
SERIES_COLUMNS = {"price_history": "company_id", "benchmark_history": "index_name"}


def to_struct_type(fields: Iterable[Field]) -> StructType:
    """Build a Spark schema with all fields nullable, so invalid rows can be read and reported."""
    return StructType([StructField(field.name, field.type) for field in fields])


def get_field_names(fields: Iterable[Field]) -> list[str]:
    """Return the column names of ``fields``, in order."""
    return [field.name for field in fields]


TABLES = {
    **STORE_TABLES,
    "announcement_inbox": (
        *_ENVELOPE_FIELDS,
        Field("ticker", TEXT, required=True),
        *ANNOUNCEMENT_FIELDS,
        Field("figures", ArrayType(to_struct_type(METRIC_FIELDS))),
        Field("filings", ArrayType(to_struct_type(FILING_FIELDS))),
    ),
    "price_inbox": (
        *_ENVELOPE_FIELDS,
        Field("file_name", TEXT),
        Field("raw_line", TEXT),
    ),
    "company_inbox": (*_ENVELOPE_FIELDS, *COMPANY_FIELDS),
    "report_requests": (
        Field("request_id", BIGINT, required=True, unique=True),
        Field("tab", TEXT),
        Field("sectors", ArrayType(TEXT)),
        Field("metric_type", TEXT),
        Field("window_days", INT),
        Field("revision_type", TEXT),
    ),
}


def get_table_schema(table: str) -> StructType:
    """Return the declared Spark schema for ``table``."""
    return to_struct_type(TABLES[table])
