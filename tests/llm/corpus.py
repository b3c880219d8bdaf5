"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\x00",
    "İΣ ẞ é 中文 🙂",
    "!!! ...",
    "word " * 3,
]
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "spans",
        "token_ids",
        "n_tokens",
        "n_words",
        "fingerprint",
        "key",
        "row",
        "group",
    ),
    *(
        "document",
        "passage",
        "count",
        "block",
        "content",
        "payload",
        "vector",
        "rank",
        "label",
    ),
    *("quality", "features", "argument_0", "_salt", "a.b", "with space"),
)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, coalesced to at most three partitions."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(3)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with ids from 0 and extra columns with conflicting names."""
    return with_conflicting_columns(table(spark, list(enumerate(texts))))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with a few common stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vor ne pli dan é ost".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "a"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + "." * (
            rng.random() < 0.1
        )

    return " ".join(generate_word() for _ in range(num_words))
