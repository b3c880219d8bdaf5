"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last return the five document columns and
drop any others. Every stage accepts an empty DataFrame and processes each text in full, without
truncation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwake.llm.decontamination import remove_contaminated
from tickwake.llm.personal_data import find_personal_data
from tickwake.llm.quality import score_quality
from tickwake.llm.queries import (
    QUALITY_THRESHOLD,
    quality_model,
    read_table,
    with_tokens,
)
from tickwake.llm.simhash import remove_near_duplicates
from tickwake.workspace import materialize_columns

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality model on the labelled documents and drop rows scoring below the threshold.

    Null text is scored as empty, and duplicates get the same score. Without labels, no rows are dropped.
    """
    docs = docs.select(COLUMNS)
    scored_df = score_quality(
        docs, quality_model(docs, read_table(spark, sf_dir, "labels"))
    )
    return scored_df.filter(F.col("score") >= QUALITY_THRESHOLD).select(COLUMNS)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Repeated rows count as duplicates, as do all texts with no words, including nulls.
    """
    return remove_near_duplicates(docs.select(COLUMNS), shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return remove_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and update ``n_chars`` on the redacted rows only."""
    n_chars = F.when(F.size("spans") > 0, F.length("redacted_text")).otherwise(
        F.col("n_chars")
    )
    pii_df = find_personal_data(docs.select(COLUMNS))
    return pii_df.withColumns(
        {"text": F.col("redacted_text"), "n_chars": n_chars}
    ).select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``. Null or empty text produces no tokens.

    Also adds ``n_tokens`` and digests of the token ids and the decoded text.
    """
    return with_tokens(docs.select(COLUMNS)).drop("text")


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir), name)
    return docs
