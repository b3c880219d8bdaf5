"""Predefined corpus queries that run each operator on a full table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwake.llm.additive_model import AdditiveModel
from tickwake.llm.bpe import encode_and_decode
from tickwake.llm.decontamination import find_contamination
from tickwake.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filter_orders,
    evaluate_filters,
    with_label_flags,
)
from tickwake.llm.language_models import cross_entropy_difference
from tickwake.llm.licenses import BASE_NOTICES, scan_licenses
from tickwake.llm.neighbours import build_index, nearest_neighbours
from tickwake.llm.personal_data import BASE_KINDS, find_personal_data
from tickwake.llm.piece_model import PieceModel
from tickwake.llm.quality import score_quality, train_quality_model
from tickwake.llm.search import build_lexical_index, rank_documents
from tickwake.llm.sentence_pieces import encode_and_decode_pieces
from tickwake.llm.simhash import near_duplicate_groups
from tickwake.llm.token_counts import count_tokens
from tickwake.llm.vocabulary import Vocabulary, tokenizer_file
from tickwake.llm.warc import read_archives, write_archives
from tickwake.sources.files import SourceFolder
from tickwake.workspace import materialize_columns, new_work_folder

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with BPE, returning digests for comparing results."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_tokens(documents).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences in each document. ``score`` measures how much they restrict reuse.

    Counts and positions are also reported separately for the three most common (base) notices.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.col("restriction").alias("score"),
        "expression",
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, formatted as ``kind:start:end``.

    Spans of emails, IPv4 addresses, cards and international phone numbers are also counted and hashed.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    scanned = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between those labelled good and the full corpus."""
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), positive_labels
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding. ``score`` is the distance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 100 = 0")
    )
    return neighbours.withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the 20% ``held_out`` split."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the fraction matched."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after PII redaction.

    Token trees are materialized for all documents first, then used to update counts incrementally.
    """
    scanned = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    vocabulary = Vocabulary.load(tokenizer_file(TOKENIZER))
    has_redactions = F.size("redactions") > 0
    count_cols = ["doc_id", "n_tokens_before", "n_edits", "reencoded_chars", "n_tokens"]
    trees = count_tokens(scanned, vocabulary).select(
        *count_cols,
        "token_tree",
        "redactions",
        F.when(has_redactions, F.col("text")).alias("text"),
    )
    materialized = materialize_columns(trees, "token-trees")
    redacted = count_tokens(
        materialized.filter(has_redactions),
        vocabulary,
        F.col("redactions"),
        F.col("token_tree"),
    )
    all_counts = redacted.select(count_cols).union(
        materialized.filter(~has_redactions).select(count_cols)
    )
    return all_counts.toDF(
        "doc_id", "n_tokens", "n_edits", "reencoded_chars", "n_tokens_edited"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back, failing on any corruption."""
    folder = new_work_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    error_message = F.format_string(
        "%s at byte %d of %s", "damage", "offset", "archive"
    )
    records = read_archives(spark, folder, with_payloads=False)
    return records.filter(
        F.assert_true(F.isnull("damage"), error_message).isNull()
    ).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25 over the full corpus."""
    index = build_lexical_index(read_table(spark, data_dir, "documents"))
    return rank_documents(index, read_table(spark, data_dir, "benchmark"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with SentencePiece, returning digests of the results."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = encode_and_decode_pieces(
        documents, PieceModel.load(tokenizer_file(PIECE_MODEL))
    )
    return _with_digests(decoded, ",").select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals and label losses by language at each step of every ordering of five filters."""
    filter_results = evaluate_filters(
        read_table(spark, data_dir, "documents"), carry=["lang"]
    )
    labelled = with_label_flags(
        filter_results, read_table(spark, data_dir, "labels"), ["quality", "toxic"]
    )
    filters = {code: F.col(name) for code, name in STANDARD_FILTERS.items()}
    losses = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filter_orders(labelled, filters, F.col("lang"), losses)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory without transforming it."""
    return spark.read.parquet(SourceFolder(spark, data_dir).path(table))


def quality_model(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Train the quality model, excluding held-out labels."""
    return train_quality_model(documents, labels.filter(~_is_held_out()))


def with_tokens(documents: DataFrame) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    return _with_digests(
        encode_and_decode(documents, Vocabulary.load(tokenizer_file(TOKENIZER))), " "
    )


def _with_digests(decoded: DataFrame, separator: str) -> DataFrame:
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), separator)
    return decoded.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(serialized_ids, 256),
            "decoded_sha256": F.sha2("decoded_text", 256),
        }
    ).drop("decoded_text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
