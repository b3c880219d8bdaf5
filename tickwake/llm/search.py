"""Ranked lexical search: BM25 over a document-partitioned inverted index.

Documents are indexed within their input partitions, in segments of bounded size, so even the most
frequent term has one row per segment and every posting list fits in a task. A search joins the
query terms to the index and shuffles only the matching posting lists. Each segment then computes
its local top k for a block of queries using corpus-wide term weights, and Spark merges the results.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.llm.columns import text_bytes, sanitize_text
from tickwake.llm.top_documents import BoundedPostings, Postings, top_documents
from tickwake.llm.words import count_words
from tickwake.operators.joins import join_lookup
from tickwake.operators.ranking import top_rows
from tickwake.workspace import materialize, materialize_columns

# A term is a run of characters other than ASCII punctuation, whitespace and control characters.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Translation table that lowercases term bytes and maps all other bytes to a space.
_NORMALIZATION_TABLE = re.sub(
    f"(?s)(?!{_TERM_PATTERN}).".encode(), b" ", bytes(range(256))
).lower()
# Sentinel term under which a segment stores the id and length (in terms) of every document.
_ALL_DOCUMENTS_TERM = b""
_POSTING_DTYPE = np.dtype([("document", "<u2"), ("uses", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("terms", "<i8")])
_DOCUMENTS_PER_SEGMENT = 1 << 16
# Low bits of a segment id, holding its position in the partition. High bits hold the partition id.
_POSITION_BITS = 32
_POSTING_LISTS_SCHEMA = (
    "segment bigint, term binary, holders bigint, uses bigint, entries binary"
)
_RESULT_SCHEMA = pa.schema(dict.fromkeys(["item_id", "doc_id", "score"], pa.int64()))


@dataclass(frozen=True)
class LexicalIndex:
    """Posting ``lists`` by segment and term, with total counts of ``documents`` and ``terms``."""

    lists: DataFrame
    documents: int
    terms: int

    @classmethod
    def of(cls, posting_lists: DataFrame) -> "LexicalIndex":
        """Create an index from existing posting lists, such as those of a saved index."""
        segments = posting_lists.filter(F.col("term") == _ALL_DOCUMENTS_TERM)
        return cls(
            posting_lists,
            *segments.agg(F.sum("holders"), F.sum("uses")).fillna(0).first(),
        )


@dataclass(frozen=True)
class BM25Ranking:
    """Parameters for BM25 in integer arithmetic, which makes scores independent of summation order.

    A term contributes ``w * (10**9 * tf // (1000 * tf + k1_tenths * m))``. Its IDF weight ``w`` is
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. The length norm ``m`` is 100 for a document of
    average length, and ``b_percent`` of it scales with length. A posting list is short if it covers
    at most ``short_share`` of its segment's documents; this affects performance but never results.
    """

    k1_tenths: int = 8
    b_percent: int = 90
    short_share: float = 0.1


def build_lexical_index(
    documents: DataFrame, segment_bytes: int = 1 << 24
) -> LexicalIndex:
    """Build an inverted index over the full ``text`` of each document, without a shuffle.

    Only A to Z are lowercased. Rows with a null ``doc_id`` or no terms, including null and empty
    texts, are ignored. Rows are not deduplicated. A text longer than ``segment_bytes`` is counted
    in chunks, and empty input produces an index that matches nothing.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).dropna()
    posting_lists = texts.mapInArrow(
        partial(_index_segments, segment_bytes), _POSTING_LISTS_SCHEMA
    )
    return LexicalIndex.of(materialize_columns(posting_lists, "lexical-index"))


def merge_indexes(first: LexicalIndex, *others: LexicalIndex) -> LexicalIndex:
    """Merge several indexes, such as a saved index and one built from an incremental load.

    Segments are only renumbered: no text is reread and no posting list is shuffled or rewritten.
    Posting lists store no weights, so rankings match those of a full rebuild. A document present
    in two indexes counts twice, and an empty index has no effect.
    """
    merged = first.lists
    position = F.col("segment") % (1 << _POSITION_BITS)
    for index in others:
        offset = merged.agg(F.coalesce(F.max(position) + 1, F.lit(0))).first()[0]
        merged = merged.unionByName(
            index.lists.withColumn("segment", F.col("segment") + offset)
        )
    indexes = first, *others
    return LexicalIndex(
        merged, sum(x.documents for x in indexes), sum(x.terms for x in indexes)
    )


def rank_documents(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    ranking: BM25Ranking = BM25Ranking(),
    block_terms: int = 1 << 17,
) -> DataFrame:
    """Return the exact top ``k`` documents for each query in ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Only positive scores are
    included, and ties are broken by ascending ``doc_id``. Rows that share an id form one query,
    whose terms are deduplicated. Queries with a null id or no terms produce no rows, as does empty
    input. Queries are processed in blocks of about ``block_terms`` terms.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    lowered = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    term = F.explode(
        F.regexp_extract_all(lowered, F.lit(_TERM_PATTERN), 0).cast("array<binary>")
    )
    query_terms = queries.select(F.col("item_id").cast("long"), term.alias("term"))
    query_terms = materialize(query_terms.dropna().distinct())
    num_blocks = max(math.ceil(query_terms.count() / block_terms), 1)
    terms_by_block = query_terms.groupBy(
        F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)).alias("block"), "term"
    ).agg(
        F.array_join(F.collect_list(F.col("item_id").cast("string")), " ").alias(
            "item_ids"
        )
    )
    sentinels = terms_by_block.select(
        "block", F.lit(_ALL_DOCUMENTS_TERM).alias("term")
    ).distinct()
    weighted = terms_by_block.join(_term_weights(index, query_terms), "term").filter(
        "weight > 0"
    )
    lookups = weighted.unionByName(sentinels, allowMissingColumns=True)

    searcher = _Searcher(ranking, k, index.documents, index.terms)
    # Searching a posting list costs far more than shuffling it, so don't coalesce small partitions.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = (
        join_lookup(
            index.lists.drop("holders", "uses"), lookups, ["term"], spread_by="segment"
        )
        .repartition(num_partitions, "segment", "block")
        .groupBy("segment", "block")
        .applyInArrow(
            lambda group: searcher.search(group),
            "item_id long, doc_id long, score long",
        )
    )
    top_k = top_rows(candidates, ["item_id"], [F.desc("score"), "doc_id"], k)
    return top_k.select("item_id", F.col("position").alias("rank"), "doc_id", "score")


def _term_weights(index: LexicalIndex, query_terms: DataFrame) -> DataFrame:
    """Compute the IDF ``weight`` of each query term that occurs in the index."""
    doc_freqs = index.lists.select("segment", "term", "holders")
    matched = join_lookup(
        doc_freqs, query_terms.select("term").distinct(), ["term"], spread_by="segment"
    )
    idf_ratio = F.lit(2.0 * index.documents + 2) / (2 * F.sum("holders") + 1)
    return matched.groupBy("term").agg(F.floor(1000 * F.log(idf_ratio)).alias("weight"))


def _index_segments(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_segment_id = TaskContext.get().partitionId() << _POSITION_BITS
    for segment_id, rows in enumerate(
        _split_into_segments(size, batches), first_segment_id
    ):
        yield from _build_posting_lists(segment_id, rows)


def _split_into_segments(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.Table]:
    """Group whole documents into segments, flushing at ``size`` bytes or the row limit."""
    pending, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            end_offsets = (
                num_bytes + pc.binary_length(batch["text"]).to_numpy().cumsum()
            )
            split = min(
                end_offsets.searchsorted(size) + 1,
                len(batch),
                _DOCUMENTS_PER_SEGMENT - num_rows,
            )
            pending.append(batch[:split])
            batch = batch[split:]
            num_rows = num_rows + split
            num_bytes = end_offsets[split - 1]
            if num_bytes >= size or num_rows == _DOCUMENTS_PER_SEGMENT:
                yield pa.Table.from_batches(pending)
                pending, num_rows, num_bytes = [], 0, 0
    if pending:
        yield pa.Table.from_batches(pending)


def _build_posting_lists(segment_id: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Build one row per term. Documents are numbered in ``doc_id`` order to break ties."""
    order = pc.sort_indices(rows["doc_id"]).to_numpy()
    texts = rows["text"]
    counts = count_words(
        texts[i].as_py().translate(_NORMALIZATION_TABLE) for i in order
    )
    if not len(counts.word):
        return

    def build_batch(
        terms: pa.Array, doc_freqs, term_freqs, entries: np.ndarray, ends
    ) -> pa.RecordBatch:
        buffers = map(
            pa.py_buffer,
            (np.append(0, ends) * entries.itemsize, entries.view(np.uint8)),
        )
        packed = pa.Array.from_buffers(pa.large_binary(), len(terms), [None, *buffers])
        columns = (
            np.full(len(terms), segment_id),
            terms.cast(pa.binary()),
            doc_freqs,
            term_freqs,
        )
        names = ["segment", "term", "holders", "uses", "entries"]
        return pa.record_batch([*columns, packed.cast(pa.binary())], names)

    doc_lengths = np.bincount(counts.text, counts.uses, len(rows)).astype(np.int64)
    doc_table = np.rec.fromarrays(
        [rows["doc_id"].to_numpy()[order], doc_lengths], _DOCUMENT_DTYPE
    )
    totals = [np.count_nonzero(doc_lengths)], [doc_lengths.sum()]
    yield build_batch(
        pa.array([_ALL_DOCUMENTS_TERM]), *totals, doc_table, len(doc_table)
    )
    doc_freqs = np.bincount(counts.word)
    term_freqs = np.bincount(counts.word, counts.uses).astype(np.int64)
    postings = np.rec.fromarrays([counts.text, counts.uses], _POSTING_DTYPE)
    yield build_batch(
        counts.spellings, doc_freqs, term_freqs, postings, doc_freqs.cumsum()
    )


@dataclass(frozen=True)
class _Searcher:
    """Per-segment searcher holding the search parameters and corpus statistics a task needs."""

    ranking: BM25Ranking
    k: int
    documents: int
    terms: int

    def search(self, posting_lists: pa.Table) -> pa.Table:
        """Return one segment's top k documents for each query in a block."""
        is_sentinel = pc.equal(posting_lists["term"], _ALL_DOCUMENTS_TERM)
        doc_table = np.frombuffer(
            posting_lists.filter(is_sentinel)["entries"][0].as_py(), _DOCUMENT_DTYPE
        )
        length_norms = self._damping(doc_table["terms"])
        term_rows = posting_lists.filter(pc.invert(is_sentinel))
        postings_by_query = defaultdict(lambda: ([], []))
        for entries, weight, item_ids in zip(
            term_rows["entries"], term_rows["weight"], term_rows["item_ids"]
        ):
            unpacked = np.frombuffer(entries.as_py(), _POSTING_DTYPE)
            documents, term_freqs = (
                unpacked[name].astype(np.int64) for name in _POSTING_DTYPE.names
            )
            saturated_tf = (
                10**9 * term_freqs // (1000 * term_freqs + length_norms[documents])
            )
            postings = Postings(documents, weight.as_py() * saturated_tf)
            is_long = len(documents) > self.ranking.short_share * len(doc_table)
            prepared = BoundedPostings(postings) if is_long else postings
            for item_id in item_ids.as_py().split():
                postings_by_query[int(item_id)][is_long].append(prepared)
        hits = [
            (item_id, doc_table["doc_id"][document], score)
            for item_id, (short_lists, long_lists) in postings_by_query.items()
            for document, score in top_documents(short_lists, long_lists, self.k)
        ]
        return pa.table(list(np.array(hits, np.int64).reshape(-1, 3).T), _RESULT_SCHEMA)

    def _damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Compute ``k1_tenths * m`` per document, using Python ints to avoid 64-bit overflow."""
        k1 = self.ranking.k1_tenths
        b = self.ranking.b_percent
        scaled_lengths = doc_lengths.astype(object) * (b * self.documents) // self.terms
        return k1 * (100 - b + scaled_lengths.astype(np.int64))
