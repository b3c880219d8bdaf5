"""Test BM25 search with hybrid top-k traversal against exhaustive query-document scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import broadcast_limit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import ITEM_SCHEMA
from tickwake.llm.search import (
    LexicalIndex,
    BM25Ranking,
    build_lexical_index,
    merge_indexes,
    rank_documents,
)
from tickwake.llm.top_documents import BoundedPostings, Postings, top_documents
from tickwake.llm.words import count_words


def terms(text: str | None) -> list[bytes]:
    matches = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in matches]


def reference_bm25_top_k(rows, items, k=10, k1=8, b=90) -> list[tuple]:
    term_freqs = [
        (n, Counter(terms(text))) for n, text in rows if n is not None and terms(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    length_norms = [
        100 - b + b * tf.total() * n_docs // total_terms for _, tf in term_freqs
    ]
    ranked = []
    for item_id in {item_id for item_id, _ in items} - {None}:
        query_terms = {
            term for n, text in items if n == item_id for term in terms(text)
        }
        idf_ratios = {
            term: (2 * n_docs + 2) / (2 * doc_freqs[term] + 1) for term in query_terms
        }
        idfs = {
            term: math.floor(1000 * math.log(idf_ratios[term])) for term in query_terms
        }
        scores = [
            sum(
                idf * (10**9 * tf[t] // (1000 * tf[t] + k1 * norm))
                for t, idf in idfs.items()
            )
            for (_, tf), norm in zip(term_freqs, length_norms)
        ]
        top_k = sorted(
            (-score, n) for score, (n, _) in zip(scores, term_freqs) if score > 0
        )[:k]
        ranked += [
            (item_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, start=1)
        ]
    return sorted(ranked)


def search(spark, rows, items, segment_bytes=1 << 24, **options) -> list:
    index = build_lexical_index(
        with_conflicting_columns(table(spark, rows)), segment_bytes
    )
    queries_df = with_conflicting_columns(table(spark, items, ITEM_SCHEMA))
    return sorted(rank_documents(index, queries_df, **options).collect())


def postings(scores: dict[int, int]) -> Postings:
    return Postings(
        np.int64(sorted(scores)), np.int64([scores[n] for n in sorted(scores)])
    )


score_lists = st.lists(
    st.dictionaries(st.integers(0, 25), st.integers(0, 4)), max_size=5
)


@settings(max_examples=1000, deadline=None)
@given(short=score_lists, long=score_lists, k=st.integers(1, 6))
def test_top_documents_matches_exhaustive_scoring_including_ties(short, long, k):
    total_scores = sum(map(Counter, short + long), Counter())
    expected = sorted(total_scores.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
    bounded_postings = [BoundedPostings(postings(scores)) for scores in long]
    assert top_documents(list(map(postings, short)), bounded_postings, k) == expected


def test_avoids_full_scan_of_long_posting_list():
    class ReadCountingList(list):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    common_postings = BoundedPostings(postings({n: 1 + n % 3 for n in range(50_000)}))
    common_postings.documents = ReadCountingList(common_postings.documents)
    rare_postings = postings({n: 100 for n in range(0, 50_000, 2500)})
    assert top_documents([rare_postings], [common_postings], 2) == [
        (5000, 103),
        (12_500, 103),
    ]
    assert common_postings.documents.reads < 500


def test_counts_words_across_chunk_boundaries():
    texts = [b"", b" b a  b", b"long text " * 600_000 + b"x" * 300_000 + b" end", b"a"]
    counts = count_words(texts)
    words = counts.spellings.take(counts.word).to_pylist()
    expected = [
        (w, n, freq)
        for n, t in enumerate(texts)
        for w, freq in Counter(t.split()).items()
    ]
    assert sorted(zip(words, counts.text, counts.uses)) == sorted(expected)


@pytest.mark.parametrize(
    "segment_bytes, short_share, limit",
    [(1 << 24, 0.1, 10**7), (9000, 0, 10**7), (9000, 0.3, -1)],
)
def test_ranking_is_exact_regardless_of_partitioning(
    spark, segment_bytes, short_share, limit
):
    rows = [
        (n, generate_prose(0 if n % 3 == 0 else n, 40 if n % 3 == 0 else n % 150))
        for n in range(600)
    ]
    rows.append((600, generate_prose(600, 100_000)))
    random.Random(1).shuffle(rows)
    items = [(n, generate_prose(-n, 1 + n)) for n in range(1, 25)] + [
        (25, "THE, of"),
        (26, generate_prose(0, 40)),
    ]
    options = {"ranking": BM25Ranking(short_share=short_share), "block_terms": 100}
    with broadcast_limit(spark, limit):
        actual = search(spark, rows, items, segment_bytes, **options)
    assert actual == reference_bm25_top_k(rows, items)
    assert [row.doc_id for row in actual if row.item_id == 26][:5] == [0, 3, 6, 9, 12]


def test_handles_document_count_above_segment_id_limit(spark):
    docs_df = spark.range(0, 70_000, 1, 1).selectExpr(
        "id AS doc_id", "'w' || (id % 69000) AS text"
    )
    queries_df = table(spark, [(0, "w7 W68999")], ITEM_SCHEMA)
    actual = rank_documents(build_lexical_index(docs_df), queries_df).collect()
    assert sorted(actual) == reference_bm25_top_k(
        docs_df.collect(), queries_df.collect()
    )


def test_saved_index_supports_different_bm25_parameters(spark, tmp_path):
    rows = [(n, generate_prose(n, 5 * n)) for n in range(40)]
    items = [(0, generate_prose(3, 9))]
    build_lexical_index(table(spark, rows)).lists.write.parquet(str(tmp_path / "index"))
    index = LexicalIndex.of(spark.read.parquet(str(tmp_path / "index")))
    result_df = rank_documents(
        index, table(spark, items, ITEM_SCHEMA), 3, BM25Ranking(12, 75)
    )
    assert sorted(result_df.collect()) == reference_bm25_top_k(
        rows, items, k=3, k1=12, b=75
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (20, "X-ray É"),
        (20, "X-ray É"),
        (-5, "x_ray é"),
    ]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (30, "ray ray"),
        (30, "É"),
        (31, "absent"),
    ]
    assert search(spark, rows, items) == reference_bm25_top_k(rows, items) != []
    assert search(spark, [], items) == search(spark, rows, []) == []
    assert search(spark, [(0, None), (1, "...")], items) == []


def test_term_with_zero_idf_returns_no_results(spark):
    assert search(spark, [(n, "same") for n in range(600)], [(0, "same")]) == []


def test_merged_indexes_match_single_index_ranking(spark):
    rows = [(n, generate_prose(n % 70, 5 + n % 70)) for n in range(120)]
    batches = [], rows[::2], [(200, None), (201, "")], rows[1::2], rows[:10]
    empty, even, blank, odd, duplicates = (
        build_lexical_index(table(spark, batch), segment_bytes=900) for batch in batches
    )
    index = merge_indexes(
        merge_indexes(empty, even, blank), merge_indexes(odd, duplicates)
    )
    items = [(n, generate_prose(n, 12)) for n in range(8)]
    actual = rank_documents(index, table(spark, items, ITEM_SCHEMA)).collect()
    assert sorted(actual) == reference_bm25_top_k(rows + rows[:10], items) != []
