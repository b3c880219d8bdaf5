"""Test the built-in queries on the sample tables against Python reference implementations."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import collect_sorted_by_id
from tests.llm.test_bpe import WORDS, expected_ids, load
from tests.llm.test_decontamination import brute_force_matches
from tests.llm.test_filter_audit import reference_audit
from tests.llm.test_language_models import reference_ngram_scores
from tests.llm.test_licenses import reference_notice_search
from tests.llm.test_neighbours import recall
from tests.llm.test_personal_data import PATTERNS, reference_pii_spans
from tests.llm.test_search import reference_bm25_top_k
from tests.llm.test_sentence_pieces import library
from tests.llm.test_simhash import components, reference_simhash
from tickwake.llm import queries
from tickwake.llm.licenses import BASE_NOTICES


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=[*columns]
    ).sort_by(columns[0])
    return list(zip(*arrow_table.to_pydict().values()))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(read_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def quality(sample_dir) -> dict[int, int]:
    return dict(read_rows(sample_dir, "labels", "doc_id", "quality"))


def test_bpe_round_trip(spark, sample_dir, texts):
    expected = []
    for doc_id, text in texts.items():
        ids = expected_ids(WORDS, text)
        decoded = load(WORDS)[3].decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert collect_sorted_by_id(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_license_scan(spark, sample_dir, texts):
    rows = collect_sorted_by_id(queries.license_scan(spark, sample_dir))
    assert [row.doc_id for row in rows] == list(texts) and any(
        row.n_base for row in rows
    )
    for row in rows:
        n_words, matches = reference_notice_search(texts[row.doc_id], BASE_NOTICES)
        starts = [match[2] for match in matches]
        labels = {match[1] for match in matches}
        start_range = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            n_words,
            len(matches),
            *start_range,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_personal_data_scan(spark, sample_dir, texts):
    rows = collect_sorted_by_id(queries.personal_data_scan(spark, sample_dir))
    assert [row.doc_id for row in rows] == list(texts) and any(
        row.spans for row in rows
    )
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_language_model_scores_rank_high_quality_documents_first(
    spark, sample_dir, texts, quality
):
    rows = collect_sorted_by_id(queries.language_model_scores(spark, sample_dir))
    target_ids = {doc_id for doc_id, label in quality.items() if label == 1}
    assert_same_rows(
        rows[::125],
        reference_ngram_scores(list(texts.items()), target_ids, 2, every=125),
    )
    scores = {row.doc_id: row.score for row in rows}
    good_scores, bad_scores = (
        np.array([scores[n] for n in quality if quality[n] == label])
        for label in (1, 0)
    )
    assert scores.keys() == texts.keys()
    assert np.mean(good_scores[:, None] < bad_scores) > 0.75


def test_nearest_embeddings(spark, sample_dir):
    ids, points = zip(*read_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    neighbours_by_query = {ids.index(vec_id): [] for vec_id in ids if vec_id % 100 == 0}
    for row in queries.nearest_embeddings(spark, sample_dir).collect():
        neighbours_by_query[ids.index(row.query_id)].append(
            (ids.index(row.vec_id), row.score)
        )
    assert recall(neighbours_by_query, np.array(points)) >= 0.95


def test_quality_scores_are_accurate_on_held_out_labels(
    spark, sample_dir, texts, quality
):
    rows = collect_sorted_by_id(queries.quality_scores(spark, sample_dir))
    assert [row.held_out for row in rows] == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in texts
    ]
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_benchmark_contamination(spark, sample_dir, texts):
    expected = brute_force_matches(
        texts.items(), read_rows(sample_dir, "benchmark", "item_id", "text")
    )
    assert expected
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_dir).collect(), expected
    )


def test_token_counts(spark, sample_dir, texts):
    rows = collect_sorted_by_id(queries.token_counts(spark, sample_dir))
    assert [row.n_tokens for row in rows] == [
        len(expected_ids(WORDS, t)) for t in texts.values()
    ]
    for row in rows:
        text = re.sub(r'(?<=token = ")[0-9a-f]{40}', "[SECRET]", texts[row.doc_id])
        for kind, start, end in reversed(reference_pii_spans(text)):
            text = f"{text[:start]}[{kind.upper()}]{text[end:]}"
        assert row.n_tokens_edited == len(expected_ids(WORDS, text))


def test_warc_round_trip(spark, sample_dir):
    rows = read_rows(sample_dir, "pages", "page_id", "html")
    pages = [(page_id, (html or "").encode()) for page_id, html in rows]
    last_page_ids = {payload: page_id for page_id, payload in pages}
    expected = [
        (n, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        + (
            ("response", None)
            if last_page_ids[payload] == n
            else ("revisit", last_page_ids[payload])
        )
        for n, payload in pages
    ]
    assert sorted(queries.warc_round_trip(spark, sample_dir).collect()) == expected


def test_simhash_components(spark, sample_dir, texts):
    ids = list(texts)
    fingerprints = [reference_simhash(text) for text in texts.values()]
    component_ids = [ids[i] for i in components(fingerprints, 4)]
    expected = list(zip(ids, map("{:016x}".format, fingerprints), component_ids))
    assert (
        collect_sorted_by_id(queries.simhash_components(spark, sample_dir)) == expected
    )


def test_lexical_search(spark, sample_dir, texts):
    result_df = queries.lexical_search(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    assert (
        sorted(result_df.collect()) == reference_bm25_top_k(texts.items(), items) != []
    )


def test_sentence_piece_round_trip(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library().decode(ids)),
        )
        for doc_id, ids in zip(texts, library().encode(list(texts.values())))
    ]
    assert (
        collect_sorted_by_id(queries.sentence_piece_round_trip(spark, sample_dir))
        == expected
    )


def test_filter_interactions(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "lang")
    expected = reference_audit(
        rows, read_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    )
    assert sorted(queries.filter_interactions(spark, sample_dir).collect()) == expected
