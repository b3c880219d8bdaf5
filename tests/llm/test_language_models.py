"""Test cross-entropy differences against leave-one-out n-gram models refitted for each document."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tickwake.llm.count_shards import Routes
from tickwake.llm.language_models import _words, cross_entropy_difference


def ids(spark, doc_ids):
    return with_conflicting_columns(
        table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")
    )


def reference_ngram_scores(
    rows, target_ids, order, smoothing=256.0, every=1
) -> list[tuple]:
    texts = [(text or "").lower().split() for _, text in rows]
    word_counts = Counter(word for words in texts for word in words)
    vocabulary = {word for word in word_counts if word_counts[word] > 1}
    texts = [[word if word in vocabulary else "?" for word in text] for text in texts]
    texts = [["$"] * (order - 1) + text + ["$"] for text in texts]

    def get_ngrams(text):
        return [tuple(text[i - order : i]) for i in range(order, len(text) + 1)]

    def compute_cross_entropy(text, training_texts, scale):
        training_ngrams = [
            ngram[n:]
            for doc in training_texts
            for ngram in get_ngrams(doc)
            for n in range(order)
        ]
        ngram_counts = Counter(training_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in training_ngrams)
        bits = 0
        for ngram in get_ngrams(text):
            likelihood = 1 / (len(vocabulary) + 2)
            weight = len(vocabulary) + 2
            for n in range(1, order + 1):
                likelihood = scale * ngram_counts[ngram[-n:]] + weight * likelihood
                likelihood /= scale * context_counts[ngram[-n:-1]] + weight
                weight = smoothing
            bits -= math.log2(likelihood)
        return bits / len(get_ngrams(text))

    target_mask = [doc_id is not None and doc_id in target_ids for doc_id, _ in rows]
    sizes = [len(get_ngrams(text)) for text in texts]
    scale = sum(size for size, is_target in zip(sizes, target_mask) if is_target) / sum(
        sizes
    )
    scores = []
    for i, text in list(enumerate(texts))[::every]:
        target_entropy = compute_cross_entropy(
            text, [t for n, t in enumerate(texts) if n != i and target_mask[n]], 1
        )
        corpus_entropy = compute_cross_entropy(text, texts[:i] + texts[i + 1 :], scale)
        scores.append(
            (
                rows[i][0],
                sizes[i] - 1,
                target_entropy,
                corpus_entropy,
                target_entropy - corpus_entropy,
            )
        )
    return scores


@pytest.mark.parametrize(
    "order, block_bytes, receivers",
    [(1, 1 << 22, 512), (2, 300, 512), (3, 1000, 512), (14, 1000, 512), (2, 300, 4)],
)
def test_scores_match_leave_one_out_reference(
    spark, monkeypatch, order, block_bytes, receivers
):
    monkeypatch.setattr("tickwake.llm.count_shards._KEYS_PER_SHARD", 40)
    monkeypatch.setattr("tickwake.llm.count_shards._MOST_RECEIVERS", receivers)
    rows = [(n, generate_prose(n, 10 + 5 * n)) for n in range(20)]
    rows += [(20, None), (21, ""), (22, " \n"), (None, "THE of"), rows[0]]
    rows.append((23, ("é" * 40 + " ") * 3))
    target_ids = [0, 1, 1, 2, 3, 5, 8, 20, 99, None]
    scored_df = cross_entropy_difference(
        with_conflicting_columns(table(spark, rows)),
        ids(spark, target_ids),
        order,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        scored_df.collect(), reference_ngram_scores(rows, target_ids, order)
    )


@pytest.mark.parametrize(
    "shards, levels", [(100, 1), (512, 1), (50_000, 2), (10**8, 3)]
)
def test_block_fan_out_is_bounded_for_any_shard_count(shards, levels):
    routes = Routes.plan(0, shards)
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 10**5)
    assert routes.levels == levels and shards <= routes.shards < 1.1 * shards
    assert len(routes.messages(0, keys, np.ones((1, len(keys))))) <= 512


@pytest.mark.parametrize("stray", [b"\xff", b"\x80", b"a"])
def test_word_splitting_ignores_bytes_past_end_of_text(stray):
    # Put garbage bytes directly after the text and in freed memory that the allocator may reuse.
    for length in range(1, 200):
        text = b"w" * length + b" "
        dirty_buffer = pa.allocate_buffer(len(text) * 3 // 2)
        memoryview(dirty_buffer).cast("B")[:] = stray * dirty_buffer.size
        del dirty_buffer
        buffers = [None, pa.array([0, len(text)], pa.int32()).buffers()[1]]
        texts = pa.Array.from_buffers(
            pa.string(), 1, [*buffers, pa.py_buffer(text + stray * 8)]
        )
        assert _words(texts)[0].to_pylist() == ["w" * length]


@pytest.mark.parametrize("order", [2, 4])
def test_counts_repeated_words_separately_in_large_vocabulary(spark, order):
    words = [f"w{n}" for n in range(70_000)]
    texts = [words, words[:40_000], words[40_000:] + ["once"], words[::-7]]
    rows = list(enumerate(map(" ".join, texts)))
    scored_df = cross_entropy_difference(
        table(spark, rows), ids(spark, [0, 2]), order, block_bytes=99
    )
    assert_same_rows(scored_df.collect(), reference_ngram_scores(rows, [0, 2], order))


def test_counts_long_words_with_common_prefix_separately(spark):
    word_a, word_b = "x" * 500 + "a", "x" * 500 + "b"
    rows = list(
        enumerate(
            [f"{word_a} {word_a}", f"{word_a} once", f"{word_b} {word_b} {word_a}"]
        )
    )
    scored_df = cross_entropy_difference(table(spark, rows), ids(spark, [0, 1]))
    assert_same_rows(scored_df.collect(), reference_ngram_scores(rows, [0, 1], 2))


@pytest.mark.parametrize("texts", [[None, "", " "], ["a b", "c", "d e f"]])
def test_texts_without_repeated_words_are_scored(spark, texts):
    rows = list(enumerate(texts))
    scored_df = cross_entropy_difference(table(spark, rows), ids(spark, [0, 1]))
    assert_same_rows(scored_df.collect(), reference_ngram_scores(rows, [0, 1], 2))


def test_held_out_in_domain_documents_score_lowest(spark):
    texts = [generate_prose(n, 200) for n in range(60)] + [generate_prose(60, 100_000)]
    texts += [generate_prose(n, 200).replace(" ", "## ") for n in range(100, 400)]
    rows = collect_sorted_by_id(
        cross_entropy_difference(documents(spark, texts), ids(spark, range(40)))
    )
    assert max(row.score for row in rows[40:61]) < min(row.score for row in rows[61:])
    assert rows[60].n_words == 100_000


def test_handles_empty_target_and_empty_corpus(spark):
    scored_df = cross_entropy_difference(
        documents(spark, ["a b a", None]), ids(spark, [])
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]
    assert (
        cross_entropy_difference(documents(spark, []), ids(spark, [1])).collect() == []
    )
