"""Score document quality with an additive model over text statistics.

The model is fitted on a bounded sample and has only a few thousand parameters, so it is serialized
with the tasks and documents are scored without a shuffle.
"""

import re
import string
from collections import Counter
from collections.abc import Iterable
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tickwake.llm.columns import apply_batch_udf, text_bytes
from tickwake.llm.words import pieces

SAMPLE_ROWS = 20_000

_LINE_END = re.compile(rb"[\r\n]")
# Each byte class defines one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "markup": b"<>[]{}|\\/=_",
    "symbols": b"#$%&*+@^~",
}
_BYTE_CLASS_MATRIX = np.array(
    [[b in byte_class for byte_class in _BYTE_CLASSES.values()] for b in range(256)],
    float,
)
# No feature depends on a word list, so they apply to any space-delimited language.
FEATURES = (
    *_BYTE_CLASSES,
    *("byte_entropy", "bytes", "words", "mean_word_length", "word_length_spread"),
    *("single_characters", "short_words", "long_words", "plain_words"),
    *(
        "distinct_words",
        "commonest_word",
        "doubled_words",
        "distinct_trigrams",
        "distinct_lines",
    ),
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model on at most ``sample_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values, null ids, ids
    without a document and ids with conflicting labels are excluded. Rows are deduplicated, and if
    an id has multiple texts, the first in sort order is used. With no training examples, every
    text scores 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn(
            "features",
            apply_batch_udf(lambda: text_features, "array<double>", text_bytes()),
        )
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting_params)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full ``text``.

    A null text is scored as an empty string. All rows are preserved, including duplicates, and
    empty input produces empty output. Long texts are processed in chunks.
    """

    def score_batch(texts: Iterable[bytes]) -> np.ndarray:
        return model.probability(text_features(texts))

    return documents.withColumn(
        "score", apply_batch_udf(lambda: score_batch, "double", text_bytes())
    )


def text_features(texts: Iterable[bytes]) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in :data:`FEATURES` order."""
    counts = np.array([sum(map(_byte_counts, pieces(text))) for text in texts])
    sizes = counts.sum(axis=1, keepdims=True)
    frequencies = counts / np.maximum(sizes, 1)
    entropy = -(frequencies * np.log2(np.where(counts > 0, frequencies, 1))).sum(axis=1)
    class_ratios = np.einsum("tb,bc->tc", counts, _BYTE_CLASS_MATRIX) / np.maximum(
        sizes, 1
    )
    return np.column_stack(
        [class_ratios, entropy, sizes, [_word_features(text) for text in texts]]
    )


def _byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def _word_features(text: bytes) -> list[float]:
    length_counts = Counter()
    word_counts = Counter()
    n_alpha = 0
    n_repeats = 0
    trigram_hashes = []
    words = []
    for chunk in pieces(text):
        chunk_words = chunk.split()
        length_counts.update(map(len, chunk_words))
        word_counts.update(chunk_words)
        n_alpha += sum(map(bytes.isalpha, chunk_words))
        n_repeats += sum(map(eq, (words[-1:] or [None]) + chunk_words, chunk_words))
        words = words[-2:] + chunk_words
        trigram_hashes.append(_hash_values(zip(words, words[1:], words[2:])))
    line_hashes = [
        _hash_values(filter(None, chunk.splitlines()))
        for chunk in pieces(text, _LINE_END)
    ]
    total = max(length_counts.total(), 1)
    mean_length = sum(length * n for length, n in length_counts.items()) / total
    return [
        length_counts.total(),
        mean_length,
        sum(abs(length - mean_length) * n for length, n in length_counts.items())
        / total,
        length_counts[1] / total,
        (length_counts[2] + length_counts[3]) / total,
        sum(n for length, n in length_counts.items() if length > 20) / total,
        n_alpha / total,
        len(word_counts) / total,
        max(word_counts.values(), default=0) / total,
        n_repeats / total,
        _distinct_ratio(trigram_hashes),
        _distinct_ratio(line_hashes),
    ]


def _hash_values(values: Iterable) -> np.ndarray:
    return np.fromiter(map(hash, values), np.int64)


def _distinct_ratio(hashes: list[np.ndarray]) -> float:
    sorted_hashes = np.concatenate(hashes)
    sorted_hashes.sort()
    return (np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1]) + 1) / max(
        len(sorted_hashes), 1
    )
