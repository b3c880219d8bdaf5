"""Score documents by the cross-entropy difference of a target and a background n-gram model.

Implements Moore and Lewis, "Intelligent selection of language model training data", 2010. Both
models share the same vocabulary, order and smoothing, and the background counts are scaled to the
size of the target, so the models differ only in their training data.

The vocabulary and counts grow with the corpus and are never collected to the driver. Documents are
packed into token blocks. Each block sends its pre-aggregated word counts to the owning shards and
looks up the word ids, then does the same with its n-grams to look up their global counts. Even the
most frequent n-gram is therefore shuffled once per block. See :mod:`tickwake.llm.count_shards`.

Words are keyed by a 64-bit hash, as are n-grams whose combined ids do not fit in 63 bits. For n
such keys, the probability of a collision, which merges their counts, is about n**2 / 2**65.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.llm.columns import sanitize_text
from tickwake.llm.count_shards import MESSAGE_SCHEMA, Routes, from_bytes, to_bytes
from tickwake.operators.joins import salted_join
from tickwake.workspace import materialize, materialize_columns

_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
# Fibonacci hashing multiplier, used to distribute n-gram keys across shards.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_BLOCK_SCHEMA = "doc_ids array<bigint>, lengths array<int>, tokens binary, hashes binary, n_hashes bigint"
_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, target_entropy double, background_entropy double"
)


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    order: int = 2,
    *,
    smoothing: float = 256.0,
    block_bytes: int = 1 << 22,
) -> DataFrame:
    """Score each full text by its similarity to the documents whose ``doc_id`` is in ``target``.

    Returns ``doc_id``, ``n_words``, ``target_entropy`` and ``background_entropy`` in bits per
    token, and ``score``, the target minus the background entropy. Lower scores are closer to the
    target. The background model is trained on all documents. Scoring is leave-one-out: a document's
    own counts are subtracted from both models, so being in the target gives it no advantage.

    Tokens are lowercased, whitespace-delimited words plus an end token. The vocabulary contains all
    words that occur at least twice; words that occur once are counted and scored as the unknown
    token. Unigrams use add-one smoothing, and each higher order uses the order below as a prior
    with a pseudo-count of ``smoothing``.

    Null or empty text is scored on its end token. Every row is scored and counted, including
    duplicates and null ids. With no target documents, all scores are 0. Empty input gives no rows.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    packed = texts.mapInArrow(partial(_pack, block_bytes), _BLOCK_SCHEMA)
    blocks = materialize_columns(
        packed.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )
    membership = materialize(_target_members(blocks, target))
    agg_exprs = F.count("*"), F.sum("target_tokens"), F.sum("all_tokens")
    n_blocks, *token_counts = membership.agg(*agg_exprs).fillna(0).first()
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    word_ids, vocab_size, base = _assign_word_ids(blocks, n_blocks, n_partitions)
    routes = Routes.plan(
        min(order * token_counts[1], base**order), n_partitions, _GOLDEN_GAMMA
    )
    models = _NgramModels(
        order, vocab_size, base, smoothing, tuple(token_counts), routes
    )

    enriched_blocks = (
        blocks.drop("hashes", "n_hashes")
        .join(membership.select("block", "targets"), "block")
        .join(word_ids, "block", "left")
    )
    messages = enriched_blocks.mapInArrow(models.count_ngrams, MESSAGE_SCHEMA)
    ngram_totals = routes.ask(messages, n_blocks, lambda _, counts: (counts, 0)).filter(
        "block >= 0"
    )
    scored = (
        enriched_blocks.groupBy("block")
        .cogroup(ngram_totals.groupBy("block"))
        .applyInArrow(
            lambda block, replies: models.score(block, replies), _SCORES_SCHEMA
        )
    )
    return scored.withColumn(
        "score", F.col("target_entropy") - F.col("background_entropy")
    )


def _assign_word_ids(
    blocks: DataFrame, n_blocks: int, n_partitions: int
) -> tuple[DataFrame, int, int]:
    """Return ``word_ids`` for each block with words, the vocabulary size, and an id upper bound."""
    routes = Routes.plan(blocks.agg(F.sum("n_hashes")).first()[0] or 0, n_partitions)
    messages = blocks.select("block", "tokens", "hashes").mapInArrow(
        partial(_count_words, routes), MESSAGE_SCHEMA
    )
    replies = materialize_columns(
        routes.ask(messages, n_blocks, partial(_assign_shard_ids, routes.shards)),
        "word-ids",
    )
    vocab_size, max_shard_size = (
        replies.agg(F.sum("digest"), F.max("digest")).fillna(0).first()
    )
    # Hashes are range-partitioned, so sorting replies by shard matches the block's hash order.
    ordered_ids = F.sort_array(F.collect_list(F.struct("shard", "answers")))["answers"]
    word_ids = (
        replies.filter("block >= 0").groupBy("block").agg(ordered_ids.alias("word_ids"))
    )
    return word_ids, vocab_size, _FIRST_WORD + max_shard_size * routes.shards


def _count_words(
    routes: Routes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shard messages with each block's distinct word hashes and their counts."""
    for block in _iter_rows(batches):
        hashes = from_bytes(block["hashes"][0].as_py()).cumsum()
        counts = np.bincount(from_bytes(block["tokens"][0].as_py()))
        if len(hashes):
            yield routes.messages(
                block["block"][0].as_py(), hashes, counts[np.newaxis, 1:]
            )


def _assign_shard_ids(
    shards: int, shard: int, totals: np.ndarray
) -> tuple[np.ndarray, int]:
    """Assign ids to a shard's repeated words, using a stride of ``shards`` to keep them unique."""
    in_vocab = totals > 1
    ids = _FIRST_WORD + shard + (in_vocab.cumsum(axis=1) - 1) * shards
    return np.where(in_vocab, ids, _UNKNOWN), int(in_vocab.sum())


def _target_members(blocks: DataFrame, target: DataFrame) -> DataFrame:
    """Return each block's target document positions, target token count and total token count."""
    doc_positions = blocks.selectExpr(
        "block", "posexplode(arrays_zip(doc_ids, lengths)) AS (place, entry)"
    ).selectExpr("block", "place", "entry.doc_ids AS doc_id", "entry.lengths AS length")
    target_ids = target.select("doc_id", F.lit(True).alias("chosen")).distinct()
    return (
        salted_join(doc_positions, target_ids, ["doc_id"], "left", spread_by="block")
        .groupBy("block")
        .agg(
            F.collect_list(F.when(F.col("chosen"), F.col("place"))).alias("targets"),
            F.sum(F.when(F.col("chosen"), F.col("length"))).alias("target_tokens"),
            F.sum("length").alias("all_tokens"),
        )
    )


@dataclass(frozen=True)
class _NgramModels:
    """Settings shared by both models. An n-gram key encodes its token ids as digits in ``base``.

    Count and probability arrays have two rows, ordered like ``tokens``: target, then background.
    ``words`` is the vocabulary size. Word ids have gaps because shards assign them independently.
    """

    order: int
    words: int
    base: int
    smoothing: float
    tokens: tuple[int, int]
    routes: Routes

    def count_ngrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield shard messages with each block's distinct n-grams and their counts."""
        for block in _iter_rows(batches):
            tokens, lengths, in_target = _unpack_block(block)
            target_mask = in_target.repeat(lengths)
            per_order = [
                _count_ngrams(row, target_mask) for row in self._ngrams(tokens, lengths)
            ]
            unique_ngrams, counts = map(np.hstack, zip(*per_order))
            yield self.routes.messages(block["block"][0].as_py(), unique_ngrams, counts)

    def score(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Compute the cross-entropies of a block's documents from the global n-gram counts."""
        tokens, lengths, in_target = _unpack_block(block)
        per_order = [
            np.unique(row, return_inverse=True) for row in self._ngrams(tokens, lengths)
        ]
        totals = self.routes.answers(
            np.concatenate([ngrams for ngrams, _ in per_order]), replies
        )

        ends = lengths.cumsum()
        starts = ends - lengths
        doc_idx = np.arange(len(lengths)).repeat(lengths)
        in_training = np.stack([in_target, np.ones_like(in_target)])
        scale = np.array([[1], [self.tokens[0] / self.tokens[1]]])
        n_other_tokens = scale * (
            np.reshape(self.tokens, (2, 1)) - in_training * lengths
        )
        n_outcomes = self.words + _FIRST_WORD - 1
        context_counts = n_other_tokens[:, doc_idx]
        weight = n_outcomes
        likelihood = 1 / n_outcomes
        end_counts = None
        for ngrams, inverse in per_order:
            own_counts = in_training[:, doc_idx] * _occurrence_counts(
                doc_idx * len(ngrams) + inverse
            )
            counts = scale * (totals[:, inverse] - own_counts)
            totals = totals[:, len(ngrams) :]
            likelihood = (counts + weight * likelihood) / (context_counts + weight)
            # These n-grams are the next order's contexts. Start counts equal end-token counts.
            end_counts = counts[:, ends - 1] if end_counts is None else end_counts
            context_counts = np.roll(counts, 1, axis=1)
            weight = self.smoothing
            context_counts[:, starts] = end_counts

        entropies = np.add.reduceat(-np.log2(likelihood), starts, axis=1) / lengths
        return pa.table(
            [block["doc_ids"][0].values, lengths - 1, *entropies],
            ["doc_id", "n_words", "target_entropy", "background_entropy"],
        )

    def _ngrams(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the n-gram key ending at each token, per order, left-padding with end tokens."""
        rows = [tokens]
        padding = np.array([_END], np.int64)
        for order in range(2, self.order + 1):
            shift = (
                partial(np.multiply, self.base)
                if self.base**order < 1 << 63
                else _mix64
            )
            context = np.roll(rows[-1], 1)
            context[lengths.cumsum() - lengths] = padding
            rows.append(shift(context) + tokens)
            padding = shift(padding) + _END
        return np.stack(rows)


def _count_ngrams(
    ngrams: np.ndarray, target_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``ngrams`` with their target and background counts."""
    unique_ngrams, background_counts = np.unique(ngrams, return_counts=True)
    target_ngrams, target_counts = np.unique(ngrams[target_mask], return_counts=True)
    counts = np.stack([np.zeros_like(background_counts), background_counts])
    counts[0, np.searchsorted(unique_ngrams, target_ngrams)] = target_counts
    return unique_ngrams, counts


def _mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    bits = numbers.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _occurrence_counts(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries into blocks of about ``block_bytes`` of text."""
    for batch in batches:
        block_ids = pc.binary_length(batch["text"]).to_numpy().cumsum() // block_bytes
        _, starts = np.unique(block_ids, return_index=True)
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts`` and return the flattened words in order and the word count per text."""
    # Trim first: Arrow's split reads one byte past trailing whitespace in the last text.
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    non_empty = pc.not_equal(word_lists.flatten(), "")
    row_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return word_lists.flatten().filter(non_empty), np.bincount(
        row_indices, minlength=len(texts)
    )


def _pack(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose tokens are 1-based indices into the sorted word hashes; 0 ends a text."""
    for block in _split_into_blocks(batches, block_bytes):
        words, word_counts = _words(block["text"])
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        hashes, inverse = np.unique(vocab_hashes, return_inverse=True)
        tokens = np.insert(
            inverse[encoded.indices.to_numpy()] + 1, word_counts.cumsum(), 0
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "lengths": pa.array([word_counts + 1], pa.list_(pa.int32())),
                "tokens": [to_bytes(tokens)],
                "hashes": [to_bytes(np.diff(hashes.view(np.int64), prepend=0))],
                "n_hashes": [len(hashes)],
            }
        )


def _unpack_block(
    block: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's token ids, plus each document's token count and target membership flag."""
    ids = np.concatenate([[_END], *map(from_bytes, block["word_ids"][0].as_py() or [])])
    tokens = ids[from_bytes(block["tokens"][0].as_py())]
    lengths = block["lengths"][0].values.to_numpy().astype(np.int64)
    in_target = np.zeros(len(lengths), bool)
    in_target[block["targets"][0].values.to_numpy()] = True
    return tokens, lengths, in_target
