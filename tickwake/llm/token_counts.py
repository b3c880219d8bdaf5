"""Incremental token counting that applies edits without re-encoding the whole document.

Text is split into short segments at pre-token boundaries, and a segment tree sums their character
and token counts. The tree is serialized to a column that can be stored with the document. Each edit
looks up the affected segments by character offset, re-encodes them and updates their ancestors.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwake.llm.bpe import ID_BYTES, WORD, Encoder
from tickwake.llm.columns import apply_batch_udf, sanitize_text
from tickwake.llm.vocabulary import Vocabulary

EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"
_RESULT_SCHEMA = (
    "text string, token_tree binary, n_tokens_before bigint, n_tokens bigint, n_edits bigint,"
    " reencoded_chars bigint"
)
_WORDS_PER_SEGMENT = 16
_CHARS_PER_CHUNK = 4096
_CHARS, _TOKENS = 0, 1
_DIGEST_BYTES = 16
# Words longer than this, as in scripts without spaces, are split into pre-tokens.
_MAX_WORD_LENGTH = 64
# Positions where the two adjacent characters alone determine whether a pre-token ends. Excludes
# combining marks, which may be composed, and positions after an apostrophe, which may start a
# contraction.
_PRE_TOKEN_BOUNDARY = regex.compile(
    r"(?<=\pL)(?=[\pN\pP\pS])|(?<=\pN)(?=[\pL\pN\pP\pS])|(?<=[\pP\pS])(?<!')(?=[\pL\pN])"
)


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    edits: Column | None = None,
    tree: Column | None = None,
) -> DataFrame:
    """Count the tokens in each full ``text``, apply its ``edits`` and update the count.

    ``edits`` is an array of ``start``, ``end`` and ``replacement`` structs, with end-exclusive code
    point offsets. Edits apply in order, each to the result of the previous one. ``tree`` is the
    ``token_tree`` from an earlier call with the same text and vocabulary. A tree stores a digest of
    its text; a null or stale tree is ignored and the text is encoded in full.

    Sets ``text`` to the edited text and adds ``token_tree``, ``n_tokens_before``, ``n_tokens``,
    ``n_edits`` and ``reencoded_chars``, the number of characters re-encoded for the edits.

    A null text is treated as empty and stays null unless edited. Offsets are clamped to the text
    bounds, an end before the start is an insertion, and a null replacement is a deletion. Null
    edits and edits with a null offset are skipped. All rows are preserved, including duplicates,
    and empty input produces empty output.
    """
    typed_edits = (F.lit(None) if edits is None else edits).cast(EDITS_TYPE)
    valid_edits = F.filter(
        typed_edits, lambda edit: edit["start"].isNotNull() & edit["end"].isNotNull()
    )
    result = apply_batch_udf(
        lambda: partial(_count_batch, Encoder(vocabulary)),
        _RESULT_SCHEMA,
        sanitize_text(),
        (F.lit(None) if tree is None else tree).cast("binary"),
        F.coalesce(valid_edits, F.array().cast(EDITS_TYPE)),
    )
    new_columns = (
        "token_tree",
        "n_tokens_before",
        "n_tokens",
        "n_edits",
        "reencoded_chars",
    )
    return documents.withColumns(
        {
            "text": F.coalesce(result["text"], "text"),
            **{name: result[name] for name in new_columns},
        }
    )


class SegmentTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. The second half of the
    array holds the leaves: the segments in order, plus empty slots.
    """

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, segments: np.ndarray) -> "SegmentTree":
        """Build a tree whose leaves are ``segments``, rows of character and token counts."""
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * num_leaves, 2), "<i4"))
        tree.replace(num_leaves, 2 * num_leaves - 1, segments)
        return tree

    @classmethod
    def from_bytes(cls, stored: bytes) -> "SegmentTree":
        """Deserialize a tree from the bytes of its node array."""
        return cls(np.frombuffer(stored, "<i4").reshape(-1, 2).copy())

    def total(self, measure: int) -> int:
        """Return the character or token count of the whole text."""
        return int(self.nodes[1, measure])

    def leaf_at(self, offset: int) -> tuple[int, int, int]:
        """Return the leaf containing ``offset`` (clamped to the text), with its start and end."""
        offset = min(max(offset, 0), self.total(_CHARS) - 1)
        node, start = 1, 0
        while 2 * node < len(self.nodes):
            node *= 2
            left_chars = int(self.nodes[node, _CHARS])
            if offset >= start + left_chars:
                node, start = node + 1, start + left_chars
        return node, start, start + int(self.nodes[node, _CHARS])

    def replace(self, first: int, last: int, segments: np.ndarray) -> None:
        """Replace leaves ``first`` through ``last`` with ``segments`` and update ancestor sums."""
        nodes = self.nodes
        if len(segments) > last - first + 1:
            leaves = np.concatenate(
                [nodes[len(nodes) // 2 : first], segments, nodes[last + 1 :]]
            )
            self.nodes = self.over(leaves[leaves[:, _CHARS] > 0]).nodes
            return
        nodes[first : last + 1] = 0
        nodes[first : first + len(segments)] = segments
        while first > 1:
            first, last = first // 2, last // 2
            children = nodes[2 * first : 2 * last + 2]
            nodes[first : last + 1] = children[::2] + children[1::2]


class _ChunkedText:
    """Text stored in chunks, so that an edit copies only the affected chunks."""

    def __init__(self, text: str):
        starts = range(0, len(text) + 1, _CHARS_PER_CHUNK)
        self._pieces = [text[start : start + _CHARS_PER_CHUNK] for start in starts]
        self._starts = np.array(starts)

    def __str__(self) -> str:
        return "".join(self._pieces)

    def read(self, start: int, end: int) -> str:
        """Return the substring from ``start`` to ``end`` (exclusive)."""
        chunk_slice, base = self._touched(start, end)
        return "".join(self._pieces[chunk_slice])[start - base : end - base]

    def replace(self, start: int, end: int, replacement: str) -> None:
        """Apply an edit and redistribute the result evenly across the affected chunks."""
        chunk_slice, base = self._touched(start, end)
        old = "".join(self._pieces[chunk_slice])
        new = old[: start - base] + replacement + old[end - base :]
        num_chunks = chunk_slice.stop - chunk_slice.start
        offsets = [len(new) * i // num_chunks for i in range(num_chunks + 1)]
        self._pieces[chunk_slice] = [
            new[first:last] for first, last in pairwise(offsets)
        ]
        self._starts[chunk_slice] = [base + offset for offset in offsets[:-1]]
        self._starts[chunk_slice.stop :] += len(new) - len(old)

    def _touched(self, start: int, end: int) -> tuple[slice, int]:
        first, last = (self._starts.searchsorted([start, end], "right") - 1).tolist()
        return slice(first, last + 1), int(self._starts[first])


def count_with_edits(
    encoder: Encoder, text: str, stored: bytes | None, edits: Sequence
) -> tuple:
    """Compute one document's :func:`count_tokens` result. Its text is None without edits."""
    digest = _digest(text)
    if stored and stored[:_DIGEST_BYTES] == digest:
        tree = SegmentTree.from_bytes(stored[_DIGEST_BYTES:])
    else:
        tree = SegmentTree.over(_build_segments(encoder, text))
    tokens_before = tree.total(_TOKENS)
    reencoded_chars = 0
    chunks = _ChunkedText(text) if len(edits) else None
    for edit in edits:
        start = min(max(edit["start"], 0), tree.total(_CHARS))
        end = min(max(edit["end"], start), tree.total(_CHARS))
        replacement = edit["replacement"] or ""
        # Include one unchanged character on each side to keep the region on pre-token boundaries.
        first, region_start, _ = tree.leaf_at(start - 1)
        last, _, region_end = tree.leaf_at(end)
        chunks.replace(start, end, replacement)
        region = chunks.read(
            region_start, region_end + len(replacement) - (end - start)
        )
        tree.replace(
            first, last, _build_segments(encoder, region, room=last - first + 1)
        )
        reencoded_chars += len(region)
    edited_text = chunks and str(chunks)
    tree_bytes = (_digest(edited_text) if chunks else digest) + tree.nodes.tobytes()
    return (
        edited_text,
        tree_bytes,
        tokens_before,
        tree.total(_TOKENS),
        len(edits),
        reencoded_chars,
    )


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode())


def _count_batch(
    encoder: Encoder, texts: np.ndarray, *others: np.ndarray
) -> Iterator[tuple]:
    encoder.prepare(texts)
    return map(partial(count_with_edits, encoder), texts, *others)


def _build_segments(encoder: Encoder, text: str, room: int = 0) -> np.ndarray:
    """Return character and token counts per segment.

    The segment size is doubled if that makes the segments fit in ``room`` leaves.
    """
    words = WORD.findall(text)
    if max(map(len, words), default=0) > _MAX_WORD_LENGTH:
        words = [part for word in words for part in _split_long_word(encoder, word)]
    sizes = np.empty((len(words), 2), np.int64)
    sizes[:, _CHARS] = np.fromiter(map(len, words), np.int64, len(words))
    sizes[:, _TOKENS] = (
        np.fromiter(map(len, encoder.encode_words(words)), np.int64) // ID_BYTES
    )
    size_factor = 2 if room < len(words) / _WORDS_PER_SEGMENT <= 2 * room else 1
    return np.add.reduceat(
        sizes, np.arange(0, len(words), size_factor * _WORDS_PER_SEGMENT)
    )


def _split_long_word(encoder: Encoder, word: str) -> list[str]:
    """Split a long word at pre-token boundaries that non-adjacent edits cannot affect."""
    matches = _PRE_TOKEN_BOUNDARY.finditer(word) if len(word) > _MAX_WORD_LENGTH else ()
    offsets = [
        pos
        for m in matches
        if encoder.separates(word[(pos := m.start()) - 1 : pos + 1])
    ]
    return [word[start:end] for start, end in pairwise([0, *offsets, len(word)])]
