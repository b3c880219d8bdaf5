"""Process texts in chunks to avoid holding an entry for every word of a long text in memory."""

import re
from collections.abc import Iterable, Iterator
from typing import AnyStr, NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = re.compile(rb"[ \t-\r]")

_PIECE = 1 << 18
_BYTES_PER_BATCH = 1 << 22


class WordCounts(NamedTuple):
    """Sparse word counts per text, sorted by word index, then text index.

    ``word`` indexes into ``spellings``, ``text`` is the text index, and ``uses`` is the count.
    """

    spellings: pa.Array
    word: np.ndarray
    text: np.ndarray
    uses: np.ndarray


def pieces(text: AnyStr, boundary: re.Pattern = WHITE_SPACE) -> Iterator[AnyStr]:
    """Yield ``text`` in chunks of about 256 KB, splitting just before a ``boundary`` match."""
    start = 0
    while match := len(text) > start + _PIECE and boundary.search(text, start + _PIECE):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def count_words(texts: Iterable[bytes]) -> WordCounts:
    """Count the space-separated words in each of ``texts``, which are indexed from 0."""
    parts = [_count_batch(*batch) for batch in _batch_texts(texts)]
    merged = pa.concat_arrays([part.spellings for part in parts]).dictionary_encode()
    offsets = np.cumsum([0, *(len(part.spellings) for part in parts)])
    word_indices = np.concatenate(
        [part.word + offset for part, offset in zip(parts, offsets)]
    )
    pairs = _pairs(
        merged.indices.to_numpy()[word_indices], np.concatenate([p.text for p in parts])
    )
    order = np.argsort(pairs)
    pairs = pairs[order]
    counts = np.concatenate([part.uses for part in parts])[order]
    # A text split across batches can have several partial counts for the same word, so sum them.
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return WordCounts(
        merged.dictionary,
        *_unpack_pairs(pairs[starts]),
        np.add.reduceat(counts, starts),
    )


def _batch_texts(texts: Iterable[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    text_ids, chunks, batch_bytes = [], [], 0
    for text_id, text in enumerate(texts):
        for chunk in pieces(text):
            if batch_bytes > _BYTES_PER_BATCH:
                yield text_ids, chunks
                text_ids, chunks, batch_bytes = [], [], 0
            text_ids.append(text_id)
            chunks.append(chunk)
            batch_bytes += len(chunk)
    yield text_ids, chunks


def _count_batch(text_ids: list[int], chunks: list[bytes]) -> WordCounts:
    data = b" ".join(chunks)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    buffers = np.append(0, (ends - starts).cumsum()), data.translate(None, b" ")
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    chunk_ends = np.cumsum([len(chunk) + 1 for chunk in chunks])
    word_text_ids = np.repeat(
        np.int64(text_ids), np.diff(starts.searchsorted(chunk_ends), prepend=0)
    )
    pairs, counts = np.unique(
        _pairs(words.indices.to_numpy(), word_text_ids), return_counts=True
    )
    return WordCounts(words.dictionary, *_unpack_pairs(pairs), counts)


def _pairs(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    return word_ids.astype(np.int64) << 32 | text_ids


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
