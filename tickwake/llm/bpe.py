"""Streaming byte-pair encoding (BPE) and decoding.

The encoder reads text in blocks and emits a token as soon as the merge list's lookahead guarantees
it cannot change, so its state does not grow with the length of the text or of any single word. Only
normalisation and pre-tokenization are delegated to the tokenizers library, since their results
depend on its Unicode tables. Words much shorter than the lookahead are stable only once complete,
so their ids are stored in a bounded cache. Documents are encoded without a shuffle.
"""

import codecs
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwake.llm.columns import apply_batch_udf, apply_row_udf, sanitize_text
from tickwake.llm.merge_table import MergeTable
from tickwake.llm.vocabulary import Vocabulary, byte_level_alphabet

ID_BYTES = 4
# Unicode's White_Space characters.
_SPACE = r"\t-\r \x85\xa0  -     　"
# A word with its leading whitespace. No pre-token spans a word and the whitespace after it, so
# words can be encoded independently.
WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
# Common case: Latin letters followed by punctuation, which form two pre-tokens already in NFC.
_PLAIN_WORD = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿ]{1,40})([!#$%&*,.:;?]{0,7})")
# The last character that cannot be composed or reordered with those before it.
_LAST_STARTER = regex.compile(r"(?r)(?=\p{ccc=0})\p{NFC_QC=Y}")
# The longest pre-token that is not a run of one character class: a contraction such as 're.
_MAX_CONTRACTION_LENGTH = 3

_BLOCK_SIZE = 1 << 14
_PREPARED_LENGTH = 1 << 18
_MEMO_ENTRIES = 1 << 19
_MAX_CACHE_KEY_LENGTH = 48


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without adding special tokens.

    A special token that appears literally in the text maps to its own id. Null and empty texts
    produce no tokens. All rows are preserved, including duplicates, and other columns pass through
    unchanged. Empty input returns an empty DataFrame.
    """
    token_ids = apply_batch_udf(
        lambda: Encoder(vocabulary).encode_all, "array<int>", sanitize_text()
    )
    return documents.withColumn("token_ids", token_ids)


def decode_documents(
    encoded_df: DataFrame, vocabulary: Vocabulary, restore_bytes: bool | None = None
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded_text`` column.

    See :class:`Decoder` for ``restore_bytes``. Null and unknown ids are skipped, and a null or
    empty array decodes to an empty string. All rows are preserved.
    """
    token_ids = F.coalesce(F.array_compact("token_ids"), F.array().cast("array<int>"))
    text = apply_row_udf(
        lambda: Decoder(vocabulary, restore_bytes).decode, "string", token_ids
    )
    return encoded_df.withColumn("decoded_text", text)


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse :func:`encode_documents` and :func:`decode_documents` in one Python worker per task."""

    def make_round_trip() -> Callable:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)
        return lambda texts: [
            (ids, decoder.decode(ids)) for ids in encoder.encode_all(texts)
        ]

    result = apply_batch_udf(
        make_round_trip, "token_ids array<int>, decoded_text string", sanitize_text()
    )
    return documents.withColumns(
        {name: result[name] for name in ("token_ids", "decoded_text")}
    )


class Encoder:
    """Streaming encoder from text to token ids, packed as 32-bit integers.

    Three short buffers persist between blocks: raw characters that may still form a special token
    or take a combining mark, normalised characters whose pre-token boundary is not yet known, and
    bytes of the current pre-token within the lookahead. Only a contiguous run of combining marks is
    buffered in full, as Unicode normalisation requires.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        tokenizer = Tokenizer.from_str(vocabulary.text_rules)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_pattern = "|".join(map(re.escape, vocabulary.special_ids)) or "(?!)"
        self._specials = re.compile(f"({special_pattern})")
        self._longest_special = max(map(len, vocabulary.special_ids), default=1)
        self._window = 4 * vocabulary.lookahead + max(map(len, vocabulary.ids))
        self._table = MergeTable(vocabulary)
        self._raw = self._normalized = self._open = ""
        self._words = _BoundedCache(self._encode_word)
        self._endings = _BoundedCache(self._close)

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._raw) + len(self._normalized) + len(self._open)

    def prepare(self, texts: Iterable[str]) -> None:
        """Warm the cache by batch-encoding uncached plain words, skipping oversized texts.

        This is only an optimisation and does not affect the output.
        """
        distinct_words = set()
        for text in texts:
            distinct_words.update(text.split() if len(text) <= _PREPARED_LENGTH else ())
        uncached_words = filterfalse(
            self._words.__contains__, map(" ".__add__, distinct_words)
        )
        matches = map(
            _PLAIN_WORD.fullmatch, filterfalse(self._specials.search, uncached_words)
        )
        if plain_words := list(filter(None, matches)):
            letters = "\n".join([word[1] for word in plain_words])
            letters = letters.lower() if self._vocabulary.lower_cases else letters
            letters = (
                letters.replace(" ", "") if self._vocabulary.drops_space else letters
            )
            encoded = zip(
                plain_words, self._table.encode(letters.encode().split(b"\n"))
            )
            self._words.remember(
                {word[0]: ids + self._endings[word[2]] for word, ids in encoded}
            )

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each complete text in a batch."""
        self.prepare(texts)
        return list(map(self.encode, texts))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for one complete text."""
        offsets = range(0, len(text), _BLOCK_SIZE)
        packed = [
            self.feed(text[pos : pos + _BLOCK_SIZE], pos == offsets[-1])
            for pos in offsets
        ]
        return np.frombuffer(b"".join(packed), np.int32)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed ids for each word, which must be a complete :data:`WORD` match."""
        return list(map(self._words.__getitem__, words))

    def separates(self, pair: str) -> bool:
        """Check that a character pair spans a pre-token boundary and is in no special token."""
        combined, left, right = (
            [pre_token for pre_token, _ in self._pre_tokenize(self._normalize(text))]
            for text in (pair, *pair)
        )
        return combined == left + right and not any(
            pair in s for s in self._vocabulary.special_ids
        )

    def feed(self, block: str, final: bool = False) -> bytes:
        """Consume the next block of text and return the packed ids that have become stable."""
        words = WORD.findall(block) or [""]
        partial_word = "" if final else words.pop()
        packed = [self._advance(words.pop(0), True)] if words and self.held else []
        packed += self.encode_words(words)
        if partial_word:
            packed.append(self._advance(partial_word, False))
        return b"".join(packed)

    def _encode_word(self, word: str) -> bytes:
        if self._vocabulary.drops_space and word.startswith("\n"):
            return self._words[" " + word.lstrip("\n")]
        return self._advance(word, True)

    def _advance(self, text: str, final: bool) -> bytes:
        *segments, tail = self._specials.split(self._raw + text)
        ids = array("i")
        for i in range(0, len(segments), 2):
            self._split(segments[i], True, ids)
            ids.append(self._vocabulary.special_ids[segments[i + 1]])
        split_pos = len(tail)
        if not final:
            starter = _LAST_STARTER.search(
                tail, 0, max(0, split_pos - self._longest_special + 1)
            )
            split_pos = starter.start() if starter else 0
        self._raw = tail[split_pos:]
        self._split(tail[:split_pos], final, ids)
        return ids.tobytes()

    def _split(self, text: str, final: bool, ids: array) -> None:
        text, self._normalized = self._normalized + self._normalize(text), ""
        for pre_token, (start, end) in self._pre_tokenize(text):
            if final or end + _MAX_CONTRACTION_LENGTH - 1 <= len(text):
                ids.frombytes(self._endings[self._open + pre_token])
                self._open = ""
            else:
                # Pre-tokenize the run's tail again with the next block, so the run can continue.
                tail_start = max(start, end - _MAX_CONTRACTION_LENGTH)
                self._normalized = text[tail_start:]
                head = pre_token[: -len(text[tail_start:end].encode())]
                self._open = self._emit_stable(self._open + head, ids)
                return

    def _emit_stable(self, pending: str, ids: array) -> str:
        """Append tokens the lookahead proves stable to ``ids`` and return the remaining bytes."""
        pos = 0
        while len(pending) - pos > self._window:
            stable_end = pos + self._window - self._vocabulary.lookahead
            for token in self._merge(list(pending[pos : pos + self._window])):
                if pos + len(token) > stable_end:
                    break
                ids.append(self._vocabulary.ids[token])
                pos += len(token)
        return pending[pos:]

    def _close(self, pending: str) -> bytes:
        """Return the packed ids for the final bytes of a pre-token."""
        ids = array("i")
        if tokens := list(self._emit_stable(pending, ids)):
            tokens[-1] += self._vocabulary.word_end
            ids.extend(map(self._vocabulary.ids.__getitem__, self._merge(tokens)))
        return ids.tobytes()

    def _merge(self, tokens: list[str]) -> Iterator[str]:
        """Apply merges by rank, leftmost first, replacing absorbed tokens with empty strings."""
        get_rank = self._vocabulary.ranks.get
        ranks = [*map(get_rank, pairwise(tokens)), None]
        heap = sorted(
            [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        )
        tokens.append("")
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens)))
        while heap:
            rank, pos = heappop(heap)
            if ranks[pos] != rank:
                continue
            left, absorbed = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[absorbed]
            merged = tokens[pos] = tokens[pos] + tokens[absorbed]
            prev_pos[right], tokens[absorbed], ranks[absorbed] = pos, "", None
            rank = ranks[pos] = get_rank((merged, tokens[right]))
            if rank is not None:
                heappush(heap, (rank, pos))
            rank = ranks[left] = get_rank((tokens[left], merged))
            if rank is not None:
                heappush(heap, (rank, left))
        return filter(None, tokens)


class Decoder:
    """Streaming decoder from token ids to text.

    It tracks whether a token has been emitted and buffers up to three bytes of an incomplete UTF-8
    character. With ``restore_bytes``, tokens decode to their original bytes, end-of-word suffixes
    become spaces and invalid bytes become U+FFFD. Otherwise, tokens are output as they appear in
    the vocabulary, separated by spaces. The default comes from the tokenizer file.
    """

    def __init__(self, vocabulary: Vocabulary, restore_bytes: bool | None = None):
        restore_bytes = (
            vocabulary.restores_bytes if restore_bytes is None else restore_bytes
        )
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(byte_level_alphabet())
        }

        def restore_token(token: str) -> bytes:
            stem = token.removesuffix(vocabulary.word_end)
            return stem.translate(char_to_byte).encode("latin-1") + b" " * (
                stem != token
            )

        token_to_bytes = restore_token if restore_bytes else str.encode
        id_to_bytes = {
            token_id: token_to_bytes(token)
            for token, token_id in vocabulary.ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode()
            for token, token_id in vocabulary.special_ids.items()
        }
        self._separator = b"" if restore_bytes else b" "
        # The bytes for id n are at index n + 1. Out-of-range ids map to the first or last entry.
        ids = range(-1, max(id_to_bytes) + 2)
        self._bytes = pa.array(
            [self._separator + id_to_bytes[n] if n in id_to_bytes else b"" for n in ids]
        )
        self._started, self._incomplete = False, b""

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        offsets = range(0, len(ids), _BLOCK_SIZE)
        return "".join(
            self.feed(ids[pos : pos + _BLOCK_SIZE], pos == offsets[-1])
            for pos in offsets
        )

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Consume the next token ids and return the characters they complete."""
        indices = (np.asarray(ids, np.int64) + 1).clip(0, len(self._bytes) - 1)
        chunk = self._bytes.take(indices).buffers()[-1].to_pybytes()
        data = self._incomplete + (
            chunk if self._started else chunk[len(self._separator) :]
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._started, self._incomplete = (
            not final and (self._started or bool(chunk)),
            data[consumed:],
        )
        return text


class _BoundedCache(dict):
    """Cache of a function's results for short keys, cleared when full."""

    def __init__(self, func: Callable[[str], bytes]):
        self._function = func

    def __missing__(self, key: str) -> bytes:
        result = self._function(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self.remember({key: result})
        return result

    def remember(self, entries: dict[str, bytes]) -> None:
        if len(self) + len(entries) > _MEMO_ENTRIES:
            self.clear()
        self.update(entries)
