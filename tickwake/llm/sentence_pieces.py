"""SentencePiece encoding and decoding for BPE models.

Text is split into words at boundaries that no piece can span, and the words are encoded with
:mod:`tickwake.llm.prefix_table`. Documents are encoded without a shuffle.
"""

import re
from array import array
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwake.llm.columns import apply_batch_udf, apply_row_udf, sanitize_text
from tickwake.llm.piece_model import SPACE_MARKER, PieceModel
from tickwake.llm.prefix_table import PrefixTable
from tickwake.llm.words import pieces

# Matches the surrogates that Python's "surrogateescape" handler emits for invalid UTF-8 bytes.
_ESCAPED_BYTE = re.compile(r"[\udc80-\udcff]")
_MEMO_ENTRIES = 1 << 18
_WORDS_PER_BATCH = 1 << 16
_MAX_CACHED_WORD_LENGTH = 48


def encode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, the piece ids of ``text``, without truncation or BOS/EOS ids.

    Out-of-vocabulary characters fall back to byte ids. Null and empty texts produce no ids.
    All rows are preserved, including duplicates, and empty input produces empty output.
    """
    token_ids = apply_batch_udf(
        lambda: PieceEncoder(model).encode_all, "array<int>", sanitize_text()
    )
    return documents.withColumn("token_ids", token_ids)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids`` with :class:`PieceDecoder`.

    Null ids are skipped, and a null or empty array decodes to an empty string. No rows are dropped.
    """
    token_ids = F.coalesce(F.array_compact("token_ids"), F.array().cast("array<int>"))
    text = apply_row_udf(lambda: PieceDecoder(model).decode, "string", token_ids)
    return encoded.withColumn("decoded_text", text)


def encode_and_decode_pieces(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces` in one Python worker per task."""

    def make_round_trip() -> Callable:
        encoder = PieceEncoder(model)
        decoder = PieceDecoder(model)
        return lambda texts: [
            (ids, decoder.decode(ids)) for ids in encoder.encode_all(texts)
        ]

    result = apply_batch_udf(
        make_round_trip, "token_ids array<int>, decoded_text string", sanitize_text()
    )
    return documents.withColumns(
        {name: result[name] for name in ("token_ids", "decoded_text")}
    )


class PieceEncoder:
    """Encodes text as token ids, with a bounded cache for short words."""

    def __init__(self, model: PieceModel):
        self._model = model
        mergeable_chars = {
            SPACE_MARKER,
            *"".join(piece for piece in model.ids if len(piece) > 1),
        }
        pieces_by_text = {
            p.replace(SPACE_MARKER, " "): p
            for p in model.ids
            if mergeable_chars.issuperset(p)
        }
        self._table = PrefixTable(
            {text: model.ids[piece] for text, piece in pieces_by_text.items()},
            {text: model.scores[piece] for text, piece in pieces_by_text.items()},
        )
        self._joining = {" ", *mergeable_chars}
        # A word includes its leading spaces. A character that never merges is a word by itself.
        char_class = re.escape("".join(sorted(mergeable_chars)))
        self._word = re.compile(f"(?s) *[{char_class}]+| +|.")
        self._word_start = re.compile(f"(?<! ) |[^ {char_class}]")
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Encode one complete text as token ids."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Encode a batch of complete texts, returning one array of token ids per text."""
        outputs = [bytearray() for _ in texts]
        pending = []
        num_words = 0
        for output, text in zip(outputs, texts):
            normalized = " " * (self._model.dummy_prefix and text != "") + text.replace(
                SPACE_MARKER, " "
            )
            for words in map(self._word.findall, pieces(normalized, self._word_start)):
                pending.append((output, words))
                num_words += len(words)
                if num_words >= _WORDS_PER_BATCH:
                    self._emit(pending)
                    pending, num_words = [], 0
        self._emit(pending)
        return [np.frombuffer(output, np.int32) for output in outputs]

    def _emit(self, pending: list[tuple[bytearray, list[str]]]) -> None:
        """Encode each pending list of words and append the packed ids to its output buffer."""
        cache = self._known
        if len(cache) > _MEMO_ENTRIES:
            cache.clear()
        short_words, long_words = [], []
        for word in set(chain.from_iterable(words for _, words in pending)).difference(
            cache
        ):
            if word[0] in self._joining:
                (
                    short_words if len(word) <= _MAX_CACHED_WORD_LENGTH else long_words
                ).append(word)
            else:
                cache[word] = self._encode_alone(word)
        cache.update(zip(short_words, self._table.encode_together(short_words)))
        cache.update(zip(long_words, map(self._table.encode, long_words)))
        for output, words in pending:
            output += b"".join(map(cache.__getitem__, words))
        for word in long_words:
            del cache[word]

    def _encode_alone(self, character: str) -> bytes:
        if character in self._model.ids:
            return array("i", [self._model.ids[character]]).tobytes()
        return array(
            "i", [self._model.byte_ids[byte] for byte in character.encode()]
        ).tobytes()


class PieceDecoder:
    """Decodes token ids to text.

    Control ids produce no output, and the unknown id produces its placeholder. Each invalid UTF-8
    byte becomes U+FFFD. The dummy prefix space is stripped, and out-of-range ids are skipped.
    """

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._is_control = np.array([not surface for surface in model.surfaces])
        candidates = model.ids if model.dummy_prefix else ()
        self._prefixed = {
            model.ids[piece] for piece in candidates if piece[0] == SPACE_MARKER
        }

    def decode(self, ids: np.ndarray) -> str:
        """Decode one complete sequence of token ids."""
        ids = ids[(ids >= 0) & (ids < len(self._surfaces))]
        is_control = self._is_control[ids]
        # Split at control ids so that the bytes on either side are decoded separately.
        text = "".join(map(self._characters, np.split(ids, np.flatnonzero(is_control))))
        return text[1:] if text and ids[is_control.argmin()] in self._prefixed else text

    def _characters(self, ids: np.ndarray) -> str:
        data = self._surfaces.take(ids).buffers()[-1].to_pybytes()
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
