"""Test the prefix table and the decoder against the sentencepiece library."""

import random
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
)
from tickwake.llm.piece_model import PieceModel
from tickwake.llm.prefix_table import NO_TOKEN, PrefixTable
from tickwake.llm.queries import PIECE_MODEL
from tickwake.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_and_decode_pieces,
    encode_pieces,
)
from tickwake.llm.vocabulary import tokenizer_file

FRAGMENTS = [
    *(" ", "  ", " " * 7, " " * 17, "▁", "\n", "\r\n", "\t", "\x00", "\xa0", "�"),
    *(
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "the",
        "ing",
        "a",
        "aa",
        "=",
        "==",
        "-",
        "....",
        "1",
    ),
    *("é", "é", "中", "文", "🙂", "𝔼", "\U0010ffff", "Привет", "ß"),
]
# Serialized fields that override the existing values when appended to a model file.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACES = b"\x1a\x02\x20\x01"
UNIGRAM_TYPE = b"\x12\x02\x18\x01"


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


@pytest.fixture(scope="module")
def encoder(model) -> PieceEncoder:
    return PieceEncoder(model)


@pytest.fixture(scope="module")
def decoder(model) -> PieceDecoder:
    return PieceDecoder(model)


def write_modified_model(output_dir: Path, fields: bytes) -> str:
    path = output_dir / "altered.model"
    path.write_bytes(Path(tokenizer_file(PIECE_MODEL)).read_bytes() + fields)
    return str(path)


@settings(max_examples=1500, deadline=None)
@given(
    text=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=40).map(
        "".join
    )
)
def test_round_trip_matches_sentencepiece(encoder, decoder, text):
    ids = encoder.encode(text)
    assert ids.tolist() == library().encode(text)
    assert (
        decoder.decode(ids) == library().decode(ids.tolist()) == text.replace("▁", " ")
    )


def test_encodes_all_pieces_and_random_piece_sequences(model, encoder):
    rng, vocab = random.Random(4), list(model.ids)
    texts = vocab + [
        "".join(rng.choices(vocab, k=rng.randint(2, 5))) for _ in range(30_000)
    ]
    texts += [char * count for char in " -=a.*" for count in range(1, 100)]
    texts += [text.replace("▁", "") * 10 for text in texts[::20]]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == library().encode(
        texts
    )


def reference_bpe_merge(word: str, scores: dict[str, int]) -> list[str]:
    pieces = list(word)
    while scores.keys() & (pairs := list(map("".join, pairwise(pieces)))):
        _, i = min((-scores[pair], i) for i, pair in enumerate(pairs) if pair in scores)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


@settings(max_examples=300, deadline=None)
@given(
    scores=st.dictionaries(
        st.text("ab", min_size=2, max_size=4), st.integers(0, 3), min_size=5
    ),
    words=st.lists(st.text("ab", min_size=1, max_size=20), min_size=1),
)
def test_prefix_table_matches_reference_bpe_including_ties(scores, words):
    ids = {piece: token_id for token_id, piece in enumerate(["a", "b", *scores])}
    prefix_table = PrefixTable(ids, scores)
    expected = [
        np.int32([ids[piece] for piece in reference_bpe_merge(word, scores)])
        for word in words
    ]
    packed = [tokens.tobytes() for tokens in expected]
    assert (
        prefix_table.encode_together(words)
        == list(map(prefix_table.encode, words))
        == packed
    )
    last_token_ids = [
        ids[reference_bpe_merge(prefix, scores)[-1]] for prefix in accumulate(words[0])
    ]
    assert prefix_table.last_tokens(words[0]).tolist() == [NO_TOKEN, *last_token_ids]


@settings(max_examples=1000, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 3) | st.integers(125, 262) | st.integers(0, 31_999), max_size=9
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(decoder, ids):
    assert decoder.decode(np.int32(ids)) == library().decode(ids)


def test_cache_eviction_does_not_change_token_ids(model, monkeypatch):
    monkeypatch.setattr("tickwake.llm.sentence_pieces._MEMO_ENTRIES", 200)
    encoder = PieceEncoder(model)
    texts = [generate_prose(n, 500) for n in range(6)]
    assert [encoder.encode(text).tolist() for text in texts] == library().encode(texts)


def test_supports_model_without_dummy_prefix(tmp_path):
    path = write_modified_model(tmp_path, NO_DUMMY_PREFIX)
    model = PieceModel.load(path)
    reference = SentencePieceProcessor(model_file=path)
    encoder = PieceEncoder(model)
    decoder = PieceDecoder(model)
    for text in ("word", "  two words ", ""):
        assert encoder.encode(text).tolist() == reference.encode(text)
        assert decoder.decode(encoder.encode(text)) == text


@pytest.mark.parametrize(
    "fields, problem", [(REMOVE_EXTRA_WHITESPACES, "squeezed"), (UNIGRAM_TYPE, "BPE")]
)
def test_rejects_unsupported_model_settings(tmp_path, fields, problem):
    with pytest.raises(ValueError, match=problem):
        PieceModel.load(write_modified_model(tmp_path, fields))


def test_handles_edge_case_long_and_duplicate_texts_and_empty_tables(spark, model):
    long_texts = [
        generate_prose(6, 80_000),
        generate_prose(7, 60_000).replace(" ", ""),
        " " * 300_000,
        "文🙂𝔼" * 50_000,
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *long_texts]
    corpus_df = documents(spark, texts)
    expected = [(library().encode(text or ""), text or "") for text in texts]
    two_step_df = decode_pieces(encode_pieces(corpus_df, model), model)
    for result_df in (two_step_df, encode_and_decode_pieces(corpus_df, model)):
        assert [
            (row.token_ids, row.decoded_text) for row in collect_sorted_by_id(result_df)
        ] == expected
    assert encode_and_decode_pieces(documents(spark, []), model).collect() == []


def test_skips_null_and_out_of_range_ids(spark, model):
    first_id, second_id = library().encode("one two")
    rows = [(0, None), (1, []), (2, [None, -1, 1, first_id, 32_000, second_id, 2])]
    decoded_df = decode_pieces(
        table(spark, rows, "doc_id int, token_ids array<int>"), model
    )
    assert [row.decoded_text for row in collect_sorted_by_id(decoded_df)] == [
        "",
        "",
        "one two",
    ]
