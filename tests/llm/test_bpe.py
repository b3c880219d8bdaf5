"""Test the streaming BPE encoder and decoder against the tokenizers library."""

import json
import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_prose,
    table,
)
from tickwake.llm.bpe import Decoder, Encoder, decode_documents, encode_documents
from tickwake.llm.vocabulary import Vocabulary, sufficient_lookahead, tokenizer_file

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize("name", [WORDS, BYTES])
# Text fragments that exercise edge cases in the pre-tokenization and normalization rules.
PIECES = [
    *(
        "a",
        "The",
        "ing",
        "É",
        "ß",
        "Σ",
        "İ",
        "́",
        "̣",
        "ᄀ",
        "ᅡ",
        "ᆨ",
        "中",
        "🙂",
        "7",
        "½",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\xa0",
        " ",
        "\x1c",
        "\x00",
        "'",
        "'s",
        "'re",
        "l",
        "!",
        ".",
        "<",
        "|",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|endof", "̸"),
]
texts = st.lists(
    st.sampled_from(PIECES) | st.characters(codec="utf-8"), max_size=60
).map("".join)


@cache
def load(name: str) -> tuple[Vocabulary, Encoder, Decoder, Tokenizer]:
    vocabulary = Vocabulary.load(tokenizer_file(name))
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return vocabulary, Encoder(vocabulary), Decoder(vocabulary), reference_tokenizer


def expected_ids(name: str, text: str | None) -> list[int]:
    return load(name)[3].encode(text or "", add_special_tokens=False).ids


def streamed(encoder: Encoder, text: str, chunk_size: int) -> list[int]:
    encoded_chunks = [
        encoder.feed(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    ]
    return np.frombuffer(
        b"".join(encoded_chunks) + encoder.feed("", final=True), np.int32
    ).tolist()


@parametrize_tokenizers
@settings(max_examples=600, deadline=None)
@given(text=texts, size=st.integers(1, 9))
def test_encoding_matches_reference_for_any_chunk_size(name, text, size):
    encoder = load(name)[1]
    assert encoder.encode(text).tolist() == expected_ids(name, text)
    assert streamed(encoder, text, size) == expected_ids(name, text)


@parametrize_tokenizers
def test_batch_encoding_matches_reference(name):
    rng = random.Random(0)
    fragments = [*"aaabeinstÉßÿµ×  \n.,!'", "aaaa", "the", "ing", "<|endoftext|>"]
    batch = ["".join(rng.choices(fragments, k=300)) for _ in range(200)] + ["", "a"]
    encoded_batch = Encoder(load(name)[0]).encode_all(batch)
    assert [ids.tolist() for ids in encoded_batch] == [
        expected_ids(name, text) for text in batch
    ]


@parametrize_tokenizers
@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinsh", "!'.-", "0123", " \n", "中文字é"]
)
def test_encodes_very_long_word_in_constant_memory(name, alphabet):
    vocabulary, encoder, _, _ = load(name)
    text = "".join(random.Random(1).choices(alphabet, k=30_000))
    encoded_chunks, max_buffered = [], 0
    for i in range(0, len(text), 500):
        encoded_chunks.append(encoder.feed(text[i : i + 500]))
        max_buffered = max(max_buffered, encoder.held)
    encoded_chunks.append(encoder.feed("", final=True))
    assert np.frombuffer(b"".join(encoded_chunks), np.int32).tolist() == expected_ids(
        name, text
    )
    assert max_buffered < 5 * vocabulary.lookahead


def test_lookahead_equals_longest_merge_chain():
    # A trailing "e" cascades through the merge chain and determines whether "a" and "b" merge.
    assert sufficient_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    assert sufficient_lookahead([]) == 0
    with pytest.raises(ValueError, match="precedes"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_rejects_non_streamable_tokenizer(tmp_path):
    spec = json.loads(load(WORDS)[3].to_str())
    spec["normalizer"], spec["model"]["dropout"] = {"type": "Strip"}, 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="unknown Strip rule, the option dropout"):
        Vocabulary.load(str(tmp_path / "other.json"))


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(ids=st.lists(st.integers(0, 260) | st.integers(0, 50_300), max_size=12))
def test_incremental_decoding_matches_reference(name, ids):
    _, _, decoder, reference_tokenizer = load(name)
    text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
        [], final=True
    )
    assert text == reference_tokenizer.decode(ids, skip_special_tokens=False)


def test_decoder_buffers_incomplete_multibyte_character():
    _, encoder, decoder, _ = load(BYTES)
    *leading_ids, last_id = encoder.encode("🙂").tolist()
    assert decoder.feed(leading_ids) == ""
    assert decoder.feed([last_id], final=True) == "🙂"


def test_decoder_restores_word_boundaries_as_spaces():
    vocabulary, encoder, _, _ = load(WORDS)
    restored = Decoder(vocabulary, restore_bytes=True).decode(
        encoder.encode("Grüße,\nWelt 🙂")
    )
    assert restored == "grüße , welt 🙂 "


def test_document_round_trip_is_lossless(spark):
    input_texts = [*EDGE_CASE_TEXTS, generate_prose(1, 40_000), "same", "same"]
    vocabulary = load(BYTES)[0]
    encoded_df = encode_documents(documents(spark, input_texts), vocabulary)
    rows = collect_sorted_by_id(decode_documents(encoded_df, vocabulary))
    assert [row.token_ids for row in rows] == [
        expected_ids(BYTES, text) for text in input_texts
    ]
    assert [row.decoded_text for row in rows] == [text or "" for text in input_texts]
    assert {row["a.b"] for row in rows} == {"extra"}


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    vocabulary = load(BYTES)[0]
    rows = [(0, None), (1, [64, None, 10**6, -1, 65])]
    decoded_df = decode_documents(
        table(spark, rows, "doc_id int, token_ids array<int>"), vocabulary
    )
    assert [row.decoded_text for row in collect_sorted_by_id(decoded_df)] == ["", "ab"]
    assert encode_documents(documents(spark, []), vocabulary).collect() == []
