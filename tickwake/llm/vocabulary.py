"""Byte-level BPE vocabularies in the JSON format of the tokenizers library."""

import json
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, permutations
from pathlib import Path

# Bytes that map to their own code point in token strings; the rest map to code points from 256 up.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
# Normalisers and pre-tokenizers that need only a few characters of context, with allowed patterns.
_STREAMABLE_RULES = {
    "NFC": None,
    "Lowercase": None,
    "ByteLevel": None,
    "Replace": {"Regex": r"\s+"},
    "Split": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
}
_UNSUPPORTED_OPTIONS = (
    *("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges"),
    *("add_prefix_space", "single_word", "lstrip", "rstrip", "normalized"),
)


@dataclass(frozen=True)
class Vocabulary:
    """The parts of a tokenizer file required for encoding and decoding.

    Token strings use one character per byte. ``word_end`` is the suffix on the last token of a
    pre-token, ``text_rules`` is a serialised tokenizer with only the file's normaliser and
    pre-tokenizer, and ``lookahead`` is the result of :func:`sufficient_lookahead`.
    """

    ids: dict[str, int]
    special_ids: dict[str, int]
    ranks: dict[tuple[str, str], int]
    word_end: str
    text_rules: str
    lower_cases: bool
    drops_space: bool
    restores_bytes: bool
    lookahead: int

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file. Raise ``ValueError`` if it does not support streaming."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if unsupported := list(_find_unsupported_features(spec)):
            raise ValueError(f"{path} has {', '.join(unsupported)}")
        model = spec["model"]
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        rules = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        rule_types = {
            step["type"] for rule in rules.values() for step in _flatten_steps(rule)
        }
        return cls(
            ids=model["vocab"],
            special_ids={
                token["content"]: token["id"] for token in spec["added_tokens"]
            },
            ranks={pair: rank for rank, pair in enumerate(merges)},
            word_end=model.get("end_of_word_suffix") or "",
            text_rules=json.dumps(
                {**rules, "model": {"type": "BPE", "vocab": {}, "merges": []}}
            ),
            lower_cases="Lowercase" in rule_types,
            drops_space="Split" in rule_types,
            restores_bytes=spec["decoder"] is not None,
            lookahead=sufficient_lookahead(merges),
        )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_level_alphabet() -> list[str]:
    """Return the character that represents each of the 256 byte values in a token."""
    extra_code_points = count(256)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


def sufficient_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return how many bytes must follow a token before further input can no longer change it.

    Further input can directly affect only the last token, through a merge with that token on the
    left. This may in turn enable or prevent a later merge whose right part begins with the
    consumed token, which affects the preceding token, and so on. The lookahead is the maximum
    number of bytes spanned by such a chain of merges of increasing rank (Berglund and van der
    Merwe, "Formalizing BPE tokenization", 2023). It is defined only if no merge uses a token
    produced by a later merge.
    """
    max_chain_bytes: dict[str, int] = {}
    later_merge_outputs: set[str] = set()
    for left, right in reversed(merges):
        if left in later_merge_outputs or right in later_merge_outputs:
            raise ValueError(
                f"the merge of {left!r} and {right!r} precedes one of its parts"
            )
        later_merge_outputs.add(left + right)
        chain_bytes = len(left) + max_chain_bytes.get(left, 0)
        for end in range(1, len(right) + 1):
            if max_chain_bytes.get(right[:end], 0) < chain_bytes:
                max_chain_bytes[right[:end]] = chain_bytes
    return max(max_chain_bytes.values(), default=0)


def _find_unsupported_features(spec: dict) -> Iterator[str]:
    model = spec["model"]
    special_tokens = spec["added_tokens"]
    if model["type"] != "BPE":
        yield f"a {model['type']} model"
        return
    rules = [
        *_flatten_steps(spec["normalizer"]),
        *_flatten_steps(spec["pre_tokenizer"]),
    ]
    rule_types = {rule["type"] for rule in rules}
    for rule in rules:
        if _STREAMABLE_RULES.get(rule["type"], "") != rule.get("pattern"):
            yield f"an unknown {rule['type']} rule"
    for config in (model, *rules, *special_tokens):
        yield from (
            f"the option {name}" for name in _UNSUPPORTED_OPTIONS if config.get(name)
        )
    if "Replace" in rule_types and "Split" not in rule_types:
        yield "white space that is rewritten but kept"
    if any(a["content"] in b["content"] for a, b in permutations(special_tokens, 2)):
        yield "a special token within another"
    if any(
        character.isspace()
        for token in special_tokens
        for character in token["content"]
    ):
        yield "white space in a special token"
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        yield f"a {spec['decoder']['type']} decoder"
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    byte_tokens = {
        byte + suffix for byte in byte_level_alphabet() for suffix in suffixes
    }
    if "ByteLevel" not in rule_types or not byte_tokens <= model["vocab"].keys():
        yield "no token for some bytes"


def _flatten_steps(rule: dict | None) -> list[dict]:
    if rule and rule["type"] == "Sequence":
        return rule.get("normalizers") or rule.get("pretokenizers") or []
    return [rule] if rule else []
