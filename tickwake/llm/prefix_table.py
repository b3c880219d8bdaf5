"""BPE tokenisation using a dynamic programming table of each prefix's last token.

Two tokens are compatible if their concatenated text encodes to the same two tokens. A token
sequence is the encoding of its text if and only if all adjacent pairs are compatible, so each prefix
has a unique last token: of the Aho-Corasick matches ending there, the one compatible with the last
token before it. The ids are then recovered by backtracking (van Antwerpen and Neubeck, "So many
tokens, so little time", 2024). Merges are never applied to the input text, so encoding takes linear
time even for an arbitrarily long word.
"""

import math
from array import array
from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Sentinel for the last token of the empty prefix.
NO_TOKEN = -1
_PAIR_SLOT_BITS = 20


class Automaton:
    """Aho-Corasick automaton over token strings, stored as arrays to vectorise across words.

    ``steps[state, symbol]`` is the transition table, and ``letters`` maps code points to symbols.
    To list the tokens that end at a state, start at ``longest[state]`` and follow ``shorter``.
    """

    def __init__(self, tokens: Mapping[str, int]):
        prefixes = sorted(
            {text[:n] for text in tokens for n in range(1, len(text) + 1)}, key=len
        )
        state_ids = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        alphabet, symbols = np.unique(
            [ord(prefix[-1]) for prefix in prefixes], return_inverse=True
        )
        self.letters = np.zeros(alphabet[-1] + 1, np.int32)
        self.letters[alphabet] = np.arange(len(alphabet))
        self.steps = np.zeros(
            (len(state_ids), len(alphabet)), np.min_scalar_type(len(state_ids))
        )
        self.longest = np.full(len(state_ids), NO_TOKEN)
        self.shorter = np.full(max(tokens.values()) + 1, NO_TOKEN)

        nodes = [
            (len(p), state_ids[p], state_ids[p[:-1]], tokens.get(p, NO_TOKEN))
            for p in prefixes
        ]
        depths, *columns = np.transpose(nodes)
        for depth in range(1, depths[-1] + 1):
            state, parent, token, symbol = (
                column[depths == depth] for column in (*columns, symbols)
            )
            # Until overwritten, the parent's transition is that of its longest proper suffix,
            # which gives the child's failure link.
            failure_state = self.steps[parent, symbol]
            self.steps[parent, symbol] = state
            self.steps[state] = self.steps[failure_state]
            is_token = token != NO_TOKEN
            self.longest[state] = np.where(is_token, token, self.longest[failure_state])
            self.shorter[token[is_token]] = self.longest[failure_state[is_token]]


class PrefixTable:
    """BPE word encoder, equivalent to repeatedly merging the highest-scoring adjacent pair.

    Every character of a word must be in the vocabulary. Token ids are packed as 32-bit integers.
    """

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self._scores = scores
        # Skip pieces that merging their own text does not produce, as they are unreachable.
        self._histories = {
            ids[text]: history for text in ids if (history := self._history(text))
        }
        tokens = {
            text: token for text, token in ids.items() if token in self._histories
        }
        self._automaton = Automaton(tokens)
        self._lengths = np.zeros_like(self._automaton.shorter)
        self._lengths[list(tokens.values())] = list(map(len, tokens))
        self._recent_verdict = lru_cache(1 << 16)(self.compatible)
        self._verdicts = np.full(1 << _PAIR_SLOT_BITS, -1)

    def last_tokens(self, word: str) -> array:
        """Return an array whose element ``n`` is the last token of ``word[:n]``."""
        automaton = self._automaton
        last_ids = array("i", [NO_TOKEN])
        state = 0
        tables = (
            automaton.steps,
            automaton.letters,
            automaton.longest,
            automaton.shorter,
        )
        transitions, symbols, longest, shorter, lengths = map(
            memoryview, (*tables, self._lengths)
        )
        for character in word:
            state = transitions[state, symbols[ord(character)]]
            token = longest[state]
            while not self._recent_verdict(last_ids[-lengths[token]], token):
                token = shorter[token]
            last_ids.append(token)
        return last_ids

    def encode(self, word: str) -> bytes:
        """Encode a word of any length as packed token ids."""
        last_ids = self.last_tokens(word)
        lengths = memoryview(self._lengths)
        ids, end = array("i"), len(word)
        while end:
            ids.append(last_ids[end])
            end -= lengths[last_ids[end]]
        return ids[::-1].tobytes()

    def encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode a batch of short words with a vectorised version of :meth:`encode`."""
        automaton = self._automaton
        lengths = self._lengths
        # The separator before each word represents its empty prefix.
        code_points = np.frombuffer(
            "\0".join(["", *words, ""]).encode("utf-32-le"), "<u4"
        )
        boundaries = np.cumsum([0, *(len(word) + 1 for word in words)])
        in_word = np.ones(len(code_points), bool)
        last_ids = np.full(len(code_points), NO_TOKEN)
        in_word[boundaries] = False

        positions, states = boundaries[:-1] + 1, 0
        while len(positions):
            states = automaton.steps[states, automaton.letters[code_points[positions]]]
            pending = positions
            tokens = automaton.longest[states]
            while len(pending):
                last_ids[pending] = tokens
                incompatible = ~self._all_compatible(
                    last_ids[pending - lengths[tokens]], tokens
                )
                pending = pending[incompatible]
                tokens = automaton.shorter[tokens[incompatible]]
            has_next = in_word[positions + 1]
            positions = positions[has_next] + 1
            states = states[has_next]

        is_token_end = np.zeros(len(code_points), bool)
        positions = boundaries[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - lengths[last_ids[positions]]
            positions = positions[in_word[positions]]
        ids = last_ids[is_token_end].astype(np.int32)
        packed = ids.tobytes()
        byte_offsets = is_token_end.cumsum()[boundaries] * ids.itemsize
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes to the same two tokens.

        Both merge histories are replayed in priority order, with ties going to the leftmost merge.
        The tokens are compatible unless a merge across their boundary would be applied.
        """
        if left == NO_TOKEN:
            return True
        left_history = iter(self._histories[left])
        right_history = iter(self._histories[right])
        (_, tail, left_score), (head, _, right_score) = next(left_history), next(
            right_history
        )
        while True:
            boundary_score = self._scores.get(tail + head)
            if (
                boundary_score is not None
                and boundary_score > left_score
                and boundary_score >= right_score
            ):
                return False
            if left_score < right_score:
                head, _, right_score = next(right_history)
            elif left_score > -math.inf:
                _, tail, left_score = next(left_history)
            else:
                return True

    def _all_compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Apply :meth:`compatible` element-wise, caching the latest result in each hash slot."""
        pair_keys = left_ids << 32 | right_ids << 1
        slots = (
            pair_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> 64 - _PAIR_SLOT_BITS
        )
        results = self._verdicts[slots] ^ pair_keys
        if len(cache_misses := np.flatnonzero(results >> 1)):
            uncached_ids = (
                left_ids[cache_misses].tolist(),
                right_ids[cache_misses].tolist(),
            )
            results[cache_misses] = list(map(self._recent_verdict, *uncached_ids))
            self._verdicts[slots[cache_misses]] = (
                pair_keys[cache_misses] | results[cache_misses]
            )
        return results == 1

    def _history(self, text: str) -> list[tuple[str, str, float]] | None:
        """Return the first part, last part and next merge score at each step of merging ``text``.

        Return ``None`` if the text does not merge into a single piece.
        """
        parts, history = list(text), []
        while len(parts) > 1:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            if (best_score := max(scores)) == -math.inf:
                return None
            history.append((parts[0], parts[-1], best_score))
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return [*history, (text, text, -math.inf)]
