"""Array-backed BPE merge table for vectorized encoding of many short pre-tokens."""

from itertools import pairwise

import numpy as np

from tickwake.llm.vocabulary import Vocabulary, byte_level_alphabet


class MergeTable:
    """Batch BPE encoder. Gives the same ids as encoding pre-tokens one by one, but much faster."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        merges = sorted(vocabulary.ranks, key=vocabulary.ranks.get)
        pair_keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges] + [2**62]
        )
        self._ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._ranks]
        self._never = len(merges)
        self._made = np.array([ids[left + right] for left, right in merges])
        self._inner, self._last = (
            np.array([ids[byte + suffix] for byte in byte_level_alphabet()])
            for suffix in ("", vocabulary.word_end)
        )

    def encode(self, pre_tokens: list[bytes]) -> list[bytes]:
        """Encode each of one or more complete, non-empty pre-tokens as packed 32-bit token ids."""
        lengths = np.array([len(pre_token) for pre_token in pre_tokens])
        data, last_indices = (
            np.frombuffer(b"".join(pre_tokens), np.uint8),
            lengths.cumsum() - 1,
        )
        tokens = self._inner[data]
        tokens[last_indices] = self._last[data[last_indices]]
        # Insert a -1 sentinel after each pre-token to prevent merges across boundaries.
        tokens = np.insert(tokens, last_indices + 1, -1)
        lengths += 1
        ranks = self._rank(tokens, np.roll(tokens, -1))
        while True:
            priority_keys = ranks << 32 | np.arange(len(ranks))
            best_keys = np.minimum.reduceat(priority_keys, lengths.cumsum() - lengths)
            can_merge = best_keys >> 32 < self._never
            if not can_merge.any():
                break
            merge_idx = best_keys[can_merge] & 0xFFFFFFFF
            tokens[merge_idx] = self._made[ranks[merge_idx]]
            ranks[merge_idx - 1] = self._rank(tokens[merge_idx - 1], tokens[merge_idx])
            ranks[merge_idx] = self._rank(tokens[merge_idx], tokens[merge_idx + 2])
            tokens = np.delete(tokens, merge_idx + 1)
            ranks = np.delete(ranks, merge_idx + 1)
            lengths -= can_merge
        packed = tokens[tokens >= 0].astype(np.int32)
        ends, data = (
            (lengths - 1).cumsum() * packed.itemsize
        ).tolist(), packed.tobytes()
        return [data[start:end] for start, end in pairwise([0, *ends])]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._never
        )
