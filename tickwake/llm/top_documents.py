"""Top-k retrieval for one query in one index segment, using hybrid posting list traversal.

Short lists belong to rare terms, which contribute most of the score. They are summed term-at-a-time
into accumulators, whose k-th highest score sets the initial pruning threshold. The accumulators
then form one list, with its own upper bound, in a document-at-a-time MaxScore pass that skips
through the long lists (Fontoura et al., "Evaluation strategies for top-k queries over
memory-resident inverted indexes", 2011). Only documents that cannot reach the top k are pruned, so
the result is exact.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from heapq import heappush, heappushpop
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_END_SENTINEL = np.iinfo(np.int32).max


class Postings(NamedTuple):
    """Document numbers in ascending order, with a term's score contribution for each."""

    documents: np.ndarray
    scores: np.ndarray


class BoundedPostings:
    """A sentinel-terminated posting list for skipping, with ``bound`` as its score upper bound."""

    def __init__(self, postings: Postings):
        self.documents = memoryview(
            np.append(postings.documents, _END_SENTINEL).astype(np.int32)
        )
        self.scores = memoryview(postings.scores)
        self.bound = int(postings.scores.max(initial=0))


def top_documents(
    short_lists: Sequence[Postings], long_lists: Sequence[BoundedPostings], k: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` (document, score) pairs with a positive score.

    Ties are broken by ascending document number.
    """
    documents, partial_scores = _sum_postings(short_lists)
    # Subtract one from the k-th highest partial score, since a document may still tie with it.
    threshold = (
        max(int(np.partition(partial_scores, -k)[-k]) - 1, 0)
        if len(partial_scores) >= k
        else 0
    )
    is_candidate = (
        partial_scores + sum(postings.bound for postings in long_lists) > threshold
    )
    accumulators = BoundedPostings(
        Postings(documents[is_candidate], partial_scores[is_candidate])
    )
    return _max_score_top_k(
        sorted([accumulators, *long_lists], key=attrgetter("bound")), threshold, k
    )


def _sum_postings(posting_lists: Sequence[Postings]) -> Postings:
    """Sum scores per document. Cost scales with the number of postings, not the segment size."""
    empty = np.empty(0, np.int64)
    documents = np.unique(
        np.concatenate([empty, *(postings.documents for postings in posting_lists)])
    )
    scores = np.zeros(len(documents), np.int64)
    for postings in posting_lists:
        scores[documents.searchsorted(postings.documents)] += postings.scores
    return Postings(documents, scores)


def _max_score_top_k(
    posting_lists: Sequence[BoundedPostings], threshold: int, k: int
) -> list[tuple[int, int]]:
    """Run MaxScore in document order. ``posting_lists`` must be sorted by ascending upper bound.

    The leading lists whose combined bound does not exceed ``threshold`` are non-essential and
    generate no candidates. They are only advanced to candidates from the essential lists, and only
    while the candidate can still exceed the threshold.
    """
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    cursors = [0] * len(posting_lists)
    current_docs = [postings.documents[0] for postings in posting_lists]
    first_essential = bisect_right(cumulative_bounds, threshold)
    heap = []
    while (
        document := min(current_docs[first_essential:], default=_END_SENTINEL)
    ) != _END_SENTINEL:
        score = 0
        for i in reversed(range(len(posting_lists))):
            if i < first_essential and score + cumulative_bounds[i] <= threshold:
                break
            postings = posting_lists[i]
            cursor = bisect_left(postings.documents, document, cursors[i])
            if postings.documents[cursor] == document:
                score += postings.scores[cursor]
                cursor += 1
            cursors[i], current_docs[i] = cursor, postings.documents[cursor]
        if score > threshold:
            (heappush if len(heap) < k else heappushpop)(heap, (score, -document))
            if len(heap) == k:
                threshold = heap[0][0]
                first_essential = bisect_right(cumulative_bounds, threshold)
    return [(-document, score) for score, document in sorted(heap, reverse=True)]
