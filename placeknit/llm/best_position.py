"""The Best Position Algorithm for top-k queries, with direct accesses (Akbarinia, Pacitti and Valduriez, VLDB 2007).

Each term has a posting list sorted by descending impact. Scoring a document looks it up in every query term's list,
which also marks deeper positions as seen. A list's best position is the end of its fully seen prefix. The impacts
just after the best positions give a tighter upper bound on unseen documents' scores than the last impacts read.
"""

from typing import NamedTuple

import numpy as np

from placeknit.functions.arrays import expand_ranges


class Leaders(NamedTuple):
    """The current top-k documents, ordered by descending score and then by ascending id."""

    size: int
    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)

    @property
    def least_score(self) -> int:
        """The minimum score needed to enter the top k. A tie with the last entry can still win on a lower id."""
        return self.scores[-1] if len(self.scores) == self.size else 1

    def joined_by(self, doc_ids: np.ndarray, scores: np.ndarray) -> "Leaders":
        is_candidate = scores >= self.least_score
        doc_ids = np.append(self.doc_ids, doc_ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        top_indices = np.lexsort((doc_ids, -scores))[: self.size]
        return Leaders(self.size, doc_ids[top_indices], scores[top_indices])


class ImpactLists:
    """Impact-ordered posting lists for one shard, built from postings sorted by document and then by term.

    ``doc_indices`` are indices into ``doc_ids``, and ``terms`` must be less than ``n_terms``.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ):
        impact_order = np.argsort(terms * (impacts.max(initial=0) + 1) - impacts)
        self._doc_ids = doc_ids
        self._docs = doc_indices[impact_order]
        self._impacts = impacts[impact_order]
        self._bounds = np.searchsorted(terms[impact_order], np.arange(n_terms + 1))
        self._n_terms = n_terms
        self._postings = doc_indices * n_terms + terms
        self._positions = np.empty_like(impact_order)
        self._positions[impact_order] = np.arange(len(impact_order))

    def improved(
        self, top_k: Leaders, terms: np.ndarray, weights: np.ndarray
    ) -> Leaders:
        """Return ``top_k`` merged with this shard's results. A document's score is the weighted sum of its impacts."""
        seen = bytearray(len(self._docs) + 1)
        is_seen = np.frombuffer(seen, bool)
        cursors, ends, depth = self._bounds[terms], self._bounds[terms + 1], 1
        while True:
            is_active = cursors < ends
            if (
                weights[is_active] @ self._impacts[cursors[is_active]]
                < top_k.least_score
            ):
                return top_k
            # Directly access the unseen positions after the best positions, doubling the depth on each iteration.
            _, positions = expand_ranges(
                cursors[is_active], np.minimum(cursors + depth, ends)[is_active]
            )
            doc_indices = np.unique(self._docs[positions[~is_seen[positions]]])
            impacts, matched_positions = self.look_up(doc_indices, terms)
            is_seen[matched_positions] = True
            top_k = top_k.joined_by(self._doc_ids[doc_indices], impacts @ weights)
            cursors, depth = (
                np.array([seen.find(0, start) for start in cursors.tolist()]),
                2 * depth,
            )

    def look_up(
        self, doc_indices: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's impact for each term (0 if absent) and the positions of the matching postings."""
        posting_keys = doc_indices[:, None] * self._n_terms + terms
        indices = np.searchsorted(self._postings, posting_keys)
        is_match = self._postings.take(indices, mode="clip") == posting_keys
        positions = self._positions[indices[is_match]]
        impacts = np.zeros(posting_keys.shape, np.int64)
        impacts[is_match] = self._impacts[positions]
        return impacts, positions
