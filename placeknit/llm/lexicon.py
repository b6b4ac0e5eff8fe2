"""Learn a language-agnostic lexicon of toxic words and stems from labelled texts.

A lexicon overfits its training texts, so features derived from it would leak labels to a classifier.
Each term therefore also has one out-of-fold strength per fold, computed with that fold held out.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.llm.batches import slice_by_text_bytes
from placeknit.llm.toxic_words import TokenizedBatch

NUM_FOLDS = 5
# Fold index for texts outside the training set. Its strengths are computed from all folds.
UNSEEN_FOLD = NUM_FOLDS
# Minimum ratio of toxic to non-toxic document frequency for each strength level.
STRENGTH_THRESHOLDS = {"weak": 6.0, "telling": 18.0, "strong": 54.0}

# Smooth each term with this many pseudo-documents of average toxicity, so rare terms don't score high by chance.
_PRIOR_TEXTS = 2
_FOLD_LABEL_PAIRS = [
    (fold, is_toxic) for fold in range(NUM_FOLDS) for is_toxic in (False, True)
]
_COUNT_COLUMNS = [f"count{i}" for i in range(len(_FOLD_LABEL_PAIRS))]


@dataclass(frozen=True)
class Lexicon:
    """A table of each ``term`` and its per-fold ``strengths``, the likelihood ratios of toxic to non-toxic texts."""

    entries: pa.Table

    def strengths(self, tokenized: TokenizedBatch, folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum term strength for its text's fold, or 0 if it has no term in the lexicon."""
        vocabulary = self.entries["term"].combine_chunks()
        table = np.append(
            pc.list_flatten(self.entries["strengths"]).to_numpy(),
            np.zeros(UNSEEN_FOLD + 1),
        )
        table = table.reshape(-1, UNSEEN_FOLD + 1)
        term_strengths = (
            table[pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()]
            for terms in tokenized.terms()
        )
        return np.maximum.reduce(list(term_strengths))[
            tokenized.spellings, folds[tokenized.owners]
        ]


def learn_lexicon(
    examples: DataFrame, max_terms: int, known_terms: Sequence[str] = ()
) -> Lexicon:
    """Build a lexicon of the ``max_terms`` strongest terms in the labelled examples.

    ``examples`` must be a materialised table of ``fold``, ``is_toxic`` and ``text`` that contains both labels.
    ``known_terms`` are plain words or marked stems that are always treated as strong, regardless of the examples.
    """
    group_sizes = {
        (fold, is_toxic): n
        for fold, is_toxic, n in examples.groupBy("fold", "is_toxic").count().collect()
    }

    def likelihood_ratio(held_out_fold: int) -> Column:
        def smoothed_frequency(label: bool) -> Column:
            groups = [
                (key, name)
                for key, name in zip(_FOLD_LABEL_PAIRS, _COUNT_COLUMNS)
                if key[0] != held_out_fold and key[1] == label
            ]
            n_texts = max(1, sum(group_sizes.get(key, 0) for key, _ in groups))
            return sum(
                F.sum(name) for _, name in groups
            ) / n_texts + _PRIOR_TEXTS / sum(group_sizes.values())

        return smoothed_frequency(True) / smoothed_frequency(False)

    counts = examples.mapInArrow(
        _holders,
        ", ".join(["term string", *(f"{name} int" for name in _COUNT_COLUMNS)]),
    )
    scored = counts.groupBy("term").agg(
        F.array(*map(likelihood_ratio, range(UNSEEN_FOLD + 1))).alias("strengths")
    )
    max_strength = F.array_max("strengths")
    learned = (
        scored.filter(max_strength >= min(STRENGTH_THRESHOLDS.values()))
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    overrides = [
        {
            "term": term,
            "strengths": [max(STRENGTH_THRESHOLDS.values())] * (UNSEEN_FOLD + 1),
        }
        for term in known_terms
    ]
    # Lookups return the first entry for a term, so the overrides go first.
    return Lexicon(
        pa.concat_tables([pa.Table.from_pylist(overrides, learned.schema), learned])
    )


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document counts by fold and label for every batch slice."""
    for batch in slice_by_text_bytes(batches):
        tokenized = TokenizedBatch(batch["text"])
        terms = pa.concat_arrays(term_arrays := tokenized.terms()).dictionary_encode()
        term_id_matrix = (
            terms.indices.fill_null(-1).to_numpy().reshape(len(term_arrays), -1)
        )
        doc_indices, word_ids = np.divmod(
            _sorted_unique(tokenized.owners << 32 | tokenized.spellings), 2**32
        )
        term_ids = term_id_matrix[:, word_ids]
        doc_indices, term_ids = np.divmod(
            _sorted_unique((doc_indices << 32 | term_ids)[term_ids >= 0]), 2**32
        )
        group_ids = 2 * batch["fold"].to_numpy() + np.asarray(batch["is_toxic"])
        n_terms = len(terms.dictionary)
        counts = np.bincount(
            group_ids[doc_indices] * n_terms + term_ids,
            minlength=len(_FOLD_LABEL_PAIRS) * n_terms,
        ).astype(np.int32)
        yield pa.record_batch(
            [terms.dictionary, *counts.reshape(len(_FOLD_LABEL_PAIRS), n_terms)],
            ["term", *_COUNT_COLUMNS],
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
