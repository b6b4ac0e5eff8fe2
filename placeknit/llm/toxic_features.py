"""Dense features for toxicity classification. Each is computed from the full text and no other data."""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from placeknit.llm.batches import flatten_to_bytes, slice_by_text_bytes
from placeknit.llm.lexicon import STRENGTH_THRESHOLDS, Lexicon
from placeknit.llm.toxic_words import TokenizedBatch

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "yourselves", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "te", "toi", "ton", "ta", "tes", "vous", "votre"),
    *("tú", "ti", "tus", "usted", "ustedes", "vosotros"),
)
# Window sizes in words. A lexicon match within AIM_WORDS of a second-person pronoun counts as targeting the reader,
# and matches within a window of BURST_WORDS form a burst.
AIM_WORDS, BURST_WORDS = 4, 100

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "punctuation": string.punctuation,
    "exclamations": "!",
    "questions": "?",
}
FEATURES = (
    "n_words",
    *(
        f"{level}_{metric}"
        for level in STRENGTH_THRESHOLDS
        for metric in ("words", "density", "burst")
    ),
    *("top_strength", "second_strength"),
    *("second_person_rate", "second_person_proximity", "aimed_words"),
    *("shouted_rate", *(f"{char_class}_rate" for char_class in _CHARACTER_CLASSES)),
    *("masked_rate", "stretched_rate", "disguised_words"),
)


def with_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with one column per entry in ``FEATURES``. Requires a ``fold`` column."""
    schema = StructType(
        [
            *texts.drop("text").schema,
            *(StructField(name, DoubleType()) for name in FEATURES),
        ]
    )
    return texts.mapInArrow(partial(_featurize_batches, lexicon), schema.toNullable())


def extract_text_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute ``FEATURES`` for each text. Densities and rates are per word; all features are 0 for an empty text."""
    tokens = TokenizedBatch(texts)
    strengths = lexicon.strengths(tokens, folds)
    text_indices = tokens.owners
    features, divisor = {"n_words": tokens.n_words}, np.maximum(tokens.n_words, 1)

    def max_per_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, text_indices[positions], values)
        return maxima

    def add_text_gaps(positions: np.ndarray) -> np.ndarray:
        """Offset word positions per text so that proximity windows never span two texts."""
        return positions + text_indices[positions] * 2.0**36

    for level, threshold in STRENGTH_THRESHOLDS.items():
        hits = np.flatnonzero(strengths >= threshold)
        bursts = np.searchsorted(
            add_text_gaps(hits), add_text_gaps(hits) + BURST_WORDS
        ) - np.arange(len(hits))
        features[f"{level}_words"], features[f"{level}_burst"] = tokens.per_text(
            hits
        ), max_per_text(hits, bursts)
        features[f"{level}_density"] = features[f"{level}_words"] / divisor

    matches = np.flatnonzero(strengths >= min(STRENGTH_THRESHOLDS.values()))
    ranked = matches[np.lexsort((-strengths[matches], text_indices[matches]))]
    non_top_matches = ranked[1:][np.diff(text_indices[ranked]) == 0]
    features["top_strength"] = max_per_text(matches, strengths[matches])
    features["second_strength"] = max_per_text(
        non_top_matches, strengths[non_top_matches]
    )

    pronouns = tokens.places(
        np.asarray(pc.is_in(tokens.plain, pa.array(SECOND_PERSON_PRONOUNS)))
    )
    pronoun_pos = np.concatenate([[-np.inf], add_text_gaps(pronouns), [np.inf]])
    match_pos = add_text_gaps(matches)
    distances = np.minimum(
        match_pos - pronoun_pos[np.searchsorted(pronoun_pos, match_pos) - 1],
        pronoun_pos[np.searchsorted(pronoun_pos, match_pos + 1)] - match_pos,
    )
    features["second_person_rate"] = tokens.per_text(pronouns) / divisor
    features["second_person_proximity"] = max_per_text(
        matches, (distances < len(text_indices)) / distances
    )
    features["aimed_words"] = tokens.per_text(matches[distances <= AIM_WORDS])

    styles = {
        "shouted": tokens.is_shouted,
        "masked": tokens.is_masked,
        "stretched": tokens.is_stretched,
    }
    features |= {
        f"{name}_rate": tokens.per_text(tokens.places(mask)) / divisor
        for name, mask in styles.items()
    }
    is_obfuscated = (tokens.is_masked | tokens.is_stretched)[tokens.spellings[matches]]
    features["disguised_words"] = tokens.per_text(matches[is_obfuscated])

    data, starts = flatten_to_bytes(texts)
    for name, chars in _CHARACTER_CLASSES.items():
        mask = np.frombuffer(
            data.tobytes().translate(bytes(chr(byte) in chars for byte in range(256))),
            bool,
        )
        features[f"{name}_rate"] = (
            np.diff(np.searchsorted(np.flatnonzero(mask), starts)) / divisor
        )
    return {name: features[name].astype(float) for name in FEATURES}


def _featurize_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        passthrough = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            passthrough
            | extract_text_features(batch["text"], batch["fold"].to_numpy(), lexicon)
        )
