"""Parse free-text addresses into house number, street, unit and delivery notes with a hidden Markov model.

The model is trained on manually labelled addresses and on well-formed addresses, which a regex labels automatically
from their punctuation. Spark computes the emission and transition counts. The emission counts stay distributed,
regardless of vocabulary size, and are joined to the addresses being parsed.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from placeknit.functions.text import (
    ADDRESS_ABBREVIATIONS,
    UNIT_WORDS,
    clean_address,
    match_key,
    null_if_empty,
    words,
)
from placeknit.operators.cascade import (
    ADDRESS_IN_ZIP,
    STANDARD_TIERS,
    BEST_MATCH_COLUMNS,
    link,
)
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.joins import LookupTable, look_up
from placeknit.operators.lineage import checkpoint, optimizer_barrier, scratch_table

FIELDS = ("house_number", "street", "unit", "notes")
CORE_ADDRESS = replace(ADDRESS_IN_ZIP, label="core-address", text="core_key")

# A state encodes a field and a token's position within it. Street is listed first so that it wins ties.
_STATE_FIELDS = ("street", "house_number", "unit", "notes")
_BEGINS, _ENDS, _PLACES = 1, 2, 4
_NUM_STATES = len(_STATE_FIELDS) * _PLACES
_SMOOTHING = 0.1
_NO_MARK = "^"

# Patterns for well-formed street addresses and PO boxes, with one capture group per field.
_STREET_TYPE_PATTERN = "|".join(
    word for pair in ADDRESS_ABBREVIATIONS.items() if len(pair[1]) > 1 for word in pair
)
_UNIT_PATTERN = rf"(?: ((?:(?:{'|'.join(UNIT_WORDS)})\.? |(?=#))#?[0-9]+[a-z]?))?"
_NOTES_PATTERN = r"(?: ((?:\(|- |attn).*))?\z"
_WELL_FORMED_PATTERNS = (
    rf"(?i)\A([0-9]+) ((?:[\p{{L}}\p{{M}}0-9]+\.? ){{1,4}}?(?:{_STREET_TYPE_PATTERN})[.,]{{0,2}}){_UNIT_PATTERN}{_NOTES_PATTERN}",
    rf"(?i)\A()(p\.? ?o\.? box [0-9]+)(){_NOTES_PATTERN}",
)


def label_well_formed_addresses(df: DataFrame, address_col: str) -> DataFrame:
    """Return the distinct addresses that a regex can parse, as ``street_address`` plus the ``FIELDS``."""
    address = F.col("street_address")
    distinct_df = df.select(
        F.array_join(words(F.col(address_col)), " ").alias("street_address")
    ).distinct()
    parse_exprs = (
        F.when(
            address.rlike(pattern),
            F.struct(
                *(
                    F.regexp_extract(address, pattern, group).alias(name)
                    for group, name in enumerate(FIELDS, 1)
                )
            ),
        )
        for pattern in _WELL_FORMED_PATTERNS
    )
    return (
        distinct_df.withColumn("parts", optimizer_barrier(F.coalesce(*parse_exprs)))
        .dropna()
        .select(address, "parts.*")
    )


@dataclass(frozen=True)
class AddressModel:
    """Transition and emission log probabilities of the hidden Markov model."""

    steps: np.ndarray
    """Transition matrix indexed by [from, to]. The last row is the start state and the last column the end state."""
    emissions: LookupTable
    """Per-state emission log probabilities (``weights``) for each ``term`` seen in training."""
    unseen: list[float]
    """Per-state emission weights for out-of-vocabulary terms."""

    @classmethod
    def fit(cls, labels: DataFrame) -> "AddressModel":
        """Fit on rows whose ``FIELDS`` exactly cover their ``street_address``. Only aggregates reach the driver."""
        tagged = scratch_table(_tag_tokens(labels))
        token_states = tagged.select(
            F.inline(F.arrays_zip("terms", "states")).alias("terms", "state")
        )
        counts_by_state = F.array(
            *(F.count_if(F.col("state") == state) for state in range(_NUM_STATES))
        )
        # Also count every token as having no leading punctuation, since it may appear without it elsewhere.
        term = F.explode(F.array_union("terms", F.lit([_NO_MARK])))
        term_counts = scratch_table(
            token_states.withColumn("term", term)
            .groupBy("term")
            .agg(counts_by_state.alias("n"))
        )

        # Witten-Bell smoothing (1991): states with more distinct terms are more likely to emit an unseen one.
        count_cols = [F.col("n")[state] for state in range(_NUM_STATES)]
        totals = term_counts.agg(
            *map(F.sum, count_cols), *(F.count_if(column > 0) for column in count_cols)
        ).first()
        num_terms, num_distinct = (
            np.reshape([value or 0 for value in totals], (2, _NUM_STATES)) + _SMOOTHING
        )
        unigram_prob = sum(count_cols) / num_terms.sum()
        weights = F.array(
            *(
                F.log((n + unigram_prob * k) / (s + k))
                for n, s, k in zip(count_cols, num_terms, num_distinct)
            )
        )
        emissions = LookupTable(
            term_counts.select("term", weights.alias("weights")), ["term"]
        )
        return cls(
            _learn_transitions(tagged),
            emissions,
            np.log(num_distinct / (num_terms + num_distinct)).tolist(),
        )

    def split(self, df: DataFrame, address_col: str) -> DataFrame:
        """Add the ``FIELDS`` (null where absent) and ``core_address`` (house number plus street).

        Each token is assigned unchanged to one field. Addresses that differ only in numbers and case are decoded once.
        """
        decode = partial(_viterbi, self.steps)

        @F.arrow_udf(ArrayType(IntegerType()))
        def decode_states(weights: pa.Array) -> pa.Array:
            return decode(weights)

        def concat_field_tokens(*fields: str) -> Column:
            def is_in_fields(_: Column, index: Column) -> Column:
                return F.floor(F.get("_states", index) / _PLACES).isin(
                    *map(_STATE_FIELDS.index, fields)
                )

            return null_if_empty(F.array_join(F.filter("_words", is_in_fields), " "))

        tokenized = df.withColumn("_words", words(F.col(address_col))).withColumn(
            "_terms", F.flatten(_terms("_words"))
        )
        tokenized = scratch_table(
            tokenized.withColumn("_form", F.unhex(F.md5(F.array_join("_terms", " "))))
        )
        terms = (
            tokenized.select("_form", "_terms")
            .distinct()
            .select("_form", F.posexplode("_terms").alias("at", "term"))
        )
        term_weights = F.struct(
            "at",
            F.coalesce("weights", F.lit(self.unseen))
            .cast("array<float>")
            .alias("weights"),
        )
        sequences = (
            self.emissions.attach(terms, "left")
            .groupBy("_form")
            .agg(F.collect_list(term_weights).alias("terms"))
        )
        paths = sequences.select(
            "_form", decode_states(F.sort_array("terms")["weights"]).alias("_states")
        )

        field_cols = *(
            concat_field_tokens(name).alias(name) for name in FIELDS
        ), concat_field_tokens("house_number", "street").alias("core_address")
        return look_up(tokenized, paths, ["_form"], "left").select(
            *df.columns, *field_cols
        )


def link_core_addresses(
    incoming: DataFrame, candidates: DataFrame, address_col: str, model: AddressModel
) -> DataFrame:
    """Run the matching cascade with an extra tier whose match key excludes units and delivery notes.

    Both cleaned tables must also contain the raw address in ``address_col``, as the model uses its punctuation.
    """
    name = F.col("name")
    core_address = clean_address(F.col("core_address"))
    core_key = F.when(
        (name != "") & (core_address != ""), match_key(name, core_address)
    ).alias("core_key")
    keyed_dfs = (
        checkpoint(
            model.split(df.select(*columns, address_col), address_col).select(
                *columns, core_key
            )
        )
        for df, columns in (
            (incoming, ("row_id", *MATCH_FIELDS)),
            (candidates, (*BEST_MATCH_COLUMNS, *MATCH_FIELDS)),
        )
    )
    return link(*keyed_dfs, (*STANDARD_TIERS, CORE_ADDRESS))


def _terms(tokens: str | Column) -> Column:
    """Map each token to two terms: any leading punctuation, and its unpunctuated lowercase text with numbers as 9."""

    def token_to_terms(token: Column) -> Column:
        normalized = F.regexp_replace(
            F.regexp_replace(F.lower(token), r"\p{Punct}+", ""), "[0-9]+", "9"
        )
        return F.array(
            F.concat(F.lit(_NO_MARK), F.regexp_extract(token, r"^\p{Punct}?", 0)),
            normalized,
        )

    return F.transform(tokens, token_to_terms)


def _tag_tokens(labels: DataFrame) -> DataFrame:
    """Return the per-token ``terms`` and ``states`` of each labelled address, dropping inconsistent labels."""

    def tokenize(col_name: str) -> Column:
        return words(F.replace(F.coalesce(col_name, F.lit("")), F.lit(",")))

    def tag_next_field(states: Column, _: Column) -> Column:
        """Append the states of the longest field that is a prefix of the remaining tokens."""
        remaining = F.slice("words", F.size(states) + 1, F.size("words"))
        match_lengths = F.transform(
            "parts",
            lambda part: F.when(
                F.slice(remaining, 1, F.size(part)) == part, F.size(part)
            ),
        )
        max_length = F.coalesce(F.array_max(match_lengths), F.lit(0))
        base_state = ((F.array_position(match_lengths, max_length) - 1) * _PLACES).cast(
            "int"
        )
        return F.concat(states, F.array_repeat(base_state, max_length))

    def add_boundary_flags(state: Column, index: Column) -> Column:
        is_start, is_end = (
            (~state.eqNullSafe(F.get("inner", index + offset))).cast("int")
            for offset in (-1, 1)
        )
        return state + is_start * _BEGINS + is_end * _ENDS

    field_tokens = F.array(*map(tokenize, _STATE_FIELDS))
    tokenized = labels.select(
        optimizer_barrier(tokenize("street_address")).alias("words"),
        field_tokens.alias("parts"),
    )
    aligned = tokenized.withColumn(
        "inner",
        optimizer_barrier(
            F.aggregate("parts", F.array().cast("array<int>"), tag_next_field)
        ),
    )
    valid_df = aligned.filter(
        (F.size("inner") == F.size("words"))
        & (F.size("inner") == F.size(F.flatten("parts")))
    )
    return valid_df.select(
        _terms("words").alias("terms"),
        F.transform("inner", add_boundary_flags).alias("states"),
    )


def _learn_transitions(tagged: DataFrame) -> np.ndarray:
    """Estimate transition log probabilities. A field may begin wherever another has ended, and only there."""
    sentinel = F.lit([_NUM_STATES])
    transitions = tagged.select(
        F.inline(
            F.arrays_zip(F.concat(sentinel, "states"), F.concat("states", sentinel))
        )
    )
    is_start, is_end = (
        np.append(np.arange(_NUM_STATES) & flag > 0, True) for flag in (_BEGINS, _ENDS)
    )
    field_ids = np.arange(_NUM_STATES + 1) // _PLACES
    counts = _SMOOTHING * (
        np.outer(is_end, is_start)
        | np.outer(~is_end, ~is_start) & np.equal.outer(field_ids, field_ids)
    )
    for from_state, to_state, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[from_state, to_state] += count
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _viterbi(steps: np.ndarray, weights: pa.ListArray) -> pa.ListArray:
    """Decode the most likely state sequence of each address, vectorized across the batch at each token position."""
    scores = (
        weights.flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, 2, _NUM_STATES)
        .sum(axis=1, dtype=float)
    )
    lengths = weights.value_lengths().to_numpy() // 2
    stops = np.cumsum(lengths)
    longest_first = np.argsort(-lengths)
    starts = (stops - lengths)[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max(initial=0))
    )
    indices_by_position = [
        starts[:count] + position for position, count in enumerate(active_counts, 1)
    ]

    backpointers = np.zeros(scores.shape, np.int8)
    states = np.zeros(len(scores), np.int32)
    scores[starts] += steps[-1, :-1]
    for indices in indices_by_position:
        path_scores = scores[indices - 1, :, None] + steps[:-1, :-1]
        backpointers[indices] = path_scores.argmax(axis=1)
        scores[indices] += path_scores.max(axis=1)
    states[stops - 1] = (scores[stops - 1] + steps[:-1, -1]).argmax(axis=1)
    for indices in reversed(indices_by_position):
        states[indices - 1] = backpointers[indices, states[indices]]
    return pa.ListArray.from_arrays(np.append(0, stops).astype(np.int32), states)
