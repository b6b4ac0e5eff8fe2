"""Format conversations as training segments with loss flags, and validate their turn order."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from placeknit.llm.chat_template import CHATML, ChatTemplate
from placeknit.llm.documents import sanitized_text
from placeknit.operators.joins import LookupTable, look_up
from placeknit.operators.lineage import scratch_table
from placeknit.operators.ranking import with_rank

TURNS_PER_PART = 1_000

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "is_valid": pa.bool_(),
        "final_state": pa.string(),
    }
)
_ROWS_PER_BATCH = 256


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``segments`` per ``conv_id`` and ``part``.

    Each segment has a ``text`` and a ``loss`` flag. A conversation produces one row (part 0) unless it exceeds
    ``part_turns`` turns, in which case it is split into ``n_parts`` built in parallel. ``final_state`` is the state of
    the template's state machine after the last turn, and ``is_valid`` is true if that is an accepting state. Invalid
    conversations are still formatted, so the caller can decide how to handle them.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    sort_cols = (
        F.col("turn").isNull().alias("is_last"),
        "turn",
        sanitized_text("role"),
        sanitized_text("text"),
    )
    # Wrap the id in an array to make the join key null-safe.
    keyed_turns = turns.select(
        F.array(F.col("conv_id").cast("long")).alias("key"),
        F.struct(*sort_cols).alias("turn"),
    )
    oversized = LookupTable(
        keyed_turns.groupBy("key")
        .count()
        .where(F.col("count") > part_turns)
        .select("key"),
        ["key"],
    )

    parts = _collect_turns(
        oversized.attach(keyed_turns, "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    parts = parts.withColumns(
        {
            "n_parts": F.lit(1),
            "final_state": _state_after(template, template.start_state),
        }
    )
    if not oversized.rows.isEmpty():
        parts = parts.unionByName(
            _split_long_conversations(
                oversized.attach(keyed_turns, "left_semi"), template, part_turns
            )
        )
    segments = F.flatten(
        F.transform("turns", lambda turn: template.segments(turn["role"], turn["text"]))
    )
    return parts.select(
        F.col("key")[0].alias("conv_id"),
        "part",
        "n_parts",
        segments.alias("segments"),
        F.col("final_state").isin(*template.final_states).alias("is_valid"),
        "final_state",
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Compute per-conversation counts and digests to check :func:`format_conversations` output against its input.

    ``n_turns`` and ``turns_sha256`` (over role, newline, text, newline) come from parsing the concatenated segments.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text flagged for loss. Digests must be computed
    sequentially, so all parts of a conversation stream through one task, which keeps only a few in memory at a time.
    """
    text_cols = {
        "text": F.concat_ws("", "segments.text"),
        "trained": F.concat_ws(
            "", F.filter("segments", lambda segment: segment["loss"])["text"]
        ),
    }
    texts = formatted.withColumns(text_cols).drop("segments")
    is_single_part = F.col("n_parts") == 1
    multipart_texts = (
        texts.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    audit = partial(_audit_batches, template)
    schema = from_arrow_schema(_DIGEST_SCHEMA)
    return (
        texts.where(is_single_part)
        .mapInArrow(audit, schema)
        .union(multipart_texts.mapInArrow(audit, schema))
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    return df.groupBy("key", "part").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )


def _state_after(template: ChatTemplate, state: str) -> Column:
    return F.aggregate("turns.role", F.lit(state), template.next_state)


def _split_long_conversations(
    df: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Split turns into parts with a distributed sort, then compose each part's transitions from every start state."""
    ranked = with_rank(df, "key", ["turn", F.spark_partition_id()])
    parts = scratch_table(
        _collect_turns(ranked.withColumn("part", F.floor(F.col("rank") / part_turns)))
    )

    states = list(template.transitions)
    part_transitions = F.struct(
        "part",
        F.array(*(_state_after(template, state) for state in states)).alias("targets"),
    )

    def apply_transition(state: Column, transition: Column) -> Column:
        return F.coalesce(
            F.try_element_at(
                F.map_from_arrays(F.lit(states), transition["targets"]), state
            ),
            state,
        )

    final_state = F.aggregate(
        F.sort_array(F.collect_list(part_transitions)),
        F.lit(template.start_state),
        apply_transition,
    )
    totals = parts.groupBy("key").agg(
        F.count("*").cast("int").alias("n_parts"), final_state.alias("final_state")
    )
    return look_up(parts, totals, ["key"])


def _audit_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    parts = (part for chunk in chunks for part in chunk.to_pylist())
    conversations = groupby(parts, itemgetter("conv_id", "is_valid", "final_state"))
    rows = (
        (conv_id, *_compute_digests(template, group), *validation)
        for (conv_id, *validation), group in conversations
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), _DIGEST_SCHEMA)


def _compute_digests(
    template: ChatTemplate, parts: Iterable[dict]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_text = template.unescape(part["trained"])
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
