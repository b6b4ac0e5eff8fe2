"""Schema inference for unknown feeds: infer each column's data type and location role from its values.

Roles are inferred by comparing each column with the master's columns. Similarity is based on value shapes, such as
"five digits" or "several words, a digit first", and on vocabulary: words and the integer parts of numbers. Shapes
distinguish ZIPs from account numbers; vocabulary distinguishes names from remarks and latitudes from longitudes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placeknit.functions.numbers import parse_double
from placeknit.functions.text import strip
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import optimizer_barrier, scratch_table
from placeknit.roles import MASTER_COLUMNS, LocationColumns, column

ROLE_NAMES = ("zip", "name", "address", "lat", "lon")
# Fraction of its shape similarity that a column retains when it has no vocabulary overlap.
_SHAPE_ONLY_WEIGHT = 0.25
_MIN_SIMILARITY = 0.2
_COLUMN_KEYS = ["feed", "column_no"]


def try_cast_text(text: Column, value_type: str) -> Column:
    """Cast text to ``boolean``, ``bigint``, ``double`` or ``string``, returning null if it cannot be parsed."""
    stripped = strip(text)
    return {
        "boolean": F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true"),
        "bigint": F.when(
            stripped.rlike(r"\A[+-]?[0-9]++\z"), stripped.try_cast("bigint")
        ),
        "double": parse_double(text),
        "string": text,
    }[value_type]


def infer_layouts(
    headers: DataFrame,
    records: DataFrame,
    master: DataFrame,
    master_columns: LocationColumns = MASTER_COLUMNS,
) -> DataFrame:
    """Profile the stored ``field_values`` of each ``feed``, returning one row per column in its ``header``.

    Each row has a 1-based ``column_no``, the ``column_name``, the counts ``n_values`` and ``n_numeric``, the narrowest
    ``value_type`` that fits all values, and a nullable ``inferred_role``. Each role is assigned at most once per feed.
    A column with no values is typed as string and has no role.
    """
    cells = records.select(
        "feed", F.posexplode("field_values").alias("place", "value")
    ).dropna(subset="value")
    cells = cells.select("feed", (F.col("place") + 1).alias("column_no"), "value")
    castable_counts = {
        name: F.count(try_cast_text(F.col("value"), name))
        for name in ("boolean", "bigint", "double")
    }
    value_type = F.coalesce(
        *(
            F.when(count == F.count("*"), name)
            for name, count in castable_counts.items()
        )
    )
    profiles = cells.groupBy(*_COLUMN_KEYS).agg(
        F.count("*").alias("n_values"),
        castable_counts["double"].alias("n_numeric"),
        value_type.alias("value_type"),
    )
    roles = _assign_roles(
        _score_role_similarity(cells, _build_role_examples(master, master_columns))
    )
    feed_columns = headers.select(
        "feed", F.posexplode("header").alias("place", "column_name")
    )
    feed_columns = feed_columns.select(
        "feed", (F.col("place") + 1).alias("column_no"), "column_name"
    )
    layouts = feed_columns.join(profiles, _COLUMN_KEYS, "left").join(
        roles, _COLUMN_KEYS, "left"
    )
    return layouts.fillna({"n_values": 0, "n_numeric": 0, "value_type": "string"})


def _build_role_examples(
    master: DataFrame, master_columns: LocationColumns
) -> DataFrame:
    role_values = (
        F.struct(F.lit(role).alias("role"), column(name).cast("string").alias("value"))
        for role in ROLE_NAMES
        if (name := getattr(master_columns, role))
    )
    return master.select(F.inline(F.array(*role_values))).dropna()


def _compute_feature_shares(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute each ``value`` feature's (``trait``) frequency (``share``) per group, separately for shapes and terms."""
    value = F.col("value")
    integer_part = F.col("whole")
    normalized = df.withColumn("value", optimizer_barrier(F.lower(strip(value))))
    parsed = normalized.withColumn(
        "whole",
        optimizer_barrier(
            F.regexp_extract(value, r"\A\+?(-?[0-9]++)(?:\.[0-9]*+)?\z", 1)
        ),
    )
    tokens = F.regexp_extract_all(
        F.regexp_replace(value, "[0-9]", "9"), F.lit(r"[\p{L}\p{M}]+|9+"), 0
    )
    number_shape = F.concat(
        F.lit("number "),
        F.least(F.length(integer_part), F.lit(20)),
        value.rlike(r"\.0*+[1-9]"),
    )
    text_shape = F.concat(
        F.lit("words "), F.least(F.size(tokens), F.lit(3)), value.rlike(r"\A[0-9]")
    )
    features = F.when(
        integer_part != "", F.array(number_shape, F.concat(F.lit("="), integer_part))
    )
    features = features.otherwise(F.array_prepend(tokens, text_shape))
    exploded = parsed.select(*group_keys, F.posexplode(features).alias("at", "trait"))
    counts = scratch_table(
        exploded.groupBy(
            *group_keys, (F.col("at") == 0).alias("is_shape"), "trait"
        ).count()
    )
    total_keys = [*group_keys, "is_shape"]
    totals = counts.groupBy(*total_keys).agg(F.sum("count").alias("total"))
    return look_up(counts, totals, total_keys).select(
        *total_keys, "trait", (F.col("count") / F.col("total")).alias("share")
    )


def _score_role_similarity(cells: DataFrame, examples: DataFrame) -> DataFrame:
    """Score each column and ``role`` by shape overlap, weighted by how strongly the column's terms imply the role."""
    feature_keys = ["is_shape", "trait"]
    role_shares = _compute_feature_shares(examples, ["role"]).withColumnRenamed(
        "share", "usual"
    )
    role_shares = role_shares.withColumn(
        "vote", F.col("usual") / F.sum("usual").over(Window.partitionBy(*feature_keys))
    )
    shape_overlap = F.sum(
        F.when(F.col("is_shape"), F.least("share", "usual")).otherwise(0)
    )
    vocabulary_score = F.sum(
        F.when(~F.col("is_shape"), F.col("share") * F.col("vote")).otherwise(0)
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    similarity = F.round(
        shape_overlap
        * (_SHAPE_ONLY_WEIGHT + (1 - _SHAPE_ONLY_WEIGHT) * vocabulary_score),
        9,
    ).alias("resemblance")
    return (
        look_up(_compute_feature_shares(cells, _COLUMN_KEYS), role_shares, feature_keys)
        .groupBy(*_COLUMN_KEYS, "role")
        .agg(similarity)
    )


def _assign_roles(similarities: DataFrame) -> DataFrame:
    """Greedily assign roles to columns one-to-one within each feed, in descending order of similarity."""

    def assign_if_available(acc: Column, candidate: Column) -> Column:
        has_conflict = F.array_contains(acc.role, candidate.role) | F.array_contains(
            acc.column_no, candidate.column_no
        )
        return F.when(has_conflict, acc).otherwise(F.array_append(acc, candidate))

    candidate = F.struct((-F.col("resemblance")).alias("order"), "column_no", "role")
    eligible = similarities.filter(F.col("resemblance") >= _MIN_SIMILARITY)
    candidates = eligible.groupBy("feed").agg(
        F.sort_array(F.collect_list(candidate)).alias("offers")
    )
    empty_assignments = F.array().cast(
        "array<struct<order: double, column_no: int, role: string>>"
    )
    assignments = candidates.select(
        "feed", F.inline(F.aggregate("offers", empty_assignments, assign_if_available))
    )
    return assignments.select(*_COLUMN_KEYS, F.col("role").alias("inferred_role"))
