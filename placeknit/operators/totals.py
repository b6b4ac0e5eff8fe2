"""Aggregation and reshaping helpers for reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(col: str | Column) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))


def union_sides(
    master: DataFrame, incoming: DataFrame, *columns: str | Column
) -> DataFrame:
    """Union ``columns`` from both tables, tagged by ``side``, so that their counts can be compared without a join."""
    return master.select(F.lit("master").alias("side"), *columns).unionByName(
        incoming.select(F.lit("incoming").alias("side"), *columns)
    )


def side_count_aggs() -> tuple[Column, Column]:
    """Return the ``master_rows`` and ``incoming_rows`` count aggregates for the output of :func:`union_sides`."""
    is_master = F.col("side") == "master"
    return F.count_if(is_master).alias("master_rows"), F.count_if(~is_master).alias(
        "incoming_rows"
    )


def unpivot_cases(
    case_col: str, cases: Mapping[str | int, Mapping[str, str]]
) -> Column:
    """Unpivot to one row per case, labeled in ``case_col``. Each case maps output columns to source columns."""
    structs = (
        F.struct(
            F.lit(case).alias(case_col),
            *(F.col(source).alias(target) for target, source in column_map.items())
        )
        for case, column_map in cases.items()
    )
    return F.inline(F.array(*structs))


def pad_groups(df: DataFrame, group_col: str, values: Sequence[str | int]) -> DataFrame:
    """Append a null placeholder row for each group in ``values``, so that empty groups still appear in a report."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(group_col)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def expand_rollup_levels(groups: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Replicate pre-aggregated groups for the grand ``total`` and each ``level``, nulling finer-grained columns.

    ``levels`` maps each level, coarsest first, to the grouping column it adds. Unlike with ``rollup``,
    the total row is present even for empty input.
    """
    level_names = ["total", *levels]
    masked_cols = {
        column: F.when(F.col("level").isin(level_names[depth:]), F.col(column))
        for depth, column in enumerate(levels.values(), start=1)
    }
    return pad_groups(
        groups.withColumn("level", F.explode(F.lit(level_names))).withColumns(
            masked_cols
        ),
        "level",
        level_names[:1],
    )
