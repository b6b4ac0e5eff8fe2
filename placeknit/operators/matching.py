"""The library's main entry points, for matching raw tables with arbitrary column names."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.operators.cascade import (
    ADDRESS_ANYWHERE,
    ADDRESS_IN_ZIP,
    GEO_CELL,
    MATCH_COLUMNS,
    NAME_IN_ZIP,
    BEST_MATCH_COLUMNS,
    link,
)
from placeknit.operators.cleaning import DEFAULT_DECIMALS, MATCH_FIELDS, clean_locations
from placeknit.operators.ranking import with_row_number, with_row_ids
from placeknit.operators.similarity_join import Tier, find_best_matches
from placeknit.operators.text_search import search_best
from placeknit.operators.zip_order import link_in_zip_order
from placeknit.roles import (
    INCOMING_COLUMNS,
    MASTER_COLUMNS,
    ColumnRoleError,
    LocationColumns,
    column,
    require_columns,
)

logger = logging.getLogger(__name__)

_PASSTHROUGH_PREFIX = "_passing"
_ROW_ORDER_COLUMN = "_row_order"


@dataclass(frozen=True)
class MatchSettings:
    """Configuration of the enabled match tiers and their score thresholds.

    ``cross_zip`` adds a search by name and address across all ZIPs, and ``name_threshold`` adds a final
    name-only tier within the ZIP. ``zip_order`` replaces the cascade with the first-match
    linkage of :mod:`placeknit.operators.zip_order`.
    """

    geo_threshold: float = GEO_CELL.threshold
    address_threshold: float = ADDRESS_IN_ZIP.threshold
    name_threshold: float | None = None
    cross_zip: bool = False
    zip_order: bool = False

    def __post_init__(self) -> None:
        if self.zip_order and (self.cross_zip or self.name_threshold is not None):
            raise ValueError("linkage in ZIP order takes no further tiers")

    def tiers(self, columns: LocationColumns) -> list[Tier]:
        """Return the enabled tiers that the given column roles support, in evaluation order."""
        tier_configs = [
            (GEO_CELL, self.geo_threshold, columns.has_coordinates),
            (ADDRESS_IN_ZIP, self.address_threshold, columns.address),
            (
                ADDRESS_ANYWHERE,
                self.address_threshold,
                columns.address and self.cross_zip,
            ),
            (NAME_IN_ZIP, self.name_threshold, self.name_threshold is not None),
        ]
        return [
            replace(tier, threshold=threshold)
            for tier, threshold, enabled in tier_configs
            if enabled
        ]


def match_locations(
    master: DataFrame,
    incoming: DataFrame,
    master_columns: LocationColumns = MASTER_COLUMNS,
    incoming_columns: LocationColumns = INCOMING_COLUMNS,
    *,
    decimals: int = DEFAULT_DECIMALS,
    keep_all: bool = False,
    keep_raw: bool = False,
    settings: MatchSettings = MatchSettings(),
    prefix: str = "",
    master_row: str | None = None,
) -> DataFrame:
    """Match each incoming location to a customer in the master.

    Rows are matched by name within their geo cell, falling back to name and address within their ZIP.
    A column role mapped on only one side is ignored, and the tier that needs it is skipped with a warning.

    The result contains the incoming columns, cleaned if mapped to a role, followed by ``best_match``,
    ``match_score``, ``customer_id``, ``is_matched`` and ``match_type``, each prefixed with ``prefix``.
    ``master_row`` names an optional final column for the matched master row's key. ``keep_all`` includes
    unmatched rows, and ``keep_raw`` returns the original incoming values instead of the cleaned ones.
    """
    if not master_columns.customer:
        raise ColumnRoleError("the master's customer role must name a column")
    master_columns.check(master.columns, "master")
    incoming_columns.check(incoming.columns, "incoming")
    output_aliases = {name: prefix + name for name in MATCH_COLUMNS} | (
        {"master_row": master_row} if master_row else {}
    )
    _check_column_collisions(incoming.columns, list(output_aliases.values()))

    roles = incoming_columns.shared_with(master_columns)
    for tier, requirement, is_mapped in (
        (GEO_CELL, "coordinates", roles.lat),
        (ADDRESS_IN_ZIP, "an address", roles.address),
    ):
        if not is_mapped:
            logger.warning(
                "The tier %s is skipped, because not both sides name %s",
                tier.label,
                requirement,
            )
    input_aliases = _build_column_aliases(incoming.columns, roles, keep_raw)
    if not roles.row:
        incoming = with_row_ids(incoming, _ROW_ORDER_COLUMN)
        roles = replace(roles, row=_ROW_ORDER_COLUMN)
    if not master_columns.row:
        master = with_row_number(master, [], _ROW_ORDER_COLUMN)
        master_columns = replace(master_columns, row=_ROW_ORDER_COLUMN)
    passthrough_cols = [
        column(name).alias(alias)
        for name, alias in input_aliases.items()
        if alias.startswith(_PASSTHROUGH_PREFIX)
    ]
    rows = clean_locations(
        incoming,
        roles,
        [column(roles.row).alias("row_id"), *passthrough_cols],
        decimals,
    )
    rows = rows.select(
        *dict.fromkeys(["row_id", *input_aliases.values(), *MATCH_FIELDS])
    )

    id_cols = [
        column(master_columns.row).alias("master_row"),
        column(master_columns.customer).alias("customer_id"),
    ]
    cleaned_master = clean_locations(
        master, master_columns.shared_with(incoming_columns), id_cols, decimals
    )

    tiers = settings.tiers(roles)
    if settings.zip_order:
        tiers_by_label = {tier.label: tier for tier in tiers}
        linked = link_in_zip_order(
            rows,
            cleaned_master,
            tiers_by_label.get(GEO_CELL.label),
            tiers_by_label.get(ADDRESS_IN_ZIP.label),
        )
    else:
        linked = link(
            rows, cleaned_master.filter(F.col("customer_id").isNotNull()), tiers
        )
    return (linked if keep_all else linked.filter("is_matched")).select(
        *(F.col(alias).alias(name) for name, alias in input_aliases.items()),
        *(F.col(name).alias(alias) for name, alias in output_aliases.items()),
    )


def best_match(
    master: DataFrame,
    incoming: DataFrame,
    master_text: str,
    incoming_text: str,
    threshold: float = 95,
    *,
    block_on: Mapping[str, str] | None = None,
    row_id: str | None = "row_id",
    master_row: str | None = "master_row",
    customer_id: str = "customer_id",
) -> DataFrame:
    """For each incoming row, find the most similar master text scoring at least ``threshold``, without cleaning.

    ``block_on`` maps incoming blocking columns to master columns, which must be equal as strings. The result
    contains ``row_id``, ``best_match``, ``match_score``, ``customer_id`` and ``is_matched``.
    If a table has no key, pass None for ``row_id`` or ``master_row`` to number its rows from 1 in input order.
    """
    if not row_id:
        incoming = with_row_number(incoming, [], _ROW_ORDER_COLUMN)
        row_id = _ROW_ORDER_COLUMN
    if not master_row:
        master = with_row_number(master, [], _ROW_ORDER_COLUMN)
        master_row = _ROW_ORDER_COLUMN
    block_on = block_on or {}
    blocking_keys = tuple(f"block{i}" for i in range(len(block_on)))

    def select_match_inputs(
        df: DataFrame, side: str, id_cols: Mapping[str, str], text_cols: Sequence[str]
    ) -> DataFrame:
        require_columns(df.columns, [*id_cols.values(), *text_cols], side)
        exprs = [
            *map(column, id_cols.values()),
            *(F.make_valid_utf8(column(name).cast("string")) for name in text_cols),
        ]
        return df.select(*exprs).toDF(*id_cols, "text", *blocking_keys)

    probes = select_match_inputs(
        incoming, "incoming", {"row_id": row_id}, [incoming_text, *block_on]
    )
    targets = select_match_inputs(
        master,
        "master",
        dict(zip(BEST_MATCH_COLUMNS, (master_row, customer_id))),
        [master_text, *block_on.values()],
    )
    candidates = targets.filter(F.col("customer_id").isNotNull())
    tier = Tier("text", "text", threshold, blocking_keys)
    if blocking_keys:
        matches = find_best_matches(
            probes, candidates, [tier], ["row_id"], BEST_MATCH_COLUMNS
        )
    else:
        matches = search_best(probes, candidates, tier, ["row_id"], BEST_MATCH_COLUMNS)
    return matches.select(
        "row_id",
        "best_match",
        "match_score",
        "customer_id",
        F.col("match_type").isNotNull().alias("is_matched"),
    )


def _build_column_aliases(
    names: Sequence[str], roles: LocationColumns, keep_raw: bool
) -> dict[str, str]:
    """Map each input column to its internal alias: its role name or a collision-free passthrough name."""
    cleaned_aliases = {
        roles.zip: "zip",
        roles.name: "name",
        roles.address: "address",
        roles.lat: "lat",
        roles.lon: "lon",
    }
    role_aliases = {roles.row: "row_id"} | ({} if keep_raw else cleaned_aliases)
    return {
        name: role_aliases.get(name, f"{_PASSTHROUGH_PREFIX}{i}")
        for i, name in enumerate(names)
    }


def _check_column_collisions(
    input_cols: Sequence[str], added_cols: Sequence[str]
) -> None:
    """Raise on name collisions. Spark is case-insensitive, so an incoming CUSTOMER_ID would shadow the matched one."""
    collisions = [
        name for name in input_cols if name.lower() in map(str.lower, added_cols)
    ]
    if collisions:
        raise ColumnRoleError(
            f"the incoming columns {collisions} clash with the match columns; give those a prefix"
        )
