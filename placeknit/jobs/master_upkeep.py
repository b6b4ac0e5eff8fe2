"""Incrementally update and deduplicate the stored customer master and the links to it."""

from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeknit.operators.cascade import BEST_MATCH_COLUMNS, link
from placeknit.operators.cleaning import MATCH_FIELDS, clean_locations
from placeknit.operators.drift import changed_clusters, changed_links
from placeknit.operators.duplicates import cluster_customers, golden_records
from placeknit.operators.history import (
    RECORD_FIELDS,
    deciding_changes,
    build_initial_state,
)
from placeknit.operators.identities import places_of_shared_ids
from placeknit.operators.joins import LookupTable
from placeknit.operators.lineage import checkpoint, scratch_table
from placeknit.roles import MASTER_COLUMNS
from placeknit.sources.folders import Folder
from placeknit.sources.loads import fingerprint
from placeknit.sources.stored import KeyedTable, overwrite_table

INITIAL_STATE = "start"


class StoredMaster:
    """The customer master table, maintained by upserting loads of change records."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._table = KeyedTable(spark, path, ["customer_id"])

    def start(self, master: DataFrame) -> None:
        """Initialize the table once with each customer's first master row. Fails if initialized from a different file."""
        self._folder.reserve_for(fingerprint(master))
        self._table.upsert(INITIAL_STATE, build_initial_state(master), deciding_changes)

    def merge(self, loads: Mapping[str, DataFrame]) -> None:
        """Upsert named loads of changes. The result is independent of load order, batch boundaries and replays."""
        for load_name, changes in loads.items():
            self._table.upsert(load_name, deciding_changes(changes), deciding_changes)

    def read(self) -> DataFrame:
        """Return the non-deleted customers, each with the id of the change that produced its record."""
        active = self._table.read().filter(~F.col("is_deleted"))
        return active.select(
            "customer_id", *RECORD_FIELDS, F.col("change_id").alias("last_change_id")
        )


class StoredLinks:
    """Maps each incoming row to its customer, updated incrementally as the master changes. Ties go to the lowest id.

    The rows' cleaned fields and snapshots of the customers they were linked against are also stored, so an update
    only needs the new customer snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._folder = spark, path
        self._table = KeyedTable(spark, f"{path}/links", ["row_id"])

    def start(self, incoming: DataFrame, customers: DataFrame) -> None:
        """Initialize the table once by linking all rows. Fails if initialized from different rows or customers."""
        incoming = scratch_table(incoming.select("row_id", *MATCH_FIELDS))
        Folder(self._spark, f"{self._folder}/links").reserve_for(
            fingerprint(incoming, customers)
        )
        if INITIAL_STATE not in self._table.loads():
            self._table.upsert(
                INITIAL_STATE,
                _compute_links(incoming, self._customers_at(INITIAL_STATE, customers)),
            )

    def update(self, state: str, customers: DataFrame) -> DataFrame:
        """Update the links to a named master state, and return the rows whose customer differs from the initial load.

        Every tier is blocked on ZIP, so only ZIPs where a cleaned customer record was added, changed or
        removed are relinked, and only changed links are written.
        """
        if load_name := _next_load_name(self._table, state):
            before, after = (
                self._customers_at(name, customers)
                for name in (self._table.loads()[-1], load_name)
            )
            changed_zips = _find_changed_zips(before, after)
            match_result = F.struct("customer_id", "match_score", "match_type")
            stale_links = _filter_by_zips(self.read(), changed_zips).withColumn(
                "stored", match_result
            )
            new_links = _compute_links(
                stale_links, _filter_by_zips(after, changed_zips), "stored"
            )
            self._table.upsert(
                load_name,
                new_links.filter(match_result != F.col("stored")).drop("stored"),
            )
        return changed_links(self._table.read_first(), self.read())

    def read(self) -> DataFrame:
        return self._table.read()

    def _customers_at(self, load_name: str, customers: DataFrame) -> DataFrame:
        """Read the customer snapshot for a load. If the load is new, write ``customers`` as its snapshot first."""
        folder = Folder(
            self._spark, f"{self._folder}/customers/{quote(load_name, safe='')}-state"
        )
        folder.publish(customers.write.parquet)
        return self._spark.read.schema(customers.schema).parquet(folder.path)


class StoredClusters:
    """Maps each customer to its ``cluster_id``, updated incrementally as the master changes.

    The customers' cleaned fields are also stored, so an update only needs the new customer snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._table = KeyedTable(spark, path, ["customer_id"])

    def start(self, customers: DataFrame) -> None:
        """Cluster all customers once, given one record per customer. Fails if initialized from different customers."""
        customers = scratch_table(customers)
        self._folder.reserve_for(fingerprint(customers))
        if INITIAL_STATE not in self._table.loads():
            self._table.upsert(INITIAL_STATE, _with_cluster_ids(customers))

    def update(self, state: str, customers: DataFrame) -> DataFrame:
        """Update to a named master state, and return the customers whose cluster members differ from the initial load.

        With one record per customer, no cluster spans two ZIPs, so only ZIPs where a cleaned record was
        added, changed or removed are reclustered, and only their customers are written.
        """
        if load_name := _next_load_name(self._table, state):
            customers = scratch_table(customers)
            changed_zips = _find_changed_zips(self.read().drop("cluster_id"), customers)
            reclustered = scratch_table(
                _with_cluster_ids(_filter_by_zips(customers, changed_zips))
            )
            deleted = (
                _filter_by_zips(self.read(), changed_zips)
                .select("customer_id")
                .join(reclustered, "customer_id", "left_anti")
            )
            self._table.upsert(
                load_name, reclustered.unionByName(deleted, allowMissingColumns=True)
            )
        current = scratch_table(self.read().select("customer_id", "cluster_id"))
        return changed_clusters(self._table.read_first(), current)

    def read(self) -> DataFrame:
        """Return the non-deleted customers."""
        return self._table.read().dropna(subset="cluster_id")


def deduplicate_master(candidates: DataFrame, output_path: str) -> DataFrame:
    """Write ``id_map`` and ``golden_records`` under ``output_path``, and return the golden records."""
    candidates = checkpoint(
        candidates.select(*BEST_MATCH_COLUMNS, *MATCH_FIELDS, "address", "point")
    )
    clusters = overwrite_table(cluster_customers(candidates), f"{output_path}/id_map")
    return overwrite_table(
        golden_records(candidates, clusters), f"{output_path}/golden_records"
    )


def split_shared_ids(
    master: DataFrame, incoming: DataFrame, output_path: str
) -> DataFrame:
    """Return :func:`places_of_shared_ids` for a raw master, with ``n_links`` counting the cleaned rows linked to each row.

    Under ``output_path``, ``master`` holds all master rows with the new ids, and ``moved_links`` holds each ``row_id``
    whose customer id changes, with its ``old_customer_id`` and ``new_customer_id``.
    """
    candidates = clean_locations(
        master.dropna(subset="customer_id"), MASTER_COLUMNS, BEST_MATCH_COLUMNS
    )
    candidates = scratch_table(candidates.select(*BEST_MATCH_COLUMNS, *MATCH_FIELDS))
    locations = places_of_shared_ids(candidates)
    new_ids = LookupTable(
        locations.select("master_row", "new_customer_id"), ["master_row"]
    )
    corrected = new_ids.attach(master, "left").withColumn(
        "customer_id", F.coalesce("new_customer_id", "customer_id")
    )
    overwrite_table(corrected.select(*master.columns), f"{output_path}/master")

    # Customer ids do not affect matching, so a single linkage run gives each row's old and new customer.
    matches = link(incoming.select("row_id", *MATCH_FIELDS), candidates).filter(
        "is_matched"
    )
    shared_id_links = new_ids.attach(
        scratch_table(matches.select("row_id", *BEST_MATCH_COLUMNS))
    )
    remapped = shared_id_links.select(
        "row_id", F.col("customer_id").alias("old_customer_id"), "new_customer_id"
    )
    overwrite_table(
        remapped.filter(F.col("old_customer_id") != F.col("new_customer_id")),
        f"{output_path}/moved_links",
    )
    with_counts = locations.join(
        shared_id_links.groupBy("master_row").agg(F.count("*").alias("n_links")),
        "master_row",
        "left",
    )
    return with_counts.fillna(0, "n_links").select(
        *BEST_MATCH_COLUMNS, "place_no", "n_links", "new_customer_id"
    )


def _next_load_name(table: KeyedTable, state: str) -> str | None:
    """Return a unique load name for moving to ``state``, even when revisiting it, or None if it is the current state."""
    loads = table.loads()
    return (
        None
        if loads[-1] == f"{state}_as_update_{len(loads) - 1}"
        else f"{state}_as_update_{len(loads)}"
    )


def _compute_links(
    incoming: DataFrame, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    linked = link(
        incoming.select("row_id", *MATCH_FIELDS, *extra_columns),
        customers,
        carry=["customer_id"],
    )
    return linked.drop("best_match", "is_matched")


def _with_cluster_ids(customers: DataFrame) -> DataFrame:
    return (
        cluster_customers(customers)
        .select("customer_id", "cluster_id")
        .join(customers, "customer_id")
    )


def _find_changed_zips(before: DataFrame, after: DataFrame) -> LookupTable:
    """Return the ZIPs where a cleaned record was added, changed or removed, wrapped in arrays for a null-safe join."""
    record_counts = (
        before.unionByName(after).groupBy("customer_id", *MATCH_FIELDS).count()
    )
    return LookupTable(
        record_counts.filter(F.col("count") == 1)
        .select(F.array("zip").alias("_zip"))
        .distinct(),
        ["_zip"],
    )


def _filter_by_zips(
    df: DataFrame, zips: LookupTable, how: str = "left_semi"
) -> DataFrame:
    return zips.attach(df.withColumn("_zip", F.array("zip")), how).drop("_zip")
