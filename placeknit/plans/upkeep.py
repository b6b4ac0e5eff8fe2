"""Customer master maintenance: deduplication, change processing and history.

Queries that persist tables write under ``output``, or else in a new subdirectory of the session's shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from placeknit.jobs import master_upkeep
from placeknit.jobs.crosswalk import Crosswalk
from placeknit.jobs.master_upkeep import (
    StoredClusters,
    StoredLinks,
    StoredMaster,
    deduplicate_master,
)
from placeknit.jobs.onboarding import onboard_customers
from placeknit.operators import drift, duplicates, history, near_copies, overrides
from placeknit.operators.cascade import get_unmatched_rows
from placeknit.operators.lineage import checkpoint
from placeknit.plans import inputs
from placeknit.sources.folders import make_work_path
from placeknit.sources.loads import write_incremental_loads, fingerprint
from placeknit.sources.stored import overwrite_table
from placeknit.sources.tables import read_table

NUM_LOADS = 3


def master_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of master rows that represent the same location under different customer ids."""
    return duplicates.find_duplicate_pairs(inputs.candidates(spark, data_dir))


def master_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id to the surviving id of its duplicate cluster."""
    return duplicates.cluster_customers(inputs.candidates(spark, data_dir))


def golden_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a master with one golden record per duplicate cluster and persist it with the mapping from old ids."""
    return deduplicate_master(
        inputs.candidates(spark, data_dir), output or make_work_path(spark, "golden")
    )


def split_shared_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign new ids to distinct locations that share a customer id, and persist the corrected master."""
    sides = read_table(spark, data_dir, "master_locations"), inputs.incoming(
        spark, data_dir
    )
    return master_upkeep.split_shared_ids(
        *sides, f"{output or make_work_path(spark, 'upkeep')}/split_ids"
    )


def approx_cross_zip_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate customer records with different or missing ZIPs, which ZIP blocking never compares."""
    return near_copies.find_cross_zip_duplicates(inputs.candidates(spark, data_dir))


def new_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched rows that represent the same location into proposed new customers."""
    unmatched = get_unmatched_rows(
        inputs.probes(spark, data_dir, "source_system"),
        inputs.candidates(spark, data_dir),
    )
    return duplicates.cluster_locations(unmatched)


def suspected_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely renamed customers, where a new name has replaced theirs in incoming rows for their address."""
    return drift.suspected_renames(
        inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    )


def merge_master_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge the change log's inserts, updates and deletes into the stored master and return it."""
    master, changes = _load_master_and_changes(spark, data_dir)
    output = output or make_work_path(spark, "upkeep")
    stored_master = StoredMaster(spark, f"{output}/master")
    stored_master.start(master)
    stored_master.merge(
        write_incremental_loads(
            changes, "change_id", NUM_LOADS, f"{output}/landing/master_changes"
        )
    )
    return stored_master.read()


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer record with its validity period (SCD Type 2)."""
    return history.build_master_history(*_load_master_and_changes(spark, data_dir))


def match_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each location to the master as of the time the location was observed."""
    return history.link_as_of(
        inputs.incoming(spark, data_dir), master_history(spark, data_dir)
    )


def rematch_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored links from the change log and return the locations that gain, lose or switch customers."""
    master, changes = _load_master_and_changes(spark, data_dir)
    initial_state = checkpoint(history.build_initial_state(master))
    links = StoredLinks(spark, output or make_work_path(spark, "upkeep"))
    links.start(
        inputs.incoming(spark, data_dir), history.state_to_candidates(initial_state)
    )
    final_state = history.deciding_changes(initial_state.unionByName(changes))
    return links.update(fingerprint(changes), history.state_to_candidates(final_state))


def crosswalk_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link and upsert all loads into the stored crosswalk from incoming spellings to customer ids, and return it."""
    output = output or make_work_path(spark, "upkeep")
    incoming = read_table(spark, data_dir, "incoming_locations")
    crosswalk = Crosswalk(spark, f"{output}/crosswalk")
    loads = write_incremental_loads(
        incoming, "row_id", NUM_LOADS, f"{output}/landing/incoming_locations"
    )
    crosswalk.add(loads, inputs.candidates(spark, data_dir))
    return crosswalk.read()


def recluster_after_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the stored duplicate clusters from the change log and return the customers whose cluster changed."""
    master, changes = _load_master_and_changes(spark, data_dir)
    initial_state = checkpoint(history.build_initial_state(master))
    clusters = StoredClusters(
        spark, f"{output or make_work_path(spark, 'upkeep')}/clusters"
    )
    clusters.start(history.state_to_candidates(initial_state))
    final_state = history.deciding_changes(initial_state.unionByName(changes))
    return clusters.update(
        fingerprint(changes), history.state_to_candidates(final_state)
    )


def onboard_new_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link locations month by month, creating customers for unmatched locations reported by multiple sources."""
    sides = inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    return onboard_customers(
        *sides, f"{output or make_work_path(spark, 'upkeep')}/onboarding"
    )


def apply_review_verdicts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist final links: confirmed matches override the cascade, rejected ones fall back to the next candidate."""
    sides = inputs.incoming(spark, data_dir), inputs.candidates(spark, data_dir)
    final_links = overrides.apply_verdicts(*sides, inputs.reviews(spark, data_dir))
    return overwrite_table(
        final_links, f"{output or make_work_path(spark, 'upkeep')}/final_links"
    )


def _load_master_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "master_locations"), read_table(
        spark, data_dir, "master_changes"
    )
