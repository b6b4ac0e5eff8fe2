"""Incrementally add customers to the master from unmatched locations reported by multiple source systems."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.times import utc_day
from placeknit.operators.cascade import link
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.duplicates import cluster_locations
from placeknit.operators.identities import find_unused_id_range
from placeknit.operators.lineage import create_scratch_folder, scratch_table
from placeknit.operators.ranking import with_row_number
from placeknit.sources.folders import Folder
from placeknit.sources.loads import fingerprint
from placeknit.sources.stored import BatchTable

NEW_CUSTOMER_MATCH_TYPE = "founded"

_RECORD_COLUMNS = (*MATCH_FIELDS, "address", "exact_lat", "exact_lon")
_CUSTOMERS_SCHEMA = (
    "customer_id bigint, master_row bigint, founder_row_id bigint, zip string, lat double, lon double, "
    "name string, match_key string, address string, exact_lat double, exact_lon double"
)
_LINKS_SCHEMA = "row_id bigint, customer_id bigint, founder_row_id bigint, match_type string, load_no int"
_NULL_MONTH = 2**31 - 1


def onboard_customers(
    incoming: DataFrame, candidates: DataFrame, output: str, least_sources: int = 2
) -> DataFrame:
    """Return each row with its ``customer_id`` or ``founder_row_id``, ``match_type`` and the ``load_no`` that linked it.

    Each load covers one UTC month; rows with a null timestamp come last. A load and all previously unmatched rows
    are linked against the master and the customers created so far, and ties go to the master. The remaining rows are
    clustered, and a cluster with at least ``least_sources`` source systems becomes a new customer, whose record
    comes from the row with the lowest id.

    Under ``output``, ``master`` holds the customers and ``links`` holds the links, each with one batch per load.
    A restart, or a run with additional months, resumes after the last completed load. Only rows with a null timestamp
    are then relinked, since they always come last. Fails if the stored master or completed months differ from the input.
    """
    spark = incoming.sparkSession
    incoming = incoming.select(
        "row_id", "source_system", "observed_at", *_RECORD_COLUMNS
    )
    initial_master = scratch_table(
        candidates.select(
            "customer_id",
            "master_row",
            _null_bigint("founder_row_id"),
            *_RECORD_COLUMNS,
        )
    )
    Folder(spark, output).reserve_for(f"{fingerprint(initial_master)}-{least_sources}")
    master = BatchTable(spark, f"{output}/master", _CUSTOMERS_SCHEMA)
    links = BatchTable(spark, f"{output}/links", _LINKS_SCHEMA)
    master.append(0, initial_master)

    loads = dict(_iter_monthly_loads(incoming))
    for load_no, load_key in enumerate([*loads, None], 1):
        stored_key = links.source(load_no)
        if stored_key not in (None, load_key) and not stored_key.startswith(
            f"{_NULL_MONTH}_"
        ):
            raise FileExistsError(
                f"load {load_no} of {output} was made from other input; use a new folder"
            )

    id_offset = find_unused_id_range(initial_master)
    pending = incoming.limit(0)
    for load_no, (load_key, load) in enumerate(loads.items(), 1):
        pending = pending.unionByName(load)
        if links.source(load_no) != load_key:
            pending = scratch_table(
                pending.join(links.read(before=load_no), "row_id", "left_anti")
            )
            customers = master.read(before=load_no)
            new_links, new_customers = _link_load(pending, customers, least_sources)
            n_created = customers.filter(F.col("founder_row_id").isNotNull()).count()
            new_id = (F.col("position") + id_offset + n_created).alias("customer_id")
            numbered = with_row_number(new_customers, ["founder_row_id"], "position")
            master.replace(
                load_no,
                numbered.select(
                    new_id,
                    _null_bigint("master_row"),
                    "founder_row_id",
                    *_RECORD_COLUMNS,
                ),
                load_key,
            )
            links.replace(
                load_no, new_links.withColumn("load_no", F.lit(load_no)), load_key
            )
    linked = links.read(before=len(loads) + 1)
    return linked.unionByName(
        pending.select("row_id").join(linked, "row_id", "left_anti"),
        allowMissingColumns=True,
    )


def _link_load(
    rows: DataFrame, customers: DataFrame, least_sources: int
) -> tuple[DataFrame, DataFrame]:
    """Return the links for one load, and the rows that become new customer records."""
    source_row = F.coalesce("master_row", "founder_row_id").alias("row")
    ranked = customers.withColumn(
        "seniority", F.struct(F.isnull("master_row").alias("is_new"), source_row)
    )
    linked = scratch_table(
        link(rows, ranked, carry=["seniority", "customer_id", "founder_row_id"])
    )
    unmatched = linked.filter(~F.col("is_matched")).select(*rows.columns)
    clustered = cluster_locations(unmatched).filter(F.col("n_sources") >= least_sources)
    members = scratch_table(
        clustered.select("row_id", F.col("cluster_id").alias("founder_row_id"))
    )

    master_customer_id = F.when(
        F.col("founder_row_id").isNull(), F.col("customer_id")
    ).alias("customer_id")
    link_dfs = (
        linked.filter("is_matched").select(
            "row_id", master_customer_id, "founder_row_id", "match_type"
        ),
        members.select(
            "row_id",
            _null_bigint("customer_id"),
            "founder_row_id",
            F.lit(NEW_CUSTOMER_MATCH_TYPE),
        ),
    )
    return DataFrame.union(*link_dfs), unmatched.join(
        members.filter("row_id = founder_row_id"), "row_id"
    )


def _iter_monthly_loads(rows: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield each load keyed by month and fingerprint. Rows are partitioned by month, so each load reads one partition."""
    month = F.unix_date(F.trunc(utc_day(F.col("observed_at")), "month"))
    with_month = rows.withColumn("month", F.coalesce(month, F.lit(_NULL_MONTH)))
    folder = create_scratch_folder(rows)
    with_month.write.mode("append").partitionBy("month").parquet(folder.path)
    for month_key in sorted(
        int(name.removeprefix("month="))
        for name in folder.names()
        if name.startswith("month=")
    ):
        load = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{folder.path}/month={month_key}"
        )
        yield f"{month_key}_{fingerprint(load)}", load


def _null_bigint(name: str) -> Column:
    return F.lit(None).cast("bigint").alias(name)
