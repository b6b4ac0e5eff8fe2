"""Cluster locations into delivery zones with per-region k-means, processing all regions in the same Spark jobs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.operators.joins import LookupTable, look_up
from placeknit.operators.lineage import checkpoint, scratch_table
from placeknit.operators.ranking import with_rank
from placeknit.operators.spatial import with_cartesian_coordinates
from placeknit.operators.totals import total

# To initialize a region's centers, neighbouring points are merged into at most this many weighted points.
_SEED_POINTS = 1000
_Z_ORDER_BITS = 24
_SEED_ITERATIONS = 100

_CENTERS_SCHEMA = "region string, centers array<struct<lat: double, lon: double>>"


def assign_delivery_zones(
    master: DataFrame, zones: int = 8, tolerance: float = 0.01
) -> DataFrame:
    """Cluster the geocoded rows of each ``region`` into ``zones`` compact, non-empty zones (at most one per point).

    Centers are initialized from a weighted summary of all points. Lloyd's algorithm then runs on the distinct
    points. A region has converged once the fraction of its rows that are closer to another zone's mean than to
    their own is at most ``tolerance``.
    """
    locations = with_cartesian_coordinates(
        master.filter(F.col("region").isNotNull()).select(
            "master_row", "region", "point"
        )
    )
    locations = checkpoint(locations.select("master_row", "region", "point"))
    weighted_points = checkpoint(
        locations.groupBy("region", "point").agg(F.count("*").alias("weight"))
    )
    summary = _summarize_points(weighted_points, max(zones, _SEED_POINTS))

    def initialize_centers(points: pa.Table) -> pa.Table:
        return _seed_centers(zones, points)

    seeds = summary.groupBy("region").applyInArrow(initialize_centers, _CENTERS_SCHEMA)
    state = scratch_table(
        seeds.withColumns({"means": F.col("centers"), "is_done": F.lit(False)})
    )
    while not (unconverged := state.filter(~F.col("is_done"))).isEmpty():
        centers = unconverged.select("region", F.col("means").alias("centers"))
        updated_centers = LookupTable(
            _update_centers(weighted_points, centers), ["region"]
        )
        is_reassigned = _nearest_zone("centers") != _nearest_zone("means")
        is_stable = (
            total(F.when(is_reassigned, F.col("weight"))) <= F.sum("weight") * tolerance
        )
        stability = (
            updated_centers.attach(weighted_points)
            .groupBy("region")
            .agg(is_stable.alias("is_stable"))
        )
        is_done = (F.col("is_complete") & F.col("is_stable")).alias("is_done")
        next_state = updated_centers.rows.join(stability, "region").select(
            "region", "centers", "means", is_done
        )
        state = scratch_table(state.filter("is_done").unionByName(next_state))

    mean = F.element_at("means", F.col("zone"))
    assignments = look_up(locations, state, ["region"]).withColumn(
        "zone", _nearest_zone("centers")
    )
    return assignments.select(
        "master_row",
        "region",
        "zone",
        mean["lat"].alias("zone_latitude"),
        mean["lon"].alias("zone_longitude"),
    )


def _summarize_points(weighted_points: DataFrame, size: int) -> DataFrame:
    """Split each region's points into ``size`` equal Z-order buckets and return each bucket's mean and weight."""
    grid_coords = [
        F.floor((F.col("point")[axis] + 180) * (2**_Z_ORDER_BITS / 361))
        for axis in ("lat", "lon")
    ]
    bits = F.sequence(F.lit(_Z_ORDER_BITS - 1), F.lit(0))

    def interleave(code: Column, bit: Column) -> Column:
        return (
            4 * code + 2 * F.getbit(grid_coords[0], bit) + F.getbit(grid_coords[1], bit)
        )

    ranked = with_rank(
        weighted_points,
        "region",
        [F.aggregate(bits, F.lit(0).cast("long"), interleave), "point"],
    )
    buckets = ranked.groupBy(
        "region", F.floor(F.col("rank") * size / F.col("n_rows")).alias("run")
    )
    return buckets.agg(
        F.struct(_weighted_mean("lat"), _weighted_mean("lon")).alias("mean"),
        F.sum("weight").alias("run_weight"),
    )


def _distances_to_centers(centers: str) -> Column:
    """Return the Euclidean distance from ``point`` to each center, in degrees."""
    lat, lon = F.col("point.lat"), F.col("point.lon")
    return F.transform(
        centers, lambda center: F.hypot(center["lat"] - lat, center["lon"] - lon)
    )


def _nearest_zone(centers: str) -> Column:
    distances = _distances_to_centers(centers)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _update_centers(weighted_points: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each region's zone ``means``. Empty zones are reseeded at the point farthest from its nearest center."""
    distance_and_point = F.struct(
        F.array_min(_distances_to_centers("centers")), "point"
    )
    points_by_zone = look_up(weighted_points, centers, ["region"]).groupBy(
        "region", _nearest_zone("centers").alias("zone")
    )
    zones = points_by_zone.agg(
        F.struct(_weighted_mean("lat"), _weighted_mean("lon")).alias("mean"),
        F.max(distance_and_point).alias("remote"),
    )
    regions = zones.groupBy("region").agg(
        F.map_from_entries(F.collect_list(F.struct("zone", "mean"))).alias("found"),
        F.max("remote")["point"].alias("remote"),
    )
    means = F.transform(
        "centers",
        lambda _, index: F.coalesce(F.try_element_at("found", index + 1), "remote"),
    )
    return regions.join(centers, "region").select(
        "region",
        "centers",
        means.alias("means"),
        (F.size("found") == F.size("centers")).alias("is_complete"),
    )


def _weighted_mean(axis: str) -> Column:
    """Return a coordinate's weighted mean. Decimal sums are order-independent, which keeps the zones deterministic."""
    value = F.col("point")[axis]
    weighted_sum = F.sum(
        value.cast("decimal(20, 16)") * F.col("weight").cast("decimal(13, 0)")
    ).cast("double")
    return F.greatest(
        F.least(weighted_sum / F.sum("weight"), F.max(value)), F.min(value)
    ).alias(axis)


def _seed_centers(zones: int, summary: pa.Table) -> pa.Table:
    """Compute initial centers by running k-means++ and Lloyd's algorithm on one region's summary."""
    summary = summary.sort_by("run").flatten()
    points = summary["mean.lat"].to_numpy() + 1j * summary["mean.lon"].to_numpy()
    weights = summary["run_weight"].to_numpy()
    rng = np.random.default_rng(0)
    centers = rng.choice(points, 1, p=weights / weights.sum())
    while len(centers) < min(zones, len(points)):
        min_distances = abs(points[:, None] - centers).min(axis=1)
        sampling_weights = (
            weights * (min_distances / min_distances.max()) ** 2
            if min_distances.any()
            else weights
        )
        centers = np.append(
            centers, rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
    for _ in range(_SEED_ITERATIONS):
        member_weights = (
            abs(points[:, None] - centers).argmin(axis=1)
            == np.arange(len(centers))[:, None]
        ) * weights
        means = np.divide(
            member_weights @ points,
            member_weights.sum(axis=1),
            out=centers.copy(),
            where=member_weights.any(axis=1),
        )
        if np.array_equal(means, centers):
            break
        centers = means
    center_structs = [
        {"lat": center.real, "lon": center.imag} for center in np.sort(centers)
    ]
    return pa.table({"region": summary["region"][:1], "centers": [center_structs]})
