"""Find dense clusters of locations, such as malls, with exact density-based clustering (DBSCAN).

Following Gan and Tao (2015), points are binned into grid cells (patches) small enough that all points
in a patch are neighbours. In a dense patch, one with enough rows, every point is therefore a core
point without any distance comparison. Neighbours are enumerated only for the few points in sparse
patches, which keeps the work linear regardless of site density.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeknit.functions.geo import distance_m
from placeknit.operators.graph import with_component
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import checkpoint
from placeknit.operators.spatial import (
    AXES,
    SAME_SITE_RADIUS_M,
    explode_to_cubes,
    with_cartesian_coordinates,
    join_nearest_in_block,
)

_MIN_RADIUS_M = 15.0


def find_dense_sites(
    master: DataFrame, radius_m: float = SAME_SITE_RADIUS_M, min_rows: int = 5
) -> DataFrame:
    """Classify each master row that has a point as ``core``, ``border`` or ``alone`` (noise), and assign its site ID.

    A core row has at least ``min_rows`` rows within ``radius_m``, including itself. Connected core rows
    form a site, identified by its lowest core ``master_row``. A border row takes the lowest site ID
    among its core neighbours.
    """
    if radius_m < _MIN_RADIUS_M:
        raise ValueError(f"the radius must be at least {_MIN_RADIUS_M} metres")
    patch_side_m = 0.99 * radius_m / math.sqrt(3)
    binned_df = checkpoint(
        explode_to_cubes(
            with_cartesian_coordinates(master.select("master_row", "point")),
            patch_side_m,
            name="patch",
        )
    )
    points = checkpoint(
        binned_df.groupBy("patch", "point", *AXES).agg(
            F.count("*").alias("weight"), F.min("master_row").alias("place")
        )
    )
    adjacent_patches = checkpoint(_find_adjacent_patches(points, radius_m, min_rows))
    neighbours = checkpoint(
        _find_sparse_patch_neighbours(points, adjacent_patches, radius_m)
    )
    non_core_points = (
        neighbours.groupBy("place")
        .agg(F.sum("other_weight").alias("rows"))
        .filter(F.col("rows") < min_rows)
    )
    core_points = checkpoint(
        points.join(non_core_points, "place", "left_anti").select("place", "patch")
    )
    sites = _assign_site_ids(
        core_points,
        neighbours,
        _find_connected_dense_patches(points, adjacent_patches, radius_m),
    )

    neighbour_sites = neighbours.join(
        sites.toDF("other_place", "site_id"), "other_place"
    )
    labels = (
        points.join(sites.toDF("place", "own_site"), "place", "left")
        .join(
            neighbour_sites.groupBy("place").agg(F.min("site_id").alias("near_site")),
            "place",
            "left",
        )
        .select("point", "own_site", "near_site")
    )
    core_site = F.col("own_site")
    neighbour_site = F.col("near_site")
    point_type = (
        F.when(core_site.isNotNull(), "core")
        .when(neighbour_site.isNotNull(), "border")
        .otherwise("alone")
    )
    return look_up(binned_df, labels, ["point"]).select(
        "master_row",
        point_type.alias("kind"),
        F.coalesce(core_site, neighbour_site).alias("site_id"),
    )


def _assign_site_ids(
    core_points: DataFrame, neighbours: DataFrame, dense_patch_edges: DataFrame
) -> DataFrame:
    """Assign a ``site_id`` to each core ``place`` using connected components.

    Core points in the same patch always share a site, so patches are the graph nodes.
    """
    other_core_points = core_points.select(F.col("place").alias("other_place"))
    core_edges = neighbours.join(core_points, "place", "left_semi").join(
        other_core_points, "other_place", "left_semi"
    )
    core_points = checkpoint(
        with_component(
            core_points,
            "patch",
            core_edges.select("patch", "other_patch").union(dense_patch_edges),
        )
    )
    sites = core_points.groupBy("component").agg(F.min("place").alias("site_id"))
    return look_up(core_points, sites, ["component"]).select("place", "site_id")


def _find_sparse_patch_neighbours(
    points: DataFrame, adjacent_patches: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each point in a sparse patch with all points within the radius, including itself."""
    other_points = points.select(
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("patch", "point", "weight", "place")
        )
    )
    return (
        points.join(adjacent_patches.filter(~F.col("is_full")), "patch")
        .join(other_points, "other_patch")
        .filter(distance_m(F.col("point"), F.col("other_point")) <= radius_m)
        .select("place", "patch", "other_place", "other_patch", "other_weight")
    )


def _find_adjacent_patches(
    points: DataFrame, radius_m: float, min_rows: int
) -> DataFrame:
    """Find pairs of patches whose bounding spheres are within the radius of each other.

    The grid geometry limits each patch to a few dozen pairs.
    """
    bounding_radius = F.sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in AXES)) / 2
    patches = points.groupBy("patch").agg(
        (F.sum("weight") >= min_rows).alias("is_full"),
        bounding_radius.alias("extent"),
        *(((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in AXES),
    )
    other_patches = explode_to_cubes(patches, 8 * radius_m, 2 * radius_m)
    other_patches = other_patches.withColumnsRenamed(
        {name: f"other_{name}" for name in patches.columns}
    )
    centre_distance = F.sqrt(
        sum((F.col(axis) - F.col(f"other_{axis}")) ** 2 for axis in AXES)
    )
    return (
        explode_to_cubes(patches, 8 * radius_m)
        .join(other_patches, "cube")
        .filter(
            centre_distance
            <= 1.001 * radius_m + F.col("extent") + F.col("other_extent")
        )
        .select("patch", "is_full", "other_patch", "other_is_full")
    )


def _find_connected_dense_patches(
    points: DataFrame, adjacent_patches: DataFrame, radius_m: float
) -> DataFrame:
    """Find pairs of dense patches where a point in one has its nearest neighbour in the other within the radius."""
    dense_pairs = adjacent_patches.filter(
        F.col("is_full")
        & F.col("other_is_full")
        & (F.col("patch") < F.col("other_patch"))
    )
    probes = checkpoint(
        points.join(dense_pairs, "patch").select(
            "place", "patch", "other_patch", "point", *AXES
        )
    )
    targets = points.select(
        F.col("patch").alias("other_patch"),
        F.col("place").alias("other_place"),
        "point",
        *AXES,
    )
    nearest_df = join_nearest_in_block(
        probes,
        targets,
        ["other_patch"],
        ["place", "other_patch"],
        "other_place",
        radius_m,
    )
    return nearest_df.filter(F.col("other_place").isNotNull()).select(
        "patch", "other_patch"
    )
