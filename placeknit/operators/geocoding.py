"""Validate, repair and impute coordinates using the ZIP directory and master data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeknit.functions.geo import distance_m, point
from placeknit.functions.text import null_if_empty, extract_street
from placeknit.operators.cascade import BEST_MATCH_COLUMNS, get_unmatched_rows, link
from placeknit.operators.cleaning import MATCH_FIELDS
from placeknit.operators.joins import look_up
from placeknit.operators.lineage import checkpoint
from placeknit.operators.ranking import compute_exact_medians
from placeknit.operators.spatial import SAME_SITE_RADIUS_M, join_nearest

# Maximum allowed distance between a location and the center of its ZIP.
ZIP_RADIUS_M = 25_000.0

ADDRESS_CHECKS = ("zip_known", "has_house_number", "state_agrees", "point_agrees")


def check_addresses(
    incoming: DataFrame, postal_areas: DataFrame, state_col: str = "state_province_name"
) -> DataFrame:
    """Add the ``ADDRESS_CHECKS`` columns (null if a check cannot be evaluated), ``failed_checks`` and ``is_valid``."""
    reported_state = F.upper(null_if_empty(F.trim(state_col)))
    checks = {
        "zip_known": F.col("state_code").isNotNull(),
        "has_house_number": F.col("address").rlike("^[0-9]"),
        "state_agrees": (reported_state == F.upper("state_code"))
        | (reported_state == F.upper("state_name")),
        "point_agrees": _is_near_center(F.col("point")),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(~F.col(name), name) for name in ADDRESS_CHECKS))
    )
    checked = _join_postal_area(incoming, postal_areas).withColumns(checks)
    return checked.withColumn("failed_checks", failed_checks).withColumn(
        "is_valid", F.size("failed_checks") == 0
    )


def repair_coordinates(incoming: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Repair coordinates that fall within their ZIP only after swapping lat/lon or flipping the longitude's sign."""
    lat = F.col("exact_lat")
    lon = F.col("exact_lon")
    status = F.col("status")
    status_expr = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(F.col("center").isNull(), "unchecked")
        .when(_is_near_center(F.col("point")), "ok")
        .when(_is_near_center(F.col("swapped")), "swapped")
        .when(_is_near_center(F.col("mirrored")), "sign")
        .otherwise("far")
    )
    with_variants = incoming.withColumns(
        {"swapped": point(lon, lat), "mirrored": point(lat, 0.0 - lon)}
    )
    repaired_point = (
        F.when(status == "swapped", F.col("swapped"))
        .when(status == "sign", F.col("mirrored"))
        .when(status != "missing", F.struct(lat.alias("lat"), lon.alias("lon")))
    )
    with_status = _join_postal_area(with_variants, postal_areas).withColumn(
        "status", status_expr
    )
    return with_status.select("row_id", "status", *_coordinate_columns(repaired_point))


def find_nearest_postal_area(
    incoming: DataFrame, postal_areas: DataFrame, radius_m: float = float("inf")
) -> DataFrame:
    """Return rows that have a point, adding ``nearest_zip``, ``town``, ``state_code`` and ``distance_m``."""
    centers = _prepare_postal_areas(postal_areas).select(
        F.col("zip").alias("nearest_zip"),
        "town",
        "state_code",
        F.col("center").alias("point"),
    )
    return join_nearest(incoming, centers, "row_id", "nearest_zip", radius_m)


def reverse_geocode(
    incoming: DataFrame, master: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Find the nearest master row with an address within ``radius_m`` of each incoming point, if any."""
    addresses = master.filter(F.col("address") != "").select(
        "master_row", "address", "zip", "point"
    )
    nearest = join_nearest(
        incoming.select("row_id", "point"), addresses, "row_id", "master_row", radius_m
    )
    return nearest.select("row_id", "master_row", "address", "zip", "distance_m")


def link_with_points(
    incoming: DataFrame, candidates: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Run the standard linkage, including each row's ``point`` and its match's ``master_point``."""
    targets = candidates.withColumnRenamed("point", "master_point")
    return link(
        incoming.select("row_id", *MATCH_FIELDS, "point", *passthrough_cols),
        targets,
        carry=[*BEST_MATCH_COLUMNS, "master_point"],
    )


def geocode(
    incoming: DataFrame, master: DataFrame, postal_areas: DataFrame
) -> DataFrame:
    """Impute missing points from the matched customer, falling back to the street centroid, then the ZIP center."""
    master = checkpoint(
        master.select(*BEST_MATCH_COLUMNS, *MATCH_FIELDS, "address", "point")
    )
    to_geocode = checkpoint(
        incoming.filter(F.col("point").isNull()).select(
            "row_id", *MATCH_FIELDS, "address", "point"
        )
    )
    street = extract_street(F.col("address")).alias("street")
    street_centroids = (
        master.filter(F.col("point").isNotNull())
        .groupBy("zip", street)
        .agg(
            F.struct(
                F.avg("point.lat").alias("lat"), F.avg("point.lon").alias("lon")
            ).alias("street_point")
        )
    )
    to_geocode = look_up(
        to_geocode.select("*", street), street_centroids, ["zip", "street"], "left"
    )
    candidates = master.filter(F.col("customer_id").isNotNull())
    linked = link_with_points(
        _join_postal_area(to_geocode, postal_areas),
        candidates,
        "street_point",
        "center",
    )
    sources = {
        "customer": F.col("master_point"),
        "street": F.col("street_point"),
        "zip": F.col("center"),
    }
    method = F.coalesce(
        *(F.when(position.isNotNull(), name) for name, position in sources.items()),
        F.lit("none"),
    )
    return linked.select(
        "row_id",
        method.alias("method"),
        *_coordinate_columns(F.coalesce(*sources.values())),
    )


def match_repaired_zip(
    incoming: DataFrame, candidates: DataFrame, postal_areas: DataFrame
) -> DataFrame:
    """Retry unmatched rows using the ZIP with the nearest center, where it differs from the original ZIP."""
    candidates = checkpoint(candidates.select(*BEST_MATCH_COLUMNS, *MATCH_FIELDS))
    unmatched = get_unmatched_rows(
        incoming.select("row_id", *MATCH_FIELDS, "point"), candidates
    )
    nearest = find_nearest_postal_area(unmatched, postal_areas, ZIP_RADIUS_M)
    repaired = nearest.filter(
        F.col("nearest_zip").isNotNull()
        & ~F.col("nearest_zip").eqNullSafe(F.col("zip"))
    )
    repaired = repaired.withColumnsRenamed({"zip": "old_zip", "nearest_zip": "zip"})
    return link(
        checkpoint(repaired.select("row_id", "old_zip", *MATCH_FIELDS)), candidates
    ).select(
        "row_id",
        "old_zip",
        F.col("zip").alias("new_zip"),
        "customer_id",
        "match_score",
        "match_type",
    )


def propose_coordinates(
    incoming: DataFrame, candidates: DataFrame, min_points: int = 3
) -> DataFrame:
    """Propose the median point of a master row's matches when its own point is missing or too far from it."""
    linked = link_with_points(incoming, candidates).filter(
        F.col("is_matched") & F.col("point").isNotNull()
    )
    axis_values = linked.select("master_row", "point.*").unpivot(
        "master_row", ["lat", "lon"], "axis", "value"
    )
    medians = compute_exact_medians(
        checkpoint(axis_values), ["master_row", "axis"], "value"
    )
    axes = (
        F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(axis)
        for axis in ("lat", "lon")
    )
    proposals = medians.groupBy("master_row").agg(
        F.max("n_values").alias("n_points"), F.struct(*axes).alias("median")
    )
    return (
        proposals.filter(F.col("n_points") >= min_points)
        .join(checkpoint(candidates.select(*BEST_MATCH_COLUMNS, "point")), "master_row")
        .withColumn("shift_m", distance_m(F.col("point"), F.col("median")))
        .filter(F.col("point").isNull() | (F.col("shift_m") > SAME_SITE_RADIUS_M))
        .select(
            *BEST_MATCH_COLUMNS,
            "n_points",
            *_coordinate_columns(F.col("median")),
            "shift_m",
        )
    )


def _prepare_postal_areas(postal_areas: DataFrame) -> DataFrame:
    center = point(F.col("center_latitude"), F.col("center_longitude")).alias("center")
    return postal_areas.select(
        F.col("postal_code").alias("zip"), "town", "state_code", "state_name", center
    )


def _join_postal_area(rows: DataFrame, postal_areas: DataFrame) -> DataFrame:
    return look_up(rows, _prepare_postal_areas(postal_areas), ["zip"], "left")


def _is_near_center(position: Column) -> Column:
    return distance_m(position, F.col("center")) <= ZIP_RADIUS_M


def _coordinate_columns(position: Column) -> tuple[Column, Column]:
    return position["lat"].alias("latitude"), position["lon"].alias("longitude")
