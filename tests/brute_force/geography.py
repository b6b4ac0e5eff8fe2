"""Reference implementations of the geospatial queries."""

import math
import re
from statistics import fmean, median

import numpy as np

from tests.brute_force.data import changed, link
from tests.brute_force.upkeep import components
from tests.brute_force.values import (
    as_point,
    haversine_distance,
    group_by,
    meets_threshold,
    score,
    within,
)


def match_within_radius(data):
    result = []
    for r in data.incoming:
        candidates = [
            m
            for m in data.candidates
            if within(r.point, m.point, 150) and meets_threshold(r.name, m.name, 80)
        ]
        if candidates:
            m = max(candidates, key=lambda candidate: score(r.name, candidate.name))
            result.append(
                (
                    r.row_id,
                    m.master_row,
                    m.customer_id,
                    score(r.name, m.name),
                    haversine_distance(r.point, m.point),
                )
            )
    return result


def _find_nearest(rows, targets, max_distance=math.inf):
    """Yield (row, nearest target, distance) for each row with valid coordinates, using an exhaustive search.

    The target and distance are None if no target is within ``max_distance`` meters.
    """
    targets = [target for target in targets if target.point]
    lat, lon = np.radians([target.point for target in targets]).reshape(-1, 2).T
    for row in (row for row in rows if row.point):
        row_lat, row_lon = np.radians(row.point)
        haversine = (
            np.sin((lat - row_lat) / 2) ** 2
            + np.cos(lat) * np.cos(row_lat) * np.sin((lon - row_lon) / 2) ** 2
        )
        distances = 2 * 6371000 * np.arcsin(np.sqrt(haversine.clip(max=1)))
        if (distances <= max_distance).any():
            nearest_index = np.where(
                distances <= max_distance, np.rint(distances * 1000), np.inf
            ).argmin()
            yield row, targets[nearest_index], float(distances[nearest_index])
        else:
            yield row, None, None


def reverse_geocode(data):
    nearest = _find_nearest(data.incoming, [m for m in data.master if m.address], 500)
    return [
        (r.row_id, *((m.master_row, m.address, m.zip) if m else [None] * 3), distance)
        for r, m, distance in nearest
    ]


def nearest_postal_area(data):
    nearest = _find_nearest(data.incoming, data.areas.values())
    return [
        (
            r.row_id,
            a.postal_code,
            a.town,
            a.state_code,
            distance,
            r.zip == a.postal_code,
        )
        for r, a, distance in nearest
        if a
    ]


def match_repaired_zip(data):
    nearest = _find_nearest(data.unmatched, data.areas.values(), 25_000)
    repaired_rows = [
        changed(r, old_zip=r.zip, zip=area.postal_code)
        for r, area, _ in nearest
        if area and area.postal_code != r.zip
    ]
    return [
        (r.row_id, r.old_zip, r.zip, m.customer, m.score, m.tier)
        for r, m in link(repaired_rows, data.candidates)
    ]


def _get_zip_centroid(data, row):
    return data.areas[row.zip].point if row.zip in data.areas else None


def validate_addresses(data):
    result = []
    for r in data.incoming:
        area = data.areas.get(r.zip)
        state = (r.state_province_name or "").strip(" ").upper()
        checks = (
            area is not None,
            bool(re.match("[0-9]", r.address)),
            (
                state in (area.state_code.upper(), area.state_name.upper())
                if area and state
                else None
            ),
            (
                within(r.point, area.point, 25_000)
                if r.point and _get_zip_centroid(data, r)
                else None
            ),
        )
        result.append((r.row_id, *checks, False not in checks))
    return result


def repair_coordinates(data):
    def repair_point(lat, lon, centroid):
        if lat is None or lon is None:
            return "missing", None, None
        if centroid is None:
            return "unchecked", lat, lon
        candidates = ("ok", lat, lon), ("swapped", lon, lat), ("sign", lat, -lon)
        return next(
            (
                candidate
                for candidate in candidates
                if within(as_point(*candidate[1:]), centroid, 25_000)
            ),
            ("far", lat, lon),
        )

    return [
        (r.row_id, *repair_point(*r.exact, _get_zip_centroid(data, r)))
        for r in data.incoming
    ]


def geocode_incoming(data):
    def get_street_key(row):
        street_match = re.match("[0-9]+ (.*)", row.address, re.DOTALL)
        return (
            (row.zip, street_match[1]) if street_match and row.zip is not None else None
        )

    masters_by_street = group_by(
        (m for m in data.master if m.point and get_street_key(m)), get_street_key
    )
    result = []
    for r, m in data.linked:
        street_centroid = tuple(
            map(
                fmean,
                zip(
                    *(
                        master.point
                        for master in masters_by_street.get(get_street_key(r), [])
                    )
                ),
            )
        )
        points_by_method = {
            "customer": m.master.point,
            "street": street_centroid,
            "zip": _get_zip_centroid(data, r),
            "none": (None, None),
        }
        method = next(filter(points_by_method.get, points_by_method))
        if not r.point:
            result.append((r.row_id, method, *points_by_method[method]))
    return result


def master_coordinate_fixes(data):
    result = []
    for pairs in group_by(
        data.matched, lambda pair: pair[1].master.master_row
    ).values():
        master = pairs[0][1].master
        points = [r.point for r, _ in pairs if r.point]
        median_point = tuple(map(median, zip(*points)))
        if len(points) >= 3 and not within(master.point, median_point, 150):
            distance = master.point and haversine_distance(master.point, median_point)
            result.append(
                (
                    master.master_row,
                    master.customer_id,
                    len(points),
                    *median_point,
                    distance,
                )
            )
    return result


def dense_sites(data):
    rows = [m for m in data.master if m.point]
    neighbors_by_id = {
        a.master_row: [b.master_row for b in rows if within(a.point, b.point, 150)]
        for a in rows
    }
    core_ids = {
        row_id for row_id, neighbors in neighbors_by_id.items() if len(neighbors) >= 5
    }
    core_clusters = {
        row_id: min(component)
        for row_id, component in components(
            core_ids,
            ((a, b) for a in core_ids for b in neighbors_by_id[a] if b in core_ids),
        ).items()
    }
    assignments = {
        row_id: min(
            (core_clusters[n] for n in neighbors if n in core_ids), default=None
        )
        for row_id, neighbors in neighbors_by_id.items()
    }
    return [
        (
            row_id,
            (
                "core"
                if row_id in core_ids
                else "alone" if cluster_id is None else "border"
            ),
            cluster_id,
        )
        for row_id, cluster_id in assignments.items()
    ]
