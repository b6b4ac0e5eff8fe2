"""Input tables loaded as Python objects, and the reference implementation of the matching cascade."""

from functools import cached_property
from operator import attrgetter
from types import SimpleNamespace
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.brute_force.values import (
    as_point,
    clean_text,
    clean_zip,
    group_by,
    meets_threshold,
    parse_coordinates,
    round_or_none,
    score,
)

GEO, ADDRESS = "lat-long", "address-zip"


class Match(NamedTuple):
    master: SimpleNamespace
    text: str
    score: float
    tier: str

    def __bool__(self):
        return self.tier is not None

    @property
    def customer(self):
        return self.master.customer_id

    @property
    def record(self):
        return self.text, self.score, self.customer, bool(self), self.tier


NO_MATCH = Match(
    SimpleNamespace(customer_id=None, point=None, version_no=None), None, None, None
)


def changed(row, **overrides):
    """Return a copy of a cleaned row with the overrides applied and its match key and grid cell recomputed."""
    row = SimpleNamespace(**{**vars(row), **overrides})
    row.key = f"{row.name or ''} {row.address}"
    row.cell = (
        None if None in (row.zip, row.lat, row.lon) else (row.zip, row.lat, row.lon)
    )
    return row


def cleaned(raw, decimals=3):
    fields = vars(raw)
    coordinates = parse_coordinates(
        *(
            fields.get(axis, fields.get(f"{axis}_coordinate"))
            for axis in ("latitude", "longitude")
        )
    )
    return changed(
        raw,
        zip=clean_zip(raw.postal_code),
        name=clean_text(raw.customer_desc),
        raw_address=(
            address := fields.get("street_address", fields.get("street_address_line_1"))
        ),
        address=clean_text(address) or "",
        exact=coordinates,
        lat=round_or_none(coordinates[0], decimals),
        lon=round_or_none(coordinates[1], decimals),
        point=as_point(*coordinates),
    )


def group_by_zip(rows):
    return group_by((row for row in rows if row.zip is not None), attrgetter("zip"))


def accepted(row, masters, field, threshold, tier):
    """Return the matches that meet the threshold, by descending score. Ties preserve the order of ``masters``."""
    text = getattr(row, field)
    matching_masters = (
        m for m in masters if meets_threshold(text, getattr(m, field), threshold)
    )
    matches = [
        Match(m, getattr(m, field), score(text, getattr(m, field)), tier)
        for m in matching_masters
    ]
    return sorted(matches, key=lambda match: -match.score)


def by_geo(row, zips, threshold=80):
    return accepted(
        row,
        [m for m in zips.get(row.zip, []) if row.cell and m.cell == row.cell],
        "name",
        threshold,
        GEO,
    )


def by_address(row, zips, threshold=85):
    return accepted(row, zips.get(row.zip, []), "key", threshold, ADDRESS)


def best(matches):
    return matches[0] if matches else NO_MATCH


def link(rows, masters):
    masters_by_zip = group_by_zip(masters)
    return [
        (row, best(by_geo(row, masters_by_zip) or by_address(row, masters_by_zip)))
        for row in rows
    ]


def find_duplicate_match(left, right):
    """Return the match between two rows if they are duplicates, otherwise ``NO_MATCH``."""
    if not (
        left.name and right.name and left.zip is not None and left.zip == right.zip
    ):
        return NO_MATCH
    return best(
        by_geo(left, {right.zip: [right]}) or by_address(left, {right.zip: [right]})
    )


class ReferenceData:
    def __init__(self, folder):
        self.folder = str(folder)
        self.incoming = [
            cleaned(row) for row in self.table("incoming_locations", "row_id")
        ]
        self.master = [
            cleaned(row) for row in self.table("master_locations", "master_row")
        ]
        self.candidates = [row for row in self.master if row.customer_id is not None]
        self.zips = group_by_zip(self.candidates)

    def table(self, name, sort_col):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return sorted(
            (SimpleNamespace(**row) for row in rows), key=attrgetter(sort_col)
        )

    @cached_property
    def linked(self):
        return link(self.incoming, self.candidates)

    @cached_property
    def matched(self):
        return [(row, match) for row, match in self.linked if match]

    @cached_property
    def unmatched(self):
        return [row for row, match in self.linked if not match]

    @cached_property
    def areas(self):
        areas = {
            area.postal_code: area for area in self.table("postal_areas", "postal_code")
        }
        for area in areas.values():
            area.point = as_point(area.center_latitude, area.center_longitude)
        return areas

    @cached_property
    def changes(self):
        return list(
            {
                change.change_id: change
                for change in self.table("master_changes", "change_id")
            }.values()
        )

    @cached_property
    def reviewed(self):
        """Reviewed pairs as (incoming row, master row, majority-vote label). The label is None on a tie."""
        incoming_by_id = {r.row_id: r for r in self.incoming}
        masters_by_id = {m.master_row: m for m in self.master}
        reviews = {
            review.review_id: review
            for review in self.table("reviewed_pairs", "review_id")
        }
        pairs = []
        for (row_id, master_row), votes in group_by(
            reviews.values(), attrgetter("row_id", "master_row")
        ).items():
            net_votes = sum(
                {True: 1, False: -1, None: 0}[vote.is_same] for vote in votes
            )
            if row_id in incoming_by_id and master_row in masters_by_id:
                pairs.append(
                    (
                        incoming_by_id[row_id],
                        masters_by_id[master_row],
                        net_votes > 0 if net_votes else None,
                    )
                )
        return pairs
