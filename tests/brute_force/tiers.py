"""Brute-force reference implementations of the individual tiers of the matching cascade."""

from collections import Counter

from tests.brute_force.data import ADDRESS, GEO, best, by_address, by_geo
from tests.brute_force.linkage import anywhere, find_best_name_match
from tests.brute_force.values import group_by


def _to_match_rows(pairs):
    return [
        (r.row_id, m.master.master_row, m.customer, m.text, m.score)
        for r, m in pairs
        if m
    ]


def match_geo_cell(data):
    return _to_match_rows((r, m) for r, m in data.linked if m.tier == GEO)


def match_address_zip(data):
    return _to_match_rows((r, m) for r, m in data.linked if m.tier == ADDRESS)


def match_address_any(data):
    return _to_match_rows((r, anywhere(data, r)) for r in data.unmatched)


def match_name_zip(data):
    return _to_match_rows((r, find_best_name_match(data, r)) for r in data.unmatched)


def union_tiers(data):
    return [
        (*match_row, tier)
        for tier, matcher in ((GEO, by_geo), (ADDRESS, by_address))
        for match_row in _to_match_rows(
            (r, best(matcher(r, data.zips))) for r in data.incoming
        )
    ]


def closest_candidate(data):
    return _to_match_rows((r, best(by_address(r, data.zips, 0))) for r in data.incoming)


def zip_block_pairs(data):
    return [
        (*key, text, score, len(rows), n_master)
        for key, rows in group_by(data.incoming, lambda r: (r.zip, r.key)).items()
        for (text, score), n_master in Counter(
            (m.text, m.score) for m in by_address(rows[0], data.zips)
        ).items()
    ]
