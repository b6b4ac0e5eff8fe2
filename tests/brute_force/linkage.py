"""Reference implementations of the record linkage queries."""

import math
from collections import Counter

from tests.brute_force.data import (
    ADDRESS,
    accepted,
    best,
    by_address,
    by_geo,
    group_by_zip,
    changed,
    cleaned,
    find_duplicate_match,
    link,
)
from tests.brute_force.values import group_by

ABBREVIATIONS = dict(
    pair.split("=")
    for pair in "street=st avenue=ave road=rd boulevard=blvd drive=dr lane=ln court=ct highway=hwy parkway=pkwy "
    "place=pl north=n south=s east=e west=w".split()
)


def match_locations(data):
    return [
        (
            r.row_id,
            r.zip,
            r.name,
            r.address,
            r.lat,
            r.lon,
            r.state_province_name,
            r.source_system,
            r.observed_at,
            *m.record,
        )
        for r, m in data.linked
    ]


def matched_only(data):
    return [row for row in match_locations(data) if row[-1]]


def preview(data):
    return matched_only(data)[:5]


def match_projection(data):
    return [(r.row_id, *m.record) for r, m in data.linked]


def attach_matches(data):
    raw_rows = data.table("incoming_locations", "row_id")
    return [
        (*vars(row).values(), *m.record) for row, (_, m) in zip(raw_rows, data.linked)
    ]


def match_locations_zip_order(data):
    unmatched, result = list(data.incoming), []
    for zip_code, masters in group_by_zip(data.master).items():
        if any(row.zip == zip_code for row in unmatched):
            best_matches = [
                (
                    r,
                    best(
                        by_geo(r, {zip_code: masters})
                        or accepted(r, masters, "key", 85, ADDRESS)
                    ),
                )
                for r in unmatched
            ]
            unmatched = [r for r, m in best_matches if not m]
            result += [
                (r.row_id, m.text, m.score, m.customer, m.tier, zip_code)
                for r, m in best_matches
                if m.customer is not None
            ]
    return result


def anywhere(data, row):
    return best(
        accepted(
            row,
            [m for m in data.candidates if m.zip is not None],
            "key",
            85,
            "address-any",
        )
    )


def find_best_name_match(data, row):
    return best(accepted(row, data.zips.get(row.zip, []), "name", 75, "name-zip"))


def match_locations_cross_zip(data):
    return [(r.row_id, *(m or anywhere(data, r)).record) for r, m in data.linked]


def zip_order_differences(data):
    zip_order_customers = {row[0]: row[3] for row in match_locations_zip_order(data)}
    return [
        (
            row_id,
            (
                "gained"
                if row_id not in zip_order_customers
                else "switched" if is_matched else "lost"
            ),
            zip_order_customers.get(row_id),
            customer_id,
            score,
            tier,
        )
        for row_id, _, score, customer_id, is_matched, tier in match_locations_cross_zip(
            data
        )
        if customer_id != zip_order_customers.get(row_id)
    ]


def match_locations_name_fallback(data):
    return [
        (r.row_id, *(m or find_best_name_match(data, r)).record) for r, m in data.linked
    ]


def match_without_coordinates(data):
    best_matches = ((r, best(by_address(r, data.zips))) for r in data.incoming)
    return [
        (r.row_id, r.latitude, r.longitude, m.text, m.score, m.customer, m.tier)
        for r, m in best_matches
        if m
    ]


def match_without_address(data):
    masters_by_zip = group_by_zip(cleaned(m, 0) for m in data.candidates)
    rows = (cleaned(r, 0) for r in data.incoming)
    best_matches = ((r, best(by_geo(r, masters_by_zip))) for r in rows)
    return [
        (r.row_id, r.raw_address, r.lat, r.lon, m.text, m.score, m.customer, m.tier)
        for r, m in best_matches
        if m
    ]


def best_match(data):
    return [
        (
            r.row_id,
            *best(accepted(r, data.candidates, "customer_desc", 95, "")).record[:4],
        )
        for r in data.incoming
    ]


def exact_key_match(data):
    result = []
    for r in data.incoming:
        matches = [
            m
            for m in data.candidates
            if r.name and r.address and m.name == r.name and m.address == r.address
        ]
        same_zip_matches = [m for m in matches if r.zip is not None and m.zip == r.zip]
        if matches:
            result.append(
                (
                    r.row_id,
                    (same_zip_matches or matches)[0].customer_id,
                    bool(same_zip_matches),
                    len({m.customer_id for m in matches}),
                )
            )
    return result


def match_sorted_words(data):
    def normalize_name(row):
        tokens = sorted(
            w
            for w in (row.name or "").split()
            if w not in ("the", "and", "inc", "llc", "ltd", "co", "corp")
        )
        return row if row.name is None else changed(row, name=" ".join(tokens))

    return [
        (r.row_id, *m.record)
        for r, m in link(
            map(normalize_name, data.incoming), map(normalize_name, data.candidates)
        )
    ]


def match_standard_addresses(data):
    def standardize_address(row):
        tokens = (
            ABBREVIATIONS.get(w, w)
            for w in row.address.split()
            if w not in ("suite", "ste", "unit")
        )
        return changed(row, address=" ".join(tokens))

    linked = link(
        map(standardize_address, data.incoming),
        map(standardize_address, data.candidates),
    )
    return [(r.row_id, r.address, *m.record) for r, m in linked]


def match_weighted_words(data):
    doc_freq = Counter(token for m in data.candidates for token in set(m.key.split()))

    def sum_squared_idf(tokens):
        return sum(
            (1 + math.log((1 + len(data.candidates)) / (1 + doc_freq[token]))) ** 2
            for token in tokens
        )

    masters = [
        (m, set(m.key.split()), sum_squared_idf(set(m.key.split())))
        for m in data.candidates
    ]
    result = []
    for r in data.incoming:
        row_tokens, row_sq_norm = set(r.key.split()), sum_squared_idf(
            set(r.key.split())
        )
        similarities = [
            (sum_squared_idf(row_tokens & tokens) / math.sqrt(row_sq_norm * sq_norm), m)
            for m, tokens, sq_norm in masters
            if row_tokens & tokens
        ]
        cosine, m = max(
            similarities, key=lambda pair: round(pair[0], 9), default=(0, None)
        )
        if round(cosine, 9) >= 0.7:
            result.append((r.row_id, m.master_row, m.customer_id, cosine))
    return result


def link_sources(data):
    sides = group_by(data.incoming, lambda row: row.source_system == "map_listings")
    linked = link(sides.get(False, []), sides.get(True, []))
    return [
        (r.row_id, r.source_system, m.master.row_id, m.text, m.score, m.tier)
        for r, m in linked
        if m
    ]


def one_to_one_match(data):
    candidate_pairs = [
        (r, m)
        for r in data.incoming
        for m in by_geo(r, data.zips) + by_address(r, data.zips)
    ]
    candidate_pairs.sort(
        key=lambda pair: (
            pair[1].tier == ADDRESS,
            -pair[1].score,
            pair[0].row_id,
            pair[1].master.master_row,
        )
    )
    assignments, assigned_keys = {}, set()
    for r, m in candidate_pairs:
        if (
            r.row_id not in assignments
            and (r.source_system, m.customer) not in assigned_keys
        ):
            assigned_keys.add((r.source_system, m.customer))
            assignments[r.row_id] = (
                r.row_id,
                r.source_system,
                m.customer,
                m.score,
                m.tier,
            )
    return list(assignments.values())


def propagate_matches(data):
    frontier, unmatched = [
        changed(r, customer=m.customer) for r, m in data.matched
    ], data.unmatched
    result, hops = [], 0
    while frontier:
        frontier_by_zip, hops = group_by_zip(frontier), hops + 1
        candidates = [
            (
                r,
                [
                    other.customer
                    for other in frontier_by_zip.get(r.zip, [])
                    if find_duplicate_match(r, other)
                ],
            )
            for r in unmatched
        ]
        frontier, unmatched = [
            changed(r, customer=min(customer_ids))
            for r, customer_ids in candidates
            if customer_ids
        ], [r for r, customer_ids in candidates if not customer_ids]
        result += [(r.row_id, r.customer, hops) for r in frontier]
    return result
