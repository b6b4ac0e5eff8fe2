"""Brute-force reference implementations of the match reporting, auditing and evaluation queries."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, product

from tests.brute_force.data import (
    ADDRESS,
    GEO,
    accepted,
    best,
    by_address,
    by_geo,
    cleaned,
    link,
)
from tests.brute_force.profiles import summarize_observations
from tests.brute_force.values import (
    haversine_distance,
    distinct,
    group_by,
    safe_divide,
    score,
)

BLOCKING_RULES = {
    "zip": lambda r: (r.zip,),
    "zip3": lambda r: (r.zip and r.zip[:3],),
    "cell": lambda r: (r.zip, r.lat, r.lon),
    "coordinates": lambda r: (r.lat, r.lon),
    "name": lambda r: (r.name,),
    "address": lambda r: (r.address,),
    "zip_word": lambda r: (r.zip, re.split(r"\s", r.name or "")[0]),
}


def outcomes(matches):
    tier_counts = Counter(m.tier for m in matches)
    return tier_counts[GEO], tier_counts[ADDRESS], tier_counts[None]


def match_counts(data):
    groups, result = {("total", None, None): []}, []
    for r, m in data.linked:
        state = r.state_province_name and r.state_province_name.strip(" ").upper()
        for key in (
            ("total", None, None),
            ("source", r.source_system, None),
            ("state", r.source_system, state),
        ):
            groups.setdefault(key, []).append(m)
    for key, matches in groups.items():
        scores = [m.score for m in matches if m]
        metrics = safe_divide(len(scores), len(matches)), safe_divide(
            sum(scores), len(scores)
        )
        result.append((*key, len(matches), *outcomes(matches), *metrics))
    return result


def customer_coverage(data):
    matches_by_customer = group_by(data.matched, lambda pair: pair[1].customer)
    result = []
    for customer in {m.customer_id for m in data.candidates}:
        pairs = matches_by_customer.get(customer, [])
        name_counts = Counter(r.name for r, _ in pairs if r.name)
        most_common_name = min(
            name_counts, key=lambda name: (-name_counts[name], name), default=None
        )
        result.append(
            (
                customer,
                *summarize_observations([r for r, _ in pairs]),
                safe_divide(sum(m.score for _, m in pairs), len(pairs)),
                most_common_name,
            )
        )
    return result


def source_overlap(data):
    by_source = group_by(data.linked, lambda pair: pair[0].source_system)
    customer_sets = [
        (source, distinct(m.customer for _, m in by_source[source]))
        for source in sorted(distinct(by_source))
    ]
    return [
        (a, b, len(x), len(y), len(x & y), safe_divide(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(customer_sets, 2)
    ]


def threshold_sweep(data):
    thresholds, result = range(75, 101, 5), []
    geo_matches, address_matches = (
        {t: [matcher(r, data.zips, t) for r in data.incoming] for t in thresholds}
        for matcher in (by_geo, by_address)
    )
    for geo_threshold, address_threshold in product(thresholds, thresholds):
        matches = [
            best(a or b)
            for a, b in zip(
                geo_matches[geo_threshold], address_matches[address_threshold]
            )
        ]
        n_switched = sum(
            m.customer != baseline.customer
            for m, (_, baseline) in zip(matches, data.linked)
            if m and baseline
        )
        result.append(
            (geo_threshold, address_threshold, *outcomes(matches), n_switched)
        )
    return result


def precision_sweep(data):
    result = []
    for decimals in range(6):
        rows, candidates = (
            [cleaned(r, decimals) for r in side]
            for side in (data.incoming, data.candidates)
        )
        cell_sizes = Counter(m.cell for m in candidates if m.cell)
        result.append(
            (
                decimals,
                len(cell_sizes),
                sum(cell_sizes[r.cell] for r in rows),
                *outcomes(m for _, m in link(rows, candidates)),
            )
        )
    return result


def threshold_filter(data):
    blocks = group_by(
        (m for m in data.candidates if m.postal_code is not None),
        lambda m: m.postal_code,
    )
    matches = (
        best(accepted(r, blocks.get(r.postal_code, []), "customer_desc", 80, ""))
        for r in data.incoming
    )
    return [(r.row_id, *m.record[:4]) for r, m in zip(data.incoming, matches)]


def unmatched_rows(data):
    result = []
    for r in data.unmatched:
        reasons = {
            "no_zip": r.zip is None,
            "unknown_zip": r.zip not in data.zips,
            "no_name": not r.name,
            "low_score": True,
        }
        closest = best(by_address(r, data.zips, 0))
        result.append(
            (
                r.row_id,
                next(filter(reasons.get, reasons)),
                closest.customer,
                closest.score,
            )
        )
    return result


def _first_match_per_customer(matches):
    return [group[0] for group in group_by(matches, lambda m: m.customer).values()]


def top_candidates(data):
    return [
        (r.row_id, rank, m.master.master_row, m.customer, m.score)
        for r in data.incoming
        for rank, m in enumerate(
            _first_match_per_customer(by_address(r, data.zips, 60))[:3], start=1
        )
    ]


def ambiguous_matches(data):
    ranked_matches = (
        (r, _first_match_per_customer(by_geo(r, data.zips) or by_address(r, data.zips)))
        for r, _ in data.matched
    )
    return [
        (
            r.row_id,
            top.tier,
            top.customer,
            top.score,
            alternatives[0].customer,
            alternatives[0].score,
            len(alternatives),
        )
        for r, (top, *alternatives) in ranked_matches
        if alternatives
    ]


def tier_conflicts(data):
    tier_matches = (
        (r, best(by_geo(r, data.zips)), best(by_address(r, data.zips)))
        for r in data.incoming
    )
    return [
        (r.row_id, a.customer, a.score, b.customer, b.score)
        for r, a, b in tier_matches
        if a and b and a.customer != b.customer
    ]


def match_distance_audit(data):
    with_distance = (
        (r, m, haversine_distance(r.point, m.master.point))
        for r, m in data.matched
        if r.point and m.master.point
    )
    return [
        (r.row_id, m.master.master_row, m.customer, m.score, distance)
        for r, m, distance in with_distance
        if distance > 1000
    ]


def review_sample(data):
    return [
        (r.row_id, *stratum, m.customer, m.score, len(pairs))
        for stratum, pairs in group_by(
            data.matched, lambda pair: (pair[1].tier, int(pair[1].score // 5 * 5))
        ).items()
        for r, m in sorted(
            pairs, key=lambda pair: sha256(str(pair[0].row_id).encode()).digest()
        )[:20]
    ]


def shares_blocking_key(rule, r, m):
    key = BLOCKING_RULES[rule](r)
    return key == BLOCKING_RULES[rule](m) and None not in key and "" not in key


def score_pairs(data):
    result = []
    for r, m, verdict in data.reviewed:
        scores = score(r.name, m.name), score(r.address, m.address), score(r.key, m.key)
        result.append(
            (
                r.row_id,
                m.master_row,
                *scores,
                shares_blocking_key("zip", r, m),
                shares_blocking_key("cell", r, m),
                verdict,
            )
        )
    return result


def raw_name_scores(data):
    return [
        (
            r.row_id,
            m.master_row,
            r.customer_desc,
            m.customer_desc,
            score(r.customer_desc, m.customer_desc),
            verdict,
        )
        for r, m, verdict in data.reviewed
    ]


def compute_confusion_counts(pairs, predictions):
    """Return the [TP, FP, FN, TN] counts for the customer IDs predicted for the incoming rows."""
    labeled = (
        (r, m, verdict)
        for r, m, verdict in pairs
        if verdict is not None and m.customer_id is not None
    )
    counts = Counter(
        (predictions.get(r.row_id) == m.customer_id, verdict)
        for r, m, verdict in labeled
    )
    return [counts[case] for case in product((True, False), repeat=2)]


def match_accuracy(data):
    predictions = {r.row_id: m.customer for r, m in data.matched}
    result = []
    for source, pairs in group_by(
        data.reviewed, lambda pair: pair[0].source_system
    ).items():
        tp, fp, fn, tn = counts = compute_confusion_counts(pairs, predictions)
        if any(counts):
            result.append(
                (
                    source,
                    tp,
                    fp,
                    fn,
                    tn,
                    safe_divide(tp, tp + fp),
                    safe_divide(tp, tp + fn),
                )
            )
    return result


def blocking_quality(data):
    true_matches = [(r, m) for r, m, verdict in data.reviewed if verdict]
    result = []
    for rule, key_func in BLOCKING_RULES.items():
        block_sizes, n_recalled = Counter(map(key_func, data.master)), sum(
            shares_blocking_key(rule, r, m) for r, m in true_matches
        )
        result.append(
            (
                rule,
                sum(
                    block_sizes[key_func(r)]
                    for r in data.incoming
                    if shares_blocking_key(rule, r, r)
                ),
                n_recalled,
                safe_divide(n_recalled, len(true_matches)),
            )
        )
    return result
