"""Brute-force reference implementations of master data deduplication, change processing and history."""

from collections import Counter
from itertools import combinations
from types import SimpleNamespace

from tests.brute_force.data import (
    accepted,
    best,
    group_by_zip,
    changed,
    cleaned,
    find_duplicate_match,
    link,
)
from tests.brute_force.profiles import summarize_observations
from tests.brute_force.values import distinct, group_by, score

RECORD_FIELDS = (
    "postal_code",
    "customer_desc",
    "street_address",
    "latitude_coordinate",
    "longitude_coordinate",
    "region",
)


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_duplicate_pairs(rows):
    pairs = (
        pair for block in group_by_zip(rows).values() for pair in combinations(block, 2)
    )
    return [(a, b, match) for a, b in pairs if (match := find_duplicate_match(a, b))]


def master_duplicate_pairs(data):
    return [
        (a.master_row, b.master_row, a.customer_id, b.customer_id, m.tier, m.score)
        for a, b, m in find_duplicate_pairs(data.candidates)
        if a.customer_id != b.customer_id
    ]


def master_duplicate_clusters(data):
    clusters = components(
        (m.customer_id for m in data.candidates),
        (pair[2:4] for pair in master_duplicate_pairs(data)),
    )
    return [
        (customer, min(cluster), len(cluster)) for customer, cluster in clusters.items()
    ]


def find_shared_id_locations(data):
    def is_same_location(a, b):
        same_cell = None not in (a.lat, a.lon) and (a.lat, a.lon) == (b.lat, b.lon)
        return score(a.key, b.key) >= 85 or same_cell and score(a.name, b.name) >= 80

    match_counts = Counter(match.master.master_row for _, match in data.matched)
    result = []
    for customer, rows in group_by(
        (m for m in data.candidates if m.name), lambda m: m.customer_id
    ).items():
        edges = (
            (a.master_row, b.master_row)
            for a, b in combinations(rows, 2)
            if is_same_location(a, b)
        )
        location_by_row = {
            row: min(cluster)
            for row, cluster in components((m.master_row for m in rows), edges).items()
        }
        if len(locations := sorted(set(location_by_row.values()))) > 1:
            result += [
                (row, customer, locations.index(location) + 1, match_counts[row])
                for row, location in location_by_row.items()
            ]
    return sorted(result)


def golden_records(data):
    def get_most_common(values, placeholder=""):
        counts = Counter(value for value in values if value not in (None, placeholder))
        return max(counts, key=counts.get, default=None)

    cluster_by_customer = {row[0]: row[1] for row in master_duplicate_clusters(data)}
    result = []
    for cluster_id, rows in group_by(
        data.candidates, lambda m: cluster_by_customer[m.customer_id]
    ).items():
        text_fields = (
            get_most_common((m.zip for m in rows), "00000"),
            get_most_common(m.name for m in rows),
            get_most_common(m.address for m in rows),
        )
        point = next((m.point for m in rows if m.point), (None, None))
        result.append(
            (
                cluster_id,
                *text_fields,
                *point,
                len({m.customer_id for m in rows}),
                len(rows),
            )
        )
    return result


def new_customer_clusters(data):
    rows = {r.row_id: r for r in data.unmatched if r.zip is not None and r.name}
    clusters = components(
        rows, ((a.row_id, b.row_id) for a, b, _ in find_duplicate_pairs(rows.values()))
    )
    return [
        (row_id, min(ids), len(ids), len(distinct(rows[i].source_system for i in ids)))
        for row_id, ids in clusters.items()
    ]


def suspected_renames(data):
    def get_rename_key(row):
        return (
            best(accepted(row, data.zips.get(row.zip, []), "address", 95, "")).customer,
            row.name,
        )

    rename_candidates = group_by(
        (r for r in data.unmatched if r.name and r.address), get_rename_key
    )
    result = []
    for (customer, name), rows in rename_candidates.items():
        n_rows, n_sources, first_seen_at, _ = summarize_observations(rows)
        first_unmatched_at = summarize_observations(
            [
                r
                for key, group in rename_candidates.items()
                if key[0] == customer
                for r in group
            ]
        )[2]
        last_matched_at = summarize_observations(
            [r for r, m in data.matched if m.customer == customer]
        )[3]
        if (
            n_sources >= 2
            and first_unmatched_at
            and last_matched_at
            and first_unmatched_at > last_matched_at
        ):
            result.append(
                (customer, name, n_rows, n_sources, first_seen_at, last_matched_at)
            )
    return result


def build_change_logs(data):
    """Return each customer's records ordered by effective time, starting with their first master row."""
    initial_metadata = {"change_id": None, "changed_at": None, "is_deleted": False}
    initial_rows = (
        rows[0] for rows in group_by(data.candidates, lambda m: m.customer_id).values()
    )
    changes = sorted(
        data.changes, key=lambda change: (change.changed_at, change.change_id)
    )
    logs = group_by(
        [
            *(SimpleNamespace(**vars(m), **initial_metadata) for m in initial_rows),
            *map(cleaned, changes),
        ],
        lambda c: c.customer_id,
    )
    return dict(sorted(logs.items()))


def _get_record_values(row):
    return [getattr(row, field) for field in RECORD_FIELDS]


def merge_master_changes(data):
    return [
        (customer, *_get_record_values(log[-1]), log[-1].change_id)
        for customer, log in build_change_logs(data).items()
        if not log[-1].is_deleted
    ]


def build_customer_versions(data):
    result = []
    for log in build_change_logs(data).values():
        deduplicated = list({change.changed_at: change for change in log}.values())
        intervals = zip(
            deduplicated, [change.changed_at for change in deduplicated[1:]] + [None]
        )
        for version_no, (change, valid_to) in enumerate(
            (interval for interval in intervals if not interval[0].is_deleted), start=1
        ):
            result.append(
                SimpleNamespace(
                    **vars(change), version_no=version_no, valid_to=valid_to
                )
            )
    return result


def master_history(data):
    return [
        (
            v.customer_id,
            v.version_no,
            v.changed_at,
            v.valid_to,
            v.change_id,
            *_get_record_values(v),
        )
        for v in build_customer_versions(data)
    ]


def match_as_of(data):
    def is_valid_at(version, timestamp):
        if timestamp is None:
            return version.valid_to is None
        return (version.changed_at or timestamp) <= timestamp and (
            version.valid_to is None or version.valid_to > timestamp
        )

    versions_by_zip = group_by_zip(build_customer_versions(data))
    linked = (
        link(
            [r],
            [
                v
                for v in versions_by_zip.get(r.zip, [])
                if is_valid_at(v, r.observed_at)
            ],
        )[0]
        for r in data.incoming
    )
    return [
        (r.row_id, m.customer, m.master.version_no, m.score, m.tier) for r, m in linked
    ]


def rematch_after_changes(data):
    before = link(
        data.incoming,
        [
            log[0]
            for log in build_change_logs(data).values()
            if log[0].change_id is None
        ],
    )
    after = link(
        data.incoming,
        [log[-1] for log in build_change_logs(data).values() if not log[-1].is_deleted],
    )
    return [
        (
            r.row_id,
            "switched" if old and new else "lost" if old else "gained",
            old.customer,
            new.customer,
            new.score,
            new.tier,
        )
        for (r, old), (_, new) in zip(before, after)
        if old.customer != new.customer
    ]


def crosswalk_upsert(data):
    result = []
    for key, pairs in group_by(
        data.matched, lambda pair: (pair[0].zip, pair[0].key)
    ).items():
        r, m = max(
            pairs,
            key=lambda pair: (
                pair[0].observed_at is not None,
                pair[0].observed_at,
                pair[0].row_id,
            ),
        )
        result.append((*key, m.customer, m.score, r.row_id, r.observed_at, len(pairs)))
    return result


def cluster_duplicates(rows, get_id):
    return components(
        map(get_id, rows),
        ((get_id(a), get_id(b)) for a, b, _ in find_duplicate_pairs(rows)),
    )


def compute_clusters_before_and_after(data):
    """Return each customer's duplicate cluster before and after all changes are applied."""
    before = [
        log[0] for log in build_change_logs(data).values() if log[0].change_id is None
    ]
    after = [
        log[-1] for log in build_change_logs(data).values() if not log[-1].is_deleted
    ]
    return [
        cluster_duplicates(snapshot, lambda row: row.customer_id)
        for snapshot in (before, after)
    ]


def recluster_after_changes(data):
    def spans_multiple_clusters(members, clusters):
        return (
            len({min(clusters[member]) for member in members if member in clusters}) > 1
        )

    old_clusters, new_clusters = compute_clusters_before_and_after(data)
    memberships = (
        (customer, old_clusters.get(customer, ()), new_clusters.get(customer, ()))
        for customer in old_clusters | new_clusters
    )
    return [
        (
            customer,
            min(old, default=None),
            min(new, default=None),
            spans_multiple_clusters(new, old_clusters),
            spans_multiple_clusters(old, new_clusters),
        )
        for customer, old, new in memberships
        if old != new
    ]


def onboard_new_customers(data):
    batches = group_by(
        data.incoming,
        lambda r: r.observed_at.strftime("%Y-%m") if r.observed_at else "last",
    )
    customers, new_customers, pending, result = data.candidates, [], [], []
    for batch_no, month in enumerate(sorted(batches), start=1):
        new_customers.sort(key=lambda customer: customer.row_id)
        linked = link(pending + batches[month], customers + new_customers)
        result += [
            (r.row_id, m.customer, getattr(m.master, "row_id", None), m.tier, batch_no)
            for r, m in linked
            if m
        ]
        unmatched = {r.row_id: r for r, m in linked if not m}
        clusters = cluster_duplicates(unmatched.values(), lambda r: r.row_id)
        onboarded = {
            row_id: min(ids)
            for row_id, ids in clusters.items()
            if len(distinct(unmatched[i].source_system for i in ids)) > 1
        }
        result += [
            (row_id, None, canonical_id, "founded", batch_no)
            for row_id, canonical_id in onboarded.items()
        ]
        new_customers += [
            changed(unmatched[canonical_id], customer_id=None)
            for canonical_id in set(onboarded.values())
        ]
        pending = [row for row_id, row in unmatched.items() if row_id not in onboarded]
    return result + [(r.row_id, None, None, None, None) for r in pending]


def apply_review_verdicts(data):
    labeled = (
        pair
        for pair in data.reviewed
        if pair[2] is not None and pair[1].customer_id is not None
    )
    reviews_by_row = group_by(labeled, lambda pair: pair[0].row_id)
    result = []
    for r, baseline in data.linked:
        verdicts = [
            (m.customer_id, verdict)
            for _, m, verdict in reviews_by_row.get(r.row_id, [])
        ]
        if confirmed := {customer for customer, verdict in verdicts if verdict}:
            final = (
                baseline.customer if baseline.customer in confirmed else min(confirmed)
            ), "review"
        else:
            ((_, match),) = link(
                [r],
                [
                    m
                    for m in data.zips.get(r.zip, [])
                    if m.customer_id not in dict(verdicts)
                ],
            )
            final = match.customer, match.tier
        result.append((r.row_id, baseline.customer, *final))
    return result
