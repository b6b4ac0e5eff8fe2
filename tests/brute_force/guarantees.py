"""Assertions on the invariants and accuracy bounds of the approximate and model-based queries."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import pytest

from tests.brute_force.data import best, by_address
from tests.brute_force.files import feed_columns
from tests.brute_force.learned import f1
from tests.brute_force.linkage import anywhere
from tests.brute_force.reports import compute_confusion_counts
from tests.brute_force.upkeep import find_shared_id_locations
from tests.brute_force.values import clean_text, group_by, score


def approx_cross_zip_match(data, rows):
    expected = {
        r.row_id: (r, match.score)
        for r in data.unmatched
        if (match := anywhere(data, r))
    }
    masters = {m.master_row: m for m in data.candidates if m.zip is not None}
    for row_id, master_row, customer_id, match_score in rows:
        assert customer_id == masters[master_row].customer_id
        assert (
            85 <= match_score == score(expected[row_id][0].key, masters[master_row].key)
        )
    assert len({row[0] for row in rows}) == len(rows) >= int(0.95 * len(expected))
    assert sum(row[3] == expected[row[0]][1] for row in rows) >= int(
        0.9 * len(expected)
    )


def approx_cross_zip_duplicates(data, rows):
    master_trigrams = [
        (m, {m.key[k : k + 3] for k in range(len(m.key) - 2)})
        for m in data.candidates
        if m.name and m.address
    ]
    expected = {
        (a.master_row, b.master_row, overlap / (len(x) + len(y) - overlap))
        for (a, x), (b, y) in combinations(master_trigrams, 2)
        if 17 * (overlap := len(x & y)) >= 7 * (len(x) + len(y))
        if a.customer_id != b.customer_id and (a.zip is None or a.zip != b.zip)
    }
    assert {pair for pair in expected if pair[2] == 1} <= set(rows) <= expected
    assert len(set(rows)) == len(rows) >= int(0.9 * len(expected))


def approx_distinct_locations(data, rows):
    groups = {("total", None, None): []}
    for r in data.incoming:
        week = r.observed_at and r.observed_at.date() - timedelta(
            r.observed_at.weekday()
        )
        for key in (
            ("total", None, None),
            ("source", r.source_system, None),
            ("week", r.source_system, week),
        ):
            groups.setdefault(key, []).append((r.zip, r.key))
    assert Counter(row[:4] for row in rows) == Counter(
        (*key, len(members)) for key, members in groups.items()
    )
    for row in rows:
        assert row[4] == pytest.approx(len(set(groups[row[:3]])), rel=0.05, abs=3)


def approx_score_quantiles(data, rows):
    incoming_by_source = group_by(
        (r for r in data.incoming if r.zip in data.zips), lambda r: r.source_system
    )
    scores = {
        source: sorted(best(by_address(r, data.zips, 0)).score for r in group)
        for source, group in incoming_by_source.items()
    }
    assert Counter(row[:3] for row in rows) == Counter(
        (s, p, len(scores[s])) for s in scores for p in (5, 25, 50, 75, 95)
    )
    for source, percentile, count, value in rows:
        min_rank = bisect_left(scores[source], value) + 1
        max_rank = bisect_right(scores[source], value)
        assert min_rank <= max_rank
        assert (
            min_rank - 0.01 * count - 1
            <= percentile * count / 100
            <= max_rank + 0.01 * count + 1
        )


def approx_match_rate(data, rows):
    pairs_by_source = group_by(data.linked, lambda pair: pair[0].source_system)
    assert Counter(row[:3] for row in rows) == Counter(
        (s, len(pairs), min(len(pairs), 2000)) for s, pairs in pairs_by_source.items()
    )
    for source, count, sample_size, rate in rows:
        assert rate == pytest.approx(
            fmean(bool(m) for _, m in pairs_by_source[source]),
            abs=1e-12 if sample_size == count else 0.05,
        )


def stream_drop_resends(data, rows):
    input_rows = {
        tuple(vars(row).values()) for row in data.table("incoming_locations", "row_id")
    }
    assert set(rows) <= input_rows
    assert Counter(row[1:] for row in rows) == Counter(
        {input_row[1:] for input_row in input_rows}
    )


def delivery_zones(data, rows):
    masters = {m.master_row: m for m in data.master if m.point and m.region is not None}
    assert sorted(row[:2] for row in rows) == [
        (m.master_row, m.region) for m in masters.values()
    ]
    for region_rows in group_by(rows, lambda row: row[1]).values():
        assignments = [(masters[row[0]].point, row[2]) for row in region_rows]
        points, zones = {point for point, _ in assignments}, group_by(
            assignments, lambda pair: pair[1]
        )
        centroids = {
            zone: tuple(map(fmean, zip(*(point for point, _ in pairs))))
            for zone, pairs in zones.items()
        }
        assert sorted(zones) == list(range(1, min(8, len(points)) + 1))
        assert len(set(assignments)) == len(points)
        assert all(
            row[3:] == pytest.approx(centroids[row[2]], abs=1e-9) for row in region_rows
        )
        excess_distances = [
            math.dist(p, centroids[zone])
            - min(math.dist(p, c) for c in centroids.values())
            for p, zone in assignments
        ]
        assert sum(excess < 1e-12 for excess in excess_distances) >= int(
            0.99 * len(region_rows)
        )


def roc_area(scored_labels):
    """Compute ROC AUC from (score, label) pairs: the probability that a positive scores higher than a negative."""
    negative_scores = sorted(value for value, label in scored_labels if not label)
    return fmean(
        (bisect_left(negative_scores, value) + bisect_right(negative_scores, value)) / 2
        for value, label in scored_labels
        if label
    ) / len(negative_scores)


def learned_pair_classifier(data, rows):
    assert Counter(row[:4] for row in rows) == Counter(
        (r.row_id, m.master_row, label, r.row_id % 5 == 0)
        for r, m, label in data.reviewed
    )
    assert all(
        0 <= probability <= 1 and predicted == (probability >= 0.5)
        for *_, probability, predicted in rows
    )
    model_scores = [(row[4], row[2]) for row in rows if row[3] and row[2] is not None]
    baseline_scores = [
        (score(r.key, m.key), label)
        for r, m, label in data.reviewed
        if r.row_id % 5 == 0 and label is not None
    ]
    if (
        min(
            sum(label == outcome for _, label in model_scores)
            for outcome in (True, False)
        )
        >= 100
    ):
        assert roc_area(model_scores) >= roc_area(baseline_scores) - 0.03
        assert f1((p >= 0.5, label) for p, label in model_scores) > f1(
            (s >= 85, label) for s, label in baseline_scores
        )


def compute_holdout_metrics(data, predicted_customers):
    """Return the number of holdout pairs, and the precision and F1 of the predicted customers on those pairs."""
    tp, fp, fn, _ = counts = compute_confusion_counts(
        [pair for pair in data.reviewed if pair[0].row_id % 5 == 0], predicted_customers
    )
    return sum(counts), tp / max(tp + fp, 1), 2 * tp / max(2 * tp + fp + fn, 1)


def learned_match(data, rows):
    results = {row[0]: row[1:] for row in rows}
    customers = {m.master_row: m.customer_id for m in data.candidates}
    assert sorted(row[0] for row in rows) == [r.row_id for r in data.incoming]
    for master_row, customer_id, probability in set(results.values()) - {
        (None, None, None)
    }:
        assert customers[master_row] == customer_id and 0.5 <= probability <= 1
    for duplicates in group_by(
        data.incoming, lambda r: (r.zip, r.name, r.address, r.exact)
    ).values():
        assert len({results[r.row_id] for r in duplicates}) == 1
    holdout_size, precision, f1_score = compute_holdout_metrics(
        data, {row[0]: row[2] for row in rows}
    )
    _, baseline_precision, baseline_f1 = compute_holdout_metrics(
        data, {r.row_id: m.customer for r, m in data.matched}
    )
    if holdout_size >= 200:
        assert precision >= baseline_precision - 0.08 and f1_score > baseline_f1


def review_next_pairs(data, rows):
    assert sorted(row[0] for row in rows) == list(range(1, len(rows) + 1))
    assert len({row[1] for row in rows}) == len(rows) <= 500
    assert bool(rows) == bool(data.matched)
    assert not {row[1:3] for row in rows} & {
        (r.row_id, m.master_row) for r, m, _ in data.reviewed
    }
    assert [row[-1] for row in sorted(rows)] == sorted(
        (row[-1] for row in rows), reverse=True
    )


def infer_feed_layouts(data, rows):
    rows, expected = sorted(rows, key=lambda row: row[:2]), feed_columns(data)
    assert [row[:-1] for row in rows] == [column.profile for column in expected]
    assert (
        max(Counter((row[0], row[-1]) for row in rows if row[-1]).values(), default=1)
        == 1
    )
    role_matches = [
        row[-1] == column.role
        for row, column in zip(rows, expected)
        if column.is_telling
    ]
    assert sum(role_matches) >= 0.9 * len(role_matches)


def split_shared_ids(data, rows):
    assert sorted(row[:-1] for row in rows) == find_shared_id_locations(data)
    id_mappings = {
        (customer_id, place_no, new_id) for _, customer_id, place_no, _, new_id in rows
    }
    assert (
        len(id_mappings)
        == len({mapping[:2] for mapping in id_mappings})
        == len({mapping[2] for mapping in id_mappings})
    )
    reserved_ids = {None, *(m.customer_id for m in data.master)}
    assert all(
        new_id == customer_id if place_no == 1 else new_id not in reserved_ids
        for customer_id, place_no, new_id in id_mappings
    )


def learned_address_fields(data, rows):
    labels = {
        label.label_id: label for label in data.table("labelled_addresses", "label_id")
    }
    expected = [("master", m.master_row) for m in data.master] + [
        ("incoming", r.row_id) for r in data.incoming
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        expected + [("labelled", label_id) for label_id in labels]
    )

    def tokenize(*texts):
        return [(clean_text(text) or "").split() for text in texts]

    exact_matches = []
    for side, row_id, address, *fields, core_address in rows:
        assert sorted(" ".join(filter(None, fields)).split()) == sorted(
            (address or "").split()
        )
        assert sorted(" ".join(filter(None, fields[:2])).split()) == sorted(
            (core_address or "").split()
        )
        for part in filter(None, [*fields, core_address]):
            remaining_tokens = iter(address.split())
            assert all(token in remaining_tokens for token in part.split(" "))
        if side == "labelled" and row_id % 5 == 0:
            label = labels[row_id]
            label_tokens = tokenize(
                label.house_number, label.street, label.unit, label.notes
            )
            if [] != sorted(sum(label_tokens, [])) == sorted(*tokenize(address)):
                exact_matches.append(label_tokens == tokenize(*fields))
    assert len(exact_matches) < 100 or fmean(exact_matches) >= (
        0.88 if len(exact_matches) < 1_000 else 0.95
    )
    well_formed_rows = (
        row
        for row in rows
        if re.fullmatch(r"\d+ [A-Z][a-z]+ (St|Street|Ave|Road) Suite \d+", row[2] or "")
    )
    for _, _, address, *fields, _ in well_formed_rows:
        house_number, *street, unit_designator, unit = address.split()
        assert fields == [
            house_number,
            " ".join(street),
            f"{unit_designator} {unit}",
            None,
        ]


def match_core_addresses(data, rows):
    assert sorted(row[0] for row in rows) == [r.row_id for r in data.incoming]
    for (r, baseline_match), (_, core_key, *record) in zip(
        data.linked, sorted(rows, key=lambda row: row[0])
    ):
        matched_text, match_score, customer_id, _, tier = record
        if tier == "core-address":
            assert not baseline_match and 85 <= match_score == score(
                core_key, matched_text
            )
            assert any(
                m.customer_id == customer_id and matched_text.startswith(f"{m.name} ")
                for m in data.zips[r.zip]
            )
        else:
            assert tuple(record) == baseline_match.record
        if r.name and any(
            r.name == m.name and _has_parenthesized_suffix(r, m)
            for m in data.zips.get(r.zip, [])
        ):
            assert customer_id is not None


def _has_parenthesized_suffix(row, master):
    return master.address[:1].isdigit() and (row.raw_address or "").lower().startswith(
        f"{master.raw_address.lower()} ("
    )
