"""Brute-force reference implementations of the input profiling queries."""

from collections import Counter

from tests.brute_force import values
from tests.brute_force.data import group_by_zip
from tests.brute_force.values import distinct, group_by


def input_profile(data):
    result = []
    for side, rows in (("master", data.master), ("incoming", data.incoming)):
        for field, raw_field in (
            ("zip", "postal_code"),
            ("name", "customer_desc"),
            ("address", "raw_address"),
        ):
            pairs = [
                (getattr(r, raw_field), getattr(r, field))
                for r in rows
                if getattr(r, raw_field) is not None
            ]
            raw_values = [pair[0] for pair in pairs]
            clean_values = [pair[1] for pair in pairs]
            counts = (
                len(rows) - len(pairs),
                clean_values.count("00000" if field == "zip" else ""),
                sum(a != b for a, b in pairs),
            )
            max_length = max(map(len, raw_values), default=None)
            result.append(
                (
                    side,
                    field,
                    len(rows),
                    *counts,
                    len(set(raw_values)),
                    len(set(clean_values)),
                    max_length,
                )
            )
    return result


def decimal_places(data):
    axes = ("latitude", "longitude")
    counts = Counter(
        (r.source_system, a, values.decimal_places(getattr(r, a)))
        for r in data.incoming
        for a in axes
    )
    return [(*key, count) for key, count in counts.items()]


def distinct_zips(data):
    ranked = enumerate(group_by_zip(data.master).items(), start=1)
    return [
        (code, rows[0].master_row, len(rows), len(data.zips.get(code, [])), rank)
        for rank, (code, rows) in ranked
    ]


def zip_blocks(data):
    sides = (group_by_zip(data.master), group_by_zip(data.incoming), data.zips)
    result = []
    ranks = {code: rank for rank, code in enumerate(sides[0], start=1)}
    for code in {*sides[0], *sides[1]}:
        n_master, n_incoming, n_candidates = (len(side.get(code, [])) for side in sides)
        result.append(
            (
                code,
                n_master,
                n_incoming,
                n_candidates,
                n_candidates * n_incoming,
                ranks.get(code),
            )
        )
    return result


def geo_cells(data):
    incoming_counts = Counter(r.cell for r in data.incoming)
    return [
        (
            *cell,
            len(rows),
            len(distinct(m.customer_id for m in rows)),
            len(distinct(m.name for m in rows)),
            incoming_counts[cell],
        )
        for cell, rows in group_by(data.master, lambda m: m.cell).items()
        if cell
    ]


def first_id_per_key(data):
    return [
        (
            *key,
            first.master_row,
            first.customer_id,
            1 + len(duplicates),
            sorted({m.customer_id for m in duplicates} - {first.customer_id}),
        )
        for key, (first, *duplicates) in group_by(
            data.candidates, lambda m: (m.zip, m.key)
        ).items()
        if first.zip is not None
    ]


def chain_names(data):
    def get_base_name(row):
        return " ".join(
            word for word in (row.name or "").split() if word.strip("0123456789")
        )

    result = []
    for name, rows in group_by(
        (m for m in data.candidates if m.zip not in (None, "00000")), get_base_name
    ).items():
        customers_per_zip = [
            len({m.customer_id for m in block}) for block in group_by_zip(rows).values()
        ]
        if name and len(customers_per_zip) >= 3:
            result.append(
                (
                    name,
                    len(customers_per_zip),
                    len({m.customer_id for m in rows}),
                    sum(count > 1 for count in customers_per_zip),
                )
            )
    return result


def summarize_observations(rows):
    """Return the row count, distinct source system count, and earliest and latest observation timestamps."""
    timestamps = distinct(r.observed_at for r in rows)
    return (
        len(rows),
        len(distinct(r.source_system for r in rows)),
        min(timestamps, default=None),
        max(timestamps, default=None),
    )


def distinct_locations(data):
    groups = group_by(data.incoming, lambda r: (r.zip, r.name, r.address, r.lat, r.lon))
    return [
        (rows[0].row_id, *key, *summarize_observations(rows))
        for key, rows in groups.items()
    ]


def approx_hot_keys(data):
    counts = Counter(
        (field, getattr(r, field))
        for r in data.incoming
        for field in ("zip", "name", "address")
    )
    return [
        (*key, count)
        for key, count in counts.items()
        if key[1] is not None and 200 * count >= len(data.incoming)
    ]
