"""Scalar helpers for cleaning values, scoring string similarity and computing distances."""

import math
import re
import string
from collections import defaultdict
from functools import lru_cache

NUMBER_PATTERN = re.compile(
    r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)", re.ASCII | re.IGNORECASE
)


def naive_lcs(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(prev_row[j + 1], row[j]))
    return row[-1]


@lru_cache(maxsize=None)
def _build_char_bitmasks(text):
    bitmasks = defaultdict(int)
    for position, character in enumerate(text):
        bitmasks[character] |= 1 << position
    return bitmasks


def lcs(a, b):
    """Return the LCS length using the bit-parallel algorithm (Allison and Dix, 1986); tested against ``naive_lcs``."""
    bitmasks, row = _build_char_bitmasks(a), 0
    for character in b:
        merged = row | bitmasks[character]
        row = merged & ~(merged - (row << 1 | 1))
    return row.bit_count()


@lru_cache(maxsize=2_000_000)
def score(a, b):
    if a is None or b is None:
        return None
    return 200 * lcs(a, b) / (len(a) + len(b)) if a or b else 100.0


def meets_threshold(a, b, threshold):
    passes_length_filter = (
        a is not None
        and b is not None
        and 200 * min(len(a), len(b)) >= threshold * (len(a) + len(b))
    )
    return passes_length_filter and score(a, b) >= threshold


def clean_zip(text):
    return (
        None
        if text is None
        else "".join(c for c in text if c.isdecimal()).rjust(5, "0")[:5]
    )


def clean_text(text):
    return (
        None
        if text is None
        else "".join(c for c in text if c not in string.punctuation).strip().lower()
    )


def parse_coordinates(*values):
    if any(
        isinstance(value, str) and not NUMBER_PATTERN.fullmatch(value.strip())
        for value in values
    ):
        return None, None
    numbers = [
        math.nan if value is None else float(str(value).strip()) for value in values
    ]
    return tuple(number + 0.0 if math.isfinite(number) else None for number in numbers)


def round_or_none(value, decimals):
    return None if value is None else round(value, decimals) + 0.0


def decimal_places(text):
    if text is None:
        return None
    return (
        len(repr(float(text.strip())).partition(".")[2])
        if NUMBER_PATTERN.fullmatch(text.strip())
        else 0
    )


def as_point(lat, lon):
    is_valid = (
        lat is not None
        and lon is not None
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )
    return (lat, lon) if is_valid else None


def haversine_distance(a, b):
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(y - x) / 2) for x, y in zip(a, b)
    )
    haversine = (
        sin_half_dlat**2
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * sin_half_dlon**2
    )
    return 2 * 6371000 * math.asin(math.sqrt(min(1.0, haversine)))


def within(a, b, radius_m):
    return (
        a is not None
        and b is not None
        and abs(a[0] - b[0]) * 111_000 <= radius_m
        and haversine_distance(a, b) <= radius_m
    )


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def distinct(values):
    return set(values) - {None}


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None
