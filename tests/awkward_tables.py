"""Sample tables extended with edge-case rows.

All rows here are synthetic, and many are deliberately corrupted. Their text is drawn from a small
vocabulary so that ties, transitive duplicates and scores exactly at a threshold are common.
"""

import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from placeknit.sources.tables import SCHEMAS

ZIPS = ["99901"] * 6 + [
    "99902",
    "99902-1234",
    "99903",
    " 99904",
    "99905",
    "99906",
    "TBD",
    "",
    "９９９０１",
    None,
]
NAMES = [
    "Alpha Cafe",
    "Alpha Cafe North",
    "The Cafe Alpha Inc.",
    "abcde",
    "Beta Bistro #12",
    "Beta  Bistro 7",
]
EDGE_CASE_NAMES = [
    None,
    "",
    "!!!",
    "N/A",
    "The Co",
    "　İSTANBUL ΟΔΟΣ\x1f",
    "Café 😀",
    "a b",
    "Long Name " * 30,
]
ADDRESSES = [
    "100 Main St",
    "100 Main Street Suite 4",
    "900 North Main St.",
    "7 Oak Ave",
    "P.O. Box 9",
]
EDGE_CASE_ADDRESSES = [
    None,
    "",
    ".",
    "null",
    '1 "A"\\ Rd\r\nrear',
    "12  Elm\tLane",
    "100 Main St (" + "ring twice; " * 200 + ")",
]
SITES = [(10.0, 10.0)] * 5 + [
    (10.0005, 10.0015),
    (65.0, 179.9995),
    (89.9995, 20.0),
    (0.0, 0.0),
    (-0.0004, -35.0),
]
EDGE_CASE_COORDINATES = [
    None,
    "",
    "NaN",
    "-inf",
    "1e999",
    "10.0° N",
    "10,0",
    " +1.0e1 ",
    "1.5d",
    "-10",
    "1e-05",
    "200",
    "-0.0",
]
SOURCE_SYSTEMS = ["map_listings", "field_app", "field_app", "Zeta", "é", None]
START_TIME = datetime(2025, 3, 9, 23, 59, 59, 999_999, tzinfo=UTC)

FEEDS = [
    (
        "odd/feed",
        "z,n,a,y,x,Customer_Id,,note,note",
        "z",
        "n",
        "a",
        "y",
        "x",
        10.0,
        True,
    ),
    ("twice_named", "z,z,n", "z", "n", None, None, None, None, None),
    ("too_fine", "z,n", "z", "n", None, None, None, 10.5, True),
    ("no_number", "z,n", "z", "N", None, None, None, math.nan, True),
    ("silent", "z,n", "z", "n", None, None, None, 0.0, True),
]
FEED_RECORDS = [
    None,
    "",
    " \t",
    "\n",
    ",",
    "99901,Alpha Cafe,100 Main St,10.0,10.0,5",
    '99901,"Alpha ""Cafe""","100 Main\nSt",NA,"N/A"',
    '99901,Alpha "Cafe", "x" ,\\,""',
    '99901,"Alpha Cafe" ,x',
    '99901,"Alpha Cafe',
    '99901,"Alpha""',
    "99901,Alpha\rCafe",
    "99901,Alpha Cafe\n",
    ",,,,,,,,",
    ",,,,,,,,,",
    '00901,"' + 'a""b,' * 20_000 + '"',
]
LABELLED_ADDRESSES = [
    ("Suite 4, 100 Main St ring twice", "100", "Main St", "Suite 4", "ring twice"),
    ("7 7th Ave 7", "7", "7th Ave", "7", None),
    ("7 Oak Ave", "7", "Oka Ave", None, None),
    ("7 Oak Ave", None, None, None, None),
    (None, "7", "Oak Ave", None, None),
    ("", None, None, None, None),
]
POSTAL_AREAS = [
    ("99901", "Tenten", "TE", "Tenland", 10.0, 10.0),
    ("99902", "Twin", "TE", "Tenland", 10.0, 10.0),
    ("99903", "Dateline", "DA", "Dateland", 65.0, -179.99),
    ("99904", "Pole", "PO", "Poleland", 89.99, -160.0),
    ("99905", "Nowhere", "NO", "Noland", 0.0, 0.0),
    ("99906", "Unplaced", "NO", "Noland", math.nan, None),
]


def write_tables(sample_dir, output_dir, rows_by_table, keep_sample=False):
    """Write all tables using the schemas in ``sample_dir``, prepending the sample rows if ``keep_sample`` is set."""
    for name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        new_rows = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows_by_table.get(name, [])],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, new_rows]) if keep_sample else new_rows,
            output_dir / f"{name}.parquet",
        )
    return output_dir


def places(seed, count):
    """Generate distinct match keys for synthetic businesses that share only categories and street suffixes."""
    rng, match_keys = random.Random(seed), {}

    def generate_word():
        return "".join(
            rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiouy")
            for _ in range(rng.randint(2, 5))
        )

    categories = "cafe|garden center|motel|bakery|auto repair|pharmacy|grill|dental clinic|market|car wash".split(
        "|"
    )
    while len(match_keys) < count:
        street = f"{rng.randrange(1, 9_000)} {generate_word()} {rng.choice(['st', 'ave', 'road', 'lane', 'dr'])}"
        match_keys[f"{generate_word()} {rng.choice(categories)} {street}"] = None
    return list(match_keys)


def generate_text_variants(seed, count, max_base_length):
    """Generate distinct strings by applying a few random edits to a shared set of base strings."""
    rng = np.random.default_rng(seed)
    base_texts = [
        list(rng.choice(list("abcdeф "), length))
        for length in rng.integers(max_base_length, size=6)
    ]
    variants = (
        "".join(
            rng.choice([char, "", char + "x"], p=[0.88, 0.06, 0.06])
            for char in base_texts[i % 6]
        )
        for i in range(count)
    )
    return sorted({"", *variants})


def generate_edge_case_rows(seed, size=120):
    rng = random.Random(seed)

    def generate_text(typical_values, edge_cases):
        if rng.random() < 0.2:
            return rng.choice(edge_cases)
        chars = list(rng.choice(typical_values))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            chars[rng.randrange(len(chars))] = rng.choice(["", "x", "yy"])
        return "".join(chars)

    def generate_location():
        lat, lon = rng.choice(SITES)
        jitter = rng.choice([0, 0, 0.0004, 0.003])
        lat, lon = (
            round(value + rng.uniform(-jitter, jitter), 5) for value in (lat, lon)
        )
        return (
            rng.choice(ZIPS),
            generate_text(NAMES, EDGE_CASE_NAMES),
            generate_text(ADDRESSES, EDGE_CASE_ADDRESSES),
            lat,
            lon - 360 * (lon > 180),
        )

    def generate_master_record():
        *text_fields, lat, lon = generate_location()
        return (
            *text_fields,
            rng.choice([lat] * 9 + [None, math.nan, math.inf]),
            lon,
            rng.choice(["A", "A", "a ", None]),
        )

    def generate_timestamp():
        return START_TIME + timedelta(
            hours=rng.choice([0, 24, 168, 192, 400]), microseconds=rng.choice([0, 0, 1])
        )

    def generate_incoming_record():
        *text_fields, lat, lon = generate_location()
        coordinates = (
            rng.choice(EDGE_CASE_COORDINATES) if rng.random() < 0.1 else str(value)
            for value in (lat, lon)
        )
        state = rng.choice(["TE", " tenland ", "DA", " ", None])
        return (
            *text_fields,
            *coordinates,
            state,
            rng.choice(SOURCE_SYSTEMS),
            generate_timestamp() if rng.random() < 0.9 else None,
        )

    def generate_customer_id():
        return rng.randrange(-5, size // 2)

    base_id = 2**40
    incoming = [generate_incoming_record() for _ in range(2 * size)]
    incoming += rng.choices(incoming[:5], k=size // 3)
    # Simulate a rename: one customer appears under its master name, then under a new name from the next day on.
    renamed_customer = (
        base_id - 2,
        999,
        "99907",
        "Old Mill",
        "5 Weir Rd",
        None,
        None,
        None,
    )
    for day, name in enumerate(["Old Mill", "Riverside Bar", "Riverside Bar"]):
        incoming[day + 50] = (
            "99907",
            name,
            "5 Weir Rd",
            None,
            None,
            None,
            f"sender_{day}",
            START_TIME + timedelta(day),
        )
    changes = [
        (
            base_id + n,
            rng.choice([7, generate_customer_id(), generate_customer_id() + 30]),
            generate_timestamp(),
            n % 4 == 0,
            *generate_master_record(),
        )
        for n in range(size)
    ]
    reviews = [
        (
            base_id + n,
            base_id + rng.randrange(-1, 40),
            base_id + rng.randrange(-1, 15),
            rng.choice([True, False, None]),
            None,
            START_TIME,
        )
        for n in range(size)
    ]
    masters = [
        (
            base_id + n,
            generate_customer_id() if n % 12 else None,
            *generate_master_record(),
        )
        for n in range(size)
    ]
    return {
        "master_locations": [*reversed(masters), renamed_customer],
        "incoming_locations": [(base_id + n, *row) for n, row in enumerate(incoming)],
        "master_changes": changes + changes[::7],
        "reviewed_pairs": reviews + reviews[::5],
        "feeds": FEEDS,
        "feed_records": [
            (base_id + 100 * n + m, feed, record_text)
            for n, feed in enumerate(
                ["odd/feed", "twice_named", "unknown", "standard_export"]
            )
            for m, record_text in enumerate(FEED_RECORDS)
        ],
        "labelled_addresses": [
            (base_id + n, *row) for n, row in enumerate(LABELLED_ADDRESSES)
        ],
        "postal_areas": POSTAL_AREAS,
    }
