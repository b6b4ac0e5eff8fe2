"""Tests for cleaning individual values. The edge-case strings are synthetic."""

import math
import random
import struct

import pytest
from pyspark.sql import functions as F

from placeknit import LocationColumns, clean_locations
from placeknit.functions.numbers import decimal_places, round_binary
from placeknit.functions.text import (
    WHITESPACE,
    clean_address,
    clean_name,
    clean_zip,
    standard_address,
    trigrams,
    words,
)
from tests.support import collect_rows

COLUMNS = LocationColumns("code", "title", lat="y", lon="x")


@pytest.fixture
def apply(frame):
    def apply_to_values(column_func, values, data_type="string"):
        result_df = frame([(value,) for value in values], f"value {data_type}").select(
            column_func(F.col("value"))
        )
        return [result for result, in collect_rows(result_df)]

    return apply_to_values


def test_clean_zip_truncates_or_pads_to_five_digits(apply):
    cases = {
        "12345-6789": "12345",
        "9876": "09876",
        None: None,
        "": "00000",
        "K1A 0B1": "00101",
        "2134.0": "21340",
    }
    cases |= {"１２３": "00１２３", "1²": "00001"}
    assert apply(clean_zip, cases) == list(cases.values())


def test_clean_name_removes_ascii_punctuation_trims_and_lowercases(apply):
    cases = {
        "Alpha Cafe!": "alpha cafe",
        None: None,
        "A & B": "a  b",
        "Joe’s CAFÉ": "joe’s café",
        "!!!": "",
    }
    cases |= {"!　x\x1c\n": "x", "ΟΔΟΣ İ": "οδος i̇", "​x": "​x"}
    assert apply(clean_name, cases) == list(cases.values())


def test_clean_address_converts_null_to_empty_string(apply):
    assert apply(clean_address, ["100 Main St.", None]) == ["100 main st", ""]


def test_words_splits_on_all_whitespace_characters(apply):
    texts = ["a".join(WHITESPACE), "a​b᠎c", "", "  "]
    assert apply(words, [*texts, None]) == [*map(str.split, texts), None]


def test_trigrams_count_code_points(apply):
    assert apply(trigrams, ["a😀\nb", "aaaa", "😀😀😀😀", "ab"]) == [
        ["a😀\n", "😀\nb"],
        ["aaa"],
        ["😀😀😀"],
        [],
    ]


def test_address_standardization_is_idempotent(apply):
    standardized = apply(standard_address, ["1  north streets avenue suite 2", "unit"])
    assert (
        standardized
        == apply(standard_address, standardized)
        == ["1 n streets ave 2", ""]
    )


def test_only_unparseable_text_nulls_both_coordinates(frame):
    cases = {
        ("34.123456", "-118.987654"): (34.123, -118.988),
        (" +3.4e1 ", ".5"): (34.0, 0.5),
        ("0.0005", "-0.0005"): (0.001, -0.001),
        **{
            (missing, "1"): (None, 1.0)
            for missing in (None, "NaN", "-nan", "-Infinity", "1e999")
        },
        **{
            (unparseable, "1"): (None, None)
            for unparseable in ("abc", "", "1,5", "1.5d", "0x1p3", "1_0")
        },
    }
    df = frame(
        [("1", "n", *pair) for pair in cases],
        "code string, title string, y string, x string",
    )
    assert collect_rows(clean_locations(df, COLUMNS).select("lat", "lon")) == list(
        cases.values()
    )


def test_clean_locations_casts_numeric_columns(frame):
    df = frame(
        [(2134.0, 7, 1, 2.5), (math.nan, None, None, 2.5)],
        "code double, title int, y int, x float",
    )
    cleaned_df = clean_locations(df, COLUMNS).select("zip", "name", "lat", "lon")
    assert collect_rows(cleaned_df) == [
        ("02134", "7", 1.0, 2.5),
        (None, None, None, 2.5),
    ]


def test_clean_locations_rejects_negative_decimals(frame):
    with pytest.raises(ValueError, match="decimals"):
        clean_locations(
            frame([], "code string, title string, y string, x string"),
            COLUMNS,
            decimals=-1,
        )


def generate_edge_case_doubles():
    rng = random.Random(0)
    halfway_values = [
        float(f"{rng.uniform(-180, 180):.{places}f}5")
        for places in range(1, 16)
        for _ in range(200)
    ]
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(1000)]
    scaled_powers = [
        float(f"{mantissa}e{exponent}")
        for mantissa in (1, 1.5, 2, 2.5, -5)
        for exponent in range(-20, 25)
    ]
    return [
        value
        for value in [
            *halfway_values,
            *random_doubles,
            *scaled_powers,
            0.0,
            -0.0,
            5e-324,
            2.675,
            0.125,
        ]
        if math.isfinite(value)
    ]


@pytest.mark.parametrize("decimals", [0, 2, 3, 5, 10, 15])
def test_round_binary_matches_python_round(apply, decimals):
    values = generate_edge_case_doubles()
    expected = [repr(round(value, decimals) + 0.0) for value in values]
    for scale in (decimals, F.lit(decimals)):
        assert (
            list(
                map(
                    repr,
                    apply(lambda value: round_binary(value, scale), values, "double"),
                )
            )
            == expected
        )


def test_decimal_places_matches_shortest_repr(apply):
    values = [34.05, 34.0, 0.0001, 1e-05, 1.5e-05, *generate_edge_case_doubles()]
    places = apply(decimal_places, values, "double")
    assert places[:5] == [2, 1, 4, 0, 5]
    assert places == [len(repr(value).partition(".")[2]) for value in values]
