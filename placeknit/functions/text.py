"""Normalization of ZIP codes, names and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZIP_LENGTH = 5
BLANK_ZIP = "0" * ZIP_LENGTH

# All Unicode whitespace (the highest code point is U+3000), plus the four separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Any character not in WHITESPACE. Java matches this form ten times faster than an enumerated character class.
_NON_WHITESPACE_PATTERN = r"(?U)[^\s\x1c-\x1f]"

# Articles, conjunctions and legal suffixes, which do not help identify a business.
STOP_WORDS = ("the", "and", "inc", "llc", "ltd", "co", "corp")

# Designators that precede a unit number.
UNIT_WORDS = ("suite", "ste", "unit")

# Postal abbreviations for street types and directionals.
ADDRESS_ABBREVIATIONS = {
    "street": "st",
    "avenue": "ave",
    "road": "rd",
    "boulevard": "blvd",
    "drive": "dr",
    "lane": "ln",
    "court": "ct",
    "highway": "hwy",
    "parkway": "pkwy",
    "place": "pl",
    "north": "n",
    "south": "s",
    "east": "e",
    "west": "w",
}


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def clean_zip(text: Column) -> Column:
    """Return the first five digits, left-padded with zeros. Nulls are preserved."""
    return F.lpad(F.regexp_replace(text, r"\P{Nd}+", ""), ZIP_LENGTH, "0")


def clean_name(text: Column) -> Column:
    """Lowercase the text and remove ASCII punctuation and surrounding whitespace. Nulls are preserved."""
    return F.lower(strip(F.regexp_replace(text, r"\p{Punct}+", "")))


def clean_address(text: Column) -> Column:
    """Apply :func:`clean_name`, and replace null with an empty string."""
    return F.coalesce(clean_name(text), F.lit(""))


def match_key(name: Column, address: Column) -> Column:
    """Concatenate name and address with a space, which is kept even if either is null."""
    return F.concat(
        F.coalesce(name, F.lit("")), F.lit(" "), F.coalesce(address, F.lit(""))
    )


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def words(text: Column) -> Column:
    """Split the text into tokens on whitespace, in order. Nulls are preserved."""
    return F.regexp_extract_all(text, F.lit(f"{_NON_WHITESPACE_PATTERN}+"), 0)


def first_word(text: Column) -> Column:
    """Return the text before the first whitespace character."""
    return F.regexp_extract(text, f"^{_NON_WHITESPACE_PATTERN}*", 0)


def token_sort_key(name: Column) -> Column:
    """Remove stop words from a cleaned name and sort its tokens, so that word order is ignored."""
    return F.array_join(
        F.sort_array(F.filter(words(name), lambda word: ~word.isin(*STOP_WORDS))), " "
    )


def strip_store_numbers(name: Column) -> Column:
    """Remove store numbers (all-digit tokens) from a cleaned name."""
    return F.array_join(F.filter(words(name), lambda word: word.rlike("[^0-9]")), " ")


def standard_address(address: Column) -> Column:
    """Abbreviate the street types and directionals in a cleaned address, and drop unit designators."""
    abbreviations = F.create_map(
        *(F.lit(word) for pair in ADDRESS_ABBREVIATIONS.items() for word in pair)
    )
    tokens = F.filter(words(address), lambda word: ~word.isin(*UNIT_WORDS))
    return F.array_join(
        F.transform(
            tokens, lambda word: F.coalesce(F.try_element_at(abbreviations, word), word)
        ),
        " ",
    )


def extract_street(address: Column) -> Column:
    """Return the text after the leading house number and one space, or null if there is no such prefix."""
    return null_if_empty(F.regexp_extract(address, "(?s)^[0-9]+ (.*)", 1))


def trigrams(text: Column) -> Column:
    """Return the distinct substrings of three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
