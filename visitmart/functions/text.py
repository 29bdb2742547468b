"""String functions for label mapping, text normalization and query string parsing."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

# Maps each advertising ID type to its device brand.
DEVICE_BRANDS = {"IDFA": "Apple", "GAID": "Android"}
OTHER_BRAND = "Other"

# Sentinel ID that a device reports once its owner has opted out of tracking.
OPT_OUT_DEVICE = "00000000-0000-0000-0000-000000000000"

STREET_ABBREVIATIONS = {
    "apartment": "apt",
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "lane": "ln",
    "road": "rd",
    "street": "st",
}

# Maps each lowercase accented Latin letter to its unaccented base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(unicodedata.normalize("NFD", letter)) > 1
}


def boolean_to_yn(flag: Column) -> Column:
    """Return ``Y`` for true, and ``N`` for false or null."""
    return when(flag, "Y").otherwise("N")


def device_brand(device_type: Column) -> Column:
    """Map an advertising ID type to its brand by exact match, defaulting to ``Other``."""
    brands = (
        when(device_type == id_type, brand) for id_type, brand in DEVICE_BRANDS.items()
    )
    return coalesce(*brands, lit(OTHER_BRAND))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address; return null if the result is empty."""
    return empty_to_null(lower(trim(email)))


def extract_query_parameter(query_string: Column, name: str) -> Column:
    """Extract the first value of parameter ``name`` without URL decoding; null if absent or empty."""
    pattern = rf"(?:\A\??|&){re.escape(name)}(?:=([^&]*))?(?:&|\z)"
    return empty_to_null(regexp_extract(query_string, pattern, 1))


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase and strip accents and non-alphanumerics; return null if the result is empty."""
    unaccented = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return empty_to_null(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", ""))


def plain_street(street: Column) -> Column:
    """Abbreviate common words in a street address, then apply ``normalize_alphanumeric``."""
    for word, abbreviation in STREET_ABBREVIATIONS.items():
        street = regexp_replace(street, rf"(?i)\b{word}\b", abbreviation)
    return normalize_alphanumeric(street)
