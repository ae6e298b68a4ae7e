"""Case- and accent-insensitive label comparison."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)

# Ignores case and accents, but not spaces or punctuation.
COLLATION = "UNICODE_CI_AI"


def normalise_label(label: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation so that label variants compare equal."""
    return collate(label, COLLATION)


def to_unaccented_lowercase(label: Column | str) -> Column:
    """Lowercase the label and strip accents, for consumers without collation support."""
    lowered = lower(label)
    unaccented = regexp_replace(
        translate(lowered, *_build_accent_translation()), r"\p{Mn}", ""
    )
    is_ascii = length(lowered) == octet_length(lowered)
    return when(is_ascii, lowered).otherwise(replace(unaccented, lit("ß"), lit("ss")))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Return the decomposable lowercase Latin, Greek and Cyrillic letters and their base forms."""
    bases = {
        c: unicodedata.normalize("NFD", c)[0]
        for c in map(chr, range(0x2000))
        if c.islower()
    }
    accented = [letter for letter, base in bases.items() if letter != base]
    return "".join(accented), "".join(bases[letter] for letter in accented)
