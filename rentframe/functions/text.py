"""Parse flags, ages, dates, numbers and place names from free-form text."""

import sys
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted yes and no values in amenity columns, after stripping and lowercasing.
YES_WORDS = ("1", "1.0", "sí", "si", "yes")
NO_WORDS = ("0", "0.0", "no")

# The phrase used in ads for a brand-new building.
BRAND_NEW = "a estrenar"

# The code points with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PLAIN_NUMBER = r"\A-?[0-9]+([.][0-9]+)?\z"
_ANY_NUMBER = r"\A\s*[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_flag(
    text: Column,
    true_values: Sequence[str] = YES_WORDS,
    false_values: Sequence[str] = NO_WORDS,
) -> Column:
    """Parse a boolean, ignoring case and surrounding whitespace. Return null for unrecognised values.

    Common spellings are looked up directly as a fast path, so only the few others are stripped and lowercased.
    """
    flag_by_word = {word.lower(): False for word in false_values} | {
        word.lower(): True for word in true_values
    }
    fast_path_map = _map_literal(
        {word.capitalize(): flag for word, flag in flag_by_word.items()}
    )
    fallback = F.try_element_at(_map_literal(flag_by_word), F.lower(strip(text)))
    return F.coalesce(F.try_element_at(fast_path_map, text), fallback)


def parse_age(text: Column, brand_new: str = BRAND_NEW) -> Column:
    """Parse an age in years as a double: 0 for `brand_new` (any case), else the first digit sequence, else null."""
    years = F.regexp_substr(text, F.lit("[0-9]+")).cast("double")
    is_new = (F.length(text) == len(brand_new)) & (F.lower(text) == brand_new.lower())
    return F.when(is_new, 0.0).otherwise(years)


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a date in strict yyyy-MM-dd format or the given Spark pattern. Return null if invalid."""
    if pattern:
        return F.try_to_date(text, pattern)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_plain_number(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction, and no surrounding whitespace. Return null otherwise."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation, or return null. A plain cast would also accept `1d` or `NaN`."""
    return F.when(text.rlike(_ANY_NUMBER), text.try_cast("double"))


def normalize_name(text: Column) -> Column:
    """Normalise a name for matching: strip, lowercase and remove both precomposed and combining accents."""
    accented, unaccented = _accent_table()
    return F.translate(
        F.regexp_replace(F.lower(strip(text)), r"\p{M}+", ""), accented, unaccented
    )


@cache
def _accent_table() -> tuple[str, str]:
    """Build the `translate` arguments that map characters to the single base character of their NFD form."""
    table = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        parts = unicodedata.normalize("NFD", character)
        base = "".join(
            part for part in parts if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character and character == character.lower():
            table[character] = base
    return "".join(table), "".join(table.values())


def _map_literal(entries: Mapping[str, bool]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
