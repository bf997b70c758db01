"""Text normalization for city names, categories, ZIP prefixes and review comments."""

from __future__ import annotations

import json
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    from_json,
    ifnull,
    initcap,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    reduce,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    when,
)

ZIP_LENGTH = 5
# Placeholder strings that exports use for a missing comment.
NULL_PLACEHOLDERS = ("nan", "None")

# Whitespace (including the four ASCII separator control characters), slashes, commas and hyphens.
_SEPARATORS = r"[\s\x1c-\x1f/,-]+"
# The lookbehind ensures each run of two-letter words is tried only once, keeping matching linear.
_FINAL_TWO_LETTER_WORDS = r"(?<! [a-z]{2})(?: [a-z]{2})++\z"
# No character beyond the first two Unicode planes has ASCII in its decomposition.
_END_OF_SECOND_PLANE = 0x20000


@cache
def _build_ascii_mapping() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD decomposition, omitting empty results."""
    characters = filter(
        unicodedata.decomposition, map(chr, range(0x80, _END_OF_SECOND_PLANE))
    )
    forms = {
        char: "".join(filter(str.isascii, unicodedata.normalize("NFKD", char)))
        for char in characters
    }
    return {char: form for char, form in forms.items() if form}


def to_ascii(text: Column) -> Column:
    """Apply NFKD and drop non-ASCII characters: 'ã' becomes 'a', 'ﬁ' becomes 'fi', and emoji are removed.

    Accented Latin-1 letters are translated in one pass. Only the remaining characters need individual lookups.
    """
    latin1_map = {
        char: form
        for char, form in _build_ascii_mapping().items()
        if char <= "\xff" and len(form) == 1
    }
    ascii_map = from_json(
        lit(json.dumps(_build_ascii_mapping(), ensure_ascii=False)),
        "map<string,string>",
    )

    def fold_if_non_ascii(value: Column, folded: Column) -> Column:
        return when(octet_length(value) == length(value), value).otherwise(folded)

    def fold_remaining(value: Column) -> Column:
        chars = array_distinct(regexp_extract_all(value, lit(r"[^\x00-\x7f]"), 0))
        folded = reduce(
            chars,
            value,
            lambda acc, char: replace(acc, char, ifnull(ascii_map[char], lit(""))),
        )
        return fold_if_non_ascii(value, folded)

    # Wrap the translation in a single-element array so it is evaluated once and then reused.
    translated = array(
        translate(text, "".join(latin1_map), "".join(latin1_map.values()))
    )
    return fold_if_non_ascii(text, transform(translated, fold_remaining)[0])


def clean_name(text: Column) -> Column:
    """Normalize a city or category name for matching: 'São Tuva - SP' becomes 'sao tuva'.

    Trailing two-letter words are treated as state codes and removed. This also truncates
    valid names such as 'São Sé', and does not apply if the text ends with a space.
    """
    normalized = regexp_replace(to_ascii(lower(text)), _SEPARATORS, " ")
    return trim(regexp_replace(normalized, _FINAL_TWO_LETTER_WORDS, ""))


def title_case(text: Column) -> Column:
    """Capitalize every run of letters, so "d'oeste" becomes "D'Oeste".

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    capitalized = initcap(regexp_replace(text, r"\p{L}+", " $0"))
    return regexp_replace(capitalized, r" (?=\p{L})", "")


def pad_zip(zip_prefix: Column) -> Column:
    """Restore leading zeros lost when a ZIP prefix was stored as a number. Longer values are not truncated."""
    return when(
        length(zip_prefix) < ZIP_LENGTH, lpad(zip_prefix, ZIP_LENGTH, "0")
    ).otherwise(zip_prefix)


def clean_comment(message: Column) -> Column:
    """Replace line breaks with spaces and convert ``NULL_PLACEHOLDERS`` to null."""
    return when(
        ~message.isin(*NULL_PLACEHOLDERS), regexp_replace(message, r"[\n\r]", " ")
    )


def terms(text: Column) -> Column:
    """Tokenize text into lowercase, unaccented words of three or more letters, preserving order."""
    return regexp_extract_all(to_ascii(lower(text)), lit("[a-z]{3,}"), 0)
