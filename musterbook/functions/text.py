"""Text normalization and comparison expressions for names and titles."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_position,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    zip_with,
)

# Maps accented lowercase Latin letters to their ASCII base letters.
_ACCENT_MAP = {
    letter: base
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def has_content(text: Column) -> Column:
    """Check whether the text contains a character other than a space."""
    return trim(text) != ""


def trim_and_lower_ascii(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def normalize_words(text: Column) -> Column:
    """Normalize text to lowercase words without Latin accents, punctuation or emoji.

    ``+`` and ``#`` are treated as letters because some job titles differ only by them.
    """
    unaccented = translate(
        regexp_replace(lower(text), r"[\x{0300}-\x{036F}]", ""),
        "".join(_ACCENT_MAP),
        "".join(_ACCENT_MAP.values()),
    )
    return trim(regexp_replace(unaccented, r"(?:[^\p{L}\p{M}\p{N}+#]|\x{FE0F})++", " "))


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\s\p{Z}]+", " "))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, in code points."""
    char_matches = zip_with(
        _split_chars(left), _split_chars(right), lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)
