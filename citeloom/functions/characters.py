"""Character-level expressions for string columns."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, when

_LATIN_AND_DIACRITIC_CODE_POINTS = range(0xC0, 0x370)


def is_ascii(text: Column) -> Column:
    """Check whether every character is a single byte, allowing a fast path that skips Unicode handling."""
    return octet_length(text) == length(text)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    ascii_lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii(text), lower(text)).otherwise(ascii_lowered)


def strip_accents(text: Column) -> Column:
    """Remove diacritics from Latin letters using Unicode NFD decomposition."""
    base_chars = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in map(chr, _LATIN_AND_DIACRITIC_CODE_POINTS)
    }
    replacements = {char: base for char, base in base_chars.items() if base.isascii()}
    combining_marks = "".join(
        char for char in base_chars if unicodedata.combining(char)
    )
    stripped = translate(
        text, "".join(replacements) + combining_marks, "".join(replacements.values())
    )
    return when(is_ascii(text), text).otherwise(stripped)
