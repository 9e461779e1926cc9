"""Normalization and matching of free text in filings."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    encode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    try_validate_utf8,
    when,
)

# The characters with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
_LATIN_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_WIDE_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
WHITE_SPACE = "".join(map(chr, _LATIN_SPACES + _WIDE_SPACES))

# Portuguese accented letters and their unaccented equivalents.
_ACCENTED = "áàâãçéêíóôõúü"
_UNACCENTED = "aaaaceeiooouu"


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and trim surrounding whitespace, preserving accents."""
    return lower(btrim(text, lit(WHITE_SPACE)))


def might_match_any(column: str, values: Sequence[str]) -> Column:
    """Build a cheap prefilter that passes any text whose ``normalize_text`` form is in ``values``.

    Normalization is slow, and most texts are too short or fail the regex at their first character.
    """
    is_long_enough = octet_length(column) >= min(map(len, values), default=0)
    alternatives = "|".join(map(re.escape, values))
    return is_long_enough & col(column).rlike(rf"(?iU)^\s*(?:{alternatives})\s*$")


def fix_mojibake(text: Column) -> Column:
    """Repair UTF-8 decoded as ISO-8859-1, such as ``AÃ§Ãµes``. Other text is unchanged."""
    is_latin1 = text.rlike(r"^[\x00-\xff]*\z")
    decoded = try_validate_utf8(
        encode(when(is_latin1, text), "ISO-8859-1").cast("string")
    )
    return coalesce(decoded, text)


def tokenize_words(text: Column | str) -> Column:
    """Split text into an ordered array of lowercase words, stripping accents and punctuation."""
    unaccented = translate(lower(text), _ACCENTED, _UNACCENTED)
    return regexp_extract_all(unaccented, lit(r"[\p{L}\p{N}]+"), 0)
