"""Tokenization and normalization of Portuguese text."""

from unicodedata import normalize

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from stallbook.functions import ColumnOrName

# Matches letters and combining marks. Digits, punctuation, emoji and whitespace act as delimiters.
WORD_PATTERN = r"[\p{L}\p{M}]+"

# Translation table from accented lowercase Latin letters to their base letters.
_LATIN = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
ACCENTED = "".join(
    letter
    for letter in _LATIN
    if letter.islower() and normalize("NFD", letter) != letter
)
UNACCENTED = "".join(normalize("NFD", letter)[0] for letter in ACCENTED)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def strip_accents(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents, which customers type inconsistently or omit."""
    return translate(regexp_replace(lower(text), r"\p{M}", ""), ACCENTED, UNACCENTED)


def tokenize_unaccented(text: ColumnOrName) -> Column:
    """Tokenize text like `words`, with accents stripped."""
    return regexp_extract_all(strip_accents(text), lit(WORD_PATTERN), 0)


def or_blank(text: ColumnOrName) -> Column:
    """Replace null with '', the placeholder for unknown values in Silver and Gold."""
    return coalesce(text, lit(""))
