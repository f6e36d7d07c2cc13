"""Text normalisation: trimming, matching keys, tokenisation and accent folding."""

import unicodedata
from functools import cache
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Code point ranges that contain combining marks and decomposable characters.
_COMBINING_MARK_RANGES = (range(0x80, 0x30000), range(0xE0100, 0xE01F0))
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def name_key(text: Column | str) -> Column:
    """Lowercase and trim a name for use as a matching key."""
    return trim_space(F.lower(text))


def alphanumeric_key(text: Column | str) -> Column:
    """Lowercase the text and keep only a-z and 0-9. Accented letters are dropped."""
    return F.regexp_replace(F.lower(text), "[^a-z0-9]+", "")


def split_words(text: Column | str) -> Column:
    """Split the text into tokens on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def fold(text: Column | str) -> Column:
    """Lowercase the text and strip its accents, whether precomposed or combining."""
    accented_chars, base_chars = _accent_table()
    return F.translate(F.lower(text), accented_chars, base_chars)


def extract_letter_tokens(text: Column) -> Column:
    """Extract sequences of consecutive letters. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0)


def distinct_folded_words(text: Column | str) -> Column:
    """Return the distinct letter tokens after lowercasing and stripping accents."""
    return F.array_distinct(extract_letter_tokens(fold(text)))


@cache
def _accent_table() -> tuple[str, str]:
    """Build ``translate`` arguments that apply canonical decomposition and drop combining marks.

    Spark has no built-in Unicode normalisation. ``translate`` deletes characters that have no
    replacement, so the marks come last. Hangul syllables have no marks and stay composed.
    """
    base_by_char, combining_marks = {}, []
    for char in map(chr, chain(*_COMBINING_MARK_RANGES)):
        if unicodedata.category(char).startswith("M"):
            combining_marks.append(char)
        elif ord(char) not in _HANGUL_SYLLABLES and not unicodedata.is_normalized(
            "NFD", char
        ):
            base_by_char[char] = unicodedata.normalize("NFD", char)[0]
    return "".join([*base_by_char, *combining_marks]), "".join(base_by_char.values())
