"""Text trimming and tokenization expressions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACES = r"\p{IsWhite_Space}*+"
WORD = r"[\p{L}\p{N}_]{2,}"
# The first character class is redundant, but acts as a fast path that rejects the most common characters.
_DIGIT_OR_PUNCTUATION = r"[[^a-z ]&&[^\p{L}\p{Nl}\p{No}_\p{IsWhite_Space}]]"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_visible_ascii_ends(text: Column) -> Column:
    """Return true if the text starts and ends with visible ASCII, so the much slower :func:`trim` can be skipped."""
    return (text >= "!") & (text < "\x7f") & F.substring(text, -1, 1).between("!", "~")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of ``pattern``. Unlike ``regexp_extract``, this returns null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def has_text(text: Column | str) -> Column:
    """Return true if the text contains a non-whitespace character, and false if it is blank or null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\P{IsWhite_Space}")), F.lit(False))


def words(text: Column | str) -> Column:
    """Tokenize into lowercase runs of two or more letters, numerals or underscores: 'Black-tie' yields two tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def fused_words(text: Column | str) -> Column:
    """Tokenize like :func:`words`, but remove digits and punctuation first: 'Black-tie' yields 'blacktie'."""
    cleaned = F.regexp_replace(F.lower(text), _DIGIT_OR_PUNCTUATION, "")
    return F.regexp_extract_all(cleaned, F.lit(WORD), 0)


def remove_stop_words(tokens: Column, stop_words: Collection[str]) -> Column:
    return (
        F.filter(tokens, lambda token: ~token.isin(*stop_words))
        if stop_words
        else tokens
    )


def skip_tokens(tokens: Column | str, count: int) -> Column:
    """Drop the first ``count`` tokens."""
    return F.slice(tokens, count + 1, F.size(tokens))


def append_bigrams(tokens: Column | str) -> Column:
    """Return the tokens followed by their space-joined bigrams."""
    right_tokens = skip_tokens(tokens, 1)
    left_tokens = F.slice(tokens, 1, F.size(right_tokens))
    return F.concat(
        tokens,
        F.zip_with(
            left_tokens,
            right_tokens,
            lambda left, right: F.concat(left, F.lit(" "), right),
        ),
    )
