"""Text cleaning and tokenising as Spark column expressions.

All patterns are Java regular expressions evaluated inside the JVM, so the
whole cleaning chain stays in whole-stage generated code.  The character
classes are spelled so that they agree with Python's Unicode-aware ``\\w``,
``\\s`` and ``\\d``: Java's own ``\\s`` and ``\\w`` are ASCII-only by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that break line- and tab-oriented files: carriage return, line
# feed, tab and backslash become a space; the double quote is deleted.
UNSAFE_CHARS = "\r\n\t\\\""
UNSAFE_REPLACEMENT = "    "

# Whitespace: Unicode White_Space plus the information separators U+001C-U+001F.
WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"

# A mention or link: '@', 'htt://', 'http://', 'https://' or 'www' followed by
# at least one non-whitespace character, up to the next whitespace.
NOISE_PATTERN = r"(?:@|htt(?:ps?)?://|www)[^" + WHITESPACE_CLASS + r"]+"

# Any character that is neither a letter, a number, '_' nor whitespace.
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_" + WHITESPACE_CLASS + r"]"

# Decimal digits and the hyphen.
DIGIT_PATTERN = r"[\p{Nd}-]"

# A token is a maximal run of non-whitespace characters.
TOKEN_PATTERN = r"[^" + WHITESPACE_CLASS + r"]+"

# A search word is a maximal run of letters, numbers and '_'.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_text(c: Column | str) -> Column:
    """CR, LF, tab and backslash each become one space; '"' is deleted.

    Nothing else changes, so a CR LF pair gives two spaces and the result is
    safe to write as one line of a tab-separated file.  Idempotent.
    """
    return F.translate(_col(c), UNSAFE_CHARS, UNSAFE_REPLACEMENT)


def strip_mentions_urls(c: Column | str) -> Column:
    """Delete mentions and links with the rest of their word (case-sensitive)."""
    return F.regexp_replace(_col(c), NOISE_PATTERN, "")


def blank_punctuation(c: Column | str) -> Column:
    """Replace each character that is not a word character or whitespace by a space."""
    return F.regexp_replace(_col(c), PUNCTUATION_PATTERN, " ")


def strip_digits(c: Column | str) -> Column:
    """Delete decimal digits and hyphens."""
    return F.regexp_replace(_col(c), DIGIT_PATTERN, "")


def lower_text(c: Column | str) -> Column:
    """Lower-case with full Unicode rules."""
    return F.lower(_col(c))


def clean_text(c: Column | str) -> Column:
    """The scoring clean-up: mentions and links, punctuation, digits, then case."""
    return lower_text(strip_digits(blank_punctuation(strip_mentions_urls(c))))


def tokenize(c: Column | str) -> Column:
    """Split cleaned text into its maximal non-whitespace runs (an array, never null for a string)."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def text_tokens(c: Column | str) -> Column:
    """Tokens of a post text: ``tokenize(clean_text(text))``."""
    return tokenize(clean_text(c))


def search_words(c: Column | str) -> Column:
    """Distinct lower-cased words (letters, numbers, '_') of a text, for keyword search."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0))


def query_words(c: Column | str) -> Column:
    """Distinct lower-cased whitespace-separated words of a search query."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(TOKEN_PATTERN), 0))


def matchable(c: Column) -> Column:
    """True when a dictionary string survives post cleaning as exactly one token equal to itself.

    Upper case, padding, inner spaces, digits, '-' or punctuation make a
    string unmatchable: no cleaned word of a post can ever equal it.
    """
    toks = text_tokens(c)
    return F.coalesce(c.isNotNull() & (F.size(toks) == 1) & (toks[0] == c), F.lit(False))
