"""Company name normalization. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Nordic legal-form suffixes, in the order they are stripped from a name.
LEGAL_SUFFIXES = ("as", "asa", "ab", "oy", "oyj")

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PARENTHETICAL_PATTERN = r"(?U)(?<!\s)\s*+\([^)]*+\)"
_LEGAL_SUFFIX_PATTERN = (
    "(?= )" + "".join(f"(?: {suffix})?" for suffix in reversed(LEGAL_SUFFIXES)) + r"\z"
)


def strip(text: Column | str) -> Column:
    """Strip surrounding whitespace, including the tabs and no-break spaces that `trim` leaves."""
    return btrim(text, lit(WHITE_SPACE))


def clean_name(name: str) -> Column:
    """Normalize a name for exact matching.

    Remove parentheticals like '(51%)', strip whitespace and lowercase. Null becomes ''.
    """
    text = coalesce(name, lit(""))
    # Few names have a parenthetical, and checking for '(' is much cheaper than running the regex.
    cleaned = when(
        text.contains("("), regexp_replace(text, _PARENTHETICAL_PATTERN, "")
    ).otherwise(text)
    return lower(strip(cleaned))


def bare_name(name: Column | str) -> Column:
    """Lowercase a name and strip its legal-form suffixes.

    Each suffix is tried once, in order: 'Foo Oy AB' gives 'foo', but 'Foo AB Oy' gives 'foo ab'.
    """
    return strip(regexp_replace(lower(name), _LEGAL_SUFFIX_PATTERN, ""))


def match_key(name: Column | str) -> Column:
    """Build a fuzzy-match key: replace non-alphanumerics with spaces, lowercase and trim."""
    return trim(lower(regexp_replace(name, r"[^ \p{L}\p{N}]", " ")))


def as_orgnr(number: str) -> Column:
    """Parse a registry number as a bigint `orgnr`; return null unless it is 1 to 18 digits."""
    return regexp_extract(number, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")
