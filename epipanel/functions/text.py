"""Name cleaning for jurisdictions, counties and countries.

All cleaners run inside the JVM (``lower`` and ``regexp_replace``), so they
stay within whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that CSV feeds use for "missing" (the common pandas defaults);
# matched exactly and case-sensitively.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Country spellings mapped to one canonical name, applied after clean_name.
# Exact matches:
COUNTRY_ALIASES = {
    "congo (brazzaville)": "congo",
    "czechia": "czech republic",
    "congo (kinshasa)": "dr congo",
    "democratic republic of congo": "dr congo",
    "cote d'ivoire": "ivory coast",
    "burma": "myanmar",
    "korea, south": "south korea",
    "us": "united states",
}
# Substring rule: any cleaned name containing the key becomes the value.
COUNTRY_CONTAINS = {"taiwan": "taiwan"}
# Jurisdiction code aliases (the city feed reports under its own code).
STATE_ALIASES = {"nyc": "ny"}

# Whitespace of any Unicode kind, including the information separators
# \x1c-\x1f that Python's str.strip also removes.
_SPACES = (
    "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def null_tokens(x: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Null out exact missing-value tokens; other text is kept as is."""
    c = _col(x)
    return F.when(~c.isin(*tokens), c)


def strip_spaces(x: Column | str) -> Column:
    """Text without outer whitespace of any kind."""
    return F.btrim(_col(x), F.lit(_SPACES))


def clean_name(x: Column | str) -> Column:
    """Lower-case, drop ``[...]`` notes, ``†`` and ``(more)``, strip outer whitespace.

    The removals run in that order; inner spaces are kept as they are.  Names are
    cleaned in every row of every feed, so only those with a note take a regular expression.
    """
    c = F.lower(_col(x))
    c = F.when(c.contains("["), F.regexp_replace(c, r"\[[^\]]*\]", "")).otherwise(c)
    for mark in ("†", "(more)"):
        c = F.replace(c, F.lit(mark), F.lit(""))
    return strip_spaces(c)


def apply_aliases(
    c: Column,
    exact: Mapping[str, str],
    contains: Mapping[str, str] | None = None,
) -> Column:
    """Map an already cleaned name through exact aliases, then substring rules.

    No alias produces text that another rule would match again, so the rules
    read the cleaned name directly; a substring rule overrides an exact one.
    """
    out = c
    if exact:
        chain = None
        for raw, target in exact.items():
            chain = (F.when(c == raw, F.lit(target)) if chain is None
                     else chain.when(c == raw, F.lit(target)))
        out = chain.otherwise(c)
    for needle, target in (contains or {}).items():
        out = F.when(c.contains(needle), F.lit(target)).otherwise(out)
    return out


def canonical_state(x: Column | str, aliases: Mapping[str, str] = STATE_ALIASES) -> Column:
    """clean_name, then jurisdiction code aliases (``nyc`` -> ``ny``)."""
    return apply_aliases(clean_name(x), aliases)


def canonical_country(
    x: Column | str,
    aliases: Mapping[str, str] = COUNTRY_ALIASES,
    contains: Mapping[str, str] = COUNTRY_CONTAINS,
) -> Column:
    """clean_name, then the country aliases; a null name stays null."""
    return apply_aliases(clean_name(x), aliases, contains)
