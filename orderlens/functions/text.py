"""Text helpers: missing-value tokens, Unicode white space and header names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that landed files use for "no value"; matched exactly, case and padding included.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Code points with the Unicode White_Space property: ASCII tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space, ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_missing_tokens(c: Column) -> Column:
    """Null a text value that is exactly one of MISSING_TOKENS."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_whitespace(c: Column) -> Column:
    """Remove Unicode white space from both ends; inner white space is kept."""
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_header(name: str) -> str:
    """Trim, lower-case, turn spaces into '_', then drop anything outside [a-z0-9_]."""
    cleaned = name.strip(WHITESPACE).lower().replace(" ", "_")
    return re.sub(r"[^a-z0-9_]", "", cleaned)


def normalize_headers(names: list[str]) -> list[str]:
    """Normalize every header; later collisions get '_2', '_3', ... in file order."""
    out: list[str] = []
    seen: dict[str, int] = {}
    taken: set[str] = set()
    for name in names:
        base = normalize_header(name)
        candidate = base
        if candidate in taken:
            k = seen.get(base, 1)
            while True:
                k += 1
                candidate = f"{base}_{k}"
                if candidate not in taken:
                    break
            seen[base] = k
        taken.add(candidate)
        out.append(candidate)
    return out
