"""Sentence splitting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes by default: the ASCII
# controls tab, newline, vertical tab, form feed, carriage return, the
# separators U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sentence_pieces(text: Column) -> Column:
    """Non-empty stripped pieces of ``text`` split at every '.'.

    Only '.' splits (so '3.14' is cut and '!' or '?' are not boundaries),
    inner newlines stay, and each piece loses the leading and trailing
    whitespace Python's ``strip()`` removes.  NULL text gives NULL.
    """
    pieces = F.transform(F.split(text, r"\.", -1), lambda p: F.btrim(p, F.lit(PY_WHITESPACE)))
    return F.filter(pieces, lambda p: p != F.lit(""))
