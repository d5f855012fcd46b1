"""Text clean-up on Columns, Unicode-aware and fully JVM-side.

Spark's ``trim`` removes only ASCII spaces, so a marker such as tab+``IN`` or ``In`` followed by a
no-break space would survive it. These helpers strip every Unicode White_Space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a Java regex class: tab, LF, VT, FF, CR, space,
# NEL, no-break space, Ogham space mark, en quad through hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_SPACE = "[\\t\\n\\u000B\\f\\r \\u0085\\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"

# The same characters as a plain set, for ``btrim`` (a character-set trim, much cheaper than a regex).
UNICODE_SPACE_CHARS = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_SPACE_CHARS))


def normalize_text(c: Column | str) -> Column:
    """Strip surrounding Unicode white space and lower-case (Unicode-aware, so Cyrillic folds)."""
    return F.lower(strip_space(c))


def collapse_space(c: Column | str) -> Column:
    """Collapse inner runs of Unicode white space to one space and strip the ends."""
    return F.regexp_replace(strip_space(c), f"{UNICODE_SPACE}+", " ")


def text_or_empty(c: Column | str, strip: bool = True) -> Column:
    """Missing text becomes ``""``; optionally stripped of surrounding Unicode white space."""
    value = strip_space(c) if strip else _col(c)
    return F.coalesce(value, F.lit(""))
