"""Text repair expressions.

Only U+0020 spaces count as padding: tabs and no-break spaces are data and
are kept, which is what Spark's ``trim`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "Unknown"
UNSPECIFIED_EVENT = "Unspecified"

# Runs of Unicode white space: ASCII white space, next line, no-break space,
# ogham space, the en/em/thin spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITE_SPACE_RUN = r"[\s\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def normalize_name(c: str | Column) -> Column:
    """Trim spaces, then capitalise each space-separated word.

    The rest of each word is lower-cased, so ``o'brien jean-luc`` becomes
    ``O'brien Jean-luc``; accented letters follow Unicode case rules.
    """
    return F.initcap(F.trim(_col(c)))


def fill_null(c: str | Column, default: str) -> Column:
    """Replace NULL by a default and leave every other value as it is."""
    return F.coalesce(_col(c), F.lit(default))


def trim_or_default(c: str | Column, default: str) -> Column:
    """Trim spaces, or give the default when the value is NULL.

    An all-space value trims to the empty string, not to the default.
    """
    return F.coalesce(F.trim(_col(c)), F.lit(default))


def folded(c: str | Column) -> Column:
    """Case- and outer-space-insensitive form used to compare labels."""
    return F.lower(F.trim(_col(c)))


def person_match_key(c: str | Column) -> Column:
    """Name form for matching people across registrations.

    Outer white space (no-break spaces included) is removed, inner runs of
    white space collapse to one space and letters are lower-cased.
    """
    spaced = F.regexp_replace(_col(c), WHITE_SPACE_RUN, " ")
    return F.lower(F.trim(spaced))
