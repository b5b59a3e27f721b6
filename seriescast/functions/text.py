"""String normalisation for hand-keyed register fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalise_code(c) -> Column:
    """Trim surrounding white space and upper-case; null stays null."""
    return F.upper(_strip(c))


def title_first(c) -> Column:
    """Trim, lower-case, and upper-case only the first letter (' north' -> 'North')."""
    s = F.lower(_strip(c))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30))
