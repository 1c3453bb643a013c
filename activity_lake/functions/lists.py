"""Lists packed into one string with the separator ``", "``.

The split is exact: no trimming, ``a,b`` is one item, repeated items stay, an
empty string is one empty item and a trailing separator ends in an empty item.
A NULL string holds no items.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def split_list(packed: str | Column) -> Column:
    """ARRAY<STRING> of the items of a packed list; NULL stays NULL."""
    c = F.col(packed) if isinstance(packed, str) else packed
    # The separator holds no regex metacharacters; limit -1 keeps trailing empty items.
    return F.split(c, SEPARATOR, -1)


def explode_list(packed: str | Column) -> Column:
    """One row per item; a NULL list gives no row (not an outer explode)."""
    return F.explode(split_list(packed))
