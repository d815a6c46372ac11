"""Percentages as the dashboard shows them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_percent(num, den) -> Column:
    """``num / den * 100`` rounded half-to-even to two decimals, the way NumPy rounds a float:
    scale by 100, round to the nearest integer (ties to even), scale back. 1/32 gives 3.12.
    NULL when ``den`` is 0 or NULL."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    pct = F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)
    return F.rint(pct * F.lit(100.0)) / F.lit(100.0)


def format_percent(pct) -> Column:
    """Shortest decimal text of a double with at least one decimal, then ``%``: ``25.0%``."""
    pct = F.col(pct) if isinstance(pct, str) else pct
    return F.concat(pct.cast("string"), F.lit("%"))
