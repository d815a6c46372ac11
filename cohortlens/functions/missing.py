"""Missing-value markers.

Report files are often loaded with pandas before they reach Spark, and pandas turns a fixed
set of tokens into NaN. We treat exactly those tokens (plus NULL) as missing so that a table
loaded either way gives the same answers. The comparison is exact: no trimming, no case
folding, so ``" "`` and ``"nan "`` are ordinary text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tokens pandas reads as missing by default (pandas 2.x ``read_csv``), plus the empty string.
MISSING_MARKERS = (
    "", "NaN", "nan", "-NaN", "-nan", "NA", "N/A", "n/a", "NULL", "null", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """True when the value is NULL or one of the missing markers; never NULL itself."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_MARKERS)


def is_marker(c) -> Column:
    """True for a non-NULL value that is one of the textual missing markers."""
    c = _col(c)
    return c.isNotNull() & c.isin(*MISSING_MARKERS)


def null_if_missing(c) -> Column:
    """The value itself, or NULL when it is a missing marker."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_MARKERS), c)
