"""Whole-year ages and age bands.

Ages arrive as text such as ``"45.0"``, ``"14.5"``, ``" 7"``, ``"NaN"`` or ``"abc"``. An age is
the trimmed text read as a decimal number and truncated toward zero; anything that is not a
plain decimal number gives NULL. Truncation is done on the text itself (sign plus the digits
before the point) so no binary rounding can move ``"14.99999999999999999"`` up to 15.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Inclusive year ranges of the dashboard's age groups; ``None`` means no upper bound.
AGE_BANDS = (
    ("children", 1, 14),
    ("youth", 15, 24),
    ("adults", 25, 64),
    ("seniors", 65, None),
)
BAND_NAMES = tuple(name for name, _, _ in AGE_BANDS)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Trimmed text read as a decimal number (as a double); NULL when it is not one."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_age(c) -> Column:
    """Trimmed text read as a decimal and truncated toward zero, as an int; NULL if unreadable.

    Two regular expressions per value: one validates, one takes the whole-number digits
    (prefixed with ``0`` so ``".5"`` reads as 0 and an overflow still gives NULL). Callers
    that test the age more than once should project it into a column first.
    """
    t = F.trim(_col(c))
    digits = F.concat(F.lit("0"), F.regexp_extract(t, r"^[+-]?([0-9]*)", 1))
    sign = F.when(t.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.when(t.rlike(DECIMAL_PATTERN), digits.try_cast("int") * sign)


def age_band(age, bands=AGE_BANDS) -> Column:
    """The name of the band holding a whole-year age; NULL outside every band."""
    age = _col(age)
    expr = None
    for name, lo, hi in bands:
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
