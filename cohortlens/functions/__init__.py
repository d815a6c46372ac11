"""Column expressions shared by every operator. All are built from Spark's own functions,
so they stay inside whole-stage code generation."""

from cohortlens.functions.missing import MISSING_MARKERS, is_missing, null_if_missing
from cohortlens.functions.age import parse_age, parse_decimal, age_band, AGE_BANDS, BAND_NAMES
from cohortlens.functions.dates import parse_mdy_date
from cohortlens.functions.flags import flag_set
from cohortlens.functions.percent import round_percent, format_percent
from cohortlens.functions.cohort import COHORT_NAMES, cohort_of, cohort_filter

__all__ = [
    "MISSING_MARKERS", "is_missing", "null_if_missing",
    "parse_decimal", "age_band", "AGE_BANDS", "BAND_NAMES",
    "parse_mdy_date", "flag_set", "round_percent", "format_percent",
    "COHORT_NAMES", "cohort_of", "cohort_filter",
]
