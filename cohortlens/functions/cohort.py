"""Manufacturer cohorts.

A vaccine row belongs to a cohort by its stored manufacturer name, compared case-sensitively:
``MODERNA`` and ``JANSSEN`` exactly, and every name starting with ``PFIZER`` (which includes
makers of other Pfizer vaccines). The vaccine type is not tested here; callers that want only
COVID-19 rows filter on ``VAX_TYPE`` themselves.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COHORT_NAMES = ("moderna", "janssen", "pfizer")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cohort_of(manu="VAX_MANU") -> Column:
    """Cohort name of a manufacturer, or NULL for manufacturers outside the three cohorts."""
    m = _col(manu)
    return (F.when(m == "MODERNA", F.lit("moderna"))
            .when(m == "JANSSEN", F.lit("janssen"))
            .when(m.startswith("PFIZER"), F.lit("pfizer")))


def cohort_filter(manu="VAX_MANU") -> Column:
    """The cohort rule written on the stored column itself, so Parquet can push it down."""
    m = _col(manu)
    return m.isin("MODERNA", "JANSSEN") | m.startswith("PFIZER")
