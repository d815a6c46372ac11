"""Dates stored as ``MM/DD/YYYY`` text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def parse_mdy_date(c) -> Column:
    """A DateType value for real ``MM/DD/YYYY`` dates; NULL for missing, malformed or impossible
    dates such as ``02/30/2021``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(MDY_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))
