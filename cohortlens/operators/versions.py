"""Choosing the latest version of each report.

The latest row of a report is the one with the latest ``TODAYS_DATE`` (missing or invalid
dates are oldest); rows tied on the date are ordered by their columns left to right as text,
NULL lowest. That is a total order on distinct rows, so the choice does not depend on which
batch a row arrived in or in what order -- merging is associative, commutative and
idempotent. It is one ``max`` over a struct, which Spark aggregates partially on every task
before the shuffle, so a report with very many versions costs no more than one with two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_mdy_date
from cohortlens.sources.schemas import REPORT_COLUMNS


def latest_versions(reports: DataFrame, key: str = "VAERS_ID", columns=REPORT_COLUMNS,
                    date_col: str = "TODAYS_DATE", pick=F.max) -> DataFrame:
    """One row per ``key``: its latest version, values copied unchanged. ``pick=F.min`` gives the
    oldest one.

    The aggregated struct is the sort key itself -- the parsed date, then every column as
    text in table order -- so each row is carried once; non-text columns are cast back from
    their text, which round-trips exactly for integers.
    """
    types = dict(reports.dtypes)
    others = [c for c in columns if c != key]
    order = F.struct(parse_mdy_date(date_col).alias("k_date"),
                     *[(F.col(c) if types[c] == "string" else F.col(c).cast("string")).alias(c)
                       for c in others])
    latest = reports.groupBy(key).agg(pick(order).alias("latest"))
    return latest.select(*[
        F.col(key) if c == key else
        (F.col(f"latest.{c}") if types[c] == "string" else F.col(f"latest.{c}").cast(types[c])).alias(c)
        for c in columns])
