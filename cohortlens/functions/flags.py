"""Yes/no flags. A flag is set only when its text is exactly ``"Y"``: ``"y"``, ``" Y"``,
``"N"`` and NULL are all unset."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_set(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit("Y"))
