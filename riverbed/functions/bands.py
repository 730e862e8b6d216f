"""Age bands used by the rental demographics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands, checked in this order; every other age (NULL included) is "under 18".
AGE_BANDS = [("18-30", 18, 30), ("31-40", 31, 40), ("41-50", 41, 50)]
OLDEST_BAND = ("51+", 51)
DEFAULT_BAND = "under 18"


def age_group(age: Column) -> Column:
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    label, low = OLDEST_BAND
    return expr.when(age >= low, F.lit(label)).otherwise(F.lit(DEFAULT_BAND))
