"""Labels derived from pairs of values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trend_label(previous: Column, current: Column) -> Column:
    """INCREASING / DECREASING / STABLE; NULL without a previous value.

    A NULL current value after a non-NULL previous one is STABLE.
    """
    return (F.when(previous.isNull(), F.lit(None).cast("string"))
            .when(previous < current, F.lit("INCREASING"))
            .when(previous > current, F.lit("DECREASING"))
            .otherwise(F.lit("STABLE")))
