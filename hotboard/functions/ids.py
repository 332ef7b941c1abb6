"""Room ids are stored as signed 32-bit values and read as unsigned."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def unsigned32(col: Column) -> Column:
    """Widen a signed 32-bit id to its unsigned value (-1 gives 4294967295).

    Null stays null; non-negative values are unchanged.
    """
    return F.when(col < 0, col + F.lit(TWO_POW_32)).otherwise(col)
