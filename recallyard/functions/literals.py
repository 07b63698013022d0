"""Convert Python values to Spark literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, split


def long_array(values: Iterable[int]) -> Column:
    """Build a constant `array<bigint>` column.

    `F.lit` makes one JVM call per list element. This sends a single string instead, which the
    optimizer constant-folds into the same array.
    """
    text = ",".join(map(str, values))
    return (split(lit(text), ",") if text else array()).cast("array<bigint>")
