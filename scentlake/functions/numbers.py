"""Numeric expressions that return null for undefined results instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values this close to a threshold count as meeting it, so floating-point error cannot affect the result.
TOLERANCE = 1e-9


def rounded(value: Column, decimals: int) -> Column:
    """Round a double to `decimals` places by scaling, rounding half to even, and scaling back."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale


def finite(value: Column) -> Column:
    """Replace infinities and NaN with null."""
    # Infinity times zero is NaN. Avoiding a conditional lets Spark evaluate an expensive expression only once.
    return F.nanvl(value + value * 0.0, F.lit(None))


def array_median(sorted_values: Column) -> Column:
    """Return the median of a small, already sorted array."""
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
