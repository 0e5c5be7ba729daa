"""Exact integer and decimal arithmetic that avoids floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when

from skyledger.functions.columns import ColumnOrName, to_column


def truncating_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", to_column(dividend), lit(divisor))


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity so buckets have equal width."""
    dividend = to_column(dividend)
    return truncating_div(dividend - pmod(dividend, lit(divisor)), divisor)


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide integers to two decimal places, rounding half away from zero; null if `divisor` is 0."""
    dividend = to_column(dividend).cast("decimal(30,0)")
    divisor = to_column(divisor).cast("decimal(20,0)")
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    hundredths = truncating_div(
        dividend * 200 + rounding_offset, when(divisor != 0, divisor * 2)
    )
    return (hundredths.cast("decimal(20,0)") / 100).cast("decimal(20,2)")
