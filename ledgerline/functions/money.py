"""Money types.

Amounts are decimals, never binary floats, so sums do not depend on the order Spark adds them in. Landing and staging
money is DECIMAL(28,10): ten places keep every amount the cost API returns, and 28 digits leave room for subtraction
without losing a place. Sums widen to DECIMAL(38,10). Raw inputs arrive as DECIMAL(18,6).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(28, 10)
SUM_MONEY = T.DecimalType(38, 10)
RAW_MONEY = T.DecimalType(18, 6)
RAW_SUM = T.DecimalType(28, 6)


def money(c: Column | str) -> Column:
    return F.col(c).cast(MONEY) if isinstance(c, str) else c.cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Sum that skips NULLs, NULL when every value is NULL, as DECIMAL(38,10)."""
    return F.sum(c).cast(SUM_MONEY)


def sum_raw(c: Column | str) -> Column:
    """Sum of raw DECIMAL(18,6) amounts as DECIMAL(28,6)."""
    return F.sum(c).cast(RAW_SUM)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


_SUM_OPERAND = T.DecimalType(37, 10)


def money_minus(a: Column, b: Column) -> Column:
    """a - b for summed money without losing the tenth place.

    Adding two DECIMAL(38,10) values needs 39 digits, which Spark would fit by dropping a decimal place; totals stay
    far below 10^27, so narrowing both sides to 37 digits first is exact.
    """
    return (a.cast(_SUM_OPERAND) - b.cast(_SUM_OPERAND)).cast(SUM_MONEY)


def money_plus(a: Column, b: Column) -> Column:
    return (a.cast(_SUM_OPERAND) + b.cast(_SUM_OPERAND)).cast(SUM_MONEY)
