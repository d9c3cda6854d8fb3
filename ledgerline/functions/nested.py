"""Expressions over a row's own arrays: the credits and labels of a GCP export row.

Higher-order functions keep these correlated lookups inside the row, so no subquery, explode or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import MONEY

COMMITTED_USAGE_DISCOUNT = "COMMITTED_USAGE_DISCOUNT"


def credit_sum(credits: Column, credit_type: str = COMMITTED_USAGE_DISCOUNT) -> Column:
    """Sum of the amounts of credits of one exact type, skipping NULL amounts.

    NULL, not 0, when the array is NULL or holds no such credit with an amount.
    """
    matching = F.filter(credits, lambda c: (c["type"] == F.lit(credit_type)) & c["amount"].isNotNull())
    return F.aggregate(
        matching,
        F.lit(None).cast(MONEY),
        lambda acc, c: (F.coalesce(acc, F.lit(0).cast(MONEY)) + c["amount"]).cast(MONEY),
    )


def all_credit_sum(credits: Column, dtype) -> Column:
    """Sum of every non-NULL credit amount of any type; 0 when there is none."""
    return F.aggregate(
        credits,
        F.lit(0).cast(dtype),
        lambda acc, c: (acc + F.coalesce(c["amount"], F.lit(0).cast(dtype))).cast(dtype),
    )


def first_label_value(labels: Column, key: str) -> Column:
    """The value of the first label, in array order, whose key equals ``key`` exactly; NULL when there is none."""
    return F.get(F.filter(labels, lambda item: item["key"] == F.lit(key)), 0)["value"]


def exact_text(c: Column, dtype: T.DataType) -> Column:
    """Text that two values of a type share only if they are equal; NULL equals NULL and differs from anything empty."""
    if isinstance(dtype, T.StructType):
        text = F.concat(F.lit("("), *(exact_text(c[f.name], f.dataType) for f in dtype.fields))
    elif isinstance(dtype, T.ArrayType):
        text = F.concat(F.size(c).cast("string"), F.lit(":"), F.array_join(F.transform(c, lambda item: exact_text(item, dtype.elementType)), ""))
    elif isinstance(dtype, T.StringType):
        text = F.concat(F.octet_length(c).cast("string"), F.lit(":"), c)
    elif isinstance(dtype, T.TimestampType):
        text = F.concat(F.unix_micros(c).cast("string"), F.lit(";"))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.concat((c + F.lit(0.0)).cast("string"), F.lit(";"))  # -0.0 equals 0.0
    else:
        text = F.concat(c.cast("string"), F.lit(";"))
    return F.when(c.isNull(), F.lit("n")).otherwise(text)


def digest(c: Column, dtype: T.DataType) -> Column:
    """SHA-256 of a value's exact text, as 32 bytes: a short stand-in for comparing wide values."""
    return F.unhex(F.sha2(exact_text(c, dtype), 256))
