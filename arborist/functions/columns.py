"""Scalar column expressions.

Each helper returns a Column made of built-in functions, so it stays inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_hash(id_col, seed: int = 100) -> Column:
    """A number in [0, 1) fixed by (seed, id): the first 8 hex digits of
    MD5('<seed>:<id>') read as an unsigned integer, divided by 2^32.

    Unlike ``randomSplit`` or ``sampleBy`` it does not depend on partitioning
    or row order, and any SQL engine with MD5 computes the same value.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(4294967296.0)


def vector_element(vector_col, index: int) -> Column:
    """Element ``index`` (0-based) of an ML vector column, null when out of range."""
    return F.get(vector_to_array(_col(vector_col)), index)


def squared_difference(x, y) -> Column:
    """(x - y)^2."""
    d = _col(x) - _col(y)
    return d * d


def plain_decimal(x) -> Column:
    """Shortest plain decimal text of a double: 9.5, 24, 0.25, never 1.0E7.

    The shortest round-trip digits come from the double-to-string cast; a
    decimal round trip removes any exponent and trailing zeros. Values too
    large for a decimal keep the plain cast.
    """
    as_text = _col(x).cast("string")
    fixed = as_text.try_cast("decimal(38,18)").cast("string")
    stripped = F.regexp_replace(fixed, r"\.?0+$", "")
    stripped = F.when(stripped.isin("", "-"), F.lit("0")).otherwise(stripped)
    return F.coalesce(stripped, as_text)
