"""Column expressions shared by the operators; all are built-in Spark functions."""

from arborist.functions.columns import (
    plain_decimal,
    squared_difference,
    unit_hash,
    vector_element,
)

__all__ = ["plain_decimal", "squared_difference", "unit_hash", "vector_element"]
