"""Column expressions shared by the operators."""

from rateweave.functions.expressions import (
    DECIMAL_PATTERN,
    Axis,
    USER_AXIS,
    ITEM_AXIS,
    decimal_or_null,
    is_blank,
    latest_value,
    pearson_weight,
    split_fields,
)

__all__ = [
    "DECIMAL_PATTERN",
    "Axis",
    "USER_AXIS",
    "ITEM_AXIS",
    "decimal_or_null",
    "is_blank",
    "latest_value",
    "pearson_weight",
    "split_fields",
]
