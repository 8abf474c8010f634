"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation and never calls Python per row.
"""

from marketbars.functions.numeric import (
    exact_mean,
    is_number,
    nan_to_null,
    trunc4,
    try_ratio,
)
from marketbars.functions.timefmt import (
    WEEKDAY_LABELS,
    day_label,
    epoch_millis,
    epoch_seconds,
    iso_weekday,
    minute_label,
    shifted_by_zone,
    weekday_label,
)
from marketbars.functions.lines import (
    DECIMAL_NUMBER,
    EPOCH_DIGITS,
    is_decimal_number,
    split_fields,
)

__all__ = [
    "DECIMAL_NUMBER",
    "EPOCH_DIGITS",
    "WEEKDAY_LABELS",
    "day_label",
    "epoch_millis",
    "epoch_seconds",
    "exact_mean",
    "is_decimal_number",
    "is_number",
    "iso_weekday",
    "minute_label",
    "nan_to_null",
    "shifted_by_zone",
    "split_fields",
    "trunc4",
    "try_ratio",
    "weekday_label",
]
