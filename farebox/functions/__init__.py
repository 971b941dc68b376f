"""Column expressions shared by the models, loaders and queries.

All of them return ``pyspark.sql.Column`` built from built-in functions, so
they stay inside whole-stage code generation and never run Python per row.
"""

from farebox.functions.codes import (
    NULL_KEY_MARKER,
    PAYMENT_DESCRIPTIONS,
    as_text,
    id_to_int,
    payment_description,
    surrogate_key,
)
from farebox.functions.durations import (
    epoch_seconds,
    minutes_crossed,
    utc_instant,
    whole_hours,
    whole_seconds,
)

__all__ = [
    "NULL_KEY_MARKER",
    "PAYMENT_DESCRIPTIONS",
    "as_text",
    "id_to_int",
    "payment_description",
    "surrogate_key",
    "epoch_seconds",
    "minutes_crossed",
    "utc_instant",
    "whole_hours",
    "whole_seconds",
]
