"""Code lookups, integer parsing, canonical text and hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payment type codes and their descriptions; any other code, and NULL,
# is described as "EMPTY".
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"

# Text that stands for a NULL field inside a surrogate key.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"

# An ID counts as an integer when its trimmed text is an optional sign and digits.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# A cast alone would also take '5d', 'NaN' or '0x1p3' for numbers.
_NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_to_int(c: str | Column) -> Column:
    """Integer value of an ID held as text, else NULL.

    ``' 7'`` gives 7; ``'12.0'``, ``''``, ``'x'`` and NULL give NULL, and so
    does a number too large for a bigint.
    """
    trimmed = F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def typed_text(c: str | Column, data_type: T.DataType) -> Column:
    """Value of a text field as ``data_type``; NULL if it isn't written as one.

    Times are ``yyyy-MM-dd HH:mm:ss``, numbers decimal, with or without an
    exponent. Strings stay as they are.
    """
    c = _col(c)
    if isinstance(data_type, T.StringType):
        return c
    written = _TIMESTAMP_TEXT if isinstance(data_type, T.TimestampNTZType) else _NUMBER_TEXT
    return F.when(c.rlike(written), c.try_cast(data_type))


def payment_description(code: str | Column) -> Column:
    """Description of a payment type code; anything unmapped is 'EMPTY'."""
    code = _col(code)
    out = None
    for key, text in PAYMENT_DESCRIPTIONS.items():
        out = F.when(code == key, text) if out is None else out.when(code == key, text)
    return out.otherwise(PAYMENT_OTHER)


def as_text(c: str | Column, data_type: T.DataType) -> Column:
    """Canonical text of a value, used for hash keys and reports.

    Strings are unchanged, integers print in decimal, timestamps as
    ``yyyy-MM-dd HH:mm:ss``, fractional numbers with exactly two decimals
    (``-0.0`` prints as ``0.00``). NULL stays NULL.
    """
    c = _col(c)
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT_FORMAT)
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.DoubleType, T.FloatType, T.DecimalType)):
        return c.try_cast("decimal(38,2)").cast("string")
    return c.cast("string")


def surrogate_key(df_schema: T.StructType, *names: str) -> Column:
    """Hex MD5 of the named fields as text joined by '-', NULL as a marker."""
    parts = [
        F.coalesce(as_text(n, df_schema[n].dataType), F.lit(NULL_KEY_MARKER)) for n in names
    ]
    return F.md5(F.concat_ws("-", *parts))


def hash_text(df_schema: T.StructType, names: list[str], separator: str = "") -> Column:
    """Concatenated canonical text of fields, NULL as the empty string."""
    parts = [F.coalesce(as_text(n, df_schema[n].dataType), F.lit("")) for n in names]
    return F.concat_ws(separator, *parts)
