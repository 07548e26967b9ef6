"""Text cleaning for CSV headers and values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values that mean NULL in a CSV drop, besides the empty field.
NULL_TOKENS = ("NA", "NULL", "nan")

_WS = re.compile(r"\s+")


def normalize_header_name(name: str) -> str:
    """Trim a header name and collapse inner white-space runs to one space."""
    return _WS.sub(" ", name.strip())


def nullify_tokens(c: Column) -> Column:
    """Empty text and the NULL tokens become NULL; everything else is kept as sent."""
    return F.when(c.isin("", *NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def plain_value(c: Column, want: T.DataType) -> Column:
    """Text as a value of its type; NULL unless it is a plain number or ``yyyy-MM-dd`` date."""
    plain = {T.DateType: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", T.DecimalType: r"^[+-]?[0-9]+(\.[0-9]+)?\z",
             T.LongType: r"^[+-]?[0-9]+\z"}.get(type(want))
    return (F.when(c.rlike(plain), c) if plain else c).try_cast(want)
