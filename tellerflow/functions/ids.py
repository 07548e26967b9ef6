"""Prefixed business IDs such as ``CUST000123`` or ``BR1000``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_suffix(c: Column, prefix: str) -> Column:
    """Integer after ``prefix`` when the rest is digits only, else NULL."""
    digits = F.regexp_extract(c, "^" + prefix + "([0-9]+)\\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def format_id(prefix: str, n: Column, width: int) -> Column:
    """``prefix`` followed by ``n`` zero-padded to at least ``width`` digits, never truncated."""
    return F.format_string(prefix + "%0" + str(width) + "d", n.cast("bigint"))
