"""Deterministic hashing of ids: experiment arms, user samples, stand-in factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last hex digits of an even MD5 digest.
_EVEN_HEX = ["0", "2", "4", "6", "8", "a", "c", "e"]


def arm_of(user_id: Column) -> Column:
    """'A' when the MD5 of the UTF-8 id, read as an unsigned integer, is even."""
    last = F.substring(F.md5(user_id), 32, 1)
    return F.when(user_id.isNull(), F.lit(None).cast("string")).when(
        last.isin(*_EVEN_HEX), F.lit("A")).otherwise(F.lit("B"))


def md5_prefix_int(value: Column, hex_digits: int) -> Column:
    """Integer value of the first ``hex_digits`` hex digits of MD5(value)."""
    return F.conv(F.substring(F.md5(value), 1, hex_digits), 16, 10).cast("long")


def in_user_sample(user_id: Column, fraction: float) -> Column:
    """Stable user sample: first 8 hex digits of MD5 / 2^32 below ``fraction``."""
    return (md5_prefix_int(user_id, 8) / F.lit(4294967296.0)) < F.lit(fraction)
