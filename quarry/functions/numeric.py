"""Numeric parsing and scoring expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Unicode white space, spelled out so that the same class works in every engine.
WHITE_SPACE = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


# The same characters as a plain string, for character-set trimming.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def strip_space(text: Column) -> Column:
    """Trim every kind of white space (tabs and line breaks too) from both ends."""
    return F.btrim(text, F.lit(WHITE_SPACE_CHARS))


def is_blank(text: Column) -> Column:
    """True for null or a string made only of white space."""
    return text.isNull() | (strip_space(text) == "")


def decimal_value(text: Column) -> Column:
    """The text, trimmed, as a double when it is a finite decimal number, else null."""
    trimmed = strip_space(text)
    parsed = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(~F.isnan(parsed) & (F.abs(parsed) != F.lit(float("inf"))), parsed)


def dampened_zscore(value: Column, mean: Column, std: Column) -> Column:
    """log10(1 + max(0, (v - m) / s)); when s is null or 0, or m is null, the
    fallback is log10(1 + v) (0 for v = 0); a null value scores 0."""
    v = value.cast("double")
    fallback = F.when(v == 0, F.lit(0.0)).otherwise(F.log10(v + 1))
    regular = F.log10(F.lit(1.0) + F.greatest(F.lit(0.0), (v - mean) / std))
    return (F.when(v.isNull(), F.lit(0.0))
            .when(std.isNull() | (std == 0) | mean.isNull(), fallback)
            .otherwise(regular))


def decimal_text(value: Column, scale: int = 14) -> Column:
    """Plain decimal text of a double rounded to ``scale`` places (never exponent form)."""
    return value.cast(f"decimal(38,{scale})").cast("string")
