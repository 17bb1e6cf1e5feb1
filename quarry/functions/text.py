"""Text expressions: character classes, token patterns and style ratios.

Every pattern is a Java regular expression evaluated inside the JVM, so the
per-message work stays within whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import WHITE_SPACE

# A token is a maximal run of letters, decimal digits or underscore, or any one
# other character that is not white space (so each punctuation mark counts).
WORD_RUN = r"[\p{L}\p{Nd}_]+"
TOKEN_PATTERN = WORD_RUN + r"|[^\p{L}\p{Nd}_" + WHITE_SPACE + "]"
ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
ANY_CHAR = r"(?s)."


def char_count(text: Column) -> Column:
    """Number of Unicode code points."""
    return F.length(text).cast("int")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN_PATTERN)).cast("int")


def sentence_count(text: Column) -> Column:
    """Non-blank pieces left after splitting at each run of '.', '!' or '?'."""
    pieces = F.split(text, r"[.!?]+")
    return F.size(F.filter(pieces, lambda p: p.rlike(f"[^{WHITE_SPACE}]"))).cast("int")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def capital_ratio(text: Column) -> Column:
    """Upper-case letters / letters, 0 without letters."""
    return _ratio(F.regexp_count(text, F.lit(r"\p{Lu}")), F.regexp_count(text, F.lit(r"\p{L}")))


def symbol_repetition(text: Column) -> Column:
    """ASCII punctuation characters / distinct ASCII punctuation characters."""
    marks = F.regexp_extract_all(text, F.lit(f"({ASCII_PUNCT})"), 1)
    return _ratio(F.size(marks), F.size(F.array_distinct(marks)))


def digit_ratio(text: Column) -> Column:
    """Decimal digits / (letters + decimal digits)."""
    return _ratio(F.regexp_count(text, F.lit(r"\p{Nd}")),
                  F.regexp_count(text, F.lit(r"[\p{L}\p{Nd}]")))


def code_points(text: Column) -> Column:
    """The text as an array of one-code-point strings (line breaks included)."""
    return F.regexp_extract_all(text, F.lit(f"({ANY_CHAR})"), 1)


def ascii_alnum_tokens(text: Column, lowercase: bool = True) -> Column:
    """Candidate tokens that consist only of letters and digits, with every
    non-ASCII character removed and empty results dropped; order and repeats kept."""
    source = F.lower(text) if lowercase else text
    candidates = F.regexp_extract_all(source, F.lit(f"({TOKEN_PATTERN})"), 1)
    alnum = F.filter(candidates, lambda t: t.rlike(r"^[\p{L}\p{Nd}]+$"))
    stripped = F.transform(alnum, lambda t: F.regexp_replace(t, r"[^\x00-\x7F]", ""))
    return F.filter(stripped, lambda t: t != "")


def token_style_ratios(tokens: Column) -> list[Column]:
    """Capital, symbol and digit ratios computed over whole tokens."""
    def count(pred):
        return F.size(F.filter(tokens, pred))
    cap = _ratio(count(lambda t: t.rlike(r"[\p{Lu}\p{Ll}\p{Lt}]") & ~t.rlike(r"\p{Ll}")),
                 count(lambda t: t.rlike(r"^\p{L}+$")))
    punct = F.filter(tokens, lambda t: t.rlike(f"^{ASCII_PUNCT}$"))
    sym = _ratio(F.size(punct), F.size(F.array_distinct(punct)))
    dig = _ratio(count(lambda t: t.rlike(r"^\p{Nd}+$")), count(lambda t: t.rlike(r"^[\p{L}\p{Nd}]+$")))
    return [cap.alias("capital_ratio"), sym.alias("symbol_repetition"), dig.alias("digit_ratio")]
