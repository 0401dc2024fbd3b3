"""Expressions for tokenizing lines and parsing tokens as doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all, when

# Accepted number formats: 12, 12., .5, +1.2E-3, 12.0d, NaN and Infinity. Possessive
# quantifiers give linear matching time and constant stack depth for any input length.
_DECIMAL = r"(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+[dDfF]?+"
NUMBER_PATTERN = rf"[+-]?+(?:{_DECIMAL}|NaN|Infinity)"

# One or more characters other than ASCII whitespace (U+0020 and U+0009 to U+000D).
_TOKEN_PATTERN = r"[^ \t-\r]+"


def split_number_tokens(line: Column | str) -> Column:
    """Split ``line`` on ASCII whitespace into an array of non-empty tokens."""
    return regexp_extract_all(line, lit(_TOKEN_PATTERN), 0)


def parse_number(token: Column) -> Column:
    """Parse ``token`` as the nearest double, or return null if its format is not accepted."""
    return when(token.rlike(rf"\A{NUMBER_PATTERN}\z"), token.cast("double"))


def is_finite(column: str) -> Column:
    """Return false for infinities and NaN (which Spark orders above them), and null for null."""
    return expr(f"abs(`{column}`) < double('Infinity')")
