"""Word tokenization rules shared by all text operators.

Text is split into lines on CRLF, CR or LF, and each line is split on single spaces. Trailing spaces
produce no words, while a leading space, doubled space or empty line each produce an empty string.
Case, punctuation and all other whitespace are preserved.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SPLIT_LINES_SQL = r"""
if(contains({0}, '\n') OR contains({0}, '\r'),
   split(replace(replace({0}, '\r\n', '\n'), '\r', '\n'), '\n'),
   array({0}))"""

_SPLIT_WORDS_SQL = "if({0} != '' AND rtrim({0}) = '', array(), split(rtrim({0}), ' '))"


def split_lines(column: str) -> Column:
    """Split text into an array of lines."""
    return expr(_SPLIT_LINES_SQL.format(f"`{column}`"))


def split_words(column: str) -> Column:
    """Split a single line into an array of words; return null for null input."""
    return expr(_SPLIT_WORDS_SQL.format(f"`{column}`"))


def words(column: str) -> Column:
    """Split multiline text into an array of words, in order; return null for null input."""
    lines = _SPLIT_LINES_SQL.format(f"`{column}`")
    return expr(
        f"flatten(transform({lines}, line -> {_SPLIT_WORDS_SQL.format('line')}))"
    )


def utf16_length(column: str) -> Column:
    """Return the length in UTF-16 code units; a character above U+FFFF counts as two."""
    word = f"`{column}`"
    # Characters above U+FFFF take three extra UTF-8 bytes, so most words can skip re-encoding.
    return expr(f"""
        if(octet_length({word}) < length({word}) + 3,
           length({word}),
           int(octet_length(encode({word}, 'UTF-16BE')) div 2))
        """)
