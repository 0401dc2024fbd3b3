"""Expressions for parsing, validating and summing ``array<double>`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, rtrim, split, when

from tallypoint.functions.numbers import NUMBER_PATTERN

# Metadata key that stores the dimension of a vector column.
DIMENSION_KEY = "dimension"

_LINE_PATTERN = rf"\A{NUMBER_PATTERN}(?: {NUMBER_PATTERN})*+ *+\z"


def parse_vector(line: Column) -> Column:
    """Parse numbers separated by single spaces into a vector; return null for malformed lines."""
    return when(
        line.rlike(_LINE_PATTERN), split(rtrim(line), " ").cast("array<double>")
    )


def all_finite(column: str) -> Column:
    """Return true for a non-empty array with no null, NaN or infinity; otherwise false or null.

    Avoids a lambda so the expression stays eligible for codegen. Null detection relies on
    ``array_contains`` returning null when the array has a null element and no match.
    """
    vector = f"`{column}`"
    return expr(f"""
        NOT array_contains({vector}, double('-Infinity'))
        AND array_max({vector}) < double('Infinity')
        """)


def vector_sum(column: str, dimension: int, weight_col: str | None = None) -> Column:
    """Aggregate vectors into an element-wise sum, optionally weighted by ``weight_col``."""
    factor = f" * `{weight_col}`" if weight_col else ""
    sums = ", ".join(f"sum(`{column}`[{dim}]{factor})" for dim in range(dimension))
    return expr(f"array({sums})")
