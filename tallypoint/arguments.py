"""Argument validation that fails before any Spark job starts."""

from collections.abc import Sequence
from numbers import Integral


def require_integer(name: str, value: object, minimum: int) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, Integral) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )


def require_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` lies strictly between 0 and 1."""
    if not 0 < value < 1:
        raise ValueError(f"{name} must lie strictly between 0 and 1, got {value!r}")


def require_percentiles(percentiles: Sequence[int]) -> None:
    """Raise ``ValueError`` unless ``percentiles`` is a non-empty sequence of integers in 0-100."""
    if not percentiles or any(
        percentile not in range(101) for percentile in percentiles
    ):
        raise ValueError(
            f"percentiles must be integers from 0 to 100, got {percentiles!r}"
        )
