"""Argument validation helpers."""

from __future__ import annotations

from numbers import Integral


def require_positive(**arguments: int) -> None:
    """Raise ``ValueError`` if any keyword argument is not a positive integer."""
    for name, value in arguments.items():
        if isinstance(value, bool) or not isinstance(value, Integral) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {value!r}"
            )
