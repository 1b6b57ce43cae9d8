r"""Strict numeric parsing of text columns.

Spark's own casts accept more than plain decimal text (for example ``'1e5'``
with spaces, ``'Infinity'`` or ``'NaN'``), so validity is decided by a pattern
first and only matching text is cast. Patterns end in ``\z``, as ``$`` also
matches before a final line break. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent.
DECIMAL = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = rf"^{DECIMAL}\z"
# Optional minus sign and digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(c: str | Column, trim: bool = True) -> Column:
    """The text as a double when it is plain decimal text of a finite number, else null."""
    v = F.trim(_col(c)) if trim else _col(c)
    number = v.try_cast("double")
    return F.when(v.rlike(DECIMAL_PATTERN) & (F.abs(number) < F.lit(float("inf"))), number)


def integer_or_null(c: str | Column, pattern: str = INTEGER_PATTERN,
                    dtype: str = "int") -> Column:
    """The text as an integer of ``dtype`` when it matches ``pattern`` and fits, else null."""
    v = _col(c)
    return F.when(v.rlike(pattern), v.try_cast(dtype))
