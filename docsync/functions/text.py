"""Column helpers for comparing ERP codes and names.

The source system compares text the way SQL Server does under a binary collation: case
and leading spaces count, trailing spaces do not. NULL never equals anything. Every join
on a code therefore goes through :func:`text_key`, which drops trailing spaces only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(col: str | Column) -> Column:
    """Comparison key of a code: the value without trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c)


def all_digits(col: str | Column) -> Column:
    """True when the text is one or more ASCII digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike("^[0-9]+$")


def digits_as_long(col: str | Column) -> Column:
    """The number held by an all-digit text, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(all_digits(c), c.try_cast("long"))


def is_code(col: str, value: str) -> Column:
    """Filter for a fixed code that still reaches the Parquet scan as a prefix filter.

    ``startswith`` is pushed down to the file reader; the trailing-space rule is then
    applied exactly on the surviving rows.
    """
    return F.col(col).startswith(value) & (text_key(col) == F.lit(value))


def signed_qty(direction: str | Column, qty: str | Column) -> Column:
    """Stock movement sign: direction exactly ``'E'`` adds, anything else subtracts.

    A NULL or lower-case direction counts as an outgoing movement, as in the source system.
    """
    d = F.col(direction) if isinstance(direction, str) else direction
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.when(d.eqNullSafe(F.lit("E")), q).otherwise(-q)
