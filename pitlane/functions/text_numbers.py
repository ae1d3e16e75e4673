"""The three text-to-number rules of the raw racing files.

Each rule is a plain Column expression, so it stays inside whole-stage codegen.
They differ on purpose and must not be merged into one ``try_cast``:

=================  =====  =====  =====  ===  =====
rule               ' 7 '  '7.0'  '2.5'  'R'  blank
=================  =====  =====  =====  ===  =====
digits_only_int    NULL   NULL   NULL   NULL NULL
strict_int         7      error  error  error NULL
rounded_int        7      7      3      error NULL
=================  =====  =====  =====  ===  =====

"error" raises inside the plan (``raise_error``), whatever the session's
ANSI setting: the job fails, so a load writes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_trimmed(c) -> Column:
    """Text with leading and trailing spaces removed; NULL when nothing is left."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def checked_cast(text: Column, type_name: str) -> Column:
    """``text`` converted to ``type_name``; a non-NULL text that does not convert fails the job."""
    return F.when(text.isNotNull(), F.coalesce(
        text.try_cast(type_name),
        F.raise_error(F.concat(F.lit(f"not a valid {type_name}: '"), text, F.lit("'")))))


def digits_only_int(c) -> Column:
    """The integer when the text is only ASCII digits, else NULL (positions).

    This rule never fails a load: digits too long for an integer give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def strict_int(c) -> Column:
    """Space-trimmed text as an integer; blank is NULL, anything else fails."""
    return checked_cast(space_trimmed(c), "int")


def rounded_int(c) -> Column:
    """Space-trimmed decimal text rounded half away from zero; blank is NULL."""
    return checked_cast(checked_cast(space_trimmed(c), "decimal(38,0)"), "int")


def required_rounded_int(c) -> Column:
    """As :func:`rounded_int`, but a blank or NULL text fails instead of giving NULL."""
    text = F.coalesce(F.trim(_col(c)), F.lit(""))
    return checked_cast(checked_cast(text, "decimal(38,0)"), "int")


def decimal_text(c, precision: int, scale: int = 2) -> Column:
    """Space-trimmed decimal text at a fixed scale; blank is NULL."""
    return checked_cast(space_trimmed(c), f"decimal({precision},{scale})")
