"""Column-level repairs used by the cleaning steps.

Each function returns a Column expression, so a chain of repairs collapses into
one projection inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_value(col: str | Column, old, new) -> Column:
    """``old`` becomes ``new``; every other value, NULL included, stays."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(old), F.lit(new)).otherwise(c)


def null_sentinel(col: str | Column, sentinel: str) -> Column:
    """A value exactly equal to ``sentinel`` becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit(sentinel), c)


def clamp_min(col: str | Column, floor) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL (unlike greatest)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def recode_by_label(id_col: str, label_col: str, label: str, code: int) -> Column:
    """The code becomes ``code`` wherever the label is exactly ``label``."""
    return F.when(F.col(label_col) == F.lit(label), F.lit(code)).otherwise(F.col(id_col))


def cleared_slots(cols: list[str]) -> list[Column]:
    """Repeating-group slots with repeats of an earlier (cleared) slot set to NULL.

    Slot k is compared with slot 1 and with the already cleared slots 2..k-1,
    the way the slots are cleared one after the other; later slots never move up.
    """
    out: list[Column] = []
    for i, name in enumerate(cols):
        c = F.col(name)
        if i == 0:
            out.append(c.alias(name))
            continue
        repeat = None
        for earlier in out:
            test = c == earlier
            repeat = test if repeat is None else (repeat | test)
        out.append(F.when(repeat, F.lit(None).cast("int")).otherwise(c).alias(name))
    return out
