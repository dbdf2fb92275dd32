"""Repeating groups (numbered slot columns) turned into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_slots(
    df: DataFrame,
    keep: list[str | Column],
    slots: list[dict[str, str | Column]],
    gates: list[Column | None],
    slot_col: str | None = None,
) -> DataFrame:
    """One output row per (input row, open slot), in one scan with no shuffle.

    ``slots[i]`` maps output column names to the slot's columns; slot i is
    emitted when ``gates[i]`` is true (None means always). With ``slot_col``
    the 1-based slot number is kept.
    """
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    structs = []
    for i, (slot, gate) in enumerate(zip(slots, gates), start=1):
        fields = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in slot.items()]
        fields.append((F.lit(True) if gate is None else F.coalesce(gate, F.lit(False))).alias("_slot_open"))
        fields.append(F.lit(i).alias("_slot_no"))
        structs.append(F.struct(*fields))
    exploded = df.select(*keep_cols, F.inline(F.array(*structs)))
    out = exploded.filter(F.col("_slot_open")).drop("_slot_open")
    if slot_col:
        return out.withColumnRenamed("_slot_no", slot_col)
    return out.drop("_slot_no")
