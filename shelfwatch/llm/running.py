"""Running totals over long sequences, in two levels so that no task holds a whole sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_running(rows: DataFrame, by: list[str], block: str, order: list[str], xor: tuple[str, ...] = (), **totals: str | Column) -> DataFrame:
    """Add to each row the sum of each of ``totals`` up to and including it, under the total's name.

    Sequences are the rows with equal ``by``, in the order of ``order``; ``block`` is an integer column that never falls along
    that order. Rows are added up inside their block, then one row per block is. Totals named in ``xor`` are combined by
    exclusive or. Null values of ``by`` have no total, and their rows go.
    """
    add = {name: F.bit_xor if name in xor else F.sum for name in totals}
    values = {name: F.col(c) if isinstance(c, str) else c for name, c in totals.items()}
    inside = Window.partitionBy(*by, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*by, block).agg(*[add[n](v).alias(n) for n, v in values.items()])
    blocks = blocks.select(*by, block, *[F.coalesce(add[n](n).over(before), F.lit(0)).alias(f"{n}_before") for n in totals])
    joined = rows.withColumns({n: add[n](v).over(inside) for n, v in values.items()}).join(blocks, [*by, block])
    whole = {n: F.col(n).bitwiseXOR(F.col(f"{n}_before")) if n in xor else F.col(n) + F.col(f"{n}_before") for n in totals}
    return joined.withColumns(whole).drop(*[f"{n}_before" for n in totals])
