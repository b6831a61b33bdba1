"""As-of joins: each row meets the latest state before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(facts: DataFrame, states: DataFrame, by: Sequence[str], at: str, since: str) -> DataFrame:
    """``facts`` with the other columns of the last row of ``states`` whose ``since`` is not after ``at``.

    Only states with equal ``by`` columns count, which have distinct ``since``.  A fact without such a state, or with
    NULL in ``by`` or ``at``, gets NULL.  States and the facts' distinct dates are merged in order and the last
    state is carried forward, so a key with very many facts costs no more than one with a fact on each of its dates.
    """
    carried = F.struct(*[c for c in states.columns if c not in by])
    dates = facts.select(*by, at).dropna().distinct().select(*by, F.col(at).alias("_at"), F.lit(1).alias("_asks"), F.lit(None).cast(states.select(carried.alias("s")).schema["s"].dataType).alias("_state"))
    known = states.dropna(subset=[*by, since]).select(*by, F.col(since).alias("_at"), F.lit(0).alias("_asks"), carried.alias("_state"))
    in_order = Window.partitionBy(*by).orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = known.unionByName(dates).withColumn("_state", F.last("_state", ignorenulls=True).over(in_order)).where("_asks = 1")
    found = met.select(*by, F.col("_at").alias(at), "_state")
    return facts.join(found, [*by, at], "left").select(*facts.columns, "_state.*")
