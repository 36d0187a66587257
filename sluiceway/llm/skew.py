"""Aggregations that can be joined back to data with heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def aggregate_for_skew_join(
    df: DataFrame, *keys: str, **aggregations: str
) -> DataFrame:
    """Compute named SQL aggregations per key, keeping a later join on ``keys`` eligible for skew join optimisation.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle. A regular
    aggregate is already partitioned by its keys, so Spark adds no shuffle after it. Returning the keys as aggregate
    expressions hides that partitioning from the planner.
    """
    grouped = df.groupBy(*(col(key).alias(f"_{key}") for key in keys))
    agg_exprs = {**{key: f"max({key})" for key in keys}, **aggregations}
    return grouped.agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    ).select(*agg_exprs)
