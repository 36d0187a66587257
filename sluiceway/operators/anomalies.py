"""Anomaly detection for sensor readings, using a baseline fitted per sensor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from sluiceway.functions.grid import TimeGrid
from sluiceway.operators.ordered import over
from sluiceway.operators.relations import broadcast_if_small
from sluiceway.operators.reshape import aggregate
from sluiceway.operators.timeseries import TAG_COLUMN

# For Gaussian noise, in standard deviations: the median and the 90th percentile of the absolute deviation, and the
# width of the shortest interval containing 70% of the values.
_Z_SCORE_CENTRAL_50 = 0.6745
_Z_SCORE_CENTRAL_90 = 1.6449
_Z_WIDTH_CENTRAL_70 = 2.073

_NEIGHBOURING_CELLS = 2


def with_expected(
    readings: DataFrame, cell_width: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Add ``expected``: the rolling median of per-cell medians over the five non-empty time cells around each reading.

    Medians track drift and level shifts but are robust to spikes. The window runs over cells, not readings.
    """
    bucketed = readings.selectExpr("*", f"{TimeGrid(cell_width).floor('ts')} AS cell")
    cell_medians = aggregate(
        bucketed, [TAG_COLUMN, "cell"], {"level": "percentile_approx(value, 0.5, 100)"}
    )
    window = over(
        [TAG_COLUMN],
        ["cell"],
        f"ROWS BETWEEN {_NEIGHBOURING_CELLS} PRECEDING AND {_NEIGHBOURING_CELLS} FOLLOWING",
    )
    windowed = cell_medians.selectExpr(
        TAG_COLUMN, "cell", f"sort_array(collect_list(level) {window}) AS levels"
    )
    median = (
        "(levels[int((size(levels) - 1) div 2)] + levels[int(size(levels) div 2)]) / 2"
    )
    return bucketed.join(
        windowed.selectExpr(TAG_COLUMN, "cell", f"{median} AS expected"),
        [TAG_COLUMN, "cell"],
    ).drop("cell")


def fit_noise_model(readings: DataFrame) -> DataFrame:
    """Estimate each tag's ``noise``, baseline ``level`` and spread around it (``swing``), with no minimum sample size.

    Noise is a robust standard deviation of the residuals from :func:`with_expected`. A switch or set point has zero
    residuals, so its noise is derived from the range of its levels, and state changes are not flagged as anomalies.
    Level and swing are robust to a fault affecting up to 30% of the readings.
    """
    probabilities = ", ".join(str(step / 20) for step in range(21))
    aggregations = {
        "training_points": "count(*)",
        "deviations": "percentile_approx(abs(value - expected), array(0.5, 0.9), 1000)",
        "quantiles": f"percentile_approx(value, array({probabilities}), 1000)",
        "level_range": "max(expected) - min(expected)",
        "magnitude": "avg(abs(expected))",
    }
    # In a small sample the 90th percentile can itself be a spike, so cap the estimate using the median deviation.
    robust_std = f"least(deviations[1] / {_Z_SCORE_CENTRAL_90}, 3 * nullif(deviations[0], 0) / {_Z_SCORE_CENTRAL_50})"
    noise = f"greatest(IF({robust_std} > 0, {robust_std}, level_range / 3), magnitude * 1e-4, 1e-9)"
    min_interval_width = "array_min(transform(sequence(0, 6), low -> quantiles[low + 14] - quantiles[low]))"
    return aggregate(readings, [TAG_COLUMN], aggregations).selectExpr(
        TAG_COLUMN,
        "training_points",
        f"{noise} AS noise",
        "quantiles[10] AS level",
        f"greatest({min_interval_width} / {_Z_WIDTH_CENTRAL_70}, {noise}) AS swing",
    )


def flag_anomalies(
    readings: DataFrame, model: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return readings more than ``threshold`` standard deviations from the value their tag's model expects.

    A ``spike`` deviates from neighbouring readings. An ``excursion`` is consistent with them but far from the baseline.
    """
    is_spike = f"abs(value - expected) / noise > {threshold}"
    classified = readings.join(broadcast_if_small(model), TAG_COLUMN).selectExpr(
        TAG_COLUMN,
        "ts",
        "value",
        f"IF({is_spike}, 'spike', 'excursion') AS kind",
        f"IF({is_spike}, expected, level) AS expected",
        f"IF({is_spike}, noise, swing) AS noise",
    )
    scored = classified.selectExpr("*", "abs(value - expected) / noise AS score")
    return scored.filter(f"score > {threshold}").selectExpr(
        "*", "IF(value > expected, 'high', 'low') AS direction"
    )
