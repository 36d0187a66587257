"""Jobs for sensor readings, where the most recently ingested version of a reading supersedes earlier ones."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.grid import TimeGrid, seconds_between
from sluiceway.jobs.support import PERIOD_END, STEPS, utc
from sluiceway.operators import anomalies, timeseries
from sluiceway.operators.reshape import estimate_partition_count
from sluiceway.session import materialize, new_work_folder
from sluiceway.sources.landing import MAX_BATCH_BYTES, Landing
from sluiceway.streaming.sensors import EventWeightedSummary, TimeWeightedSummary
from sluiceway.tables import Table

_MINUTE_GRID = TimeGrid(timedelta(minutes=1))
_TWO_DAYS_BEFORE_END = PERIOD_END - timedelta(days=2)


def sensor_recorded_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = utc("2025-03-30 06:00"),
    end: datetime = utc("2025-03-31 18:00"),
) -> DataFrame:
    """Return each tag's recorded readings in a time range, numbered sequentially and split into pages of 1,000."""
    readings = _load_readings(spark, data_dir).select(
        "tag_webid", "ts", "value", "good"
    )
    return timeseries.recorded(readings, start, end)


def sensor_current_and_end(
    spark: SparkSession, data_dir: str, now: datetime = utc("2025-03-30 12:00")
) -> DataFrame:
    """Return each tag's current reading as of ``now`` and its end-of-stream reading."""
    latest = timeseries.get_current_and_end_readings(
        Landing(spark, data_dir).read("sensor_readings"), now
    )
    exprs = (
        f"`{struct}`.{field} AS {struct}_{field}"
        for struct in ("current", "end")
        for field in ("ts", "value", "good")
    )
    return latest.selectExpr("tag_webid", *exprs, "`end`.units")


def sensor_value_at_time(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _TWO_DAYS_BEFORE_END,
    end: datetime = PERIOD_END,
) -> DataFrame:
    """Return each tag's value at every shift change, using both linear and step interpolation."""
    shift_grid = TimeGrid(timedelta(hours=8), start)
    return timeseries.values_on_grid(_load_readings(spark, data_dir), shift_grid, end)


def sensor_interpolate_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample unevenly spaced readings onto a one-minute grid."""
    return timeseries.interpolate(_load_valid_readings(spark, data_dir), _MINUTE_GRID)


def sensor_plot_downsample(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _TWO_DAYS_BEFORE_END,
    end: datetime = PERIOD_END,
    intervals: int = 300,
) -> DataFrame:
    """Downsample each tag for plotting, keeping the first, last, minimum and maximum reading per interval."""
    return timeseries.downsample(
        _load_valid_readings(spark, data_dir), start, end, intervals
    )


def sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's time-weighted total and average, and its event-weighted statistics."""
    return timeseries.summarize_readings(_load_readings(spark, data_dir))


def sensor_range_summary(
    spark: SparkSession, data_dir: str, start: datetime = utc("2025-03-30 06:00")
) -> DataFrame:
    """Summarize each tag over one production day, clipping its time series to the day's boundaries."""
    return timeseries.summarize_readings(
        _load_readings(spark, data_dir), start, start + timedelta(days=1)
    )


def sensor_minute_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's time-weighted average for every minute its time series spans."""
    return timeseries.aggregate_time_weighted(
        _load_valid_readings(spark, data_dir), _MINUTE_GRID
    ).drop("total")


def sensor_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's time-weighted total for every hour its time series spans, in one batch."""
    return timeseries.aggregate_time_weighted(
        _load_valid_readings(spark, data_dir), TimeGrid(timedelta(hours=1))
    ).drop("average")


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes between usable readings. Other jobs interpolate across these gaps."""
    gaps = timeseries.build_segments(_load_valid_readings(spark, data_dir)).selectExpr(
        "tag_webid",
        "ts AS outage_start",
        "next_ts AS outage_end",
        f"{seconds_between('ts', 'next_ts')} AS outage_seconds",
    )
    return gaps.filter("outage_seconds > 1800")


def sensor_stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: int = STEPS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update hourly time-weighted totals from a stream with late and corrected readings."""
    summary = TimeWeightedSummary(spark, out or new_work_folder(spark, "hourly-totals"))
    summary.follow(
        Landing(spark, data_dir).stream("sensor_readings", batch_bytes), steps
    )
    return summary.read()


def sensor_stream_hourly_stats(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    steps: int = STEPS,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Incrementally update hourly event-weighted statistics from a stream with late and corrected readings."""
    summary = EventWeightedSummary(spark, out or new_work_folder(spark, "hourly-stats"))
    summary.follow(
        Landing(spark, data_dir).stream("sensor_readings", batch_bytes), steps
    )
    return summary.read()


def sensor_anomaly_detection(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and store a baseline and noise model for each sensor, then flag outlier readings."""
    readings_with_expected = materialize(
        anomalies.with_expected(_load_valid_readings(spark, data_dir)),
        "expected-readings",
    )
    model = Table(spark, out or new_work_folder(spark, "sensor-noise"))
    model.replace(anomalies.fit_noise_model(readings_with_expected))
    return anomalies.flag_anomalies(readings_with_expected, model.read())


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = Landing(spark, data_dir).read("sensor_readings")
    return timeseries.deduplicate_readings(readings, estimate_partition_count(readings))


def _load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.filter_usable(_load_readings(spark, data_dir))
