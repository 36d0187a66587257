import math
import random
from datetime import timedelta

import pytest

from sluiceway.functions.grid import TimeGrid
from sluiceway.jobs.sensors import sensor_minute_averages
from sluiceway.operators import anomalies, timeseries
from tests.support import (
    START,
    at,
    frame,
    land_evenly_spaced_readings,
    get_shuffle_stats,
    sorted_tuples,
    with_one_shuffle_partition,
)

POINT_SCHEMA = "tag_webid string, ts timestamp, value double"


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        ("ramp", at(minutes=30), 0.0, True, START),
        ("ramp", at(minutes=60), 99.0, True, START),
        ("ramp", at(minutes=60), 99.0, False, at(days=1)),
        ("ramp", at(minutes=70), math.nan, True, START),
        ("ramp", at(minutes=80), None, True, START),
        ("ramp", at(minutes=90), math.inf, True, START),
        ("ramp", at(minutes=150), 120.0, True, START),
        ("ramp", at(minutes=150), 120.0, True, START),
        ("single", at(minutes=60), 5.0, True, START),
        ("never good", at(minutes=60), 5.0, False, START),
    ]
    return timeseries.deduplicate_readings(
        frame(spark, f"{POINT_SCHEMA}, good boolean, ingested_at timestamp", rows)
    )


def test_values_are_null_before_first_reading_and_forward_filled_after_last(
    spark, readings
):
    resampled_df = timeseries.values_on_grid(
        readings, TimeGrid(timedelta(hours=1), START), at(hours=3)
    )
    expected_by_tag = {
        "never good": [(None, None)] * 4,
        "ramp": [(None, None), (30.0, 0.0), (90.0, 0.0), (120.0, 120.0)],
        "single": [(None, None), (5.0, 5.0), (5.0, 5.0), (5.0, 5.0)],
    }
    expected = [
        (tag, at(hours=hour), *pair)
        for tag, pairs in expected_by_tag.items()
        for hour, pair in enumerate(pairs)
    ]
    assert sorted_tuples(resampled_df) == expected
    query_times_df = frame(
        spark, "tag_webid string, query_time timestamp", [row[:2] for row in expected]
    )
    assert (
        sorted_tuples(
            timeseries.value_at(query_times_df, timeseries.filter_usable(readings))
        )
        == expected
    )


def test_segments_are_split_at_bucket_boundaries(readings):
    hourly_grid = TimeGrid(timedelta(hours=1))
    time_weighted_df = timeseries.aggregate_time_weighted(
        timeseries.filter_usable(readings), hourly_grid
    )
    expected = [
        (START, 1800.0, 15.0),
        (at(hours=1), 3600.0, 60.0),
        (at(hours=2), 1800.0, 105.0),
    ]
    assert (
        sorted_tuples(time_weighted_df, "bucket_start", "covered_seconds", "average")
        == expected
    )
    event_weighted_df = timeseries.aggregate_event_weighted(
        timeseries.filter_usable(readings), hourly_grid
    )
    assert sorted_tuples(event_weighted_df, "tag_webid", "total") == [
        ("ramp", 0.0),
        ("ramp", 120.0),
        ("single", 5.0),
    ]


@pytest.mark.parametrize(
    "grid",
    [
        TimeGrid(timedelta(minutes=1)),
        TimeGrid(timedelta(minutes=7)),
        TimeGrid(timedelta(hours=1), at(minutes=20)),
        TimeGrid(timedelta(hours=5)),
    ],
)
def test_bucket_aggregates_equal_sums_of_split_segments(spark, grid):
    rng = random.Random(3)
    timestamps = [
        at(minutes=10 * step, seconds=offset)
        for step in range(-60, 60)
        for offset in (-1, 0, 1, 30)
    ]
    rows = [
        (tag, ts, rng.uniform(-9, 9), True, START)
        for tag, count in (("dense", 300), ("sparse", 6), ("single", 1), (None, 40))
        for ts in rng.sample(timestamps, count)
    ]
    raw_df = frame(
        spark, f"{POINT_SCHEMA}, good boolean, ingested_at timestamp", rows * 2
    )
    points_df = timeseries.filter_usable(
        timeseries.deduplicate_readings(raw_df, tasks=5)
    )
    window_sql = "OVER (PARTITION BY tag_webid ORDER BY ts)"
    segments_df = points_df.selectExpr(
        "*",
        f"lead(ts) {window_sql} AS next_ts",
        f"lead(value) {window_sql} AS next_value",
    )
    assert sorted_tuples(timeseries.build_segments(points_df)) == sorted_tuples(
        segments_df
    )
    split_segments_df = timeseries.split_segments_at_grid(segments_df, grid).filter(
        "covered_micros > 0"
    )
    expected = sorted_tuples(
        split_segments_df.groupBy("tag_webid", "bucket_start").sum(
            "covered_micros", "total"
        )
    )
    buckets = sorted_tuples(timeseries.aggregate_time_weighted(points_df, grid))
    assert [row[:3] for row in buckets] == [
        (tag, start, covered_micros / 1e6) for tag, start, covered_micros, _ in expected
    ]
    assert [row[3] for row in buckets] == pytest.approx(
        [row[3] for row in expected], rel=1e-9
    )


def test_gap_filled_minutes_are_not_shuffled(spark, tmp_path):
    land_evenly_spaced_readings(spark, tmp_path, count=11, seconds_apart=86_400)
    assert (
        max(
            num_rows
            for num_rows, _ in get_shuffle_stats(
                sensor_minute_averages(spark, str(tmp_path))
            )
        )
        == 11
    )
    assert sensor_minute_averages(spark, str(tmp_path)).count() == 10 * 1440


def test_minute_averages_limit_rows_per_shuffle_partition(spark, tmp_path):
    land_evenly_spaced_readings(spark, tmp_path, count=300_000, seconds_apart=1)
    averages_df = sensor_minute_averages(
        with_one_shuffle_partition(spark), str(tmp_path)
    )
    assert (
        max(
            num_rows / num_partitions
            for num_rows, num_partitions in get_shuffle_stats(averages_df)
        )
        <= 250_000
    )


def test_range_summary_interpolates_from_points_outside_range(readings):
    metrics = {
        row[:3]: row[3]
        for row in sorted_tuples(
            timeseries.summarize_readings(readings, at(hours=1), at(hours=2))
        )
    }
    assert len(metrics) == 3 * 7
    assert (
        metrics["ramp", "TimeWeighted", "Average"] == 60.0
        and metrics["ramp", "EventWeighted", "Count"] == 0
    )
    assert (
        metrics["single", "TimeWeighted", "Total"] is None
        and metrics["single", "EventWeighted", "Total"] == 5.0
    )
    assert metrics["never good", "EventWeighted", "Count"] == 0


def test_time_grid_supports_pre_epoch_timestamps(spark):
    start_ts = START.replace(year=1969, month=12, day=31, hour=23, minute=58, second=30)
    points_df = frame(
        spark,
        POINT_SCHEMA,
        [("t", start_ts, 0.0), ("t", start_ts + timedelta(seconds=90), 90.0)],
    )
    assert sorted_tuples(
        timeseries.interpolate(points_df, TimeGrid(timedelta(minutes=1))), "value"
    ) == [(30.0,), (90.0,)]


def test_downsampling_breaks_ties_by_time(spark):
    points_df = frame(
        spark,
        POINT_SCHEMA,
        [
            ("t", at(seconds=n), value)
            for n, value in enumerate([1.0, 0.0, 2.0, 0.0, 2.0, 1.0, 9.0])
        ],
    )
    downsampled_df = timeseries.downsample(points_df, START, at(seconds=6), intervals=1)
    expected = [
        (0, True, False, False, False),
        (1, False, False, True, False),
        (2, False, False, False, True),
        (5, False, True, False, False),
    ]
    assert (
        sorted_tuples(
            downsampled_df, "second(ts)", "is_first", "is_last", "is_min", "is_max"
        )
        == expected
    )


def test_noise_model_trained_on_one_day_detects_next_day_spikes(spark):
    rng = random.Random(3)
    rows = []
    injected_spikes = set()
    for tag, step, noise in (("fast", 20, 0.5), ("slow", 300, 4.0), ("flat", 120, 0.0)):
        for second in range(0, 2 * 86_400, step):
            value = 100 + 20 * noise * math.sin(second / 9000) + rng.gauss(0, noise)
            if rng.random() < 0.01:
                value += rng.choice([-1, 1]) * max(15 * noise, 1)
                injected_spikes.add((tag, at(seconds=second)))
            rows.append((tag, at(seconds=second), value))
    rows += [
        ("switch", at(minutes=minute), float(minute % 97 < 40 or minute % 61 == 0))
        for minute in range(2880)
    ]
    baseline_df = anomalies.with_expected(
        frame(spark, POINT_SCHEMA, [*rows, ("new", at(hours=30), 1e6)])
    )
    training_filter = "dayofmonth(ts) = 30"
    anomalies_df = anomalies.flag_anomalies(
        baseline_df.filter(f"NOT {training_filter}"),
        anomalies.fit_noise_model(baseline_df.filter(training_filter)),
    )
    detected = set(sorted_tuples(anomalies_df, "tag_webid", "ts"))
    held_out = {spike for spike in injected_spikes if spike[1] >= at(days=1)}
    assert len(detected & held_out) >= 0.95 * len(held_out)
    assert len(detected & held_out) >= 0.95 * len(detected)
