import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr

from sluiceway.functions.grid import TimeGrid
from sluiceway.jobs.plant import frame_sensor_summary
from sluiceway.operators import audit, relations
from sluiceway.operators.compare import distinct_rows
from sluiceway.operators.hierarchy import root_paths
from sluiceway.operators.incremental import (
    advance_watermarks,
    read_next_batch,
    read_since,
    time_slices,
)
from sluiceway.operators.intervals import (
    choose_cell_widths,
    explode_periods,
    summarize_within,
)
from sluiceway.operators.ordered import (
    as_of_join,
    block_expr,
    top_n,
    with_next,
    with_running_total,
)
from sluiceway.operators.polls import exact_statistics
from sluiceway.operators.relations import KeySet, fill_from_parent
from sluiceway.operators.reshape import explode_range
from sluiceway.operators.snapshots import diff
from tests.support import (
    START,
    at,
    frame,
    land_evenly_spaced_readings,
    order,
    get_executed_plan,
    get_shuffle_stats,
    sorted_tuples,
    with_one_shuffle_partition,
)


@pytest.mark.parametrize(
    ("sql_type", "value"),
    [
        ("timestamp", lambda n: at(minutes=17 * n)),
        ("bigint", lambda n: 30_000 * n),
        ("string", lambda n: at(minutes=17 * n).isoformat()),
        ("date", lambda n: at(days=n).date()),
    ],
)
def test_block_partitioned_windows_match_standard_windows(spark, sql_type, value):
    rng = random.Random(1)
    rows = [
        (key, value(n), n)
        for key in ("a", "b", None)
        for n in rng.sample(range(-20, 20), 15)
    ] + [("lone", value(0), 0)]
    df = frame(spark, f"key string, place {sql_type}, n int", rows)
    block = block_expr("place", df.schema["place"].dataType)
    over_clause = "OVER (PARTITION BY key ORDER BY place)"
    lead_df = with_next(df, ["key"], "place", block, {"following": "n"})
    assert sorted_tuples(lead_df) == sorted_tuples(df, "*", f"lead(n) {over_clause}")
    totals_df = with_running_total(df, ["key"], ["place"], block, "total", "n")
    assert sorted_tuples(totals_df) == sorted_tuples(df, "*", f"sum(n) {over_clause}")


def test_as_of_join_forward_fills_across_empty_blocks(spark):
    facts_df = frame(
        spark,
        "key string, ts timestamp, value int",
        [("a", at(minutes=10), 1), ("a", at(hours=9), None)],
    )
    times = [at(), at(minutes=10), at(hours=5), at(hours=9), at(days=400), None]
    probes_df = frame(
        spark,
        "n int, key string, asked timestamp",
        [*((n, "a", t) for n, t in enumerate(times)), (9, "b", at(days=1))],
    )
    joined_df = as_of_join(probes_df, facts_df, ["key"], "asked", "ts")
    first = (at(minutes=10), 1)
    second = (at(hours=9), None)
    expected = [
        (0, None, None),
        (1, *first),
        (2, *first),
        (3, *second),
        (4, *second),
        (5, None, None),
        (9, None, None),
    ]
    assert sorted_tuples(joined_df, "n", "ts", "value") == expected


def test_top_n_limits_rows_before_shuffle(spark):
    top_df = top_n(
        spark.range(100).selectExpr("id % 2 AS half", "id"),
        ["id DESC"],
        2,
        "rank",
        per=["half"],
    )
    assert sorted_tuples(top_df) == [(1, 0, 98), (1, 1, 99), (2, 0, 96), (2, 1, 97)]
    assert "Partial" in get_executed_plan(top_df)


def test_explode_range_fully_expands_long_ranges(spark):
    ranges_df = frame(
        spark, "low bigint, high bigint", [(-5, 10_000), (3, 3), (4, 3), (None, 1)]
    )
    exploded_df = explode_range(ranges_df, "low", "high", "n")
    assert sorted_tuples(exploded_df, "n") == sorted(
        [(3,), *((n,) for n in range(-5, 10_001))]
    )


def test_range_summaries_match_brute_force_scan(spark):
    rng = random.Random(2)

    def random_ts():
        return at(
            microseconds=rng.choice([0, 1, -1]),
            minutes=rng.randrange(-9, 9) * rng.choice([1, 4, 120, 7680]),
        )

    points = sorted(
        {(rng.choice("ab"), random_ts()): float(n) for n in range(300)}.items()
    )
    intervals = [
        (
            n,
            rng.choice("abc"),
            random_ts(),
            rng.choice([random_ts(), random_ts(), None]),
        )
        for n in range(150)
    ]
    expected = []
    for n, key, start, end in intervals:
        values = [
            value
            for (k, ts), value in points
            if k == key and start <= ts and (end is None or ts <= end)
        ]
        expected.append(
            (
                n,
                key,
                len(values),
                *(
                    (min(values), max(values), sum(values) / len(values))
                    if values
                    else [None] * 3
                ),
            )
        )
    summary_df = summarize_within(
        frame(
            spark,
            "n int, key string, start_time timestamp, end_time timestamp",
            intervals,
        ),
        frame(
            spark,
            "key string, ts timestamp, value double",
            [(*point, value) for point, value in points],
        ),
        "key",
        ["n"],
    )
    assert sorted_tuples(summary_df) == expected


def test_dense_key_uses_narrower_cells_without_changing_aggregates(spark):
    points_df = spark.range(200_000).selectExpr(
        "'hot' AS key", "timestamp_millis(id) AS ts", "double(id) AS value"
    )
    bounds = [(0, 199_999), (7, 7), (5_999, 6_001), (123, 150_150)]
    intervals_df = frame(spark, "low bigint, high bigint", bounds).selectExpr(
        "low",
        "'hot' AS key",
        "timestamp_millis(low) AS start_time",
        "timestamp_millis(high) AS end_time",
    )
    cell_widths = choose_cell_widths(points_df, "key")
    assert cell_widths[0] < timedelta(seconds=1)
    expected = [
        (low, "hot", high - low + 1, low, high, (low + high) / 2)
        for low, high in sorted(bounds)
    ]
    assert (
        sorted_tuples(
            summarize_within(intervals_df, points_df, "key", ["low"], cell_widths)
        )
        == expected
    )


def test_frame_summaries_limit_rows_per_task(spark, landing):
    land_evenly_spaced_readings(spark, landing.folder, count=300_000, seconds_apart=3)
    landing.land(
        "asset_elements", [{"element_webid": "pump", "tag_webids": ["t", "silent"]}]
    )
    open_frame = {
        "frame_webid": "f",
        "primary_webid": "pump",
        "start_time": at(seconds=30),
        "ingested_at": START,
    }
    landing.land("event_frames", [open_frame])
    summary_df = frame_sensor_summary(with_one_shuffle_partition(spark), landing.folder)
    assert (
        max(rows / partitions for rows, partitions in get_shuffle_stats(summary_df))
        <= 250_000
    )
    assert sorted_tuples(summary_df) == [
        ("f", "silent", 0, None, None, None),
        ("f", "t", 299_990, 10, 299_999, 150_004.5),
    ]


def test_boundary_and_open_ended_intervals_overlap_periods(spark):
    intervals = [
        ("touch", at(hours=1), at(hours=1)),
        ("open", at(minutes=90), None),
        ("reversed", at(hours=2), at()),
        ("none", None, None),
    ]
    intervals_df = frame(
        spark, "name string, start_time timestamp, end_time timestamp", intervals
    )
    overlaps_df = explode_periods(intervals_df, TimeGrid(timedelta(hours=1), START), 3)
    expected = [
        ("open", at(hours=1), 1800.0),
        ("open", at(hours=2), 3600.0),
        ("touch", at(), 0.0),
        ("touch", at(hours=1), 0.0),
    ]
    assert (
        sorted_tuples(overlaps_df, "name", "period_start", "overlap_seconds")
        == expected
    )


def test_root_paths_resolves_deep_trees_and_excludes_cycles_and_orphans(spark):
    chain = [(f"n{depth}", f"n{depth - 1}" if depth else "") for depth in range(300)]
    unreachable = [
        ("self", "self"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("below", "x"),
        ("orphan", "missing"),
        ("child", "orphan"),
    ]
    paths_df = root_paths(
        frame(spark, "id string, up string", [*chain, ("alone", None), *unreachable]),
        "id",
        "up",
        "id",
    )
    expected = [
        (f"n{depth}", "n0", [f"n{level}" for level in range(depth + 1)])
        for depth in range(300)
    ]
    assert sorted_tuples(paths_df, "node", "root", "path") == sorted(
        [*expected, ("alone", "alone", ["alone"])]
    )


def test_exact_statistics(spark):
    samples = {
        "odd": [-3.5, -3.5, 0.0, 1e-9, 2e9],
        "even": [1.0, 1.0, 1.0005, 7.0],
        "one": [4.0],
    }
    rows = [
        (key, value, values.count(value))
        for key, values in samples.items()
        for value in set(values)
    ]
    stats_df = exact_statistics(
        frame(spark, "key string, value double, frequency bigint", rows), ["key"]
    )
    for key, median, stddev in sorted_tuples(
        stats_df, "key", "median_value", "std_value"
    ):
        assert median == statistics.median(samples[key])
        assert stddev == (
            None if key == "one" else pytest.approx(statistics.stdev(samples[key]))
        )


def test_batches_include_cursor_ties_without_gaps_or_duplicates(spark):
    rows = [(n, at(minutes=n // 3)) for n in range(10)] + [(99, None)]
    source_df = frame(spark, "n int, updated timestamp", rows)
    cursor = None
    batches = []
    while batch := sorted_tuples(read_next_batch(source_df, "updated", cursor, 4)):
        batches.append([n for n, _, _ in batch])
        cursor = batch[0][2]
    assert batches == [[0, 1, 2, 3, 4, 5], [6, 7, 8, 9]]


def test_read_since_modes_and_predicate_pushdown(spark, tmp_path):
    frame(
        spark, "n int, updated timestamp", [(n, at(minutes=n)) for n in range(5)]
    ).write.parquet(str(tmp_path / "rows"))
    source_df = spark.read.parquet(str(tmp_path / "rows"))
    for options, expected in (
        ({}, [3]),
        ({"inclusive": True}, [2, 3]),
        ({"lookback": timedelta(minutes=1)}, [1, 2, 3]),
    ):
        incremental_df = read_since(
            source_df, "updated", at(minutes=2), at(minutes=3), **options
        )
        assert [n for n, _ in sorted_tuples(incremental_df)] == expected
        assert (
            "GreaterThan"
            in get_executed_plan(incremental_df).partition("PushedFilters")[2]
        )


def test_last_time_slice_is_truncated(spark):
    slices_df = time_slices(spark, START, at(minutes=90), timedelta(hours=1))
    assert sorted_tuples(slices_df) == [
        (START, at(hours=1)),
        (at(hours=1), at(minutes=90)),
    ]


def test_watermarks_are_capped_monotonic_and_unchanged_on_failure(spark):
    early = at(hours=1)
    cap = at(hours=2)
    late = at(hours=3)
    cases = [
        (None, early, False, early),
        (early, late, False, cap),
        (early, late, True, early),
        (late, early, False, late),
        (None, None, False, None),
    ]
    reads_df = frame(
        spark,
        "previous_mark timestamp, run_max timestamp, failed boolean",
        [case[:3] for case in cases],
    )
    assert sorted_tuples(advance_watermarks(reads_df, cap)) == sorted(cases, key=order)


def test_rows_with_maps_and_variants_compare_by_content(spark):
    df = spark.sql(
        """
        SELECT 1 AS id, map('a', 1, 'b', 2) AS tags, array(parse_json('{"x": 1, "y": 2}')) AS docs
        UNION ALL SELECT 1, map('b', 2, 'a', 1), array(parse_json('{"y": 2, "x": 1}'))"""
    )
    assert distinct_rows(df).count() == 1
    changed_df = df.limit(1).withColumn("tags", expr("map('a', 1)"))
    assert sorted_tuples(
        diff(df.limit(1), changed_df, ["id"]), "change_type", "changed_columns"
    ) == [("update", ["tags"])]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10, False)])
def test_key_set_is_broadcast_only_below_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(relations, "MAX_BROADCAST_BYTES", limit)
    schema = "name string, ts timestamp"
    key_rows = [("b", at(microseconds=1)), ("d'\\", at(hours=1)), (None, START)]
    df = frame(
        spark,
        schema,
        [*key_rows, ("a", START), ("c", START), ("b", START), (None, None)],
    )
    keys = KeySet.of(frame(spark, schema, key_rows * 2), ["name", "ts"])
    assert (
        sorted_tuples(keys.pick(df)) == sorted(key_rows, key=order)
        and keys.skip(df).count() == 4
    )
    assert ("BroadcastHashJoin" in get_executed_plan(keys.pick(df))) is is_broadcast


def test_fill_from_parent_replaces_only_null_or_empty_values(spark):
    child_df = frame(
        spark,
        "n int, up int, day string",
        [(1, 1, "own"), (2, 1, ""), (3, 1, None), (4, 2, "")],
    )
    filled_df = fill_from_parent(
        child_df,
        frame(spark, "id int, day string", [(1, "parent")]),
        {"up": "id"},
        ["day"],
    )
    assert sorted_tuples(filled_df, "n", "day") == [
        (1, "own"),
        (2, "parent"),
        (3, "parent"),
        (4, None),
    ]


def test_reconciliation_with_column_mapping(spark):
    nan = float("nan")
    source_df = frame(
        spark, "id int, amount double", [(1, nan), (2, None), (3, 1.0), (4, 1.0)]
    )
    target_df = frame(
        spark, "id int, total double", [(1, nan), (2, None), (3, None), (5, 1.0)]
    )
    outcomes_df = audit.outcome_counts(
        audit.reconcile(source_df, target_df, ["id"], {"amount": "total"})
    )
    assert sorted_tuples(outcomes_df) == [
        ("different", 1),
        ("match", 2),
        ("missing", 1),
        ("undeleted", 1),
    ]
    assert sorted_tuples(
        audit.row_counts({"source": source_df, "none": target_df.limit(0)})
    ) == [("none", 0), ("source", 4)]
