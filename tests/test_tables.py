import random
from pathlib import Path
import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sluiceway.operators.changes import apply_changes
from sluiceway.tables import (
    AppendOnceTable,
    CurrentTable,
    EmptyExtract,
    HistoryTable,
    KeyedTable,
    SnapshotHistoryTable,
    SnapshotTable,
    SplitTable,
    Table,
    TableNotWritten,
    keyed,
    open_table,
    publish,
)
from tests.support import at, frame, order, get_executed_plan, sorted_tuples

CHANGES = "key string, seq timestamp, n int, value string, _is_delete boolean"


def random_changes(seed):
    """Generate CDC records with null keys and values, ties, deletes, and timestamps spanning several time buckets."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["a", "A", "b", "hot", "hot", None]),
            at(minutes=25 * rng.randrange(12)),
            n,
            rng.choice(["x", None]),
            rng.random() < 0.25,
        )
        for n in range(60)
    ]


def brute_force_history(changes):
    deduplicated = {
        change[:2]: change
        for change in sorted(changes, key=lambda change: (change[4], change[2]))
    }
    for key, seq, n, value, is_delete in deduplicated.values():
        later_seqs = [
            other_seq
            for other_key, other_seq in deduplicated
            if other_key == key and other_seq > seq
        ]
        if not is_delete:
            yield key, seq, n, value, seq, min(later_seqs, default=None)


@pytest.mark.parametrize("seed", range(2))
def test_merge_result_is_independent_of_batching_order_and_replay(spark, out, seed):
    changes = random_changes(seed)
    rng = random.Random(seed)
    expected_history = sorted(brute_force_history(changes), key=order)
    expected_current = [
        version[:4] for version in expected_history if version[5] is None
    ]

    changes_df = frame(spark, CHANGES, changes)
    assert (
        sorted_tuples(apply_changes(changes_df, ["key"], "seq", tie_break=["n"]))
        == expected_current
    )
    assert (
        sorted_tuples(apply_changes(changes_df, ["key"], "seq", tie_break=["n"], scd=2))
        == expected_history
    )

    delivered_changes = rng.sample(changes + changes[:20], 80)
    for start in range(0, 80, 20):
        batch_df = frame(spark, CHANGES, delivered_changes[start : start + 20])
        CurrentTable(spark, f"{out}/current", ["key"], "seq", ["n"]).merge(batch_df)
        HistoryTable(spark, f"{out}/history", ["key"], "seq", ["n"]).merge(batch_df)
    assert sorted_tuples(open_table(spark, f"{out}/current").read()) == expected_current
    assert sorted_tuples(open_table(spark, f"{out}/history").read()) == expected_history


def test_in_order_changes_do_not_rewrite_closed_versions(spark, out):
    changes = sorted(random_changes(5), key=lambda change: change[1])
    table = HistoryTable(spark, out, ["key"], "seq", ["n"])
    for start in range(0, 60, 15):
        table.merge(frame(spark, CHANGES, changes[start : start + 15]), str(start))
    assert sorted_tuples(table.read()) == sorted(
        brute_force_history(changes), key=order
    )
    assert all(
        valid_to is None or valid_to >= changes[45][1]
        for (valid_to,) in sorted_tuples(table.written_by("45"), "valid_to")
    )


def test_merge_without_tie_break_is_independent_of_arrival_order(spark, out):
    schema = "key int, seq int, tags map<string, int>"
    rows = [(1, 1, {"a": 1}), (1, 1, {"b": 2})]
    results = []
    for name, ordered_rows in (("forward", rows), ("backward", rows[::-1])):
        table = CurrentTable(spark, f"{out}/{name}", ["key"], "seq")
        for row in ordered_rows:
            table.merge(frame(spark, schema, [row]))
        results.append(sorted_tuples(table.read()))
    assert (
        results[0]
        == results[1]
        == sorted_tuples(apply_changes(frame(spark, schema, rows), ["key"], "seq"))
    )


def test_apply_changes_supports_separate_deletes_and_nested_keys(spark):
    upserts_df = frame(
        spark,
        "meta struct<`$id` int, v int>, value string",
        [({"$id": n, "v": 5}, "x") for n in (1, 2, 3)],
    )
    deletes_df = frame(
        spark,
        "meta struct<`$id` int, v int>",
        [({"$id": 1, "v": 4},), ({"$id": 2, "v": 5},), ({"$id": 3},)],
    )
    assert sorted_tuples(
        apply_changes(upserts_df, ["meta.$id"], "meta.v", deletes=deletes_df),
        "meta.`$id`",
    ) == [(1,), (3,)]


def test_compaction_preserves_rows_and_tombstones(spark, out):
    table = CurrentTable(spark, out, ["key"], "seq", ["n"])
    table.merge(frame(spark, CHANGES, [("gone", at(hours=5), 0, None, True)]))
    for n in range(1, 10):
        table.merge(frame(spark, CHANGES, [("kept", at(hours=n), n, "x", False)]))
    table.merge(frame(spark, CHANGES, [("gone", at(hours=4), 99, "late", False)]))
    assert len(table.live_commits()) == 3 and len(table.superseded_folders()) == 9
    assert sorted_tuples(table.read(), "key", "n") == [("kept", 9)]


def test_large_table_reads_unchanged_rows_without_shuffle(spark, out, monkeypatch):
    table = CurrentTable(spark, out, ["key"], "seq", ["n"])
    table.merge(
        frame(
            spark,
            CHANGES,
            [
                (key, at(hours=1), 1, "old", False)
                for key in ("kept", "stale", "gone", None)
            ],
        )
    )
    changes = [
        ("stale", at(), 2, "new", False),
        ("gone", at(hours=2), 2, None, True),
        (None, at(hours=2), 2, "new", False),
    ]
    table.merge(frame(spark, CHANGES, changes))
    monkeypatch.setattr(keyed, "LARGE_TABLE_BYTES", 0)
    assert sorted_tuples(table.read(), "key", "value") == [
        (None, "new"),
        ("kept", "old"),
        ("stale", "old"),
    ]
    assert re.search(r"BroadcastHashJoin .* LeftAnti", get_executed_plan(table.read()))


def test_labelled_write_is_idempotent(spark, out):
    for _ in range(2):
        Table(spark, out).append(spark.range(2), "batch.0")
    assert sorted_tuples(Table(spark, out).read()) == [(0,), (1,)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, out):
    table = Table(spark, out)
    with pytest.raises(TableNotWritten):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id"),
            "second",
        )
    assert sorted_tuples(table.read()) == [(0,)]
    table.replace(spark.range(5, 6), "second")
    assert sorted_tuples(table.read()) == [(5,)]


def test_uncommitted_files_are_not_read(spark, out):
    Table(spark, out).append(spark.range(1))
    uncommitted_path = f"{out}/_commit=0000000001-delta-0123abcd-stopped"
    spark.range(7, 8).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(uncommitted_path)
    assert sorted_tuples(Table(spark, out).read()) == [(0,)] and not Table(
        spark, out
    ).has("stopped")


def test_reads_have_snapshot_isolation(spark, out):
    table = Table(spark, out)
    table.replace(spark.range(1))
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    assert sorted_tuples(snapshot_df) == [(0,)]


def test_merge_evolves_schema_with_new_columns(spark, out):
    table = CurrentTable(spark, out, ["key"], "seq", ["seq"])
    table.merge(frame(spark, "key int, seq int", [(1, 1)]))
    table.merge(frame(spark, "key int, seq int, added string", [(2, 1, "new")]))
    assert sorted_tuples(table.read()) == [(1, 1, None), (2, 1, "new")]


def test_table_rejects_mismatched_key_columns(spark, out):
    df = frame(spark, "a int, b int", [(1, 2)])
    KeyedTable(spark, out, ["a"]).append(df)
    with pytest.raises(ValueError, match="was created with"):
        KeyedTable(spark, out, ["b"]).append(df)


def test_restate_writes_only_changes_and_deletes_missing_rows(spark, out):
    schema = "day int, name string, n int"
    table = KeyedTable(spark, out, ["day", "name"])
    table.restate(
        frame(
            spark, schema, [(1, "old", 1), (2, "same", 1), (2, None, 1), (3, "gone", 1)]
        )
    )
    table.restate(
        frame(spark, schema, [(2, "same", 1), (2, None, 5)]), "second", where="day >= 2"
    )
    assert sorted_tuples(table.read()) == [(1, "old", 1), (2, None, 5), (2, "same", 1)]
    assert table.written_by("second").count() == 2


def test_append_once_keeps_first_row_per_key(spark, out):
    table = AppendOnceTable(spark, out, ["key"], first_by=["n"])
    table.append(frame(spark, "key string, n int", [("a", 2), ("a", 1), (None, 3)]))
    table.append(frame(spark, "key string, n int", [("a", 0), ("b", 4), (None, 5)]))
    assert sorted_tuples(table.read()) == [(None, 3), ("a", 1), ("b", 4)]


def test_split_table_stores_one_partition_per_value(spark, out):
    schema = "kind string, id int, seq int"
    for label, rows in (
        ("one", [("a/b c", 1, 1), ("007", 1, 1)]),
        ("two", [("007", 1, 2)]),
        ("two", [("007", 1, 9)]),
    ):
        table = SplitTable(spark, out, "kind", ["id"], "seq", ["seq"])
        table.merge(frame(spark, schema, rows), label)
    assert sorted_tuples(table.read(), "kind", "id", "seq") == [
        ("007", 1, 2),
        ("a/b c", 1, 1),
    ]
    assert [
        sorted_tuples(table.member(kind), "kind", "seq") for kind in ("007", "a/b c")
    ] == [[("007", 2)], [("a/b c", 1)]]
    table.compact()
    assert sorted_tuples(open_table(spark, out).read(), "kind", "seq") == [
        ("007", 2),
        ("a/b c", 1),
    ]
    assert len(list(Path(table.live_commits()[0].path).glob("_table=*"))) == 2
    publish(table, "split_kinds")
    assert sorted_tuples(spark.table("split_kinds")) == sorted_tuples(table.read())


EXTRACT_SCHEMA = "id int, price double"


def test_builds_scd2_history_from_snapshots(spark, out):
    nan = float("nan")
    snapshots = {
        10: [(1, nan), (2, None), (2, None)],
        20: [(1, nan), (3, 1.0)],
        30: [(1, nan), (2, None), (3, 2.0)],
    }
    for version in (10, 20, 20, 10, 30):
        table = SnapshotHistoryTable(spark, out, ["id"])
        table.apply(frame(spark, EXTRACT_SCHEMA, snapshots[version]), version)
    expected = [(1, 10, None), (2, 10, 20), (2, 30, None), (3, 20, 30), (3, 30, None)]
    assert sorted_tuples(table.read(), "id", "valid_from", "valid_to") == expected


@pytest.mark.parametrize("kind", [SnapshotTable, SnapshotHistoryTable])
def test_rejects_empty_snapshots_and_conflicting_duplicates(spark, out, kind):
    table = kind(spark, out, ["id"])
    table.apply(frame(spark, EXTRACT_SCHEMA, [(1, 1.0)]), 1)
    with pytest.raises(EmptyExtract):
        table.apply(frame(spark, EXTRACT_SCHEMA, []), 2)
    with pytest.raises(PySparkException, match="differing rows"):
        table.apply(frame(spark, EXTRACT_SCHEMA, [(2, 1.0), (2, None)]), 2)
    assert sorted_tuples(table.read(), "id") == [(1,)] and table.last_version() == 1
    table.apply(frame(spark, EXTRACT_SCHEMA, []), 2, allow_empty=True)
    assert table.last_version() == 2


def test_data_files_are_immutable(spark, out):
    table = HistoryTable(spark, out, ["key"], "seq", ["n"])
    table.merge(frame(spark, CHANGES, random_changes(1)))
    original_contents = {
        file: file.read_bytes() for file in Path(out).rglob("*.parquet")
    }
    table.merge(frame(spark, CHANGES, random_changes(2)))
    table.compact()
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )
