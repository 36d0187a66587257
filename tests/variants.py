"""Edge-case variants of the sample tables: empty, split into two batches, or with extra nulls, duplicates and dirty values.

The corruption is synthetic and preserves the tables' invariants: non-nullable columns stay non-null, and
rows that share a key remain exact duplicates.
"""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (key columns, nullable columns). Duplicate rows share the same key.
_TABLES = {
    "api_pages": ("page_id", "parent_path page_token next_token http_status body"),
    "export_files": ("file_id", "parent_path http_status content"),
    "sync_tables": ("spec_id", ""),
    "feed_records": ("record_id", "payload"),
    "order_changes": ("change_id", "order_id user_id amount status updated_at"),
    "product_snapshots": ("product_id snapshot_no", "name price category"),
    "sensor_readings": ("tag_webid ts ingested_at", "value units"),
    "asset_elements": (
        "element_webid",
        "parent_webid name template_name category_names tag_webids",
    ),
    "event_frames": (
        "frame_webid ingested_at",
        "name template_name start_time end_time primary_webid referenced_webids",
    ),
    "web_hits": (
        "hit_id",
        "user_id page_path medium country device_category browser audiences revenue item_list",
    ),
    "ad_stats": (
        "creative_id stat_date fetched_at",
        "campaign_id account_id impressions click_count spend_local",
    ),
    "poll_responses": ("landing_id", "response_status date_modified answer_pages"),
}
_TABLES_ALLOWING_DUPLICATES = (
    "order_changes",
    "product_snapshots",
    "sensor_readings",
    "event_frames",
    "web_hits",
    "ad_stats",
)

_DIRTY_VALUES = (None, "", " ", "n/a", "7", " 12 ", "-3.5", 0, 5, 2.5, True, False)


def write_corrupted_tables(source_dir, target_dir, seed=0, corruption_rate=0.04):
    """Write a corrupted copy of each table to ``target_dir`` as a directory of three Parquet files."""
    for table_name, (key_columns, nullable_columns) in _TABLES.items():
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = []
        for row in source_table.to_pylist():
            rng = random.Random(
                repr((seed, *(row[column] for column in key_columns.split())))
            )
            row |= {
                column: None
                for column in nullable_columns.split()
                if rng.random() < corruption_rate
            }
            row |= {
                column: _corrupt_json(row[column], rng, corruption_rate)
                for column in ("body", "payload")
                if row.get(column)
            }
            rows += [row] * (
                3
                if table_name in _TABLES_ALLOWING_DUPLICATES
                and rng.random() < corruption_rate
                else 1
            )
        random.Random(seed).shuffle(rows)
        (target_dir / f"{table_name}.parquet").mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], source_table.schema),
                target_dir / f"{table_name}.parquet/{part}.parquet",
            )


def write_empty_tables(source_dir, target_dir):
    """Write a schema-only copy of each table, except the ``sync_tables`` catalog, which is copied in full."""
    for table_name in _TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        pq.write_table(
            table if table_name == "sync_tables" else table.slice(0, 0),
            target_dir / f"{table_name}.parquet",
        )


def append_half(source_dir, target_dir, batch_index):
    """Append the first (batch 0) or second (batch 1) half of each table to ``target_dir``.

    The ``sync_tables`` catalog is written in full in the first batch.
    """
    for table_name, (key_columns, _) in _TABLES.items():
        table = pq.read_table(source_dir / f"{table_name}.parquet").sort_by(
            key_columns.split()[-1]
        )
        sort_values = table[key_columns.split()[-1]].to_pylist()
        split_index = (
            len(table)
            if table_name == "sync_tables"
            else sort_values.index(sort_values[len(table) // 2])
        )
        (target_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.slice(split_index) if batch_index else table.slice(0, split_index),
            target_dir / f"{table_name}.parquet/{batch_index}.parquet",
        )


def _corrupt_json(document, rng, corruption_rate):
    def corrupt_value(value):
        if isinstance(value, dict):
            retained_items = (
                item
                for item in value.items()
                if item[0].endswith("Headers") or rng.random() >= corruption_rate / 4
            )
            return {
                key: member if key.endswith("Headers") else corrupt_value(member)
                for key, member in retained_items
            }
        if isinstance(value, list):
            return [corrupt_value(element) for element in value]
        return rng.choice(_DIRTY_VALUES) if rng.random() < corruption_rate else value

    try:
        return json.dumps(
            corrupt_value(json.loads(document)),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )
    except ValueError:
        return document
