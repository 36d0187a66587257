"""The landing zone: raw tables written by ingestion jobs, each as a single Parquet file or directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from sluiceway.session import configure
from sluiceway.storage import Storage

MAX_BATCH_BYTES = 256 * 2**30

SCHEMAS = {
    "api_pages": """page_id bigint, request_id bigint, source_name string, endpoint string, parent_path string,
        sync_run bigint, page_token string, next_token string, fetched_at timestamp, http_status int, body string""",
    "export_files": """file_id bigint, kind string, parent_path string, file_name string, fetched_at timestamp,
        http_status int, content binary""",
    "sync_tables": """spec_id bigint, source_name string, table_name string, primary_keys array<string>,
        cursor_field string, ingestion_type string,
        field_list array<struct<name string, type string, required boolean>>,
        dest_catalog string, dest_schema string, dest_table string, scd_type string, key_override array<string>,
        sequence_by string""",
    "feed_records": """record_id bigint, table_name string, is_delete boolean, sync_run bigint, landed_at timestamp,
        payload string""",
    "order_changes": """change_id bigint, order_id string, user_id string, amount double, status string,
        updated_at timestamp, is_delete boolean, landed_at timestamp""",
    "product_snapshots": "product_id string, snapshot_no bigint, name string, price double, category string",
    "sensor_readings": """tag_webid string, ts timestamp, value double, good boolean, questionable boolean,
        substituted boolean, annotated boolean, units string, ingested_at timestamp""",
    "asset_elements": """element_webid string, parent_webid string, name string, template_name string,
        category_names array<string>, tag_webids array<string>""",
    "event_frames": """frame_webid string, name string, template_name string, start_time timestamp,
        end_time timestamp, primary_webid string, referenced_webids array<string>, ingested_at timestamp""",
    "web_hits": """hit_id bigint, property_id string, user_id string, ts timestamp, received_at timestamp,
        event_name string, is_key_event boolean, page_path string, page_title string, traffic_source string,
        medium string, channel_group string, country string, lang string, device_category string, browser string,
        operating_system string, audiences array<string>, revenue decimal(12, 2), ad_cost decimal(12, 2),
        item_list array<struct<item_id string, item_name string, promotion_name string, quantity bigint,
            price decimal(12, 2)>>""",
    "ad_stats": """creative_id bigint, campaign_id bigint, campaign_group_id bigint, account_id bigint,
        stat_date date, impressions bigint, click_count bigint, spend_local string, fetched_at timestamp""",
    "poll_responses": """landing_id bigint, response_id string, survey_id string, response_status string,
        date_modified timestamp, landed_at timestamp,
        answer_pages array<struct<id string, questions array<struct<id string,
            answers array<struct<choice_id string, row_id string, text string>>>>>>""",
}


class Landing:
    """Reader for the landing tables in a directory, each stored at ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a full landing table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Read a landing table as a file stream. With a checkpoint, each run processes only new files."""
        path = self.path(table)
        if Storage(self.spark, path).is_file(path):
            # The file stream source requires a directory or a glob, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
        )
        return reader.schema(SCHEMAS[table]).parquet(path)


def get_landing_version(landing_df: DataFrame) -> str:
    """Return a hash of the DataFrame's input file paths, which changes whenever a new file lands."""
    return hashlib.sha256(
        "\n".join(sorted(landing_df.inputFiles())).encode()
    ).hexdigest()[:16]
