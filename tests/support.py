"""Helpers for building small test inputs. All data is synthetic."""

import itertools
import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sluiceway.operators.conform import as_schema
from sluiceway.sources.landing import SCHEMAS, Landing

START = datetime(2025, 3, 30, tzinfo=timezone.utc)


def at(**offset):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def frame(spark, ddl, rows):
    """Create a DataFrame from tuples or dictionaries."""
    schema = as_schema(ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting the given SQL expressions first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist(maps_as_pydicts="strict") for column in table.columns)),
        key=order,
    )


def order(row):
    return [
        (value is not None, repr(value) if isinstance(value, (dict, list)) else value)
        for value in row
    ]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_stats(df):
    """Execute a DataFrame and return (records written, partition count) for each shuffle."""

    def walk_plan(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            yield from walk_plan(
                plan.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else plan.plan()
            )
        if node_type == "ShuffleExchangeExec":
            yield plan.metrics().apply(
                "shuffleRecordsWritten"
            ).value(), plan.numPartitions()
        for index in range(plan.children().size()):
            yield from walk_plan(plan.children().apply(index))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(walk_plan(execution.executedPlan()))


def land_evenly_spaced_readings(spark, folder, count, seconds_apart):
    """Write evenly spaced readings for tag ``t``, beginning at ``START``, with values 0, 1, 2, ..."""
    ts = f"timestamp_seconds({int(START.timestamp())} + id * {seconds_apart}) AS ts"
    columns = [
        "'t' AS tag_webid",
        ts,
        "double(id) AS value",
        "true AS good",
        "ts AS ingested_at",
    ]
    spark.range(count).selectExpr(*columns).write.parquet(
        f"{folder}/sensor_readings.parquet"
    )


def with_one_shuffle_partition(spark):
    """Return a new session that defaults to a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


class IncrementalLanding(Landing):
    """A landing zone that tests populate one file at a time."""

    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self._root = folder
        self._numbers = itertools.count(1)

    def land(self, table, rows):
        folder = self._root / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(as_schema(SCHEMAS[table]), rows),
            folder / f"part-{next(self._numbers):05d}.parquet",
        )

    def page(self, source, endpoint, body, **columns):
        page_id = next(self._numbers)
        page = {
            "page_id": page_id,
            "request_id": page_id,
            "source_name": source,
            "endpoint": endpoint,
            "sync_run": 1,
        }
        body_text = body if body is None or isinstance(body, str) else json.dumps(body)
        return (
            page
            | {"fetched_at": at(minutes=page_id), "http_status": 200, "body": body_text}
            | columns
        )

    def land_page(self, source, endpoint, body, **columns):
        self.land("api_pages", [self.page(source, endpoint, body, **columns)])

    def file(self, kind, parent_path, content, **columns):
        file = {
            "file_id": next(self._numbers),
            "kind": kind,
            "parent_path": parent_path,
            "file_name": "export",
        }
        return (
            file
            | {"fetched_at": START, "http_status": 200, "content": content}
            | columns
        )

    def record(self, table, payload, **columns):
        record = {
            "record_id": next(self._numbers),
            "table_name": table,
            "is_delete": False,
            "sync_run": 1,
        }
        return (
            record
            | {
                "landed_at": START,
                "payload": payload if isinstance(payload, str) else json.dumps(payload),
            }
            | columns
        )


def _to_arrow_table(schema, rows):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
