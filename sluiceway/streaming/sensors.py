"""Time-bucketed aggregates of streaming sensor readings, updated as late data and corrections arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.grid import TimeGrid, seconds_between
from sluiceway.functions.sql import micros
from sluiceway.operators.changes import IS_DELETE
from sluiceway.operators.ordered import over
from sluiceway.operators.relations import KeySet
from sluiceway.operators.reshape import aggregate, union_all, with_columns
from sluiceway.operators.timeseries import (
    BOUNDARY_AGGREGATES,
    EVENT_WEIGHTED_AGGREGATES,
    IS_USABLE,
    TAG_COLUMN,
    split_segments_at_grid,
    deduplicate_readings,
)
from sluiceway.session import cached, run_concurrently
from sluiceway.streaming.runner import drain, split_batches_by_arrival
from sluiceway.tables import KeyedTable, Table

READING_COLUMNS = (TAG_COLUMN, "ts", "value", "good", "ingested_at")

_BUCKET = (TAG_COLUMN, "bucket_start")
_MARGIN_GROWTH = 24


class _IncrementalBucketSummary:
    """Base class that appends each batch to a readings log and recomputes affected buckets from the batch and log."""

    def __init__(
        self, spark: SparkSession, root: str, every: timedelta = timedelta(hours=1)
    ):
        self.root = root
        self.grid = TimeGrid(every)
        self.every = every
        self.log = Table(
            spark, f"{root}/readings", sort_by=["bucket_start", TAG_COLUMN, "ts"]
        )
        self.buckets = KeyedTable(
            spark, f"{root}/buckets", _BUCKET, sort_by=["bucket_start", TAG_COLUMN]
        )

    def follow(self, readings: DataFrame, steps: int = 1) -> None:
        """Process available readings, splitting batches into ``steps`` by ingestion time. Call again to resume."""
        drain(
            readings.select(*READING_COLUMNS),
            split_batches_by_arrival(self.apply, "ingested_at", steps),
            f"{self.root}/_checkpoint",
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch of readings."""
        bucket_expr = f"{self.grid.start('ts')} AS bucket_start"
        incoming_df = batch_df.selectExpr("*", bucket_expr)
        log_df = self.log.read() if self.log.exists() else incoming_df.limit(0)

        def recompute_buckets() -> None:
            with cached(incoming_df.select(*_BUCKET).distinct()) as buckets:
                batch_keys = KeySet.of(buckets, _BUCKET)
                # A replayed batch may already be in the log; deduplication removes the extra rows.
                readings = deduplicate_readings(
                    incoming_df.unionByName(batch_keys.pick(log_df)).drop(
                        "bucket_start"
                    )
                )
                self._revise(readings.selectExpr("*", bucket_expr), batch_keys, label)

        run_concurrently(
            self.log.spark,
            [recompute_buckets, lambda: self.log.append(incoming_df, label)],
        )

    def _revise(self, readings: DataFrame, batch_keys: KeySet, label: str) -> None:
        raise NotImplementedError


class EventWeightedSummary(_IncrementalBucketSummary):
    """Count, sum, mean, min and max of usable readings per tag and bucket. Buckets without any are omitted."""

    def read(self) -> DataFrame:
        return self.buckets.read()

    def _revise(self, readings: DataFrame, batch_keys: KeySet, label: str) -> None:
        values = readings.selectExpr(
            *_BUCKET, f"CASE WHEN {IS_USABLE} THEN value END AS value"
        )
        self.buckets.append(
            aggregate(
                values,
                _BUCKET,
                {**EVENT_WEIGHTED_AGGREGATES, IS_DELETE: "count(value) = 0"},
            ),
            label,
        )


class TimeWeightedSummary(_IncrementalBucketSummary):
    """Covered seconds and integral in value-seconds for each bucket spanned by a tag's interpolated series.

    A reading changes the interpolated segments to both adjacent readings, however distant they are. Each bucket
    therefore also stores its first and last points and the integral between them. Cross-bucket segments are
    computed from these boundary points alone, without scanning the readings of unaffected buckets.
    """

    def read(self) -> DataFrame:
        return (
            self.buckets.read()
            .filter("covered_seconds > 0")
            .select(*_BUCKET, "covered_seconds", "total")
        )

    def _revise(self, readings: DataFrame, batch_keys: KeySet, label: str) -> None:
        partials = self._inner_parts(readings).selectExpr("*", "true AS is_revised")
        if not self.buckets.exists():
            partials = partials.selectExpr(
                "*", "double(NULL) AS covered_seconds", "double(NULL) AS total"
            )
            self.buckets.append(self._with_bridges(partials), label)
            return
        nearby_df, bounds = self._surroundings(batch_keys)
        changes = self._with_bridges(
            union_all([partials, batch_keys.skip(nearby_df)])
        ).join(bounds, TAG_COLUMN, "left")
        within_bounds = "coalesce(bucket_start > cut_before, true) AND coalesce(bucket_start < cut_after, true)"
        self.buckets.append(
            changes.filter(within_bounds).drop("cut_before", "cut_after"), label
        )

    def _surroundings(self, batch_keys: KeySet) -> tuple[DataFrame, DataFrame]:
        """Return stored buckets near a batch and, per tag, the outermost non-empty bucket on each truncated side.

        A neighbouring bucket's total depends on the cross-bucket segments on both sides. The margin therefore
        expands until, on each side, every series either ends within it or has two non-empty buckets in it.
        """
        range_exprs = (
            f"coalesce(unix_micros({agg}(bucket_start)), 0)" for agg in ("min", "max")
        )
        (low, high), tags, margin = (
            batch_keys.rows.selectExpr(*range_exprs).first(),
            batch_keys.part([TAG_COLUMN]),
            micros(self.every),
        )
        while True:
            margin *= _MARGIN_GROWTH
            scan_start, batch_start, batch_end, scan_end = (
                f"timestamp_micros({ts}L)"
                for ts in (low - margin, low, high, high + margin)
            )
            nearby_df = self.buckets.read(
                tags, f"bucket_start >= {scan_start} AND bucket_start <= {scan_end}"
            )
            non_empty_bucket = "IF(first_ts IS NULL, NULL, bucket_start)"
            aggregations = {
                "cut_before": f"IF(min(bucket_start) = {scan_start}, min({non_empty_bucket}), NULL)",
                "cut_after": f"IF(max(bucket_start) = {scan_end}, max({non_empty_bucket}), NULL)",
                "too_narrow": f"""(min(bucket_start) = {scan_start} AND count_if({non_empty_bucket} < {batch_start}) < 2)
                    OR (max(bucket_start) = {scan_end} AND count_if({non_empty_bucket} > {batch_end}) < 2)""",
            }
            bounds = aggregate(nearby_df, [TAG_COLUMN], aggregations)
            if bounds.filter("too_narrow").isEmpty():
                return nearby_df, bounds.drop("too_narrow")

    def _with_bridges(self, buckets: DataFrame) -> DataFrame:
        """Add cross-bucket segments to each within-bucket integral and return the recomputed or changed buckets."""
        window_clause = f"IGNORE NULLS {over([TAG_COLUMN], ['bucket_start'])}"
        segments = buckets.selectExpr(
            TAG_COLUMN,
            "struct(*) AS bucket",
            "coalesce(last_ts, bucket_start) AS ts",
            "last_value AS value",
            f"CASE WHEN last_ts IS NOT NULL THEN lead(first_ts) {window_clause} END AS next_ts",
            f"lead(first_value) {window_clause} AS next_value",
        )
        # A segment's first split always falls in its source bucket, so that split carries the bucket's original row.
        source_bucket_expr = (
            "CASE WHEN bucket.bucket_start = bucket_start THEN bucket END"
        )
        split_segments = with_columns(
            split_segments_at_grid(segments, self.grid), {"bucket": source_bucket_expr}
        )
        inner_micros = "unix_micros(bucket.last_ts) - unix_micros(bucket.first_ts)"
        aggregations = {
            "covered_seconds": f"sum(covered_micros + coalesce({inner_micros}, 0)) / 1e6",
            "total": "sum(total + coalesce(bucket.inner_total, 0))",
            **{
                name: f"max(bucket.{name})"
                for name in (*BOUNDARY_AGGREGATES, "inner_total", "is_revised")
            },
            "was_seconds": "max(bucket.covered_seconds)",
            "was_total": "max(bucket.total)",
        }
        changes = aggregate(split_segments, _BUCKET, aggregations).filter(
            "is_revised OR NOT (covered_seconds <=> was_seconds AND total <=> was_total)"
        )
        is_empty = f"first_ts IS NULL AND covered_seconds = 0 AS {IS_DELETE}"
        return changes.selectExpr("*", is_empty).drop(
            "is_revised", "was_seconds", "was_total"
        )

    @staticmethod
    def _inner_parts(readings: DataFrame) -> DataFrame:
        """Return each bucket's first and last usable points and the integral between them, or nulls if it has none."""
        points = readings.selectExpr(
            *_BUCKET, f"CASE WHEN {IS_USABLE} THEN ts END AS ts", "value"
        )
        window_clause = over(_BUCKET, ["ts"])
        trapezoid = f"(value + lead(value) {window_clause}) / 2 * {seconds_between('ts', f'lead(ts) {window_clause}')}"
        areas = points.selectExpr("*", f"{trapezoid} AS area")
        return aggregate(
            areas, _BUCKET, {**BOUNDARY_AGGREGATES, "inner_total": "sum(area)"}
        )
