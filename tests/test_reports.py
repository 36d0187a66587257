from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from sluiceway.operators.reports import (
    PRESETS,
    Metric,
    Ratio,
    Report,
    get_preset_report,
    rolling_active_users,
)
from sluiceway.operators.sessions import sessionize
from sluiceway.plans.backfill import MaterializedReport
from sluiceway.sources.landing import SCHEMAS
from tests.support import at, frame, sorted_tuples


def hits(spark, *rows):
    defaults = {"property_id": "site", "event_name": "page_view", "is_key_event": False}
    return frame(
        spark,
        SCHEMAS["web_hits"],
        [defaults | {"hit_id": hit_id} | row for hit_id, row in enumerate(rows)],
    )


def test_session_splits_only_when_gap_exceeds_timeout(spark):
    times = [
        at(minutes=-20),
        at(minutes=10),
        at(minutes=10),
        at(minutes=40, microseconds=1),
    ]
    hits_df = hits(
        spark,
        *(
            {"user_id": "u", "ts": ts, "page_path": path}
            for ts, path in zip(times, [None, "/b", "/c", "/d"])
        ),
    )
    actual = sorted_tuples(
        sessionize(hits_df),
        "hit_id",
        "session_no",
        "hit_no",
        "landing_page",
        "visitor_type",
        "engaged",
    )
    assert actual == [
        (0, 1, 1, None, "new", True),
        (1, 1, 2, None, "returning", True),
        (2, 1, 3, None, "returning", True),
        (3, 2, 1, "/d", "returning", False),
    ]


@pytest.mark.parametrize(
    ("build", "complaint"),
    [
        (lambda: Report(["country"], []), "at least one metric"),
        (lambda: Report(["planet"], ["sessions"]), "unknown dimensions"),
        (lambda: Report(["country"], ["smiles"]), "unknown metric"),
        (lambda: Report(["item_id"], ["event_count"]), "by item"),
        (lambda: get_preset_report("weather"), "unknown report"),
    ],
)
def test_invalid_reports_raise_value_error(build, complaint):
    with pytest.raises(ValueError, match=complaint):
        build()


def test_every_preset_has_its_declared_columns(spark):
    hits_df = hits(spark, {"user_id": "u", "ts": at()})
    for report in PRESETS.values():
        assert report.run(hits_df).columns == [
            "property_id",
            *report.dimensions,
            *report.metrics,
        ]


def test_custom_metrics_dimensions_and_filters(spark):
    hits_df = hits(
        spark,
        {"user_id": "a", "ts": at(hours=1), "revenue": Decimal("-2.50"), "lang": "en"},
        {
            "user_id": "a",
            "ts": at(hours=1, minutes=1),
            "revenue": Decimal("9.00"),
            "lang": "en",
        },
        {"user_id": "b", "ts": at(hours=1), "lang": "fr"},
        {"user_id": "c", "ts": at(days=3), "lang": "en"},
    )
    report = Report(
        ["hour"],
        ["refunds", "refunds_per_session"],
        dimension_filter=col("lang") == "en",
        until=at().date(),
        custom_metrics={
            "refunds": Metric("hit", "int(revenue < 0)"),
            "refunds_per_session": Ratio("refunds", "sessions"),
        },
        custom_dimensions={"hour": "hour(ts)"},
    )
    assert sorted_tuples(report.run(hits_df)) == [("site", 1, 1, 1.0)]


def test_restatement_clears_emptied_days_and_preserves_days_before_lookback(spark, out):
    def refresh_report(days, label):
        report = MaterializedReport(
            spark, out, Report(["report_date"], ["event_count"]), lookback_days=1
        )
        report.refresh(hits(spark, *({"ts": at(days=day)} for day in days)), label)
        return sorted_tuples(
            report.read(),
            "datediff(report_date, DATE '2025-03-30')",
            "event_count",
            "run_no",
        )

    assert refresh_report([], "a") == []
    assert refresh_report([0, 4, 5], "b") == [(0, 1, 2), (4, 1, 2), (5, 1, 2)]
    restated = [(0, 1, 2), (5, 2, 3), (9, 1, 3)]
    assert (
        refresh_report([0, 0, 5, 5, 9], "c")
        == refresh_report([0, 0, 5, 5, 9], "c")
        == restated
    )


def test_rolling_active_users_are_within_five_percent_at_high_cardinality(spark):
    # User n is active only on day n % 40, so each window has a known number of distinct users.
    hits_df = spark.range(200_000).selectExpr(
        "'site' AS property_id",
        "string(id) AS user_id",
        "timestamp_seconds(id % 40 * 86400) AS ts",
    )
    for _, day, *estimates in sorted_tuples(rolling_active_users(hits_df)):
        elapsed_days = (day - date(1970, 1, 1) + timedelta(days=1)).days
        assert estimates == pytest.approx(
            [5000 * min(window, elapsed_days) for window in (1, 7, 28)], rel=0.05
        )
