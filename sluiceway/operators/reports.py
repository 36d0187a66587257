"""Web analytics reports: dimensions by metrics, computed from raw hits.

Users and sessions are counted exactly without ``COUNT(DISTINCT)``. Hits are aggregated per session,
then per user, then per report row, so each step benefits from partial aggregation before its shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame

from sluiceway.functions.sql import alias_exprs, literal, is_in, quote
from sluiceway.operators.reshape import aggregate, explode_range
from sluiceway.operators.sessions import (
    FIRST_TOUCH,
    SESSION_INPUTS,
    deduplicate_hits,
    sessionize,
    with_visitor_type,
)

Grain = Literal["item", "hit", "session", "user"]

# Keys that identify a session or user within a report row, ordered from finest to coarsest grain.
_GRAIN_KEYS = {"session": ("user_id", "session_no"), "user": ("user_id",)}


@dataclass(frozen=True)
class Metric:
    """The sum of an expression, counted once per item, hit, session or user in a report row.

    Expressions can reference the hit columns and ``visitor_type``, plus ``item`` at item grain. The columns added by
    :func:`~sluiceway.operators.sessions.sessionize` are available at session grain or if ``needs_sessions`` is set.
    """

    grain: Grain
    value: str
    sql_type: str = "bigint"
    needs_sessions: bool = False


@dataclass(frozen=True)
class Ratio:
    """The ratio of two metrics; null when the denominator is 0."""

    numerator: str
    denominator: str


def _quantity_metric(event_name: str) -> Metric:
    return Metric(
        "item", f"IF(event_name = '{event_name}', coalesce(item.quantity, 1), 0)"
    )


METRICS: Mapping[str, Metric | Ratio] = {
    "active_users": Metric("user", "int(user_id IS NOT NULL)"),
    "new_users": Metric("user", "int(visitor_type = 'new')"),
    "sessions": Metric("session", "1"),
    "engaged_sessions": Metric("session", "int(engaged)"),
    "bounces": Metric("session", "int(NOT engaged)"),
    "total_session_seconds": Metric("session", "session_seconds", "double"),
    "event_count": Metric("hit", "1"),
    "page_views": Metric("hit", "int(event_name = 'page_view')"),
    "key_events": Metric("hit", "int(is_key_event)"),
    "total_revenue": Metric("hit", "revenue", "decimal(22, 2)"),
    "ad_cost": Metric("hit", "ad_cost", "decimal(22, 2)"),
    "items_viewed": _quantity_metric("view_item"),
    "items_added_to_cart": _quantity_metric("add_to_cart"),
    "items_purchased": _quantity_metric("purchase"),
    "items_viewed_in_promotion": _quantity_metric("view_promotion"),
    "items_clicked_in_promotion": _quantity_metric("select_promotion"),
    "item_revenue": Metric(
        "item", f"{_quantity_metric('purchase').value} * item.price", "decimal(38, 2)"
    ),
    "engagement_rate": Ratio("engaged_sessions", "sessions"),
    "bounce_rate": Ratio("bounces", "sessions"),
    "avg_session_seconds": Ratio("total_session_seconds", "sessions"),
    "sessions_per_user": Ratio("sessions", "active_users"),
    "views_per_session": Ratio("page_views", "sessions"),
}

_HIT_DIMENSIONS = (
    """event_name page_path page_title traffic_source medium channel_group country lang
    device_category browser operating_system audience""".split()
)
_ITEM_DIMENSIONS = ("item_id", "item_name", "promotion_name")

DIMENSIONS: Mapping[str, str] = {
    "report_date": "to_date(ts)",
    **{name: name for name in (*_HIT_DIMENSIONS, *FIRST_TOUCH, "visitor_type")},
    **{name: f"item.{name}" for name in _ITEM_DIMENSIONS},
}


@dataclass(frozen=True)
class Report:
    """A report with one row per property and combination of dimensions; nulls form their own group.

    Session-based reports exclude hits without a user. Sessionization runs before any filter.

    :param dimension_filter: a predicate on hits, applied before aggregation.
    :param metric_filter: a predicate on report rows, applied after aggregation.
    :param since: the inclusive start date; ``until`` is the inclusive end date.
    :param custom_metrics: user-defined metrics by name; ``custom_dimensions`` maps names to expressions over hits.
    """

    dimensions: Sequence[str]
    metrics: Sequence[str]
    dimension_filter: Column | str | None = None
    metric_filter: Column | str | None = None
    since: date | None = None
    until: date | None = None
    custom_metrics: Mapping[str, Metric | Ratio] = field(default_factory=dict)
    custom_dimensions: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.metrics:
            raise ValueError("a report needs at least one metric")
        if unknown := [
            name
            for name in self.dimensions
            if name not in {**DIMENSIONS, **self.custom_dimensions}
        ]:
            raise ValueError(
                f"unknown dimensions {unknown}; known are {sorted(DIMENSIONS)}"
            )
        if self._needs_items() and any(
            metric.grain == "hit" for metric in self._sums().values()
        ):
            raise ValueError(
                "metrics of whole hits cannot be broken down by item, or listed beside item metrics"
            )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row of the report."""
        return ["property_id", *self.dimensions]

    def needs_sessions(self) -> bool:
        has_session_dimension = any(name in FIRST_TOUCH for name in self.dimensions)
        return has_session_dimension or any(
            metric.grain == "session" or metric.needs_sessions
            for metric in self._sums().values()
        )

    def run(self, hits: DataFrame) -> DataFrame:
        """Compute the report from raw hits."""
        required_columns = self._columns_used([*hits.columns, "visitor_type"])
        deduped = deduplicate_hits(
            hits, [name for name in required_columns if name in hits.columns]
        )
        if self.needs_sessions():
            return self.summarize(sessionize(deduped))
        return self.summarize(
            with_visitor_type(deduped, hits)
            if "visitor_type" in required_columns
            else deduped
        )

    def summarize(self, hits: DataFrame) -> DataFrame:
        """Compute the report from hits that are already deduplicated and, if required, sessionized."""
        base_metrics = self._sums()
        dimensions = {**DIMENSIONS, **self.custom_dimensions}
        grains = {metric.grain for metric in base_metrics.values()}
        grain_keys = {
            grain: keys for grain, keys in _GRAIN_KEYS.items() if grain in grains
        }
        report_keys = [quote(key) for key in self.keys]
        metrics_df = self._facts(hits).selectExpr(
            "property_id",
            *alias_exprs({name: dimensions[name] for name in self.dimensions}),
            *max(grain_keys.values(), key=len, default=()),
            *alias_exprs({name: metric.value for name, metric in base_metrics.items()}),
        )
        for grain, keys in grain_keys.items():
            # Session- and user-level values repeat on every hit, so use max instead of sum to avoid double counting.
            agg_funcs = {
                name: "max" if metric.grain in (grain, "user") else "sum"
                for name, metric in base_metrics.items()
            }
            metrics_df = aggregate(
                metrics_df,
                [*report_keys, *keys],
                {name: f"{agg_funcs[name]}({quote(name)})" for name in base_metrics},
            )
        totals = {
            name: f"CAST(coalesce(sum({quote(name)}), 0) AS {metric.sql_type})"
            for name, metric in base_metrics.items()
        }
        formulas = {name: self._formula(name) for name in self.metrics}
        report = aggregate(metrics_df, report_keys, totals).selectExpr(
            *report_keys, *alias_exprs(formulas)
        )
        return (
            report if self.metric_filter is None else report.filter(self.metric_filter)
        )

    def _columns_used(self, columns: Sequence[str]) -> Sequence[str]:
        """Return the columns the report references. A ``Column`` filter can't be inspected, so it disables pruning."""
        is_column_filter = isinstance(self.dimension_filter, Column)
        filter_text = (
            " ".join(set(columns) - {"visitor_type"})
            if is_column_filter
            else self.dimension_filter or ""
        )
        base_metrics = self._sums().values()
        dimensions = {**DIMENSIONS, **self.custom_dimensions}
        expressions = [dimensions[name] for name in self.dimensions] + [
            metric.value for metric in base_metrics
        ]
        referenced = {
            "property_id",
            "ts",
            *re.findall(r"\w+", " ".join([*expressions, filter_text]).lower()),
        }
        referenced |= {
            column
            for derived, column in {**FIRST_TOUCH, "audience": "audiences"}.items()
            if derived in referenced
        }
        if self.needs_sessions():
            referenced |= set(SESSION_INPUTS)
        if self._needs_items():
            referenced.add("item_list")
        if "visitor_type" in referenced or any(
            metric.grain == "user" for metric in base_metrics
        ):
            referenced.add("user_id")
        return [
            name
            for name in columns
            if name.lower() in referenced
            or (is_column_filter and name != "visitor_type")
        ]

    def _facts(self, hits: DataFrame) -> DataFrame:
        if self.since:
            hits = hits.filter(f"to_date(ts) >= {literal(self.since)}")
        if self.until:
            hits = hits.filter(f"to_date(ts) <= {literal(self.until)}")
        if "audience" in self.dimensions:
            hits = hits.selectExpr(
                "*", "explode(array_distinct(audiences)) AS audience"
            ).filter("audience IS NOT NULL")
        if self._needs_items():
            hits = hits.selectExpr("*", "explode(item_list) AS item").filter(
                "item IS NOT NULL"
            )
        return (
            hits
            if self.dimension_filter is None
            else hits.filter(self.dimension_filter)
        )

    def _needs_items(self) -> bool:
        has_item_dimension = any(name in _ITEM_DIMENSIONS for name in self.dimensions)
        return (
            any(metric.grain == "item" for metric in self._sums().values())
            or has_item_dimension
        )

    def _metric(self, name: str) -> Metric | Ratio:
        known_metrics = {**METRICS, **self.custom_metrics}
        if name not in known_metrics:
            raise ValueError(
                f"unknown metric {name!r}; known are {sorted(known_metrics)}"
            )
        return known_metrics[name]

    def _sums(self, names: Sequence[str] | None = None) -> dict[str, Metric]:
        """Return the base metrics to sum, recursively expanding ratios into their operands."""
        base_metrics = {}
        for name in names or self.metrics:
            metric = self._metric(name)
            base_metrics |= (
                self._sums([metric.numerator, metric.denominator])
                if isinstance(metric, Ratio)
                else {name: metric}
            )
        return base_metrics

    def _formula(self, name: str) -> str:
        metric = self._metric(name)
        if isinstance(metric, Ratio):
            return f"try_divide({self._formula(metric.numerator)}, {self._formula(metric.denominator)})"
        return quote(name)


def _daily_report(dimensions: str, metrics: str, events: Sequence[str] = ()) -> Report:
    event_filter = is_in("event_name", events) if events else None
    return Report(["report_date", *dimensions.split()], metrics.split(), event_filter)


# The standard daily reports, each with its dimensions and metrics.
PRESETS: Mapping[str, Report] = {
    "traffic_by_country": _daily_report("country", "active_users sessions page_views"),
    "user_acquisition": _daily_report(
        "session_source session_medium",
        "sessions active_users new_users engagement_rate",
    ),
    "events_summary": _daily_report("event_name", "event_count active_users"),
    "purchase_journey": _daily_report("event_name", "event_count active_users"),
    "checkout_journey": _daily_report("event_name", "event_count active_users"),
    "page_performance": _daily_report(
        "page_path page_title", "page_views avg_session_seconds bounce_rate"
    ),
    "device_breakdown": _daily_report(
        "device_category browser", "active_users sessions engagement_rate"
    ),
    "landing_page_performance": _daily_report(
        "landing_page", "sessions active_users new_users key_events total_revenue"
    ),
    "ecommerce_purchases": _daily_report(
        "item_name item_id",
        "items_viewed items_added_to_cart items_purchased item_revenue",
        events=("view_item", "add_to_cart", "purchase"),
    ),
    "promotions_performance": _daily_report(
        "promotion_name",
        "items_viewed_in_promotion items_clicked_in_promotion item_revenue",
        events=("view_promotion", "select_promotion", "purchase"),
    ),
    "user_retention": _daily_report(
        "visitor_type", "active_users sessions engagement_rate"
    ),
    "demographic_details": _daily_report(
        "lang country", "active_users new_users engaged_sessions"
    ),
    "audience_performance": _daily_report(
        "audience", "active_users sessions key_events"
    ),
    "tech_details": _daily_report(
        "browser operating_system", "active_users sessions engagement_rate"
    ),
    "advertising_channels": _daily_report(
        "channel_group", "key_events ad_cost total_revenue"
    ),
}


def get_preset_report(name: str, **overrides) -> Report:
    """Return a standard daily report by name, with optional field overrides."""
    if name not in PRESETS:
        raise ValueError(f"unknown report {name!r}; known are {sorted(PRESETS)}")
    return replace(PRESETS[name], **overrides)


def rolling_active_users(
    hits: DataFrame, window_days: Sequence[int] = (1, 7, 28), precision: int = 14
) -> DataFrame:
    """Estimate distinct users over each trailing window in ``window_days``, per property and date with a hit.

    Daily HyperLogLog sketches are merged across each window, so hits are scanned once and only
    sketches are shuffled. The default precision has a standard error under 1%.
    """
    identified_hits = hits.filter("user_id IS NOT NULL")
    # Hash first so that an empty user ID is counted; the sketch ignores empty strings.
    sketch_agg = {"sketch": f"hll_sketch_agg(xxhash64(user_id), {precision})"}
    daily_sketches = aggregate(
        identified_hits, ["property_id", "to_date(ts) AS day"], sketch_agg
    )
    exploded = explode_range(daily_sketches, "0L", f"{max(window_days) - 1}L", "age")
    estimates = {
        f"users_{days}d": f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
        for days in window_days
    }
    merged = aggregate(
        exploded,
        ["property_id", "date_add(day, int(age)) AS report_date"],
        {**estimates, "age": "min(age)"},
    )
    return merged.filter("age = 0").drop("age")
