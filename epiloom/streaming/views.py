"""Streaming materialized views: current facts, alerts, quality counts, country totals and run states.

Corrections and log events can arrive days late and must still be counted, so by default no watermark
is set and the views that deduplicate redelivered events keep every id in state. If a source guarantees
a maximum delay, pass it as ``lateness``, such as "14 days": older ids and windows are then evicted
from state, and events that exceed the delay are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from epiloom.functions.dates import try_parse_date
from epiloom.functions.indicators import indicator_in
from epiloom.operators import monitoring
from epiloom.operators.changes import CHANGE_ORDER, filter_applicable_changes
from epiloom.operators.geo import CityMatchConfig, aggregate_matched_facts
from epiloom.schema import FACT_KEY, REPORT_INDICATORS
from epiloom.streaming.live_table import LiveTable


@dataclass(frozen=True)
class LiveView:
    """A streaming DataFrame and the table that materializes it."""

    updates: DataFrame
    table: LiveTable

    def start(self, interval: str | None = "1 minute") -> StreamingQuery:
        """Update the table until the returned query is stopped. Without an interval, process the available data and stop."""
        return self.table.follow(self.updates, interval)

    def catch_up(self) -> DataFrame:
        """Process the data that arrived since the last run and return the table's current rows."""
        return self.table.catch_up(self.updates)

    def read(self) -> DataFrame:
        return self.table.read()


def current_facts(changes: DataFrame, path: str) -> LiveView:
    """Create a view of the latest correction per fact. Deletes are kept as tombstones so older upserts cannot undo them.

    The table resolves conflicting corrections itself, so no streaming state grows with the number of facts.
    """
    table = LiveTable(
        changes.sparkSession, path, FACT_KEY, CHANGE_ORDER, shown="op = 'upsert'"
    )
    return LiveView(filter_applicable_changes(changes), table)


def denied_alerts(
    access: DataFrame,
    path: str,
    window: str = "10 minutes",
    threshold: int = 5,
    lateness: str | None = None,
) -> LiveView:
    """Create a view with one alert per principal and window with repeated access denials. Late events update the alert."""
    alerts = monitoring.find_denial_bursts(
        _with_optional_watermark(lateness, access, "event_time"), window, threshold
    )
    return _create_live_view(alerts, path, ["principal", "window_start"])


def quality_counts(
    changes: DataFrame, path: str, lateness: str | None = None
) -> LiveView:
    """Create a view that counts data quality issues in incoming corrections per source and day."""
    return _create_live_view(
        monitoring.summarize_change_quality(
            _with_optional_watermark(lateness, changes, "received_at")
        ),
        path,
        ["source", "day"],
    )


def run_states(log: DataFrame, path: str, lateness: str | None = None) -> LiveView:
    """Create a view of the current state of each load run."""
    return _create_live_view(
        monitoring.get_run_states(
            _with_optional_watermark(lateness, log, "started_at")
        ),
        path,
        ["run_id"],
    )


def country_totals(
    facts: DataFrame,
    gazetteer: DataFrame,
    path: str,
    matching: CityMatchConfig = CityMatchConfig(),
) -> LiveView:
    """Create a view of cases and vaccinations per country and day. Facts without a valid date are excluded."""
    report_facts = facts.filter(indicator_in(REPORT_INDICATORS)).withColumn(
        "date", try_parse_date(col("date"))
    )
    totals = aggregate_matched_facts(
        report_facts.filter(col("date").isNotNull()),
        gazetteer,
        ["date", "indicator"],
        matching,
    )
    return _create_live_view(
        totals.filter(col("country").isNotNull()),
        path,
        ["country", "date", "indicator"],
    )


def _with_optional_watermark(
    lateness: str | None, events: DataFrame, event_time_column: str
) -> DataFrame:
    return events.withWatermark(event_time_column, lateness) if lateness else events


def _create_live_view(updates: DataFrame, path: str, keys: Sequence[str]) -> LiveView:
    return LiveView(updates, LiveTable(updates.sparkSession, path, keys))
