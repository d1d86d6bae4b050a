"""Monitoring metrics computed from the load, access and change logs.

``get_run_states``, ``find_denial_bursts`` and ``summarize_change_quality`` also support streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    window,
)

from epiloom.functions.dates import utc_day, utc_week, try_parse_date
from epiloom.functions.numbers import is_positive, is_present, nan_to_null, sum_or_zero
from epiloom.operators.ordering import HOT_KEY_ROWS, with_running_count_and_next
from epiloom.operators.quantiles import exact_quantiles
from epiloom.operators.scaling import checkpoint, checkpoint_lookup, join_null_safe

_MICROS_PER_HOUR = 3_600_000_000


def deduplicate_events(events: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Select the id and ``columns``, dropping redelivered events, which are exact duplicates.

    Batch input is deduplicated on all selected columns, which is equivalent to using the id
    and lets Spark drop duplicates before the shuffle. Streams keep only ids and timestamps
    in state; a watermark on one of those timestamps allows that state to be evicted.
    """
    projected = events.select(id_column, *columns)
    if not events.isStreaming:
        return projected.distinct()
    return projected.dropDuplicates(
        [id_column, *(name for name, dtype in projected.dtypes if dtype == "timestamp")]
    )


def count_denied_loads(log: DataFrame) -> DataFrame:
    """Count denied load attempts per user and UTC day."""
    return (
        deduplicate_events(
            log.filter(_has_status("denied")),
            "event_id",
            "run_id",
            "user_id",
            "started_at",
        )
        .groupBy("user_id", utc_day("started_at").alias("day"))
        .agg(
            count("*").alias("n_denied"),
            count_distinct("run_id").alias("n_runs"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )


def stage_performance(log: DataFrame) -> DataFrame:
    """Compute failure counts, exact median and p95 durations, and throughput per stage and week."""
    keys = ["stage", "week_start"]
    duration = when(_has_status("ok") & is_positive("elapsed_s"), col("elapsed_s"))
    events = checkpoint(
        deduplicate_events(
            log, "event_id", "stage", "status", "started_at", "elapsed_s", "n_rows"
        ).select(
            "stage",
            utc_week("started_at").alias("week_start"),
            _has_status("failed").alias("failed"),
            duration.alias("seconds"),
            "n_rows",
        )
    )
    has_throughput = col("seconds").isNotNull() & col("n_rows").isNotNull()
    total_rows, total_seconds = (
        F.sum(when(has_throughput, col(c).cast("double")))
        for c in ("n_rows", "seconds")
    )
    counts = events.groupBy(*keys).agg(
        count("*").alias("n_events"),
        count_if("failed").alias("n_failed"),
        (total_rows / total_seconds).alias("rows_per_s"),
    )
    duration_quantiles = exact_quantiles(
        events, keys, "seconds", {"median_s": 0.5, "p95_s": 0.95}
    )
    return counts.join(duration_quantiles, keys, "left").select(
        *keys, "n_events", "n_failed", "median_s", "p95_s", "rows_per_s"
    )


def unfinished_runs(log: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Return runs with no completed load, with their last event and their source's next load time.

    The next load is found with a time-ordered window over each source's stopped runs and
    completed loads, which avoids a range join.
    """
    last_event_fields = (
        "started_at",
        "event_id",
        "stage",
        "status",
        "user_id",
        "source",
    )
    stopped_runs = (
        deduplicate_events(
            log,
            "event_id",
            "run_id",
            *(name for name in last_event_fields if name != "event_id"),
        )
        .groupBy("run_id")
        .agg(
            bool_or(_is_completed_load()).alias("loaded"),
            count_if(_has_status("failed")).alias("n_failed"),
            F.max(struct(*last_event_fields)).alias("last"),
        )
        .filter(~col("loaded"))
        .select("run_id", "n_failed", "last.*", lit(True).alias("is_stop"))
    )
    loads = (
        log.filter(_is_completed_load() & col("source").isNotNull())
        .select("source", "started_at", lit(False).alias("is_stop"))
        .distinct()
    )
    timeline = checkpoint(stopped_runs.unionByName(loads, allowMissingColumns=True))
    # A load with the same timestamp as a stop sorts first, so it does not count as the recovery.
    order_by = ["started_at", "is_stop", "run_id"]
    is_load = ~col("is_stop")
    with_next_load = with_running_count_and_next(
        timeline,
        ["source"],
        order_by,
        is_load,
        when(is_load, col("started_at")),
        hot_rows,
    )
    return with_next_load.filter("is_stop").select(
        "run_id",
        col("stage").alias("last_stage"),
        col("status").alias("last_status"),
        "user_id",
        "source",
        col("started_at").alias("stopped_at"),
        "n_failed",
        col("following").alias("recovered_at"),
    )


def odd_sized_loads(log: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return completed loads over ``factor`` times smaller or larger than their source's weekly median.

    Each load overwrites the whole table, so a truncated snapshot causes silent data loss.
    """
    keys = ["source", "week_start"]
    completed_loads = log.filter(_is_completed_load() & col("n_rows").isNotNull())
    loads = checkpoint(
        deduplicate_events(
            completed_loads, "event_id", "run_id", "source", "started_at", "n_rows"
        ).withColumn("week_start", utc_week("started_at"))
    )
    medians = checkpoint_lookup(
        exact_quantiles(loads, keys, "n_rows", {"usual_rows": 0.5})
    )
    row_count = col("n_rows").cast("double")
    median_rows = col("usual_rows")
    anomaly_type = when(row_count * factor < median_rows, "too_small").when(
        row_count > median_rows * factor, "too_large"
    )
    return (
        join_null_safe(loads, medians, keys)
        .select(
            "event_id",
            "run_id",
            "source",
            "started_at",
            "n_rows",
            "usual_rows",
            anomaly_type.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def get_run_states(log: DataFrame) -> DataFrame:
    """Return the state of each run: ``loaded``, ``failed``, ``denied`` or ``running``."""
    last_event = F.max(struct("started_at", "event_id", "stage", "status"))
    state = (
        when(bool_or(_is_completed_load()), "loaded")
        .when(last_event["status"].isin("failed", "denied"), last_event["status"])
        .otherwise("running")
    )
    return (
        deduplicate_events(
            log, "event_id", "run_id", "stage", "status", "started_at", "elapsed_s"
        )
        .groupBy("run_id")
        .agg(
            state.alias("state"),
            last_event["stage"].alias("last_stage"),
            last_event["status"].alias("last_status"),
            count("*").alias("n_events"),
            F.min("started_at").alias("started_at"),
            sum_or_zero(nan_to_null("elapsed_s")).alias("busy_s"),
        )
    )


def find_denial_bursts(
    access_log: DataFrame, window_duration: str = "10 minutes", threshold: int = 5
) -> DataFrame:
    """Return the tumbling windows in which a principal was denied at least ``threshold`` times."""
    denied_events = access_log.filter(col("outcome") == "denied")
    return (
        deduplicate_events(
            denied_events, "event_id", "principal", "event_time", "key_name"
        )
        .groupBy("principal", window("event_time", window_duration))
        .agg(
            count("*").alias("n_denied"),
            count("key_name").alias("n_key_events"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
        .filter(col("n_denied") >= threshold)
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
    )


def summarize_change_quality(changes: DataFrame, late_hours: int = 24) -> DataFrame:
    """Count change records and failures of each quality check per source and UTC arrival day."""
    delay_micros = unix_micros("received_at") - unix_micros("changed_at")
    is_upsert = col("op") == "upsert"
    issue_flags = {
        "n_no_key": col("location_key").isNull(),
        "n_bad_date": try_parse_date(col("date")).isNull(),
        "n_late": delay_micros > late_hours * _MICROS_PER_HOUR,
        "n_no_value": is_upsert & ~is_present("value"),
        "n_negative": is_upsert & (col("value") < 0),
    }
    return (
        deduplicate_events(
            changes.withColumns(issue_flags),
            "change_id",
            "source",
            "received_at",
            *issue_flags,
        )
        .groupBy("source", utc_day("received_at").alias("day"))
        .agg(
            count("*").alias("n_changes"),
            *(count_if(name).alias(name) for name in issue_flags),
        )
    )


def _has_status(status: str) -> Column:
    return col("status") == status


def _is_completed_load() -> Column:
    return (col("stage") == "load") & _has_status("ok")
