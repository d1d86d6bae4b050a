"""Helpers for creating Spark sessions with the settings that the jobs are tuned for."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Keep streaming state in RocksDB instead of on the JVM heap, and checkpoint only the changelog.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# None of these settings affect results, so the library also works with a user-provided session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Most joins feed an aggregation; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one sketch per day or indicator in memory instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Unlike the default INT96, this timestamp type has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **STATE_STORE_SETTINGS,
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_SMALL_SPLIT_BYTES = 8 << 20
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": _SMALL_SPLIT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("epiloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def copy_session(
    spark: SparkSession, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a session with the same catalog and settings as ``spark``, but none of its temporary objects.

    A second ``getOrCreate`` can leave application-level settings in a session. These cannot be set at
    runtime and are skipped.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            if error.getCondition() not in (
                "CANNOT_MODIFY_CONFIG",
                "CANNOT_MODIFY_STATIC_CONFIG",
            ):
                raise
    for key, value in (settings or {}).items():
        session.conf.set(key, value)
    return session


def with_small_tasks(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Copy the session with smaller partitions, for jobs that group or sort on nearly unique keys.

    Facts take about 30 times their Parquet size in a hash table, so a default-sized split needs gigabytes
    of memory and spills. With these settings, task count grows with the input instead of task size.
    Partition sizes already configured below the caps are preserved.
    """
    parse_bytes = getattr(
        spark.sparkContext._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = {
        key: str(min(parse_bytes(spark.conf.get(key)), max_bytes))
        for key, max_bytes in _SMALL_TASK_BYTES.items()
    }
    min_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return copy_session(
        spark,
        {
            **settings,
            _INITIAL_PARTITIONS_KEY: str(
                max(min_partitions, input_bytes // _SMALL_SPLIT_BYTES)
            ),
        },
    )


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to ``spark``, preserving its resolved references."""
    return spark.range(1).select().limit(0).unionByName(df, allowMissingColumns=True)
