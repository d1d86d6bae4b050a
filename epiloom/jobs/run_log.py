"""Append-only run log with one event per stage attempt."""

from __future__ import annotations

import logging
import secrets
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from epiloom.schema import TABLE_SCHEMAS
from epiloom.sources.inline import create_inline_df

logger = logging.getLogger(__name__)


@dataclass
class StageEvent:
    """One row of the run log. Row and column counts are only known for stages with status ``ok``."""

    event_id: int
    run_id: int
    stage: str
    user_id: str | None
    source: str | None
    status: str
    started_at: datetime
    elapsed_s: float = 0.0
    n_rows: int | None = None
    n_cols: int | None = None
    message: str | None = None


class Run:
    """A job run for one user and source that records the duration and status of each stage.

    Events always go to the Python logger, and to the run log if ``log_path`` is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        user_id: str | None,
        source: str | None,
        log_path: str | None = None,
    ):
        self.spark = spark
        self.user_id = user_id
        self.source = source
        self.log_path = log_path
        self.run_id = secrets.randbits(63)
        self.events: list[StageEvent] = []

    @contextmanager
    def stage(self, name: str) -> Iterator[StageEvent]:
        """Record the enclosed block as a stage. The caller sets row and column counts on the yielded event."""
        event = StageEvent(
            secrets.randbits(63),
            self.run_id,
            name,
            self.user_id,
            self.source,
            "failed",
            datetime.now(UTC),
        )
        start_time = time.monotonic()
        try:
            yield event
            event.status = "ok"
        except Exception as error:
            event.status = "denied" if isinstance(error, PermissionError) else "failed"
            event.message = str(error)
            raise
        finally:
            event.elapsed_s = time.monotonic() - start_time
            self._record(event)

    def _record(self, event: StageEvent) -> None:
        self.events.append(event)
        stage_label = (
            f"{event.stage} by {event.user_id} from {event.source}"
            if event.user_id
            else event.stage
        )
        if event.status == "ok":
            logger.info(
                "%s: %s rows, %s columns, %.2f s",
                stage_label,
                event.n_rows,
                event.n_cols,
                event.elapsed_s,
            )
        else:
            logger.error(
                "%s %s after %.2f s: %s",
                stage_label,
                event.status,
                event.elapsed_s,
                event.message,
            )
        if self.log_path:
            # Write each event to its own folder so concurrent runs can share the log without locking.
            event_df = create_inline_df(
                self.spark, [astuple(event)], TABLE_SCHEMAS["run_log"]
            )
            event_df.write.parquet(f"{self.log_path}/{event.event_id}")


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all logged events with the schema expected by the monitoring operators."""
    return spark.read.schema(TABLE_SCHEMAS["run_log"]).parquet(
        log_path, recursiveFileLookup=True
    )
