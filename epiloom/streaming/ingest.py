"""Streaming ingestion of CSV files as they arrive."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from epiloom.jobs.etl import authorize, add_audit_columns
from epiloom.jobs.run_log import Run
from epiloom.operators.feeds import FeedFiles
from epiloom.operators.scaling import (
    checkpoint,
    checkpoint_with_metrics,
    join_lookup,
    join_null_safe,
)
from epiloom.schema import PERMITTED_USERS
from epiloom.sources.csv_files import add_line_numbers, add_file_metadata
from epiloom.sources.table import Table
from epiloom.streaming.live_table import (
    BATCH_ID_KEY,
    append_batch,
    compact,
    has_batch,
    start,
)

_LINE_COLUMNS = ("file_name", "line_no", "line", "arrived_at")


class DropIngest:
    """Appends the facts from each new CSV file, with audit columns, to a table under ``path``.

    Maintains four tables: ``facts``, ``rejects`` with rejection reasons, ``waiting`` for lines whose
    header has not arrived yet, and ``files`` for the headers received so far. Each batch is written
    to them in that order, exactly once per table, so a restart between steps neither loses nor
    duplicates data. A file's lines may arrive in any order and across any number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        user_id: str,
        source: str,
        permitted_users: Sequence[str] = PERMITTED_USERS,
    ):
        self.run = Run(spark, user_id, source)
        authorize(self.run, permitted_users)
        self.path = path
        self.facts, self.rejects, self.waiting, self.files = (
            Table(spark, f"{path}/{name}")
            for name in ("facts", "rejects", "waiting", "files")
        )

    def follow_lines(
        self, lines: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Ingest a stream of numbered lines every ``interval``, or process the available data and stop if none is given."""
        return self._follow(lines, self.write_batch, interval)

    def follow_folder(
        self,
        folder: str,
        interval: str | None = None,
        max_files_per_trigger: int = 10_000,
    ) -> StreamingQuery:
        """Ingest from a landing folder into which fully written CSV files are moved."""
        raw_lines = self.run.spark.readStream.option(
            "maxFilesPerTrigger", max_files_per_trigger
        ).text(folder)
        return self._follow(
            add_file_metadata(raw_lines), self._write_text_batch, interval
        )

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        if has_batch(self.files, batch_id):
            return
        lines = lines.select(*_LINE_COLUMNS)
        if self.waiting.exists():
            lines = lines.unionByName(self.waiting.read().select(*_LINE_COLUMNS))
        known_files, min_record_id = self._known_files(lines)
        feed_files = FeedFiles(
            lines
            if known_files is None
            else lines.unionByName(known_files.select(*_LINE_COLUMNS))
        )
        facts = feed_files.facts(per=["file_name"])
        rejects = feed_files.rejects().filter(col("reason") != "no_header")
        new_files = feed_files.headers
        if known_files is not None:
            # Record ids increase with each batch, so the scan can skip data stored before these files first appeared.
            facts = _exclude_stored_rows(
                facts,
                self.facts.read().filter(col("record_id") >= min_record_id),
                known_files,
            )
            rejects = _exclude_stored_rows(rejects, self.rejects.read(), known_files)
            new_files = new_files.join(known_files, "file_name", "left_anti")

        if not has_batch(self.facts, batch_id):
            self._append_facts(facts, batch_id)
        append_batch(self.rejects, rejects, batch_id)
        if not has_batch(self.waiting, batch_id):
            self.waiting.replace(
                feed_files.headless().withColumn("reason", lit("no_header")),
                notes={BATCH_ID_KEY: batch_id},
            )
        first_id = lit(self.facts.version().notes["first_record_id"]).cast("bigint")
        append_batch(
            self.files,
            new_files.withColumns({"line_no": lit(1), "first_record_id": first_id}),
            batch_id,
        )
        for table in (self.facts, self.rejects, self.files):
            compact(table)

    def _known_files(self, lines: DataFrame) -> tuple[DataFrame | None, int | None]:
        """Return the stored headers of the batch's files, if any, and a lower bound on their facts' record ids.

        The batch's file names are the lookup side of the join because the ``files`` table is much larger.
        """
        if not self.files.exists():
            return None, None
        file_names, metrics = checkpoint_with_metrics(
            lines.select("file_name").distinct()
        )
        known_files = join_lookup(
            self.files.read(), file_names, ["file_name"], "left_semi", metrics["bytes"]
        )
        known_files, metrics = checkpoint_with_metrics(
            known_files, first=F.min("first_record_id")
        )
        return (
            (None, None)
            if metrics["first"] is None
            else (known_files, metrics["first"])
        )

    def _write_text_batch(self, raw_lines: DataFrame, batch_id: int) -> None:
        """Number the lines and write the batch. Numbering requires a shuffle, so it is checkpointed once for all tables."""
        self.write_batch(checkpoint(add_line_numbers(raw_lines)), batch_id)

    def _append_facts(self, facts: DataFrame, batch_id: int) -> None:
        """Append the facts, continuing the record id sequence that the previous batch saved in the table metadata."""
        base = self.facts.version()
        first_id = base.notes.get("next_record_id", 0)
        observation = Observation()
        audited_facts = add_audit_columns(
            facts, self.run.user_id, self.run.source, first_id=first_id
        )
        folder = self.facts.stage(
            audited_facts.observe(observation, F.max("record_id").alias("last"))
        )
        last_id = observation.get["last"]
        next_id = first_id if last_id is None else last_id + 1
        notes = {
            BATCH_ID_KEY: batch_id,
            "first_record_id": first_id,
            "next_record_id": next_id,
        }
        self.facts.publish(base, [*base.folders, folder], audited_facts.schema, notes)

    def _follow(
        self, stream: DataFrame, batch_fn: Callable, interval: str | None
    ) -> StreamingQuery:
        return start(
            self.run.spark,
            stream.writeStream.foreachBatch(batch_fn),
            f"{self.path}/_checkpoint",
            interval,
        )


def _exclude_stored_rows(
    df: DataFrame, stored: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the rows that are not already stored for the given files."""
    existing = join_lookup(
        stored.select(*df.columns),
        files.select("file_name"),
        ["file_name"],
        "left_semi",
    )
    return join_null_safe(df, existing, df.columns, "left_anti")
