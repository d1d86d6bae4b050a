"""Streaming upserts and deletes for the fact table, with incremental maintenance of its country report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from epiloom.errors import SourceError
from epiloom.jobs.corrections import (
    build_next_id_metadata,
    next_record_id,
    split_by_change_keys,
)
from epiloom.operators.changes import (
    CHANGE_ORDER,
    filter_applicable_changes,
    build_upserted_facts,
    get_latest_changes,
)
from epiloom.operators.geo import CityMatchConfig
from epiloom.operators.revisable import (
    PARTS_COLUMN,
    country_figures,
    matching_digest,
    update_figures_incrementally,
)
from epiloom.operators.scaling import checkpoint, checkpoint_with_metrics, join_lookup
from epiloom.schema import FACT_KEY
from epiloom.sources.table import StagedVersion, Table, Version, publish_atomically
from epiloom.streaming.live_table import BATCH_ID_KEY, LiveTable, has_batch, start

_REPORT = "report"


class CorrectedReport:
    """Applies a stream of upserts and deletes to ``table`` and maintains its aggregates in ``report``.

    A change log inside the table holds the latest correction per fact, including deletes, so the stream
    is stateless and independent of arrival order and batch boundaries. The report also stores exact sums,
    so each batch updates it incrementally from the replaced and new rows. A full recompute happens only
    on the first run, after another job has modified the rows, or after the cities have changed.

    Like any merge, each batch rewrites the whole table, so prefer large batches. Rows that a batch
    does not affect are not shuffled.
    """

    def __init__(
        self,
        table: Table,
        report: Table,
        gazetteer: DataFrame,
        matching: CityMatchConfig = CityMatchConfig(),
    ):
        self.table = table
        self.report = report
        self._gazetteer = gazetteer
        self._matching = matching
        self._ledger = LiveTable(
            table.spark, f"{table.path}/_corrections", FACT_KEY, CHANGE_ORDER
        )

    def follow(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that applies the changes."""
        writer = changes.writeStream.foreachBatch(self.write_batch)
        return start(
            changes.sparkSession, writer, f"{self.table.path}/_checkpoint", interval
        )

    def catch_up(self, changes: DataFrame) -> DataFrame:
        """Apply all available changes, stop the query, and return the report."""
        self.follow(changes).awaitTermination()
        base = self.table.version()
        if not self._has_report(base):
            self._publish(base, base.folders, {}, None)
        return self.read()[1]

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the facts and their report. One manifest references both, so they always reflect the same batch."""
        version = self.table.version()
        if not self._has_report(version):
            raise SourceError(
                f"No report has been made of the current rows of {self.table.path}."
            )
        return self.table.read(version), self._figures(version).drop(PARTS_COLUMN)

    def write_batch(self, changes: DataFrame, batch_id: int) -> None:
        if has_batch(self.table, batch_id):
            return
        self._ledger.write_batch(filter_applicable_changes(changes), batch_id)
        change_log = self._ledger.table.read()
        keys, metrics = checkpoint_with_metrics(
            change_log.filter(col(BATCH_ID_KEY) == batch_id).select(*FACT_KEY)
        )
        latest_changes = get_latest_changes(
            join_lookup(change_log, keys, FACT_KEY, "left_semi", metrics["bytes"])
        )

        base = self.table.version()
        stored = self.table.read(base)
        matched, unmatched = split_by_change_keys(stored, keys, metrics["bytes"])
        matched = checkpoint(matched)
        first_free_id = next_record_id(self.table, base)
        observation = Observation()
        upserted = checkpoint(
            build_upserted_facts(matched, latest_changes, first_free_id)
        )
        merged = unmatched.unionByName(upserted, allowMissingColumns=True)
        folders = [
            self.table.stage(
                merged.select(*stored.columns).observe(
                    observation, F.max("record_id").alias("id")
                )
            )
        ]
        notes = {
            BATCH_ID_KEY: batch_id,
            **build_next_id_metadata(folders, first_free_id, observation.get["id"]),
        }
        self._publish(base, folders, notes, (matched, upserted))

    def _publish(
        self,
        base: Version,
        folders: Sequence[str],
        notes: dict,
        delta: tuple[DataFrame, DataFrame] | None,
    ) -> None:
        """Publish the folders and their report atomically. ``delta`` holds the removed rows and the added rows."""
        cities_digest = matching_digest(self._gazetteer, self._matching)
        if (
            delta
            and self._has_report(base)
            and base.notes[_REPORT].get("cities") == cities_digest
        ):
            figures = update_figures_incrementally(
                self._figures(base), *delta, self._gazetteer, self._matching
            )
        else:
            figures = country_figures(
                self.table.read_folders(folders, base.schema),
                self._gazetteer,
                self._matching,
            )
        folder = self.report.stage(figures)
        report_metadata = {
            "of": list(folders),
            "cities": cities_digest,
            "folder": folder,
            "schema": figures.schema.jsonValue(),
        }
        publish_atomically(
            [
                StagedVersion(
                    self.report,
                    self.report.version(),
                    [folder],
                    figures.drop(PARTS_COLUMN).schema,
                    notes,
                ),
                StagedVersion(
                    self.table,
                    base,
                    folders,
                    base.schema,
                    {**notes, _REPORT: report_metadata},
                ),
            ]
        )

    def _figures(self, version: Version) -> DataFrame:
        report_metadata = version.notes[_REPORT]
        return self.report.read_folders(
            [report_metadata["folder"]], StructType.fromJson(report_metadata["schema"])
        )

    @staticmethod
    def _has_report(version: Version) -> bool:
        """Return whether an up-to-date report exists. It is stale if another job modified the rows since the last batch."""
        return version.notes.get(_REPORT, {}).get("of") == list(version.folders)
