"""Create, verify and restore table backups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftrightunsigned, xxhash64

from epiloom.errors import BackupError
from epiloom.functions.cells import quote_name
from epiloom.sources.table import Table, Version

logger = logging.getLogger(__name__)


def fingerprint(df: DataFrame) -> str:
    """Return a checksum of the row count and summed row hashes, independent of ordering and partitioning."""
    columns = [col(quote_name(name)) for name in sorted(df.columns)]
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    # Sum the high and low 32 bits separately to keep the arithmetic in fast, low-precision decimals.
    hash_halves = [shiftrightunsigned(row_hash, 32), row_hash.bitwiseAND(0xFFFFFFFF)]
    hash_sums = [F.sum(half.cast("decimal(18, 0)")) for half in hash_halves]
    return ":".join(str(part or 0) for part in df.agg(count("*"), *hash_sums).first())


def create_backup(table: Table, backup_table: Table) -> Version:
    """Deep-copy the table into a new version of ``backup_table``, sharing no files with the source.

    The copy is read back and verified before it is committed. Earlier backups are retained.
    """
    source_version = table.version()
    source_df = table.read(source_version)
    metadata = {
        "fingerprint": fingerprint(source_df),
        "source_notes": source_version.notes,
    }
    version = _copy_and_verify(
        source_df, backup_table, metadata["fingerprint"], metadata
    )
    logger.info(
        "Backed up version %d of %s as version %d",
        source_version.number,
        table.path,
        version.number,
    )
    return version


def verify_backup(backup_table: Table, version: Version | None = None) -> None:
    """Raise ``BackupError`` if the backup's data no longer matches its recorded fingerprint."""
    version = version or backup_table.version()
    if fingerprint(backup_table.read(version)) != version.notes.get("fingerprint"):
        raise BackupError(
            f"Version {version.number} of {backup_table.path} is damaged."
        )


def restore(
    backup_table: Table, table: Table, version: Version | None = None
) -> Version:
    """Overwrite the table with the given backup version (default: latest) if it passes verification."""
    version = version or backup_table.version()
    backup_df = backup_table.read(version)
    if "fingerprint" not in version.notes:
        raise BackupError(
            f"Version {version.number} of {backup_table.path} is not a backup."
        )
    # Changes made after the backup must be reapplied, so clear the metadata that tracks them.
    metadata = {**dict.fromkeys(table.version().notes), **version.notes["source_notes"]}
    restored_version = _copy_and_verify(
        backup_df, table, version.notes["fingerprint"], metadata
    )
    logger.info(
        "Restored %s from version %d of %s",
        table.path,
        version.number,
        backup_table.path,
    )
    return restored_version


def _copy_and_verify(
    df: DataFrame, target_table: Table, expected_fingerprint: str, metadata: dict
) -> Version:
    base_version = target_table.version()
    folder = target_table.stage(df)
    if (
        fingerprint(target_table.read_folders([folder], df.schema))
        != expected_fingerprint
    ):
        raise BackupError(
            f"The rows copied to {target_table.path} differ from those backed up."
        )
    return target_table.publish(base_version, [folder], df.schema, metadata)
