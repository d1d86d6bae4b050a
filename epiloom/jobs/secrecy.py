"""Encrypt a stored table's sensitive column, and rotate and retire its keys.

Encryption and rotation rewrite the table atomically, so an interrupted run is safe to retry. Writing ``into``
a new table puts the result in a folder that has never held the old data. After an in-place rewrite,
earlier versions still contain it. ``purge`` deletes the versions written by this run; any folders that
``find_exposed_folders`` lists afterwards come from other runs and must be removed by the table's owner.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from epiloom.errors import KeyUseError, LoadError, SourceError
from epiloom.functions.numbers import sum_or_zero
from epiloom.operators.encryption import (
    SENSITIVE_COLUMN,
    Keyring,
    decrypt,
    encrypt,
    rotate,
)
from epiloom.operators.scaling import union_all
from epiloom.sources.files import Folder
from epiloom.sources.table import Table, Version

logger = logging.getLogger(__name__)

_RETIRED_KEYS_PROPERTY = "retired_keys"
_KEY_USAGE_COLUMNS = ("folder", "state", "key_name")
_REMEDIATION_HINTS = {
    "current": "rotate them to another key",
    "superseded": "the table's owner may remove the folder",
}


def encrypt_table(
    table: Table,
    keyring: Keyring,
    key_name: str,
    condition: Column,
    column: str = SENSITIVE_COLUMN,
    into: Table | None = None,
) -> int:
    """Encrypt the plaintext in rows matching ``condition`` and return the number of rows encrypted."""
    base_version = table.version()
    _check_keys_not_retired(base_version, key_name)
    df = table.read(base_version)
    n_matched = df.filter(condition & col(column).isNotNull()).count()
    if into or n_matched or "ciphertext" not in df.columns:
        _write_encrypted_rows(
            encrypt(df, keyring, when(condition, key_name), column),
            table,
            base_version,
            into,
        )
    logger.info("Encrypted %d rows of %s under %s", n_matched, table.path, key_name)
    return n_matched


def rotate_key(
    table: Table,
    keyring: Keyring,
    old_key_name: str,
    new_key_name: str,
    into: Table | None = None,
) -> int:
    """Re-encrypt all rows that use ``old_key_name`` with ``new_key_name`` and return the number rotated."""
    base_version = table.version()
    _check_keys_not_retired(base_version, old_key_name, new_key_name)
    df = table.read(base_version)
    n_matched = df.filter(col("key_name") == old_key_name).count()
    if into or n_matched or "rotated_from" not in df.columns:
        _write_encrypted_rows(
            rotate(df, keyring, old_key_name, new_key_name), table, base_version, into
        )
    logger.info(
        "Moved %d rows of %s from %s to %s",
        n_matched,
        table.path,
        old_key_name,
        new_key_name,
    )
    return n_matched


def find_exposed_folders(table: Table) -> list[str]:
    """List folders outside the latest version that may contain plaintext or rows encrypted with a retired key."""
    return [*table.unused_folders(), *table.superseded_sources()]


def purge(
    table: Table,
    keyring: Keyring,
    copies: Sequence[str] = (),
    column: str = SENSITIVE_COLUMN,
) -> list[str]:
    """Delete superseded data written through ``table`` and return the paths that still hold old data.

    Nothing is deleted until the current rows have been read back and decrypted. An interrupted purge
    is safe to retry. Folders from other runs, adopted source files and caller-supplied ``copies``,
    such as backups, are reported but never deleted.
    """
    decrypt(table.read(), keyring, column).write.format("noop").mode("append").save()
    table.purge()
    remaining_paths = [*find_exposed_folders(table), *copies]
    if remaining_paths:
        logger.warning(
            "Old content of %s is still kept in: %s",
            table.path,
            ", ".join(remaining_paths),
        )
    return remaining_paths


def retire_key(table: Table, keyring: Keyring, key_name: str) -> None:
    """Permanently retire a key for this table and remove it from the keyring. This is idempotent.

    If any table file still needs the key, including superseded files, raises ``KeyUseError`` listing their folders.
    """
    base_version = table.version()
    if incomplete_writes := [
        path
        for path in table.unused_folders()
        if Folder(table.spark, path).has("_temporary")
    ]:
        raise KeyUseError(
            f"Key {key_name} may be needed by unfinished writes: {', '.join(incomplete_writes)}"
        )
    if key_usages := sorted(
        get_key_usage(table).filter(col("key_name") == key_name).collect()
    ):
        lines = [
            f"{usage.folder}: {usage.n_rows} {usage.state} rows; {_REMEDIATION_HINTS[usage.state]}"
            for usage in key_usages
        ]
        raise KeyUseError(
            "\n  ".join([f"Key {key_name} is still needed by these folders:", *lines])
        )
    if key_name not in retired_keys(base_version):
        table.publish(
            base_version,
            base_version.folders,
            base_version.schema,
            {_RETIRED_KEYS_PROPERTY: sorted([*retired_keys(base_version), key_name])},
        )
    keyring.forget(key_name)
    logger.info("Retired key %s of %s", key_name, table.path)
    if sources := table.superseded_sources():
        logger.warning(
            "These adopted files are not the table's own and were not examined: %s",
            ", ".join(sources),
        )


def get_key_usage(table: Table) -> DataFrame:
    """Count rows per ``folder`` and ``key_name`` (null for unencrypted rows), with the folder's ``state``.

    The state is ``current`` or ``superseded``. Only key names are read, so no keys are required.
    """
    if not table.exists():
        raise SourceError(f"No table has been written at {table.path}.")
    folder = url_decode(
        replace(
            regexp_replace("_metadata.file_path", "/[^/]*$", ""), lit("+"), lit("%2B")
        )
    )
    usage_df = union_all(
        table.spark.read.schema("key_name string")
        .parquet(*paths)
        .select(folder, lit(state), "key_name")
        .toDF(*_KEY_USAGE_COLUMNS)
        for state, paths in (
            ("current", table.locations()),
            ("superseded", table.unused_folders()),
        )
        if paths
    )
    return usage_df.groupBy(*_KEY_USAGE_COLUMNS).agg(count("*").alias("n_rows"))


def retired_keys(version: Version) -> list[str]:
    return version.notes.get(_RETIRED_KEYS_PROPERTY, [])


def get_active_keyring(version: Version, keyring: Keyring) -> Keyring:
    """Return the keyring without the table's retired keys."""
    return keyring.without(*retired_keys(version))


def build_encryption_inventory(
    table: Table,
    keyring: Keyring,
    group_cols: Sequence[str] = (),
    column: str = SENSITIVE_COLUMN,
) -> DataFrame:
    """Summarize all files of an encrypted table, including earlier versions, by ``group_cols`` and ``key_name``.

    ``n_clear`` is the number of plaintext rows, and ``n_chars`` is the total length of the original text.
    """
    decrypted_df = decrypt(_read_all_versions(table), keyring, column, into="original")
    return decrypted_df.groupBy(*group_cols, "key_name").agg(
        count("*").alias("n_rows"),
        count(column).alias("n_clear"),
        sum_or_zero(length("original")).alias("n_chars"),
    )


def _read_all_versions(table: Table) -> DataFrame:
    version = table.version()
    return table.read_folders(
        [*version.folders, *table.unused_folders()], version.schema
    )


def _check_keys_not_retired(version: Version, *key_names: str) -> None:
    if retired := sorted(set(key_names) & set(retired_keys(version))):
        raise KeyUseError(f"These keys are retired: {', '.join(retired)}")


def _write_encrypted_rows(
    df: DataFrame, table: Table, base_version: Version, into: Table | None
) -> None:
    if into and into.exists():
        raise LoadError(f"There is a table at {into.path} already.")
    if into:
        into.replace(
            df,
            notes={
                _RETIRED_KEYS_PROPERTY: base_version.notes.get(_RETIRED_KEYS_PROPERTY)
            },
        )
    else:
        table.replace(df, base=base_version)
    exposed_folders = [
        *find_exposed_folders(table),
        *(table.locations() if into else []),
    ]
    logger.warning(
        "The old content stays readable until these folders are removed: %s",
        ", ".join(exposed_folders),
    )
