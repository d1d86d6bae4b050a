"""Column encryption with named keys, using AES-GCM with a random IV per value.

An encrypted row has ``key_name`` and ``ciphertext`` set, and null in the plaintext column. Keys
reach the executors as rows of a broadcast table and never as literals, so they do not appear
in query plans, event logs or error messages.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    when,
)

from epiloom.sources.inline import create_inline_df

SENSITIVE_COLUMN = "sensitive_data"


class Keyring:
    """Named encryption keys, supplied by the caller from its own key store."""

    def __init__(self, keys: Mapping[str, bytes]):
        for name, key in keys.items():
            if len(key) not in (16, 24, 32):
                raise ValueError(f"Key {name} must be 16, 24 or 32 bytes long.")
        self._keys = dict(keys)

    @classmethod
    def generate(cls, *names: str) -> Keyring:
        """Generate random keys. They exist only in this object; persist them or encrypted data will be lost."""
        return cls({name: secrets.token_bytes(32) for name in names})

    @classmethod
    def from_folder(cls, folder: str) -> Keyring:
        """Load hex-encoded ``<name>.key`` files from a local folder, such as a mounted secret."""
        return cls(
            {
                file.stem: bytes.fromhex(file.read_text())
                for file in Path(folder).glob("*.key")
            }
        )

    def without(self, *names: str) -> Keyring:
        return Keyring(
            {name: key for name, key in self._keys.items() if name not in names}
        )

    def forget(self, name: str) -> None:
        """Remove a key, so that any later use of it through this keyring fails."""
        self._keys.pop(name, None)

    def attach(
        self, df: DataFrame, key_name: Column, alias: str
    ) -> tuple[DataFrame, Column]:
        """Join each row to the key identified by ``key_name``. Using an unknown key fails the job."""
        keys_df = create_inline_df(
            df.sparkSession, self._keys.items(), f"ring_name string, {alias} binary"
        )
        # Safe to broadcast: the keyring is a handful of keys that the caller already holds in memory.
        joined = df.join(broadcast(keys_df), key_name == col("ring_name"), "left").drop(
            "ring_name"
        )
        missing_key_error = raise_error(
            concat(lit("No key was supplied for "), key_name)
        )
        return joined, coalesce(alias, missing_key_error)

    def __repr__(self) -> str:
        return f"Keyring({sorted(self._keys)})"


def encrypt(
    df: DataFrame, keyring: Keyring, key_name: Column, column: str = SENSITIVE_COLUMN
) -> DataFrame:
    """Encrypt ``column`` with the key that ``key_name`` selects for each row; null skips encryption.

    Rows that are already encrypted have no plaintext and are left unchanged.
    """
    if "ciphertext" not in df.columns:
        df = df.withColumns(
            {
                "key_name": lit(None).cast("string"),
                "ciphertext": lit(None).cast("binary"),
            }
        )
    chosen_key_name = col("chosen_key")
    keyed_df = df.withColumn("chosen_key", when(col(column).isNotNull(), key_name))
    keyed_df, key = keyring.attach(keyed_df, chosen_key_name, "new_key")
    ciphertext = _encrypt(col(column).cast("binary"), key)
    return keyed_df.withColumns(
        {
            "key_name": coalesce(chosen_key_name, "key_name"),
            "ciphertext": when(chosen_key_name.isNotNull(), ciphertext).otherwise(
                col("ciphertext")
            ),
            column: when(chosen_key_name.isNull(), col(column)),
        }
    ).select(*df.columns)


def decrypt(
    df: DataFrame,
    keyring: Keyring,
    column: str = SENSITIVE_COLUMN,
    into: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Decrypt to the ``into`` column, or to ``column`` by default. An incorrect key fails the job.

    If ``where`` is given, encrypted rows that do not satisfy it remain null and need no key.
    """
    key_name = col("key_name") if where is None else when(where, col("key_name"))
    keyed_df, key = keyring.attach(df, key_name, "old_key")
    decrypted = _open(col("ciphertext"), key).cast("string")
    plaintext = when(key_name.isNotNull(), decrypted).otherwise(col(column))
    return keyed_df.withColumn(into or column, plaintext).drop("old_key")


def rotate(
    df: DataFrame, keyring: Keyring, old_key_name: str, new_key_name: str
) -> DataFrame:
    """Re-encrypt rows from ``old_key_name`` to ``new_key_name``, recording the old name in ``rotated_from``.

    The plaintext exists only inside one expression; it is never shuffled or written.
    """
    if "rotated_from" not in df.columns:
        df = df.withColumn("rotated_from", lit(None).cast("string"))
    needs_rotation = col("key_name") == old_key_name
    keyed_df, old_key = keyring.attach(df, col("key_name"), "old_key")
    keyed_df, new_key = keyring.attach(
        keyed_df, when(needs_rotation, new_key_name), "new_key"
    )
    assignments = {
        "ciphertext": _encrypt(_open(col("ciphertext"), old_key), new_key),
        "key_name": lit(new_key_name),
        "rotated_from": lit(old_key_name),
    }
    return keyed_df.withColumns(
        {
            name: when(needs_rotation, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    ).select(*df.columns)


def _encrypt(plaintext: Column, key: Column) -> Column:
    return aes_encrypt(plaintext, key, lit("GCM"))


def _open(ciphertext: Column, key: Column) -> Column:
    return aes_decrypt(ciphertext, key, lit("GCM"))
