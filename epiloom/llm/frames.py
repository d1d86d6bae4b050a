"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from itertools import accumulate
from urllib.parse import unquote

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from epiloom.functions.cells import quote_name
from epiloom.sources.files import Folder
from epiloom.sources.scratch import new_scratch_path

_ASIDE = "columns_set_aside"
_SMALL_TABLE_BYTES = 16 << 20


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_if(condition: Column, items: Column) -> Column:
    """Return ``items`` if ``condition`` is true, otherwise an empty array without evaluating ``items``."""
    return when(condition, items).otherwise(array())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, evaluating it once and replacing columns with the same names.

    The fields are emitted by a generator so that predicate pushdown cannot duplicate the expression.
    """
    field_names = {
        name.lower()
        for name in df.select(struct_col.alias("fields")).select("fields.*").columns
    }
    other_columns = [
        col(quote_name(name)) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_columns, inline(array(struct_col)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def pack_passthrough_columns(documents: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns plus a struct of every column except ``text``.

    The struct prevents name collisions with columns that an operator adds.
    """
    passthrough_columns = [
        col(quote_name(name)) for name in documents.columns if name != "text"
    ]
    return documents.select(
        *map(quote_name, required_columns), struct(*passthrough_columns).alias(_ASIDE)
    )


def restore(df: DataFrame, documents: DataFrame, text: Column) -> DataFrame:
    """Restore the columns of ``documents`` after ``pack_passthrough_columns``, updating ``text`` and ``n_chars``."""
    columns = {name: col(_ASIDE)[name] for name in documents.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = length("text").cast(documents.schema["n_chars"].dataType)
    return df.select(_ASIDE, text.alias("text")).select(
        *(column.alias(name) for name, column in columns.items())
    )


def save(df: DataFrame, purpose: str, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` as compressed Parquet to the shared scratch folder, so it survives executor loss.

    Returns the saved table and the named aggregates, which are computed in the same pass.
    """
    spark = df.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, purpose)
    metrics = [column.alias(name) for name, column in aggregates.items()]
    observed_df = df.observe(observation, *metrics) if metrics else df
    # Small row groups bound the writer's memory and let the table be read in many splits.
    observed_df.write.options(
        compression="zstd", **{"parquet.block.size": 8 << 20}
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path), (
        observation.get if metrics else {}
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a table backed by a few small files across all cores; return other tables unchanged.

    Each text is expensive to process, so even small inputs benefit from full parallelism.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    cumulative_sizes = accumulate(Folder(spark, unquote(file)).size() for file in files)
    is_small = 0 < len(files) < cores and all(
        size <= _SMALL_TABLE_BYTES for size in cumulative_sizes
    )
    return table.repartition(cores) if is_small else table


def bounded_sample(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample at most ``n_rows`` rows by content hash into a single partition."""
    return df.orderBy(xxhash64(*map(quote_name, df.columns))).limit(n_rows)
