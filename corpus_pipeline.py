"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are written to shared storage and
read back, so losing an executor recomputes at most part of one stage.

All stages process texts of any length without truncation and return no rows for empty input. All but
the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from epiloom.llm.decontamination import decontaminate
from epiloom.llm.frames import save, repartition_if_small
from epiloom.llm.near_duplicates import drop_near_duplicates
from epiloom.llm.packing import pack_pieces
from epiloom.llm.personal_data import redact_personal_data
from epiloom.llm.quality import QualityRules, filter_quality
from epiloom.llm.tokens import tokenize
from epiloom.sources.dataset import read_named


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate-heavy documents, and strip boilerplate lines from the rest.

    Null and empty texts are dropped, null sources count as a single host, and duplicate rows get the
    same result. If near-duplicates would be dropped only because of the lines they share with each
    other, the one with the lowest hash is kept intact.
    """
    return filter_quality(repartition_if_small(docs), QualityRules(spare_one_copy=True))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near-duplicates.

    Null and empty texts count as duplicates of each other. Null ids sort last, and ties keep one row.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by the benchmark in ``sf_dir``, and remove its passages from the rest.

    Rows are evaluated independently, so ids and duplicates have no effect. Null and empty texts are unchanged.
    """
    return decontaminate(docs, read_named(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII, keys and passwords with placeholder tags; overlapping matches use the first match's tag.

    No rows are dropped, and null and empty texts are unchanged.
    """
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids`` and assign each a position in a 2,048-token sequence.

    ``assemble_sequences`` concatenates the chunks for training. A null or empty text yields only the
    end token, and duplicate rows each get their own position. Chunks of equal length are assigned to
    the positions for that length in no guaranteed order.
    """
    return pack_pieces(tokenize(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", remove_benchmark_text),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_named(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs, _ = save(stage(spark, docs, sf_dir), name)
    return docs
