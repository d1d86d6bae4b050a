"""Quality filtering: per-document text metrics and per-host boilerplate line removal.

Implemented entirely with built-in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from epiloom.functions.cells import quote_name
from epiloom.llm.frames import (
    let,
    record,
    restore,
    save,
    pack_passthrough_columns,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from epiloom.operators.scaling import checkpoint, checkpoint_with_metrics, join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    A document fails the base checks if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of its words are in repeated trigrams.

    A line is boilerplate if it occurs in more than ``max_line_documents`` documents of a host, regardless
    of the host's size. A positive ``max_line_share`` exempts lines that occur in at most that fraction
    of the host's documents. A document is depleted if boilerplate removal leaves fewer than
    ``min_words_left`` words, or less than the fraction ``min_share_left`` of its words.

    Near-duplicates deplete each other because their shared lines count as boilerplate. With ``spare_one_copy``,
    a line that occurs only in depleted documents is retained in one of them, so the group is not lost entirely.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.0
    min_words_left: int = 20
    min_share_left: float = 0.25
    spare_one_copy: bool = False

    def is_depleted(self, n_words: Column, n_words_left: Column) -> Column:
        return (n_words_left < n_words) & (
            (n_words_left < self.min_words_left)
            | (n_words_left < self.min_share_left * n_words)
        )


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add quality metrics, the text without boilerplate, and pass/fail flags to each document.

    Words are delimited by whitespace. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line of the text;
    - ``n_repeat_words``: the number of words in trigrams that occur more than once in the text;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``clean_text``, ``n_removed_lines`` and ``n_words_left``: the results of boilerplate removal;
    - ``kept``: whether the document passes the base checks and is not depleted.

    Lines are compared on their lowercased letters only, and lines without letters are never removed.
    Identical texts count as one document, so exact duplicates do not turn their own lines into boilerplate.

    Null text is treated as empty and fails, and long text is never truncated. Rows with a null ``host_col``
    are grouped as one host. Duplicate rows are preserved, empty input gives empty output, and existing
    columns with the output names are overwritten.
    """
    temp_names = "host_key", "text_key", "boilerplate", "measures"
    host_key, text_key, boilerplate_col, metrics_col = (
        unique_column_name(documents, name) for name in temp_names
    )
    df = documents.withColumns(
        {host_key: xxhash64(quote_name(host_col)), text_key: xxhash64(text_or_empty())}
    )
    lookup = _find_boilerplate_lines(
        df.select(host_key, text_key, "text").toDF("host", "document", "text"), rules
    )
    lookup, lookup_metrics = checkpoint_with_metrics(
        lookup.toDF(host_key, text_key, boilerplate_col)
    )
    # Only ``clean_text`` needs the text after this join, so selecting just the metrics and flags shuffles no text.
    df = df.withColumn(metrics_col, _measures(text_or_empty()))
    df = with_struct_fields(
        join_lookup(df, lookup, [host_key, text_key], "left", lookup_metrics["bytes"]),
        col(metrics_col),
    )
    removed_lines = coalesce(col(boilerplate_col), array())
    n_words_removed = aggregate(
        removed_lines["n_words"], lit(0).cast("long"), lambda total, n: total + n
    )
    cleaned_cols = {
        "clean_text": _remove_lines(text_or_empty(), removed_lines["place"]),
        "n_removed_lines": size(removed_lines).cast("long"),
        "n_words_left": col("n_words") - n_words_removed,
    }
    df = df.withColumns(cleaned_cols).drop(
        host_key, text_key, boilerplate_col, metrics_col
    )

    n_words = col("n_words")
    n_words_left = col("n_words_left")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & ~rules.is_depleted(n_words, n_words_left),
        }
    )


def filter_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the documents that pass the quality rules, with boilerplate removed and the input columns preserved."""
    passed_df = assess_quality(
        pack_passthrough_columns(documents, "text", host_col), rules, host_col
    ).filter("kept")
    return restore(passed_df, documents, col("clean_text"))


def _find_boilerplate_lines(documents: DataFrame, rules: QualityRules) -> DataFrame:
    """Collect the index (``place``) and ``n_words`` of each boilerplate line, grouped by host and document.

    Lines are joined against the frequent lines, so row size does not grow with the size of the host.
    """

    def summarize_line(line: Column) -> Column:
        return record(
            line=_line_hash(line), n_words=regexp_count(line, lit(WORD_PATTERN))
        )

    lines = transform(split(text_or_empty(), "\n"), summarize_line)
    doc_lines, _ = save(
        documents.select("host", "document", lines.alias("lines")), "lines"
    )
    exploded_lines = doc_lines.select(
        "host", "document", posexplode("lines").alias("place", "held")
    )
    exploded_lines = exploded_lines.select(
        "host", "document", "place", "held.*"
    ).filter(col("line").isNotNull())

    n_documents = count_distinct("document")
    frequent_lines = exploded_lines.groupBy("host", "line").agg(
        n_documents.alias("n_documents")
    )
    frequent_lines = frequent_lines.filter(
        col("n_documents") > rules.max_line_documents
    )
    if rules.max_line_share > 0:
        host_sizes = checkpoint(
            doc_lines.groupBy("host").agg(n_documents.alias("host_size"))
        )
        frequent_lines = join_lookup(checkpoint(frequent_lines), host_sizes, ["host"])
        frequent_lines = frequent_lines.filter(
            col("n_documents") > rules.max_line_share * col("host_size")
        )
    frequent_lines, metrics = checkpoint_with_metrics(
        frequent_lines.select("host", "line")
    )
    boilerplate = join_lookup(
        exploded_lines, frequent_lines, ["host", "line"], size=metrics["bytes"]
    )
    if rules.spare_one_copy:
        boilerplate = _exclude_retained_lines(boilerplate, doc_lines, rules)
    return boilerplate.groupBy("host", "document").agg(
        collect_set(struct("place", "n_words"))
    )


def _exclude_retained_lines(
    boilerplate: DataFrame, doc_lines: DataFrame, rules: QualityRules
) -> DataFrame:
    """For each line found only in depleted documents, exclude the document with the smallest key from ``boilerplate``."""
    doc_keys = ["host", "document"]
    total_words = aggregate(
        "lines.n_words", lit(0).cast("long"), lambda total, n: total + n
    ).alias("n_all")
    boilerplate = boilerplate.distinct().join(
        doc_lines.select(*doc_keys, total_words).distinct().hint("shuffle_hash"),
        doc_keys,
    )
    n_words_left = col("n_all") - F.sum("n_words").over(Window.partitionBy(*doc_keys))
    boilerplate = checkpoint(
        boilerplate.withColumn(
            "depleted", rules.is_depleted(col("n_all"), n_words_left)
        )
    )
    line_stats = boilerplate.groupBy("host", "line").agg(
        bool_and("depleted").alias("lost"), F.min("document").alias("document")
    )
    return boilerplate.join(line_stats.filter("lost"), [*doc_keys, "line"], "left_anti")


def _line_hash(line: Column) -> Column:
    letters = trim(
        regexp_replace(lower(line), r"[^\p{L}\p{M}]{2,}+|[^\p{L}\p{M} ]", " ")
    )
    return let(letters, lambda normalized: when(normalized != "", xxhash64(normalized)))


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(
        size(line_indices) > 0, let(split(text, "\n"), join_remaining)
    ).otherwise(text)


def _measures(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN.removesuffix("+"))
    )

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(regexp_extract_all(text, lit(WORD_PATTERN), 0), compute_metrics)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words in repeated trigrams, in linear time apart from one sort of the trigram hashes."""

    def hash_trigram(start: Column) -> Column:
        return record(
            hash=xxhash64(words[start], words[start + 1], words[start + 2]), start=start
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return (trigram["hash"] == get(trigrams, i - 1)["hash"]) | (
                trigram["hash"] == get(trigrams, i + 1)["hash"]
            )

        word_indices = transform(
            F.filter(trigrams, is_duplicate)["start"],
            lambda start: sequence(start, start + 2),
        )
        return size(array_distinct(flatten(word_indices)))

    return let(
        sort_array(transform(sequence(lit(0), size(words) - 3), hash_trigram)),
        count_covered_words,
    )
