"""Detect each file's licence from its own notice, falling back to the nearest licence file up the folder tree."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    log,
    log1p,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from epiloom.functions.cells import quote_name
from epiloom.llm import arrays
from epiloom.llm.arrays import Batches
from epiloom.llm.frames import (
    let,
    array_if,
    record,
    broadcast_with_code,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from epiloom.llm.license_templates import LICENSE_NAME_PATTERNS, PROPRIETARY, TEMPLATES
from epiloom.operators.scaling import checkpoint, checkpoint_lookup, join_lookup
from epiloom.sources.inline import create_inline_df

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:-[\w.]+|\.(?:txt|md|rst|lesser))?$"
)
_COMMENT_BLOCK_PATTERN = r"(?m)(?:^[ \t]*+(?:#|//|/?\*|--|;|%)[^\n]*+\n?)++"
# Phrases indicating that a file declares its own licence terms, recognised or not.
_NOTICE_PATTERN = "|".join(
    (
        "spdx-license-identifier",
        r"licen[sc]ed under\b",
        r"(?:released|distributed|available|provided) under\b[^.\n]{0,80}(?:licen[sc]e|\bcc[ -]by)",
        "(?:commercial|proprietary) licen[sc]e",
        "unauthori[sz]ed (?:copying|distribution|reproduction)",
    )
)
# A version number such as 2.0 is tokenized as one word.
_WORD_PATTERN = r"[a-z]++|[0-9]++(?:\.[0-9]++)?"
_TEMPLATE_COLUMNS = ("template", "license", "needs_name")
_BATCH_BYTES = 1 << 20
_DECIMALS = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.5,
    path: str = "path",
) -> DataFrame:
    """Add ``license``, ``license_similarity``, ``license_origin`` and ``license_path`` columns to each file.

    Every line, paragraph and comment block, regardless of wording or position, is compared with the
    ``templates`` by cosine similarity of TF-IDF vectors over unigrams and bigrams. Files named like
    LICENSE or COPYING are also compared as a whole. The best match at or above ``threshold`` is used,
    but a proprietary notice such as "All rights reserved" applies only if no other licence matches.
    Ties go to the identifier that sorts last. A template that mentions its licence by name (see
    ``LICENSE_NAME_PATTERNS``) only matches passages that mention the same licence.

    ``license_origin`` is ``own``, or ``inherited`` from the licence file at ``license_path`` in the
    nearest enclosing folder. A licence file or notice that matches no template yields ``NOASSERTION``
    and still overrides licences higher in the tree. All four columns are null for a file with no licence.

    Null text is treated as empty, long text is not truncated, and a file without a path inherits nothing.
    Duplicate rows and paths are preserved, empty input gives empty output, and existing columns with the
    output names are replaced.
    """
    temp_names = "text_key", "folder", "own", "inherited", "states_terms"
    key_col, folder_col, own_col, inherited_col, has_notice_col = (
        unique_column_name(files, name) for name in temp_names
    )
    file_path = col(quote_name(path))
    is_license_file = coalesce(file_path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    df = files.withColumns(
        {
            key_col: xxhash64(is_license_file, text_or_empty()),
            folder_col: _parent_folder(file_path),
        }
    )
    passages = df.select(
        col(key_col).alias("text_key"),
        explode(_extract_passages(is_license_file)).alias("passage"),
    )
    matches = checkpoint(
        _find_best_matches(
            passages, _build_postings(files.sparkSession, templates), threshold
        )
    )

    unrecognised_match = record(
        grants=lit(False), similarity=lit(0.0), license=lit(UNRECOGNISED)
    )
    license_files = (
        df.filter(is_license_file)
        .select(key_col, folder_col, file_path)
        .toDF("text_key", "folder", "path")
    )
    license_files = join_lookup(license_files, matches, ["text_key"], "left")
    license_files = license_files.withColumn(
        "match", coalesce("match", unrecognised_match)
    )
    nearest_licenses = checkpoint(
        _find_nearest_license_files(
            df.select(col(folder_col).alias("folder")), license_files
        )
    )

    df = df.withColumn(
        has_notice_col,
        is_license_file | text_or_empty().rlike(f"(?i)(?<![a-z])(?:{_NOTICE_PATTERN})"),
    )
    df = join_lookup(df, matches.toDF(key_col, own_col), [key_col], "left")
    df = join_lookup(
        df, nearest_licenses.toDF(folder_col, inherited_col), [folder_col], "left"
    )
    own_match = coalesce(col(own_col), when(col(has_notice_col), unrecognised_match))
    match = coalesce(own_match, col(inherited_col)["match"])
    license_fields = record(
        license=match["license"],
        license_similarity=match["similarity"],
        license_origin=when(own_match.isNotNull(), "own").when(
            match.isNotNull(), "inherited"
        ),
        license_path=when(own_match.isNotNull(), file_path).otherwise(
            col(inherited_col)["path"]
        ),
    )
    return with_struct_fields(df, license_fields).drop(
        key_col, folder_col, own_col, inherited_col, has_notice_col
    )


def _parent_folder(path: Column) -> Column:
    """Return the parent folder's segments joined by single slashes, or an empty string for the root."""
    segments = F.filter(
        split(regexp_replace(path, "(?<![^/])[^/]*+$", ""), "/"),
        lambda segment: ~segment.isin("", "."),
    )
    return array_join(segments, "/")


def _extract_passages(is_license_file: Column) -> Column:
    def split_into_passages(text: Column) -> Column:
        lines = split(text, "\n")
        paragraphs = split(text, r"\n[ \t\r]*+\n")
        passages = concat(
            lines, paragraphs, regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0)
        )
        return array_distinct(concat(passages, array_if(is_license_file, array(text))))

    return let(lower(text_or_empty()), split_into_passages)


def _words(passage: Column) -> Column:
    return regexp_extract_all(lower(passage), lit(_WORD_PATTERN), 0)


def _extract_terms(passage: Column) -> Column:
    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(get(words, i - 1), lit(" "), word)
        )
        return concat(words, array_compact(bigrams))

    return let(_words(passage), append_bigrams)


def _build_postings(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with each term's ``idf`` and its weight in each L2-normalized template vector.

    Document frequency counts licences rather than templates, so boilerplate shared by all notices gets
    a low weight. ``idf`` is scaled so that an out-of-vocabulary term has a value of 1.
    """
    rows = [
        (template_id, spdx_id, _mentions_license(spdx_id, text), text)
        for template_id, (spdx_id, text) in enumerate(templates)
    ]
    templates_df = create_inline_df(
        spark, rows, "template int, license string, needs_name boolean, text string"
    )
    terms = templates_df.select(
        *_TEMPLATE_COLUMNS, explode(_extract_terms(col("text"))).alias("term")
    )
    n_licenses = len({spdx_id for spdx_id, _ in templates})
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    idf = log1p(n_licenses / doc_frequency) / math.log1p(n_licenses)
    weight = (1 + log("count")) * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    term_stats = (
        terms.groupBy(*_TEMPLATE_COLUMNS, "term").count().withColumn("idf", idf)
    )
    postings = collect_list(struct(*_TEMPLATE_COLUMNS, "weight")).alias("postings")
    return checkpoint_lookup(
        term_stats.withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(postings)
    )


def _mentions_license(spdx_id: str, text: str) -> bool:
    return spdx_id in LICENSE_NAME_PATTERNS and bool(
        re.search(
            LICENSE_NAME_PATTERNS[spdx_id],
            " ".join(re.findall(_WORD_PATTERN, text.lower())),
        )
    )


def _find_mentioned_licenses(passage: Column) -> Column:
    def match_license_names(text: Column) -> Column:
        return array_compact(
            array(
                *(
                    when(text.rlike(pattern), spdx_id)
                    for spdx_id, pattern in LICENSE_NAME_PATTERNS.items()
                )
            )
        )

    return let(array_join(_words(passage), " "), match_license_names)


def _find_best_matches(
    passages: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Return the best ``match`` for each text. Passages are deduplicated so each is scored only once."""
    passages = checkpoint(
        _prune_passages(passages, postings, threshold).withColumn(
            "passage_key", xxhash64("passage")
        )
    )
    scored = _compute_cosine_similarities(
        passages.dropDuplicates(["passage_key"]), postings
    ).filter(col("similarity") >= threshold)
    match = struct(
        (col("license") != PROPRIETARY).alias("grants"), "similarity", "license"
    )
    best_per_passage = checkpoint(
        scored.groupBy("passage_key").agg(F.max(match).alias("match"))
    )
    matched_passages = join_lookup(
        passages.drop("passage"), best_per_passage, ["passage_key"]
    )
    return matched_passages.groupBy("text_key").agg(F.max("match").alias("match"))


def _prune_passages(
    passages: DataFrame, postings: DataFrame, threshold: float
) -> DataFrame:
    """Drop passages that cannot reach the similarity threshold for any template, to avoid shuffling them."""
    max_weight = array_max(col("postings")["weight"]).alias("peak")
    vocabulary = broadcast_with_code(
        passages.sparkSession, postings.select("term", "idf", max_weight).toArrow()
    )
    min_similarity = threshold - 10.0**-_DECIMALS

    def filter_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "passage", _BATCH_BYTES):
            yield batch.drop_columns("words").filter(
                _compute_similarity_upper_bounds(batch["words"], vocabulary.value)
                >= min_similarity
            )

    return passages.withColumn("words", _words(col("passage"))).mapInArrow(
        filter_batches, passages.schema
    )


def _compute_similarity_upper_bounds(
    passages: pa.Array, vocabulary: pa.Table
) -> np.ndarray:
    """Return an upper bound on each tokenized passage's similarity to any template.

    The dot product with a template is at most the dot product with each term's maximum weight across
    templates (``peak``). By Cauchy-Schwarz, it is also at most the norm of the passage vector restricted
    to the terms in ``vocabulary``.
    """
    words = passages.flatten()
    if not len(words):
        return np.zeros(len(passages))
    passage_ids = np.repeat(
        np.arange(len(passages)), passages.value_lengths().to_numpy()
    )
    is_same_passage = passage_ids[1:] == passage_ids[:-1]
    bigrams = pc.binary_join_element_wise(
        words[:-1], words[1:], pa.scalar(" ", words.type)
    ).filter(is_same_passage)
    terms = pa.concat_arrays([words, bigrams]).dictionary_encode()
    keys = (
        np.concatenate([passage_ids, passage_ids[1:][is_same_passage]]) << 32
        | terms.indices.to_numpy()
    )
    keys, counts = np.unique(keys, return_counts=True)
    passage_ids = keys >> 32
    # Out-of-vocabulary terms get index -1, which selects the default appended after the vocabulary's values.
    vocab_indices = (
        pc.index_in(terms.dictionary, vocabulary["term"])
        .fill_null(-1)
        .to_numpy()[keys & 0xFFFFFFFF]
    )
    weights = (1 + np.log(counts)) * np.append(vocabulary["idf"].to_numpy(), 1.0)[
        vocab_indices
    ]

    def sum_by_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values, len(passages))

    max_weight_bounds = sum_by_passage(
        weights * np.append(vocabulary["peak"].to_numpy(), 0.0)[vocab_indices]
    )
    norm_bounds = np.sqrt(sum_by_passage(weights**2 * (vocab_indices >= 0)))
    norms = np.sqrt(sum_by_passage(weights**2))
    return np.divide(
        np.minimum(max_weight_bounds, norm_bounds),
        norms,
        out=np.zeros(len(passages)),
        where=norms > 0,
    )


def _compute_cosine_similarities(passages: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute the ``similarity`` of each passage to each template that shares a term with it.

    Templates with ``needs_name`` are only scored against passages that mention their licence.
    """
    with_mentions = passages.withColumn(
        "named", _find_mentioned_licenses(col("passage"))
    )
    terms = with_mentions.select(
        "passage_key", "named", explode(_extract_terms(col("passage"))).alias("term")
    )
    terms = (
        terms.groupBy("passage_key", "named", "term")
        .count()
        .join(postings, "term", "left")
    )
    passage_weight = (1 + log("count")) * coalesce("idf", lit(1.0))
    # A sentinel posting with template -1 yields the passage's squared norm in the same aggregation.
    self_posting = record(
        template=lit(-1), license=lit(""), needs_name=lit(False), weight=passage_weight
    )
    exploded_postings = inline(
        array_append(coalesce("postings", array()), self_posting)
    )
    dot_products = (
        terms.select(
            "passage_key", "named", passage_weight.alias("own"), exploded_postings
        )
        .filter(~col("needs_name") | array_contains("named", col("license")))
        .groupBy("passage_key", "template", "license")
        .agg(F.sum(col("own") * col("weight")).alias("dot"))
    )
    squared_norm = min_by("dot", "template").over(Window.partitionBy("passage_key"))
    similarity = F.round(col("dot") / sqrt(squared_norm), _DECIMALS)
    return dot_products.withColumn("similarity", similarity).filter("template >= 0")


def _find_nearest_license_files(
    folders: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return the best-matching licence file in each folder, or else in its nearest ancestor that has one."""
    best_file = F.max(struct("match", "path")).alias("file")
    licensed_folders = license_files.groupBy(col("folder").alias("above")).agg(
        best_file
    )
    segments = split("folder", "/")
    ancestor_paths = transform(
        sequence(lit(0), size(segments)),
        lambda n: array_join(F.slice(segments, 1, n), "/"),
    )
    ancestors = (
        folders.dropna()
        .distinct()
        .select("folder", posexplode(ancestor_paths).alias("depth", "above"))
    )
    licensed_ancestors = join_lookup(
        checkpoint(ancestors), checkpoint(licensed_folders), ["above"]
    )
    return licensed_ancestors.groupBy("folder").agg(
        max_by("file", "depth").alias("file")
    )
