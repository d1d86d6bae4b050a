"""Detect keys, tokens and passwords, and distinguish them from hashes, identifiers and placeholders.

A high-recall regex finds candidates. A random forest trained on labelled findings then filters out
false positives using length, character transitions, dictionary coverage, path and context words.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    greatest,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
)

from epiloom.functions.cells import quote_name
from epiloom.llm.examples import generate_secret_examples
from epiloom.llm.frames import bounded_sample, record, text_or_empty
from epiloom.llm.spans import slice_code_points, map_spans, find_match_spans
from epiloom.operators.scaling import checkpoint
from epiloom.sources.scratch import new_scratch_path

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple(
    """access account admin api application auth base cache change class client code config content context
    create data default delete dummy environ error event example factory fake field file format get handler here
    http index insert item key list load local manager message method model name null number object option
    param pass password path placeholder process property public query read replace request response result
    sample secret server service session set settings string system table test text time token type update
    user util value view word write your""".split()
)

_TOKEN_CHAR_CLASS = "[A-Za-z0-9+/_-]"
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|pwd|secret|token|key)["']? {0,3}[:=] {0,3}["']?"""
)
_CANDIDATE_PATTERN = "|".join(
    (
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[A-Za-z0-9+/=\s]++",
        _ASSIGNMENT_PATTERN + r"""[^\s"',;]{6,}+""",
        rf"(?<!{_TOKEN_CHAR_CLASS})eyJ[\w-]{{8,}}+\.[\w-]{{8,}}+\.[\w-]*+",
        # Tokens of at least 16 characters that contain a digit or frequent case changes.
        rf"(?<!{_TOKEN_CHAR_CLASS})(?={_TOKEN_CHAR_CLASS}{{16}})(?=[A-Za-z+/_-]*+[0-9]|(?:[A-Z+/_-]*+[a-z]++[A-Z]){{3}}){_TOKEN_CHAR_CLASS}++={{0,2}}",
    )
)
# Key prefixes used by well-known services.
_VENDOR_PREFIX_PATTERN = "^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abprs]-|eyJ|-----BEGIN)"
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class SecretModel:
    forest: PipelineModel
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the ``probability`` that each ``value`` is a secret, given its ``before``, ``after`` and ``path``."""
        scored = self.forest.transform(_extract_features(findings, self.dictionary))
        columns = [
            quote_name(name) for name in findings.columns if name != "probability"
        ]
        return scored.select(*columns, vector_to_array("votes")[1].alias("probability"))


def train_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 100_000,
) -> SecretModel:
    """Train a classifier on up to ``max_findings`` rows from ``find_candidates``, labelled with ``is_secret``."""
    labelled = findings.filter(col("is_secret").isNotNull()).select(
        "value", "before", "after", "path", "is_secret"
    )
    features_df = _extract_features(bounded_sample(labelled, max_findings), dictionary)
    stages = [
        CountVectorizer(
            inputCol="words",
            outputCol="word_counts",
            vocabSize=300,
            minDF=0.004,
            binary=True,
        ),
        VectorSizeHint(inputCol="measures", size=len(_measures(dictionary))),
        VectorAssembler(inputCols=["measures", "word_counts"], outputCol="features"),
        RandomForestClassifier(
            numTrees=40,
            maxDepth=12,
            featureSubsetStrategy="onethird",
            probabilityCol="votes",
            seed=1,
        ),
    ]
    training_df = checkpoint(
        features_df.select(
            "words", "measures", col("is_secret").cast("double").alias("label")
        )
    )
    # Save and reload to drop the training summary, which references the session and cannot be serialized to tasks.
    model_path = new_scratch_path(findings.sparkSession, "secret-model")
    Pipeline(stages=stages).fit(training_df).save(model_path)
    return SecretModel(PipelineModel.load(model_path), tuple(dictionary))


@functools.cache
def default_model(spark: SparkSession) -> SecretModel:
    """Return a model trained on the built-in examples, cached per session."""
    return train_model(generate_secret_examples(spark))


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate with ``doc_id``, ``path``, ``start``, ``end``, ``value`` and surrounding text."""

    def add_context(match: Column, code_points: Column) -> Column:
        start = match["start"] + F.length(
            regexp_extract(match["value"], f"^{_ASSIGNMENT_PATTERN}", 0)
        )
        end = match["end"]
        before = slice_code_points(code_points, start - _CONTEXT_CHARS, start)
        after = slice_code_points(code_points, end, end + _CONTEXT_CHARS)
        return record(
            start=start,
            end=end,
            value=slice_code_points(code_points, start, end),
            before=before,
            after=after,
        )

    candidates = map_spans(
        text_or_empty(),
        find_match_spans(text_or_empty(), _CANDIDATE_PATTERN),
        add_context,
    )
    return documents.select(
        "doc_id", col(quote_name(path)).cast("string").alias("path"), inline(candidates)
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel | None = None,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate with the model's prediction, omitting the secret value. Requires no shuffle.

    The output columns are ``doc_id``, ``path``, ``start`` and ``end`` in code points, ``probability``,
    ``is_secret``, and a ``preview`` of at most four characters. The ``path`` argument names the input
    column that holds the document's path or source.

    Null or empty text yields no candidates, long text is scanned in full, and a null path adds no word features.
    Duplicate rows produce duplicate findings, other columns are ignored, and empty input returns no rows.
    """
    scored = (model or default_model(documents.sparkSession)).score(
        find_candidates(documents, path)
    )
    preview = left("value", least(lit(4), (F.length("value") / 5).cast("int"))).alias(
        "preview"
    )
    is_secret = (col("probability") >= threshold).alias("is_secret")
    return scored.select(
        "doc_id", "path", "start", "end", "probability", is_secret, preview
    )


def _extract_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    preceding_words = reverse(_words("before"))
    words = concat(
        _prefix_words("name", F.slice(preceding_words, 1, 1)),
        _prefix_words("before", F.slice(preceding_words, 2, 2)),
        _prefix_words("after", F.slice(_words("after"), 1, 1)),
        _prefix_words("path", _words("path")),
    )
    numeric_features = array(
        *(feature.cast("double") for feature in _measures(dictionary))
    )
    return findings.withColumns(
        {"measures": array_to_vector(numeric_features), "words": words}
    )


def _measures(dictionary: Sequence[str]) -> list[Column]:
    """Build features for length, character classes, class transitions, dictionary coverage and format."""
    value = text_or_empty("value")
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    return [
        length,
        size(array_distinct(split(value, ""))),
        *map(match_ratio, ("[0-9]", "[A-Z]", "[^A-Za-z0-9]", "[0-9a-f]", "[aeiou]")),
        *map(
            match_ratio,
            (
                "[a-z](?=[A-Z])",
                "[A-Z](?=[a-z])",
                "[A-Za-z](?=[0-9])",
                "[0-9](?=[A-Za-z])",
                r"(.)(?=\1)",
            ),
        ),
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        value.rlike(_VENDOR_PREFIX_PATTERN),
        text_or_empty("before").rlike(r"""[:=] *["']?$"""),
    ]


def _words(column: str) -> Column:
    camel_case_split = regexp_replace(text_or_empty(column), "(?<=[a-z])(?=[A-Z])", " ")
    return regexp_extract_all(lower(camel_case_split), lit("[a-z]+"), 0)


def _prefix_words(prefix: str, words: Column) -> Column:
    return transform(words, lambda word: concat(lit(f"{prefix}:"), word))
