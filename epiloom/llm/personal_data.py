"""Detect and redact personally identifiable information (PII).

Matches of four strict patterns are always redacted. Looser patterns generate additional, possibly
overlapping candidates. Boosted trees score each candidate on its format and context, and a calibrated
per-kind threshold decides whether to redact it. Detection is a single projection of built-in column
expressions and needs no shuffle.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    exists,
    explode,
    forall,
    get,
    length,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from epiloom.llm.boosted_trees import BoostedTrees
from epiloom.llm.examples import MAILBOX_NAMES, PROSE_WORDS, generate_pii_examples
from epiloom.llm.frames import (
    bounded_sample,
    let,
    array_if,
    record,
    restore,
    pack_passthrough_columns,
    text_or_empty,
    with_struct_fields,
)
from epiloom.llm.spans import (
    slice_code_points,
    map_spans,
    find_match_spans,
    replace_spans,
    cumulative_max,
)
from epiloom.operators.scaling import checkpoint

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth", "secret")
BASE_PII_KINDS = PII_KINDS[:4]

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long inputs.
_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# API key prefixes of well-known services, and the separator between a name and its assigned value.
_KEY_PREFIX_PATTERN = "AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk_live_|sk-|xox[abprs]-"
_ASSIGNMENT_PATTERN = r"""[:=] {0,3}+["']?+"""
_SECRET_ASSIGNMENT_PATTERN = rf"""(?=[:=])(?<=(?i:password|passwd|pwd|secret|token|key)["']? {{0,3}}){_ASSIGNMENT_PATTERN}"""
_CANDIDATE_PATTERNS = {
    "email": rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[a-z0-9-]{{1,63}}+(?:{_DOT}[a-z0-9-]{{2,63}}+){{1,4}}+",
    "ip": r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}+:){2,7}+[0-9a-f]{1,4}+(?![\w:])",
    "card": r"(?<!\d)(?:\d{4}(?:[ .-]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5})(?!\d)",
    "phone": r"(?<![\d+])(?:(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,8}(?:[ .-]\d{2,4}){0,3}|\d{10,11})(?!\d)",
    "ssn": r"(?<!\d)\d{3}[ -]?\d\d[ -]?\d{4}(?!\d)",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
    "birth": r"(?<!\d)(?:\d{1,2}[./-]\d{1,2}[./-](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\d)",
    "secret": rf"{_SECRET_ASSIGNMENT_PATTERN}[\w+/=!#%@$~-]{{8,}}+(?:\.[\w-]{{8,}}+)*+|(?<![\w-])(?:{_KEY_PREFIX_PATTERN})[\w-]{{16,}}+",
}

# Context keywords that indicate each PII kind, and keywords that indicate non-personal numbers.
_PII_CONTEXT_PATTERNS = {
    "email": "e-?mail|contact|write|reach|correo|courriel",
    "ip": "ip|ipv6|client|login|logged|visitor",
    "card": "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono|handy",
    "ssn": "ssn|social security|taxpayer|national id",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "birth": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "secret": "password|passwd|pwd|secret|token|key",
}
_NON_PII_CONTEXT_PATTERN = "order|invoice|serial|isbn|version|build|sku|part|tracking|ticket|total|pages|released|published|updated"
_TLD_PATTERN = "com|org|net|edu|gov|io|de|fr|es|uk"
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class PersonalDataModel:
    """A boosted-tree classifier and the minimum probability, per PII kind, for redacting a candidate."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train_model(
    labelled_df: DataFrame, precision: float = 0.98, max_candidates: int = 50_000
) -> PersonalDataModel:
    """Train a model on texts whose ``spans`` (``kind``, ``start``, ``end``) label all of their PII.

    At most ``max_candidates`` candidates are sampled. Candidates from a quarter of the texts are held out
    to calibrate the probabilities and to find the lowest thresholds, at least 0.5, that reach ``precision``.
    """
    candidates = labelled_df.select(
        "spans",
        (pmod(xxhash64("text"), lit(4)) == 0).alias("held_out"),
        explode(_generate_candidates(text_or_empty())).alias("candidate"),
    )
    is_pii = exists(
        "spans", lambda span: _span_key(span) == _span_key(col("candidate"))
    )
    label = coalesce(is_pii, lit(False)).cast("double").alias("label")
    sample = checkpoint(
        bounded_sample(
            candidates.select("held_out", "candidate.*", label), max_candidates
        )
    )
    trees = BoostedTrees.fit(
        sample.filter(~col("held_out")), sample.filter("held_out"), depth=7
    )

    scored = sample.filter("held_out").select(
        "kind", "label", trees.probability(col("features")).alias("p")
    )
    return PersonalDataModel(trees, _calibrate_thresholds(scored, precision))


@functools.cache
def default_model(spark: SparkSession) -> PersonalDataModel:
    """Return a model trained on the built-in examples, cached per Spark session."""
    return train_model(generate_pii_examples(spark))


def find_personal_data(
    documents: DataFrame, model: PersonalDataModel | None = None
) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, in which each span is replaced by a tag such as ``<EMAIL>``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``probability``, and a ``base``
    flag for strict pattern matches: email addresses, IPv4 addresses with octets up to 255, 13 to 19 digits
    that pass the Luhn check, and international phone numbers of 9 to 15 digits. Spans are sorted by start.
    Candidate spans nested in another span are dropped, and overlapping spans are merged for redaction.

    Candidates cover obfuscated addresses, other number formats, dates of birth, keys and passwords.
    A plain "word at example.com" is treated as prose unless the word looks like a mailbox name or the
    context indicates an email address.

    Null text has no spans and stays null, and long text is never truncated. Duplicate rows are preserved,
    empty input gives empty output, and existing columns with either output name are overwritten.
    """
    model = model or default_model(documents.sparkSession)
    spans_df = with_struct_fields(
        documents, record(pii_spans=_detect_spans(text_or_empty(), model))
    )
    return spans_df.withColumn(
        "redacted_text", replace_spans(col("text"), col("pii_spans"), _redaction_tag)
    )


def redact_personal_data(
    documents: DataFrame, model: PersonalDataModel | None = None
) -> DataFrame:
    """Return all documents with their PII replaced by tags, preserving the input columns."""
    return restore(
        find_personal_data(pack_passthrough_columns(documents, "text"), model),
        documents,
        col("redacted_text"),
    )


def _detect_spans(text: Column, model: PersonalDataModel) -> Column:
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )

    def build_span(
        kind: Column, match: Column, probability: Column, is_base: bool
    ) -> Column:
        return record(
            kind=kind,
            start=match["start"],
            end=match["end"],
            probability=probability,
            base=lit(is_base),
        )

    def find_base_spans(kind: str) -> Column:
        matches = F.filter(
            find_match_spans(text, _BASE_PATTERNS[kind]),
            lambda match: _is_valid(kind, match["value"]),
        )
        return transform(
            matches, lambda match: build_span(lit(kind), match, lit(1.0), True)
        )

    def score_candidate(candidate: Column) -> Column:
        return build_span(
            candidate["kind"],
            candidate,
            model.trees.probability(candidate["features"]),
            False,
        )

    email_spans = array_if(text.contains("@"), find_base_spans("email"))
    numeric_spans = array_if(
        text.rlike("[0-9]"), concat(*map(find_base_spans, BASE_PII_KINDS[1:]))
    )
    scored = transform(_generate_candidates(text), score_candidate)
    accepted = F.filter(
        scored,
        lambda candidate: candidate["probability"] >= thresholds[candidate["kind"]],
    )
    return _drop_nested_spans(concat(email_spans, numeric_spans, accepted))


def _drop_nested_spans(spans: Column) -> Column:
    """Sort the spans and drop candidate spans that are nested in another span."""

    def with_sort_key(span: Column) -> Column:
        """Order by start, breaking ties by longest span, then base spans, then highest probability."""
        return record(
            rank=struct(
                span["start"], -span["end"], ~span["base"], -span["probability"]
            ),
            span=span,
        )

    def drop_nested(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: span["base"]
            | (i == 0)
            | (span["end"] > get(max_ends, i - 1)),
        )

    sorted_spans = sort_array(transform(spans, with_sort_key))["span"]
    return let(
        sorted_spans,
        lambda ordered: let(
            cumulative_max(ordered["end"]),
            lambda max_ends: drop_nested(ordered, max_ends),
        ),
    )


def _span_key(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _redaction_tag(span: Column) -> Column:
    return concat(lit("<"), upper(span["kind"]), lit(">"))


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(
            split(value, r"\."),
            lambda octet: octet.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
        )
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: length(digits).between(13, 19) & _passes_luhn(digits),
        )
    return (
        length(_extract_digits(value)).between(9, 15) if kind == "phone" else lit(True)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    return call_function("luhn_check", digits)


def _passes_iban_check(value: Column) -> Column:
    """Validate the IBAN checksum: with its first four characters moved to the end, the value mod 97 must be 1."""
    rotated = regexp_replace(
        regexp_replace(upper(value), "[^A-Z0-9]", ""), "^(.{4})(.*)$", "$2$1"
    )
    numbers = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _generate_candidates(text: Column) -> Column:
    """Return an array of PII candidates with ``kind``, ``start``, ``end`` and ``features`` fields."""

    def find_candidates(kind: str) -> Column:
        def build_candidate(match: Column) -> Column:
            value = (
                regexp_replace(match["value"], f"^{_ASSIGNMENT_PATTERN}", "")
                if kind == "secret"
                else match["value"]
            )
            return record(
                start=match["end"] - length(value),
                end=match["end"],
                value=value,
                kind=lit(kind),
            )

        return transform(
            find_match_spans(text, _CANDIDATE_PATTERNS[kind]), build_candidate
        )

    def featurize(match: Column, code_points: Column) -> Column:
        kind = match["kind"]
        start = match["start"]
        end = match["end"]
        context = array(
            slice_code_points(code_points, start - _CONTEXT_CHARS, start),
            slice_code_points(code_points, end, end + _CONTEXT_CHARS),
        )
        features = let(
            transform(context, lower),
            lambda ctx: _extract_features(kind, match["value"], ctx[0], ctx[1]),
        )
        return record(kind=kind, start=start, end=end, features=features)

    numeric_candidates = array_if(
        text.rlike("[0-9]"), concat(*map(find_candidates, PII_KINDS[1:-1]))
    )
    return map_spans(
        text,
        concat(find_candidates("email"), numeric_candidates, find_candidates("secret")),
        featurize,
    )


def _extract_features(
    kind: Column, value: Column, before: Column, after: Column
) -> Column:
    def has_keyword(context: Column, template: str) -> Column:
        return coalesce(
            *(
                when(kind == name, context.rlike(template.format(keywords)))
                for name, keywords in _PII_CONTEXT_PATTERNS.items()
            )
        )

    word_template = r"(?<!\p{{L}})(?:{})(?!\p{{L}})"
    features = [
        *(kind == name for name in PII_KINDS),
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit("[A-Za-z]")),
        regexp_count(value, lit("[ .:/-]")),
        size(array_distinct(split(value, ""))),
        (kind == "card") & _passes_luhn(_extract_digits(value))
        | (kind == "iban") & _passes_iban_check(value),
        value.rlike(r"[\[(]"),
        value.startswith("0"),
        value.rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}$"),
        value.rlike(rf"(?i)[. \])](?:{_TLD_PATTERN})$"),
        value.rlike(r"(?i)^\S++ at [\w.-]++$"),
        value.rlike(rf"(?i)[\[(](?:at|dot)[\])]| @ | dot (?:{_TLD_PATTERN})$"),
        value.rlike(
            rf"(?i)^(?:(?:{'|'.join(MAILBOX_NAMES)}) |[a-z]{{2,}}+[0-9]|[a-z]++[._+][a-z])"
        ),
        value.rlike(rf"(?i)^(?:{'|'.join(PROSE_WORDS)}) "),
        value.rlike(f"^(?:{_KEY_PREFIX_PATTERN})"),
        before.rlike(r"(?:mail|(?:write|mail) to|(?:mail|contact|reach me) ?:) $"),
        has_keyword(before, word_template),
        has_keyword(before, word_template + r"[^0-9\n]{{0,14}}$"),
        has_keyword(after, r"^[^0-9\n]{{0,14}}" + word_template),
        before.rlike(
            word_template.format(_NON_PII_CONTEXT_PATTERN) + r"[^0-9\n]{0,14}$"
        ),
        before.rlike(r"(?:[\p{L}$€£#=/_]|[0-9][ .:,-]?)$"),
        after.rlike(r"^(?:[\p{L}%/_]|[ .:,-]?[0-9])"),
    ]
    return array(*(feature.cast("double") for feature in features))


def _calibrate_thresholds(scored: DataFrame, precision: float) -> dict[str, float]:
    """Return each kind's lowest threshold, at least 0.5, that reaches ``precision``, or 1 if none does."""
    threshold_grid = scored.withColumn("percent", explode(sequence(lit(50), lit(99))))
    observed_precision = avg(when(100 * col("p") >= col("percent"), col("label")))
    eligible = (
        threshold_grid.groupBy("kind", "percent")
        .agg(observed_precision.alias("precision"))
        .filter(col("precision") >= precision)
    )
    return dict.fromkeys(PII_KINDS, 1.0) | dict(
        eligible.groupBy("kind").agg(F.min("percent") / 100).collect()
    )
