"""Pure-Python reference implementation of the secret scan: candidate matching, feature extraction and inference."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby, pairwise, takewhile

import pyarrow.parquet as pq

from epiloom.llm.secret_scan import SecretModel

LOWER = string.ascii_lowercase
UPPER = string.ascii_uppercase
DIGITS = string.digits
LETTERS = string.ascii_letters
RUN, QUOTES = LETTERS + DIGITS + "+/_-", "\"'"
SECRET_KEYWORDS = ("password", "passwd", "pwd", "secret", "token", "key")
VENDOR_PREFIXES = (
    *(
        "AKIA",
        "ASIA",
        "AIza",
        "github_pat_",
        "glpat-",
        "sk_live_",
        "rk_live_",
        "sk-",
        "eyJ",
        "-----BEGIN",
    ),
    *(f"gh{kind}_" for kind in "pousr"),
    *(f"xox{kind}-" for kind in "abprs"),
)


def find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    pos = 0
    while pos < len(text):
        span = (
            _match_private_key(text, pos)
            or _match_assignment(text, pos)
            or _match_jwt(text, pos)
            or _match_long_token(text, pos)
        )
        if span:
            yield span
        pos = span[1] if span else pos + 1


class ReferenceForest:
    """Evaluate a trained random forest in pure Python by saving it to ``folder`` and reading its trees back."""

    def __init__(self, model: SecretModel, folder: str):
        vectorizer, *_, forest = model.forest.stages
        forest.save(folder)
        self.dictionary = model.dictionary
        self.vocabulary = vectorizer.vocabulary
        self.trees = {}
        for row in pq.read_table(f"{folder}/data").to_pylist():
            self.trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row[
                "nodeData"
            ]

    def probability(
        self, value: str, before: str, after: str, path: str | None
    ) -> float:
        preceding_words = _words(before)[::-1]
        context = {
            "name": preceding_words[:1],
            "before": preceding_words[1:3],
            "after": _words(after)[:1],
            "path": _words(path or ""),
        }
        context_tokens = {
            f"{location}:{word}"
            for location, words in context.items()
            for word in words
        }
        features = [
            *self._measures(value, before),
            *(token in context_tokens for token in self.vocabulary),
        ]
        votes = []
        for nodes in self.trees.values():
            node = nodes[0]
            while node["leftChild"] >= 0:
                goes_left = (
                    features[node["split"]["featureIndex"]]
                    <= node["split"]["leftCategoriesOrThreshold"][0]
                )
                node = nodes[node["leftChild" if goes_left else "rightChild"]]
            votes.append(node["impurityStats"][1] / sum(node["impurityStats"]))
        return sum(votes) / len(votes)

    def _measures(self, value: str, before: str) -> list[float]:
        pos = n_unmatched = 0
        while pos < len(value):
            match_length = max(
                (
                    len(word)
                    for word in self.dictionary
                    if value.lower().startswith(word, pos)
                ),
                default=0,
            )
            pos, n_unmatched = pos + (match_length or 1), n_unmatched + (
                not match_length
            )
        char_classes = (
            DIGITS,
            UPPER,
            set(value) - set(LETTERS + DIGITS),
            DIGITS + "abcdef",
            "aeiou",
        )
        transitions = (
            (LOWER, UPPER),
            (UPPER, LOWER),
            (LETTERS, DIGITS),
            (DIGITS, LETTERS),
        )
        counts = [
            *(sum(char in char_class for char in value) for char_class in char_classes),
            *(
                sum(a in first and b in second for a, b in pairwise(value))
                for first, second in transitions
            ),
            sum(a == b != "\n" for a, b in pairwise(value)),
        ]
        unquoted = before[:-1] if before.endswith(tuple(QUOTES)) else before
        format_flags = value.startswith(VENDOR_PREFIXES), unquoted.rstrip(" ").endswith(
            (":", "=")
        )
        return [
            len(value),
            len(set(value)),
            *(n / len(value) for n in counts),
            1 - n_unmatched / len(value),
            *format_flags,
        ]


def _skip_chars(text: str, pos: int, allowed: str, max_chars: int | None = None) -> int:
    return pos + len(list(takewhile(allowed.__contains__, text[pos:][:max_chars])))


def _match_private_key(text: str, pos: int) -> tuple[int, int] | None:
    key_type, marker, _ = text[pos + 11 : pos + 39].partition("PRIVATE KEY-----")
    if (
        text.startswith("-----BEGIN ", pos)
        and marker
        and set(key_type) <= set(UPPER + " ")
    ):
        body_start = pos + 11 + len(key_type + marker)
        end = _skip_chars(
            text, body_start, LETTERS + DIGITS + "+/=" + string.whitespace
        )
        return (pos, end) if end > body_start else None


def _match_assignment(text: str, pos: int) -> tuple[int, int] | None:
    for keyword in SECRET_KEYWORDS:
        if text[pos : pos + len(keyword)].lower() == keyword:
            operator_pos = _skip_chars(
                text, _skip_chars(text, pos + len(keyword), QUOTES, 1), " ", 3
            )
            start = _skip_chars(
                text, _skip_chars(text, operator_pos + 1, " ", 3), QUOTES, 1
            )
            value = list(
                takewhile(
                    lambda char: char not in string.whitespace + QUOTES + ",;",
                    text[start:],
                )
            )
            return (
                (start, start + len(value))
                if text.startswith((":", "="), operator_pos) and len(value) >= 6
                else None
            )


def _match_jwt(text: str, pos: int) -> tuple[int, int] | None:
    if text.startswith("eyJ", pos) and (pos == 0 or text[pos - 1] not in RUN):
        parts = text[pos + 3 : _skip_chars(text, pos, LETTERS + DIGITS + "_-.")].split(
            "."
        )[:3]
        return (
            (pos, pos + 3 + len(".".join(parts)))
            if len(parts) == 3 and min(map(len, parts[:2])) >= 8
            else None
        )


def _match_long_token(text: str, pos: int) -> tuple[int, int] | None:
    if pos == 0 or text[pos - 1] not in RUN:
        token = text[pos : _skip_chars(text, pos, RUN)]
        followed_by_upper = [
            b in UPPER for a, b in pairwise(token) if a in LOWER and b not in LOWER
        ]
        if len(token) >= 16 and (
            set(token) & set(DIGITS) or followed_by_upper[:3] == [True] * 3
        ):
            return pos, _skip_chars(text, pos + len(token), "=", 2)


def _words(text: str) -> list[str]:
    spaced = "".join(
        f" {b}" if a in LOWER and b in UPPER else b for a, b in pairwise(f" {text}")
    ).lower()
    return [
        "".join(chars)
        for is_word, chars in groupby(spaced, LOWER.__contains__)
        if is_word
    ]
