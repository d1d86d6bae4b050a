"""Test license detection against hand-labeled file trees and a pure-Python TF-IDF cosine similarity."""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter
from random import Random

import pytest

from epiloom.llm.license_templates import PROPRIETARY, TEMPLATES
from epiloom.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import normalize_rows

FULL_LICENSE_TEXTS = {key: text for key, text in TEMPLATES if len(text) > 150}
LESSER_GPL = """  GNU LESSER GENERAL PUBLIC LICENSE
    Version 3, 29 June 2007

It incorporates the terms and conditions of version 3 of the GNU General Public License."""


def files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string").selectExpr(
        "*", "1 AS folder", "2 AS license"
    )


def test_uses_own_notice_or_inherits_nearest_license_file(spark, no_broadcasts):
    header = textwrap.indent(
        f"Copyright 2020 Acme.\nAll rights reserved.\n{FULL_LICENSE_TEXTS['BSD-3-Clause']}",
        "# ",
    )
    cases = [
        (
            "a/LICENSE",
            f"Copyright (c) 2021 Someone\n\n{FULL_LICENSE_TEXTS['MIT']}",
            "MIT",
            "a/LICENSE",
        ),
        ("a/x.py", "print(1)", "MIT", "a/LICENSE"),
        ("a/x.py", "print(1)", "MIT", "a/LICENSE"),
        ("/a//deep/er/y.py", None, "MIT", "a/LICENSE"),
        (
            "a/b/COPYING.txt",
            FULL_LICENSE_TEXTS["GPL-2.0"],
            "GPL-2.0",
            "a/b/COPYING.txt",
        ),
        ("e/LICENSE", LESSER_GPL, "LGPL-3.0", "e/LICENSE"),
        ("a/b/c/z.py", "", "GPL-2.0", "a/b/COPYING.txt"),
        (
            "a/b/own.py",
            f"{header}\nimport os\n" + "x = 1\n" * 500,
            "BSD-3-Clause",
            "a/b/own.py",
        ),
        ("a/bc/w.py", "She lost her driving licence last year.", "MIT", "a/LICENSE"),
        ("a/v/license.md", "Do as you like.", UNRECOGNISED, "a/v/license.md"),
        ("a/v/u.py", "pass", UNRECOGNISED, "a/v/license.md"),
        (
            "d/end.txt",
            "word " * 50_000 + "\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "d/end.txt",
        ),
        ("d/closed.txt", "Text.\nAll rights reserved.", PROPRIETARY, "d/closed.txt"),
        (
            "d/unknown.txt",
            "Licensed under the Frobnicator Community License.",
            UNRECOGNISED,
            "d/unknown.txt",
        ),
        ("ab/none.txt", "Nothing here.", None, None),
        (None, "// SPDX-License-Identifier: Apache-2.0", "Apache-2.0", None),
        (None, None, None, None),
    ]
    result_df = scan_licenses(files(spark, [row[:2] for row in cases]))
    assert normalize_rows(
        result_df.select("path", "license", "license_path", "folder")
    ) == normalize_rows((row[0], *row[2:], 1) for row in cases)


def test_match_requires_license_name_and_unknown_notice_blocks_inheritance(spark):
    # The notices are synthetic test data.
    cases = {
        "Changes\nVersion 2.0\nFaster.": "MIT",
        "version 3": "MIT",
        "// SPDX-License-Identifier: BUSL-1.1": UNRECOGNISED,
        "// SPDX-License-Identifier: EPL-2.0": UNRECOGNISED,
        "Use requires a commercial license from Acme.": UNRECOGNISED,
        "Licensed under the Mozilla Public License, version 1.1": UNRECOGNISED,
        "Released under CC BY-NC 3.0": UNRECOGNISED,
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "Licensed under the ISC License\nLicensed under the BSD 3-Clause License": "ISC",
    }
    files_df = files(
        spark,
        [
            ("a/LICENSE", FULL_LICENSE_TEXTS["MIT"]),
            *(("a/file", text) for text in cases),
        ],
    )
    assert (
        dict(
            scan_licenses(files_df)
            .filter("path = 'a/file'")
            .select("text", "license")
            .collect()
        )
        == cases
    )


def test_inheritance_matches_nearest_ancestor_lookup(spark):
    random = Random(0)
    folders = sorted(
        {
            tuple(random.choices(["a", "ab", "b"], k=random.randint(1, 5)))
            for _ in range(300)
        }
    )
    license_by_folder = {
        folder: random.choice(sorted(FULL_LICENSE_TEXTS))
        for folder in random.sample(folders, 25)
    }
    rows = [
        ("/".join([*folder, "LICENSE"]), FULL_LICENSE_TEXTS[key])
        for folder, key in license_by_folder.items()
    ]
    expected = {}
    for folder in folders:
        ancestors = (folder[:depth] for depth in range(len(folder), 0, -1))
        expected["/".join([*folder, "x"])] = next(
            (
                license_by_folder[ancestor]
                for ancestor in ancestors
                if ancestor in license_by_folder
            ),
            None,
        )
    result_df = scan_licenses(
        files(spark, rows + [(path, "") for path in expected])
    ).filter("text = ''")
    assert dict(result_df.select("path", "license").collect()) == expected


def test_root_license_applies_to_all_paths(spark):
    result_df = scan_licenses(
        files(
            spark,
            [
                ("LICENSE", FULL_LICENSE_TEXTS["ISC"]),
                ("x", ""),
                ("a/b/c", ""),
                (None, ""),
            ],
        )
    )
    assert dict(result_df.select("path", "license_origin").collect()) == {
        "LICENSE": "own",
        "x": "inherited",
        "a/b/c": "inherited",
        None: None,
    }


def test_similarity_equals_tfidf_cosine(spark):
    templates = [
        ("A", "licensed under the red red terms"),
        ("B", "licensed under the blue terms 2.0"),
    ]
    notice = "It is licensed under the red terms, the red ones"

    def count_terms(text):
        words = re.findall(r"[a-z]+|[0-9.]+", text.lower())
        return Counter(words + list(zip(words, words[1:])))

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * math.log1p(2 / max(doc_freq[term], 1))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(notice).get(term, 0)
        for term, weight in vectorize(templates[0][1]).items()
    )
    result = scan_licenses(files(spark, [("x", notice)]), templates).first()
    assert (result.license, result.license_similarity) == (
        "A",
        pytest.approx(cosine, abs=1e-6),
    )


def test_detects_every_template_as_a_line_in_a_regular_file(spark):
    rows = [
        (f"a/{n}.txt", f"Notes\n{' '.join(text.split())}\nThe end")
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(
        files(spark, [*rows, ("a/LICENSE", FULL_LICENSE_TEXTS["MIT"])])
    ).filter("path != 'a/LICENSE'")
    assert normalize_rows(
        result_df.select("path", "license", "license_similarity", "license_origin")
    ) == normalize_rows(
        (f"a/{n}.txt", key, 1.0, "own") for n, (key, _) in enumerate(TEMPLATES)
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7])
def test_custom_templates_match_every_passage_that_meets_threshold(spark, threshold):
    # The license terms are synthetic test data.
    templates = [
        ("A", "nur für den den internen gebrauch"),
        ("B", "frei für jeden gebrauch 2.0"),
    ]
    random = Random(0)
    parts = [
        "nur für den",
        "internen gebrauch",
        "frei",
        "jeden gebrauch",
        "2.0",
        "den",
        "x",
        "y z",
    ]
    lines = {
        " ".join(random.choices(parts, k=random.randint(0, 6))) for _ in range(400)
    }

    def count_terms(text):
        words = re.findall(r"[a-z]+|[0-9.]+", text)
        return Counter(words + list(zip(words, words[1:])))

    def vectorize(text):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        weights = {
            term: (1 + math.log(n)) * math.log1p(2 / max(doc_freq[term], 1))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def max_similarity(line):
        line_vector = vectorize(line)
        return max(
            sum(
                weight * line_vector.get(term, 0)
                for term, weight in vectorize(text).items()
            )
            for _, text in templates
        )

    expected = {
        line: max_similarity(line)
        for line in lines
        if round(max_similarity(line), 6) >= threshold
    }
    result_df = scan_licenses(
        files(spark, [("x", line) for line in lines]), templates, threshold
    ).dropna()
    assert dict(
        result_df.select("text", "license_similarity").collect()
    ) == pytest.approx(expected, abs=1e-6)
    assert 0 < len(expected) < len(lines)


def test_handles_empty_input(spark):
    assert scan_licenses(files(spark, [])).count() == 0
